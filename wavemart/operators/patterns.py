"""Analyses of yes/no answer patterns.

The input has one row per ``pattern``, a bit mask, with its count in ``qtd``. With at most 16
questions, it has no more than 65,535 rows regardless of the number of respondents.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_QUESTIONS = 16


def compute_subset_totals(
    df: DataFrame, num_questions: int, total_cols: Sequence[str]
) -> DataFrame:
    """For each ``subset`` of an observed pattern, sum the totals of all patterns that contain it.

    The empty subset, 0, holds the grand totals.
    """
    _validate_question_count(num_questions)
    bit_values = ", ".join(str(1 << bit) for bit in range(num_questions))
    subsets_expr = (
        f"aggregate(filter(array({bit_values}), bit -> (pattern & bit) > 0), array(0), "
        "(found, bit) -> concat(found, transform(found, subset -> subset | bit)))"
    )
    return (
        df.selectExpr(f"explode({subsets_expr}) AS subset", *total_cols)
        .groupBy("subset")
        .agg(*(F.expr(f"sum({column}) AS {column}") for column in total_cols))
    )


def cluster_patterns(
    df: DataFrame,
    num_questions: int,
    num_clusters: int,
    num_restarts: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Add a ``cluster`` label from the best of several count-weighted k-means runs.

    Clusters are numbered from 1, largest first. None is empty if there are at least
    ``num_clusters`` patterns.
    """
    _validate_question_count(num_questions)

    def assign_clusters(pdf):
        import numpy as np

        pdf = pdf.sort_values("pattern", ignore_index=True)
        points = (
            (pdf["pattern"].to_numpy()[:, None] >> np.arange(num_questions)) & 1
        ).astype(float)
        weights = pdf["qtd"].to_numpy(dtype=float)
        k = min(num_clusters, len(pdf))
        rng = np.random.default_rng(seed)

        def squared_distances(centroids):
            return ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)

        def run_kmeans():
            centroids = points[[rng.choice(len(points), p=weights / weights.sum())]]
            while len(centroids) < k:
                init_weights = weights * squared_distances(centroids).min(axis=1)
                next_index = rng.choice(
                    len(points), p=init_weights / init_weights.sum()
                )
                centroids = np.vstack([centroids, points[next_index]])
            labels = squared_distances(centroids).argmin(axis=1)
            best_cost = np.inf
            while True:
                membership = (labels == np.arange(k)[:, None]) * weights
                dists = squared_distances(
                    membership @ points / membership.sum(axis=1, keepdims=True)
                )
                cost = weights @ dists[np.arange(len(points)), labels]
                new_labels = dists.argmin(axis=1)
                if cost >= best_cost or len(set(new_labels)) < k:
                    return cost, labels
                labels, best_cost = new_labels, cost

        _, labels = min(
            (run_kmeans() for _ in range(num_restarts)), key=lambda run: run[0]
        )
        largest_first = np.argsort(-np.bincount(labels, weights), kind="stable")
        return pdf.assign(cluster=np.argsort(largest_first)[labels] + 1)

    counts_df = df.selectExpr("pattern", "qtd")
    return counts_df.groupBy().applyInPandas(
        assign_clusters, "pattern int, qtd bigint, cluster int"
    )


def _validate_question_count(num_questions: int) -> None:
    if num_questions > MAX_QUESTIONS:
        raise ValueError(
            f"Patterns span at most {MAX_QUESTIONS} questions, not {num_questions}"
        )
