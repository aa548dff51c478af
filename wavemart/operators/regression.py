"""Linear and logistic regression models, fitted with MLlib and scored as SQL expressions.

Rows with identical inputs are aggregated into one weighted row before fitting. Survey inputs are
categorical codes, so the optimiser iterates over distinct input combinations, not respondents.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavemart.functions.sql import literal
from wavemart.sources.scratch import materialise


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model. ``coefficients`` is empty if the data was insufficient to fit one."""

    intercept: float
    coefficients: Mapping[str, float]
    training_rows: int

    def score(self, features: Mapping[str, str]) -> str:
        terms = (
            f"{literal(coef)} * ({features[name]})"
            for name, coef in self.coefficients.items()
        )
        return f"({' + '.join([literal(self.intercept), *terms])})"

    def probability(self, features: Mapping[str, str]) -> str:
        return f"1 / (1 + exp(-{self.score(features)}))"


def fit_logistic(
    df: DataFrame,
    features: Mapping[str, str],
    label_col: str,
    penalty: float = 0.0,
    prior_precision: float = 0.0,
) -> LinearModel:
    """Fit a logistic regression. ``df`` must contain only the boolean label and feature inputs.

    Minimises the mean loss plus ``penalty`` times the sum of squared coefficients, unstandardised
    and excluding the intercept. ``prior_precision`` adds an L2 penalty that decreases with the row
    count. Unless both classes are present, returns an intercept-only model of the smoothed log-odds.
    """
    weighted_df = materialise(
        df.groupBy(*df.columns).agg(F.expr("count(*) AS rows")), "profiles"
    )
    num_rows, positives = weighted_df.selectExpr(
        "coalesce(sum(rows), 0)", f"coalesce(sum(IF({label_col}, rows, 0)), 0)"
    ).first()
    if positives in (0, num_rows):
        return LinearModel(
            math.log((positives + 0.5) / (num_rows - positives + 0.5)), {}, num_rows
        )
    estimator = LogisticRegression(
        weightCol="rows",
        regParam=2 * penalty + prior_precision / num_rows,
        standardization=False,
        tol=1e-10,
        maxIter=500,
    )
    return _fit(estimator, weighted_df, features, label_col, num_rows)


def fit_linear(
    df: DataFrame,
    features: Mapping[str, str],
    label_col: str,
    prior_precision: float = 1.0,
) -> LinearModel:
    """Fit a ridge regression. ``df`` must contain only the numeric label and feature inputs."""
    input_cols = [column for column in df.columns if column != label_col]
    means_df = df.groupBy(*input_cols).agg(
        F.expr("count(*) AS rows"), F.expr(f"avg({label_col}) AS {label_col}")
    )
    weighted_df = materialise(means_df, "profiles")
    num_rows = weighted_df.selectExpr("coalesce(sum(rows), 0)").first()[0]
    if not num_rows:
        return LinearModel(0.0, {}, 0)
    estimator = LinearRegression(
        weightCol="rows", regParam=prior_precision / num_rows, solver="normal"
    )
    return _fit(estimator, weighted_df, features, label_col, num_rows)


def area_under_roc(scored_df: DataFrame, score_col: str, label_col: str) -> float:
    """Compute the area under the ROC curve (AUC). Both classes must be present."""
    counts_df = scored_df.groupBy(
        F.expr(f"{score_col} AS rawPrediction"),
        F.expr(f"CAST({label_col} AS DOUBLE) AS label"),
    ).agg(F.expr("count(*) AS rows"))
    return BinaryClassificationEvaluator(weightCol="rows", numBins=0).evaluate(
        counts_df
    )


def _fit(
    estimator, df: DataFrame, features: Mapping[str, str], label_col: str, num_rows: int
):
    feature_exprs = ", ".join(
        f"CAST({feature} AS DOUBLE)" for feature in features.values()
    )
    model = estimator.fit(
        df.select(
            array_to_vector(F.expr(f"array({feature_exprs})")).alias("features"),
            F.expr(f"CAST({label_col} AS DOUBLE) AS label"),
            "rows",
        )
    )
    coefficients = dict(zip(features, model.coefficients.toArray().tolist()))
    return LinearModel(float(model.intercept), coefficients, num_rows)
