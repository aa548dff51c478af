"""Sample survey estimators. Each aggregates respondent-level rows before any modelling.

The pandas UDFs are closures over plain values, so executors need NumPy and pandas but do not need
this package installed.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from wavemart.functions.sql import literal, over_clause, stack


def stratified_rates(
    df: DataFrame,
    group_cols: Sequence[str],
    stratum_col: str,
    psu_col: str,
    weight_col: str,
    conditions: Mapping[str, str],
) -> DataFrame:
    """Estimate weighted percentages and Taylor-linearised errors for a stratified cluster sample.

    Returns one row per group and ``indicador``, with ``units``, ``pct`` and ``std_error``. The
    residual of a primary sampling unit (PSU) is q y - p n, where y and n are its weighted counts of
    matching and non-matching rows, and p and q are the overall proportions. The variance is
    quadratic in those proportions, so it takes a single pass and no self-join. A stratum with only
    one PSU contributes no variance.
    """
    psu_aggs = {}
    for name, condition in conditions.items():
        psu_aggs[f"y_{name}"] = f"sum(IF({condition}, {weight_col}, 0))"
        psu_aggs[f"n_{name}"] = f"sum(IF({condition}, 0, {weight_col}))"
    stratum_aggs = {
        "units": "count(*)",
        **{column: f"sum({column})" for column in psu_aggs},
    }
    for name in conditions:
        for a, b in ("yy", "yn", "nn"):
            covariance = f"covar_samp({a}_{name}, {b}_{name})"
            stratum_aggs[f"{a}{b}_{name}"] = (
                f"IF(count(*) > 1, count(*) * {covariance}, 0)"
            )
    terms = ["y", "n", "yy", "yn", "nn"]
    stack_rows = (
        [literal(name), *(f"{term}_{name}" for term in terms)] for name in conditions
    )
    variance = "greatest(n * n * yy - 2 * y * n * yn + y * y * nn, 0)"
    return (
        df.groupBy(*group_cols, stratum_col, psu_col)
        .agg(
            *(F.expr(f"{aggregate} AS {name}") for name, aggregate in psu_aggs.items())
        )
        .groupBy(*group_cols, stratum_col)
        .agg(
            *(
                F.expr(f"{aggregate} AS {name}")
                for name, aggregate in stratum_aggs.items()
            )
        )
        .groupBy(*group_cols)
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in stratum_aggs))
        .selectExpr(*group_cols, "units", stack(["indicador", *terms], stack_rows))
        .selectExpr(
            *group_cols,
            "indicador",
            "units",
            "100 * y / (y + n) AS pct",
            f"100 * sqrt({variance}) / pow(y + n, 2) AS std_error",
        )
    )


def cluster_bootstrap(
    df: DataFrame,
    group_cols: Sequence[str],
    unit_col: str,
    condition: str,
    num_resamples: int = 1_000,
    seed: int = 0,
) -> DataFrame:
    """Estimate each group's percentage, standard error and 95% interval by cluster bootstrap.

    Sampling units with the same row and case counts are interchangeable, so resampling units with
    replacement is exactly one multinomial draw over the distinct (size, cases) pairs. A task only
    receives those pairs, which stay in the thousands regardless of the number of units.
    """
    histogram_df = (
        df.groupBy(*group_cols, unit_col)
        .agg(F.expr("count(*) AS size"), F.expr(f"count_if({condition}) AS cases"))
        .groupBy(*group_cols, "size", "cases")
        .agg(F.expr("count(*) AS units"))
    )
    keys = list(group_cols)

    def bootstrap_group(pdf):
        import zlib

        import numpy as np

        pdf = pdf.sort_values(["size", "cases"])
        sizes, cases, units = (
            pdf[name].to_numpy() for name in ("size", "cases", "units")
        )
        key_pdf = pdf[keys].head(1)
        rng = np.random.default_rng(
            [seed, zlib.crc32(key_pdf.to_csv(index=False).encode())]
        )
        draws = (
            rng.multinomial(units.sum(), units / units.sum())
            for _ in range(num_resamples)
        )
        rates = np.array([100 * (draw @ cases) / (draw @ sizes) for draw in draws])
        ci_low, ci_high = np.percentile(rates, [2.5, 97.5])
        return key_pdf.assign(
            units=units.sum(),
            pct=100 * (units @ cases) / (units @ sizes),
            std_error=np.std(rates - rates[0], ddof=1),
            ci_low=ci_low,
            ci_high=ci_high,
        )

    stat_cols = ("pct", "std_error", "ci_low", "ci_high")
    stat_fields = [StructField(name, DoubleType()) for name in stat_cols]
    schema = StructType(
        [histogram_df.schema[name] for name in (*group_cols, "units")] + stat_fields
    )
    return histogram_df.groupBy(*group_cols).applyInPandas(bootstrap_group, schema)


def rake(
    cells_df: DataFrame,
    group_cols: Sequence[str],
    margin_cols: Sequence[str],
    sample_col: str,
    population_col: str,
    num_iterations: int,
) -> DataFrame:
    """Add a per-respondent ``weight`` to each sampled cell using iterative proportional fitting.

    ``cells_df`` has one row per group and population cell, so a group is no larger than the
    population table. Unsampled cells are not returned, but count towards the targets if each of
    their margin levels is sampled in another cell. Each iteration fits the margins in the order
    given.
    """
    margins = list(margin_cols)

    def rake_group(pdf):
        import numpy as np

        sampled_pdf = pdf[pdf[sample_col] > 0]
        is_covered = np.logical_and.reduce(
            [pdf[name].isin(sampled_pdf[name]) for name in margins]
        )
        pdf = pdf[is_covered].sort_values(margins)
        sample_sizes = pdf[sample_col].to_numpy(dtype=float)
        levels = [pdf[name].factorize()[0] for name in margins]
        targets = [
            np.bincount(level, pdf[population_col].to_numpy(dtype=float))
            for level in levels
        ]
        weights = np.ones(len(pdf))
        for _ in range(num_iterations):
            for level, target in zip(levels, targets):
                weights *= (target / np.bincount(level, weights * sample_sizes))[level]
        return pdf.assign(weight=weights)[sample_sizes > 0]

    schema = StructType([*cells_df.schema, StructField("weight", DoubleType())])
    return cells_df.groupBy(*group_cols).applyInPandas(rake_group, schema)


def empirical_bayes_rates(
    cells_df: DataFrame,
    group_cols: Sequence[str],
    cases_col: str,
    size_col: str,
    levels: Sequence[Sequence[str]],
    z: float = 1.96,
) -> DataFrame:
    """Add empirical Bayes percentages (``pct_estimate``, ``ci_low``, ``ci_high``) to sparse cells.

    Every cell starts at its group's overall rate. Each level, from coarse to fine, then scales the
    cells that share its keys by the ratio of observed to expected cases, shrunk towards 1 by a
    gamma prior. The prior variance is the level's between-key variance in excess of sampling noise
    (Marshall, Applied Statistics 40, 1991), floored at the smallest value the data can detect. The
    interval sums the levels' posterior variances on the logit scale. Each group is a single window
    partition, so ``cells_df`` must be a grid of bounded size.
    """
    group_window = over_clause(group_cols)
    fitted_df = cells_df.repartition(*group_cols).selectExpr(
        "*",
        f"(sum({cases_col}) {group_window} + 0.5D) / (sum({size_col}) {group_window} + 1) AS _rate",
        f"1 / (sum({cases_col}) {group_window} + 0.5D) AS _variance",
    )
    for level_cols in levels:
        level_window = over_clause([*group_cols, *level_cols])
        totals_df = fitted_df.selectExpr(
            "*",
            f"sum({cases_col}) {level_window} AS _observed",
            f"sum({size_col} * _rate) {level_window} AS _expected",
            f"sum({size_col} * _rate * (1 - _rate)) {level_window} AS _chance",
            f"count(*) {level_window} AS _cells",
        )
        excess_var = (
            f"sum((pow(_observed - _expected, 2) - _chance) / _cells) {group_window}"
        )
        exposure = f"sum(pow(_expected, 2) / _cells) {group_window}"
        prior_var = (
            f"try_divide(greatest({excess_var}, sqrt(2 * {exposure})), {exposure})"
        )
        fitted_df = totals_df.selectExpr(
            "*", f"1 / least({prior_var}, 1) AS _prior"
        ).selectExpr(
            *cells_df.columns,
            "least(_rate * (_observed + _prior) / (_expected + _prior), 0.999) AS _rate",
            "_variance + 1 / (_observed + _prior) AS _variance",
        )
    error_factor = (
        f"exp(least({literal(float(z))} * sqrt(_variance / (1 - _rate)), 50))"
    )
    odds = "(_rate / (1 - _rate))"
    return fitted_df.selectExpr(
        *cells_df.columns,
        "100 * _rate AS pct_estimate",
        f"100 / (1 + {error_factor} / {odds}) AS ci_low",
        f"100 / (1 + 1 / ({odds} * {error_factor})) AS ci_high",
    )
