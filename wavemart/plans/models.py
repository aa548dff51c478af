"""Regression models for care seeking, hospitalisation risk and earnings imputation."""

import logging
import math
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from wavemart.functions.codes import bit_mask, is_true, long_code, says_yes
from wavemart.functions.sql import literal
from wavemart.health import indicators as on
from wavemart.health.labels import DEFAULT_CODEBOOK
from wavemart.health.questionnaire import (
    ALL_SYMPTOMS,
    ANSWER_VARIABLES,
    CHRONIC_DISEASES,
    EARNINGS,
    NOVEMBER,
    PERIOD,
    RECORD_KEY,
    WEEKLY_HOURS,
)
from wavemart.operators.bounded import create_local_table
from wavemart.operators.regression import (
    LinearModel,
    area_under_roc,
    fit_linear,
    fit_logistic,
)
from wavemart.plans.lake import Lake
from wavemart.plans.survey import Survey
from wavemart.sources import files
from wavemart.sources.layers import read_table, write_table

logger = logging.getLogger(__name__)

RISK_TABLE = "hospitalisation_risk"
EARNINGS_TABLE = "imputed_earnings"

# Higher values are data entry errors or too rare to train on.
MAX_AGE = 100
MAX_WEEKLY_HOURS = 120

CARE_REG_PARAM = 0.0005

# Gaussian prior under which a single feature rarely changes the odds more than threefold.
RISK_PRIOR_PRECISION = 3.0

_CAPPED_AGE = f"least(idade, {MAX_AGE}) AS idade"
_AGE_FEATURES = {"idade": f"idade / {MAX_AGE}", "idade2": f"pow(idade / {MAX_AGE}, 2)"}


def care_seeking_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return care-seeking odds ratios for symptomatic respondents; empty unless both classes occur.

    The odds ratio for ``idade`` is per 100 years of age. The ``intercept`` row holds the baseline
    odds, with every feature at zero.
    """
    binary_features = {
        "feminino": "sexo = 2",
        "rural": "tipo_area = 2",
        "plano_saude": on.INSURED.condition,
        **{
            raw_name: f"{name} = 1"
            for raw_name, name in ANSWER_VARIABLES.items()
            if raw_name in ALL_SYMPTOMS
        },
    }
    symptomatic_df = Survey(spark, data_dir).people().filter(on.SYMPTOMATIC.condition)
    train_df = symptomatic_df.selectExpr(
        _CAPPED_AGE,
        f"{bit_mask(binary_features.values())} AS traits",
        f"{is_true(on.SOUGHT_CARE.condition)} AS sought",
    )
    features = {
        "idade": _AGE_FEATURES["idade"],
        **_unpack_bitmask("traits", binary_features),
    }
    model = fit_logistic(train_df, features, "sought", penalty=CARE_REG_PARAM)
    terms = (
        {"intercept": model.intercept, **model.coefficients}
        if model.coefficients
        else {}
    )
    return create_local_table(
        spark,
        (
            (name, math.exp(coefficient), model.training_rows)
            for name, coefficient in terms.items()
        ),
        "feature string, odds_ratio double, training_rows bigint",
    )


def hospitalisation_risk_scores(
    spark: SparkSession, data_dir: str, out: str | None = None, period: str = NOVEMBER
) -> DataFrame:
    """Score hospitalisation risk for a month's symptomatic respondents, training on earlier months.

    Writes the scores and records that month's evaluation metrics in the table's receipt.
    """
    answer_columns = (*ALL_SYMPTOMS, *CHRONIC_DISEASES)
    answer_mask = bit_mask(map(says_yes, answer_columns))
    symptomatic_df = (
        Survey(spark, data_dir)
        .people(keep=[RECORD_KEY, f"{answer_mask} AS answers"])
        .filter(on.SYMPTOMATIC.condition)
        .selectExpr(
            RECORD_KEY,
            PERIOD,
            _CAPPED_AGE,
            "IF(sexo = 2, 1, 0) AS feminino",
            "answers",
            f"{is_true(on.HOSPITALISED.condition)} AS internado",
        )
    )
    train_df, holdout_df = _split_by_period(symptomatic_df, period)
    features = {
        **_AGE_FEATURES,
        "feminino": "feminino",
        **_unpack_bitmask("answers", answer_columns),
    }
    model = fit_logistic(
        train_df, features, "internado", prior_precision=RISK_PRIOR_PRECISION
    )
    scores_df = holdout_df.selectExpr(
        RECORD_KEY, "internado", f"{model.probability(features)} AS risk"
    )

    path = Lake(spark, out).path(RISK_TABLE)
    write_table(scores_df, path)
    stored_df = read_table(spark, path, scores_df.schema)
    metrics = stored_df.selectExpr(
        "count(*) AS scored",
        "avg(CAST(internado AS INT)) AS observed",
        "avg(risk) AS mean_risk",
    ).first()
    has_both_classes = metrics.scored and 0 < metrics.observed < 1
    auc = area_under_roc(stored_df, "risk", "internado") if has_both_classes else None
    _record_model_metrics(spark, path, model, {**metrics.asDict(), "auc": auc})
    return stored_df


def impute_earnings(
    spark: SparkSession, data_dir: str, out: str | None = None, period: str = NOVEMBER
) -> DataFrame:
    """Impute missing earnings for one month's workers, training on earlier months.

    The model is linear in log earnings, so it predicts a typical amount, not the arithmetic mean.
    Writes the results and records the prediction error on reported earnings in the table's receipt.
    """
    categorical_columns = {
        "sexo": "a003",
        "cor_raca": "a004",
        "escolaridade": "a005",
        "uf": "nome_uf",
        "tipo_area": "v1022",
    }
    numeric_exprs = [
        f"{long_code(WEEKLY_HOURS)} AS hours",
        f"{long_code(EARNINGS)} AS reported",
    ]
    workers_df = (
        Survey(spark, data_dir)
        .people(keep=[RECORD_KEY, *numeric_exprs])
        .filter(on.WORKED.condition)
        .selectExpr(
            RECORD_KEY,
            PERIOD,
            _CAPPED_AGE,
            *categorical_columns,
            f"IF(hours BETWEEN 1 AND {MAX_WEEKLY_HOURS}, hours, NULL) AS hours",
            "IF(reported > 0, reported, NULL) AS reported",
        )
    )
    features = {
        **_AGE_FEATURES,
        "log_hours": "coalesce(ln(hours), 0)",
        "no_hours": "IF(hours IS NULL, 1, 0)",
        **{
            f"{column}_{level}": f"IF({column} = {level}, 1, 0)"
            for column, variable in categorical_columns.items()
            for level in DEFAULT_CODEBOOK.entries[variable]
        },
    }
    history_df, holdout_df = _split_by_period(workers_df, period)
    train_df = history_df.filter("reported IS NOT NULL").selectExpr(
        "*", "ln(reported) AS log_earnings"
    )
    model = fit_linear(train_df.drop("reported"), features, "log_earnings")
    imputed_df = holdout_df.selectExpr(
        RECORD_KEY,
        "reported",
        "reported IS NULL AS imputed",
        f"exp({model.score(features)}) AS predicted",
    ).selectExpr("*", "coalesce(CAST(reported AS DOUBLE), predicted) AS earnings")

    path = Lake(spark, out).path(EARNINGS_TABLE)
    write_table(imputed_df, path)
    stored_df = read_table(spark, path, imputed_df.schema)
    metrics = stored_df.selectExpr(
        "count(reported) AS reporting",
        "count_if(imputed) AS imputed",
        "sqrt(avg(pow(ln(reported / predicted), 2))) AS log_rmse",
        "stddev_pop(ln(reported)) AS log_spread",
    ).first()
    _record_model_metrics(spark, path, model, metrics.asDict())
    return stored_df


def _unpack_bitmask(mask_column: str, names: Iterable[str]) -> dict[str, str]:
    return {name: f"getbit({mask_column}, {bit})" for bit, name in enumerate(names)}


def _split_by_period(records: DataFrame, period: str) -> tuple[DataFrame, DataFrame]:
    """Split and deduplicate records into earlier months (record key dropped) and ``period``."""
    history_df = records.filter(f"{PERIOD} < {literal(period)}").drop(PERIOD).distinct()
    holdout_df = records.filter(f"{PERIOD} = {literal(period)}").drop(PERIOD).distinct()
    return history_df.drop(RECORD_KEY), holdout_df


def _record_model_metrics(
    spark: SparkSession, path: str, model: LinearModel, quality: dict
) -> None:
    if not model.coefficients:
        logger.warning(
            "The earlier months gave nothing to learn from; all predictions are equal"
        )
    quality = {"training_rows": model.training_rows, **quality}
    logger.info("Quality on the held-out month: %s", quality)
    files.write_receipt(spark, path, quality)
