"""Definitions of the six published marts. All rates are unweighted percentages of interviews."""

from collections.abc import Sequence

from wavemart.health import indicators as on
from wavemart.health.questionnaire import PERIOD
from wavemart.operators.measures import (
    PEOPLE,
    Indicator,
    Mart,
    Rate,
    Total,
    build_base_mart,
)

MONTH = (PERIOD, "mes_desc")
STATE = ("uf", "nome_uf", "regiao")
AGE_SEX_KEYS = ("faixa_etaria", "sexo_desc")


def _count_measures(indicators: Sequence[Indicator]) -> list[Total]:
    return [PEOPLE, *(indicator.count for indicator in indicators)]


def _rate_measures(indicators: Sequence[Indicator]) -> list[Rate]:
    return [indicator.rate for indicator in indicators]


_symptom_indicators = [*on.SYMPTOMS, on.SYMPTOMATIC.named("pelo_menos_1_sintoma")]
SYMPTOMS = Mart(
    "spec_sintomas_por_perfil",
    keys=(*MONTH, *AGE_SEX_KEYS, "regiao"),
    measures=(
        *_count_measures(_symptom_indicators),
        *_rate_measures(_symptom_indicators),
    ),
    sorted_by=(PERIOD, "regiao", *AGE_SEX_KEYS),
)

_care_indicators = [
    on.SOUGHT_CARE,
    on.HOSPITALISED.named("internado"),
    on.INSURED,
    on.SYMPTOMATIC,
]
CARE = Mart(
    "spec_busca_atendimento",
    keys=(*MONTH, *AGE_SEX_KEYS, "regiao"),
    measures=(
        *_count_measures(_care_indicators),
        *_rate_measures(_care_indicators),
        on.HOSPITAL_RATIO,
    ),
    sorted_by=(PERIOD, "regiao", *AGE_SEX_KEYS),
)

_work_indicators = [on.WORKED, on.REMOTE.named("trabalho_remoto")]
_welfare_indicators = [
    on.FAMILY_BENEFIT,
    on.EMERGENCY_AID.named("auxilio_emergencial"),
    on.SYMPTOMATIC,
]
ECONOMY = Mart(
    "spec_impacto_economico",
    keys=(*MONTH, *AGE_SEX_KEYS, "cor_raca_desc", "escolaridade_desc"),
    measures=(
        *_count_measures(_work_indicators + _welfare_indicators),
        on.WORKED.rate,
        on.REMOTE_RATIO,
        *_rate_measures(_welfare_indicators),
    ),
    sorted_by=(PERIOD, *AGE_SEX_KEYS),
)

BEHAVIOUR = Mart(
    "spec_comportamento_pandemia",
    keys=(*MONTH, *AGE_SEX_KEYS, "regiao", "escolaridade_desc"),
    measures=(
        *_count_measures(
            [*on.CONTACT_LEVELS, *_work_indicators, on.WORKING_SYMPTOMATIC]
        ),
        *_rate_measures(on.CONTACT_LEVELS),
        on.REMOTE_RATIO,
        on.WORKING_SYMPTOMATIC.rate,
    ),
    sorted_by=(PERIOD, "regiao", "faixa_etaria"),
)

_care_and_income_indicators = [
    on.SOUGHT_CARE,
    on.HOSPITALISED,
    on.INSURED,
    on.WORKED,
    on.REMOTE,
    on.FAMILY_BENEFIT,
    on.EMERGENCY_AID,
]

_regional_indicators = [
    on.SYMPTOMATIC,
    on.HARD_BREATHING,
    *_care_and_income_indicators,
    on.STAYED_HOME,
]
REGIONAL = Mart(
    "spec_indicadores_regionais",
    keys=(*MONTH, *STATE),
    measures=(
        *_count_measures(_regional_indicators),
        on.MEAN_AGE,
        *_rate_measures(_regional_indicators),
    ),
    sorted_by=(PERIOD, "regiao", "nome_uf"),
)

_monthly_indicators = [
    on.SYMPTOMATIC,
    *on.SYMPTOMS,
    *_care_and_income_indicators,
    *on.CONTACT_LEVELS,
]
MONTHLY = Mart(
    "spec_evolucao_mensal",
    keys=MONTH,
    measures=(
        *_count_measures(_monthly_indicators),
        on.MEAN_AGE,
        *_rate_measures(_monthly_indicators),
        on.HOSPITAL_RATIO,
    ),
    sorted_by=(PERIOD,),
)

MARTS = (SYMPTOMS, CARE, ECONOMY, BEHAVIOUR, REGIONAL, MONTHLY)

# Base aggregate by month, state, age band, sex, race and education. It has about 30,000 rows per
# month, regardless of the number of interviews.
CELLS = build_base_mart("cells", MARTS)
