"""Indicator definitions. Conditions use the conformed codes, never the labels."""

from wavemart.functions.codes import all_of, any_of
from wavemart.operators.measures import Indicator, Mean, Rate, level_indicators

_SYMPTOM_NAMES = (
    "febre",
    "tosse",
    "dor_garganta",
    "dificuldade_respirar",
    "perda_cheiro_sabor",
)

FEVER, COUGH, SORE_THROAT, HARD_BREATHING, LOST_SMELL = (
    Indicator(name, f"sintoma_{name} = 1") for name in _SYMPTOM_NAMES
)
SYMPTOMS = (FEVER, COUGH, SORE_THROAT, HARD_BREATHING, LOST_SMELL)
SYMPTOMATIC = Indicator(
    "sintomaticos", any_of(f"sintoma_{name}" for name in _SYMPTOM_NAMES)
)

SOUGHT_CARE = Indicator("procurou_saude", "procurou_estabelecimento_saude = 1")
HOSPITALISED = Indicator("internados", "foi_internado = 1")
INSURED = Indicator("plano_saude", "possui_plano_saude = 1")

WORKED = Indicator("trabalhou", "trabalhou_semana_passada = 1")
REMOTE = Indicator("remoto", "trabalho_remoto = 1")
FAMILY_BENEFIT = Indicator("bolsa_familia", "recebeu_bolsa_familia = 1")
EMERGENCY_AID = Indicator("auxilio", "solicitou_auxilio_emergencial = 1")

CONTACT_LEVELS = level_indicators(
    "fez_restricao_contato",
    {1: "ficou_em_casa", 2: "reduziu_contato", 3: "vida_normal"},
)
STAYED_HOME = CONTACT_LEVELS[0]

# Intentionally narrower than SYMPTOMATIC: only fever and cough count here.
WORKING_SYMPTOMATIC = Indicator(
    "sintomatico_trabalhando",
    all_of(any_of(["sintoma_febre", "sintoma_tosse"]), WORKED.condition),
)

# Key indicators reported in summaries and population estimates.
HEADLINE_INDICATORS = (SYMPTOMATIC, WORKED, EMERGENCY_AID)

MEAN_AGE = Mean("idade_media", "idade")

# These two numerators include respondents outside the denominator, so the ratios can exceed 100%.
# See conditional_rates for versions restricted to the denominator population.
HOSPITAL_RATIO = Rate(
    "taxa_internacao_sintomaticos", HOSPITALISED.count, SYMPTOMATIC.count, on_zero=0.0
)
REMOTE_RATIO = Rate("pct_trabalho_remoto", REMOTE.count, WORKED.count, on_zero=0.0)
