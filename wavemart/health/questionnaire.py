"""Raw questionnaire columns and the mapping of the 20 conformed variables."""

from wavemart.functions.codes import long_code
from wavemart.operators.codebook import Label
from wavemart.operators.conform import Bands, Profile

PERIOD = "ano_mes"
RECORD_KEY = "record_no"
HOUSEHOLD_KEY = ("upa", "v1008")
PERSON_KEY = (*HOUSEHOLD_KEY, "a001")

# Upper bound on the row count of any dataset with one row per month (1,000 years).
MAX_MONTHS = 12_000

# The quarter covered by the standard reports.
SEPTEMBER = "202009"
OCTOBER = "202010"
NOVEMBER = "202011"

# The 148 questionnaire columns in file order: identification, then sections A to F.
QUESTIONS = tuple("""
    ano uf capital rm_ride v1008 v1012 v1013 v1016 estrato upa v1022 v1023 v1030 v1031 v1032 posest

    a001 a001a a001b1 a001b2 a001b3 a002 a003 a004 a005 a006 a006a a006b a007 a007a a008 a009

    b0011 b0012 b0013 b0014 b0015 b0016 b0017 b0018 b0019 b00110 b00111 b00112 b00113 b002
    b0031 b0032 b0033 b0034 b0035 b0036 b0037 b0041 b0042 b0043 b0044 b0045 b0046 b005 b006 b007
    b008 b009a b009b b009c b009d b009e b009f b0101 b0102 b0103 b0104 b0105 b0106 b011

    c001 c002 c003 c004 c005 c0051 c0052 c0053 c006 c007 c007a c007b c007c c007d c007e c007e1
    c007e2 c007f c008 c009 c009a c010 c0101 c01011 c01012 c0102 c01021 c01022 c0103 c0104 c011a
    c011a1 c011a11 c011a12 c011a2 c011a21 c011a22 c012 c013 c014 c015 c016 c017a

    d0011 d0013 d0021 d0023 d0031 d0033 d0041 d0043 d0051 d0053 d0061 d0063 d0071 d0073

    e001 e0021 e0022 e0023 e0024

    f001 f0021 f0022 f002a1 f002a2 f002a3 f002a4 f002a5 f0061 f006
    """.split())

# Columns that analyses read directly from the raw layer, in addition to the conformed variables.
ALL_SYMPTOMS = tuple(f"b001{item}" for item in range(1, 14))
CHRONIC_DISEASES = tuple(f"b010{item}" for item in range(1, 7))
WEEK = "v1012"
STRATUM = "estrato"
FINAL_WEIGHT = "v1032"
WEEKLY_HOURS = "c008"
HOURS_LAST_WEEK = "c009"
EARNINGS = "c01012"
OTHER_INCOME = ("d0013", "d0023", "d0033", "d0043", "d0053", "d0063", "d0073")
BIRTH_DATE = ("a001b1", "a001b2", "a001b3")
UNKNOWN_BIRTH_YEAR = "9999"
TESTED = "b008"

# Swab, finger-prick and venous blood test results: 1 = positive, 2 = negative, else undetermined.
TEST_RESULTS = ("b009b", "b009d", "b009f")

# Facilities where the respondent sought care (multi-select).
CARE_PLACES = {
    "b0041": "Posto de saúde",
    "b0042": "Pronto-socorro público",
    "b0043": "Hospital público",
    "b0044": "Consultório privado",
    "b0045": "Pronto-socorro privado",
    "b0046": "Hospital privado",
}

# Raw-to-conformed column name mappings: demographics first, then survey answers.
DEMOGRAPHIC_VARIABLES = {
    "uf": "uf",
    "v1013": "mes_pesquisa",
    "v1022": "tipo_area",
    "a002": "idade",
    "a003": "sexo",
    "a004": "cor_raca",
    "a005": "escolaridade",
}
ANSWER_VARIABLES = {
    "b0011": "sintoma_febre",
    "b0012": "sintoma_tosse",
    "b0013": "sintoma_dor_garganta",
    "b0014": "sintoma_dificuldade_respirar",
    "b00111": "sintoma_perda_cheiro_sabor",
    "b002": "procurou_estabelecimento_saude",
    "b006": "foi_internado",
    "b011": "possui_plano_saude",
    "b005": "fez_restricao_contato",
    "c001": "trabalhou_semana_passada",
    "c011a": "trabalho_remoto",
    "d0021": "recebeu_bolsa_familia",
    "e001": "solicitou_auxilio_emergencial",
}
VARIABLES = DEMOGRAPHIC_VARIABLES | ANSWER_VARIABLES

NOT_STATED = "Não informado"
NOT_APPLICABLE = "Não aplicável"

STATE_NAME = Label("nome_uf", "uf", "nome_uf", NOT_STATED)
REGION = Label("regiao", "uf", "regiao", NOT_STATED)
AGE_BANDS = Bands(
    "faixa_etaria",
    "idade",
    edges=(18, 30, 40, 50, 60, 70),
    labels=("0-17", "18-29", "30-39", "40-49", "50-59", "60-69", "70+"),
    default=NOT_STATED,
)

PROFILE = Profile(
    period=PERIOD,
    variables=VARIABLES,
    descriptions=(
        STATE_NAME,
        REGION,
        Label("sexo_desc", "sexo", "a003", NOT_STATED),
        Label("cor_raca_desc", "cor_raca", "a004", "Ignorado"),
        Label("escolaridade_desc", "escolaridade", "a005", NOT_STATED),
        Label("tipo_area_desc", "tipo_area", "v1022", NOT_STATED),
        AGE_BANDS,
        Label("mes_desc", PERIOD, PERIOD, "Desconhecido", code=long_code(PERIOD)),
        *(
            Label(f"{name}_desc", name, raw, NOT_APPLICABLE)
            for raw, name in ANSWER_VARIABLES.items()
        ),
    ),
    valid="idade >= 0",
    several_digits=("uf", "v1013", "a002"),
)

# The survey documentation maps six of the variables to different source columns.
DOCUMENTED_PROFILE = PROFILE.reading(
    foi_internado=["b005"],
    possui_plano_saude=["b007"],
    fez_restricao_contato=["f001"],
    trabalho_remoto=["c013"],
    recebeu_bolsa_familia=["e001"],
    solicitou_auxilio_emergencial=["e0021", "e0022", "e0023", "e0024"],
)
PROFILES = {"in_use": PROFILE, "documented": DOCUMENTED_PROFILE}

# SQL predicate for rows whose state code matches the states lookup table.
IS_KNOWN_STATE = f"nome_uf <> '{NOT_STATED}'"
