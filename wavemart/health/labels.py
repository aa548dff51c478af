"""Default survey labels, used when no codebook and states tables are provided."""

from wavemart.health.questionnaire import ANSWER_VARIABLES, PERIOD
from wavemart.operators.codebook import InlineCodebook

# Official codes and names of Brazil's states, by region.
STATES = {
    "Norte": {
        11: "Rondônia",
        12: "Acre",
        13: "Amazonas",
        14: "Roraima",
        15: "Pará",
        16: "Amapá",
        17: "Tocantins",
    },
    "Nordeste": {
        21: "Maranhão",
        22: "Piauí",
        23: "Ceará",
        24: "Rio Grande do Norte",
        25: "Paraíba",
        26: "Pernambuco",
        27: "Alagoas",
        28: "Sergipe",
        29: "Bahia",
    },
    "Sudeste": {
        31: "Minas Gerais",
        32: "Espírito Santo",
        33: "Rio de Janeiro",
        35: "São Paulo",
    },
    "Sul": {41: "Paraná", 42: "Santa Catarina", 43: "Rio Grande do Sul"},
    "Centro-Oeste": {
        50: "Mato Grosso do Sul",
        51: "Mato Grosso",
        52: "Goiás",
        53: "Distrito Federal",
    },
}

# Code-to-label mappings for area type, sex, colour or race, education, month and answer variables.
QUESTION_LABELS = {
    "v1022": {1: "Urbana", 2: "Rural"},
    "a003": {1: "Masculino", 2: "Feminino"},
    "a004": {1: "Branca", 2: "Preta", 3: "Amarela", 4: "Parda", 5: "Indígena"},
    "a005": {
        1: "Sem instrução",
        2: "Fundamental incompleto",
        3: "Fundamental completo",
        4: "Médio incompleto",
        5: "Médio completo",
        6: "Superior incompleto",
        7: "Superior completo",
        8: "Pós-graduação",
    },
    PERIOD: {202009: "Setembro/2020", 202010: "Outubro/2020", 202011: "Novembro/2020"},
    **dict.fromkeys(
        ANSWER_VARIABLES, {1: "Sim", 2: "Não", 3: "Não sabe", 9: "Ignorado"}
    ),
}

DEFAULT_CODEBOOK = InlineCodebook(
    {
        "nome_uf": {
            uf: name for states in STATES.values() for uf, name in states.items()
        },
        "regiao": {uf: region for region, states in STATES.items() for uf in states},
        **QUESTION_LABELS,
    }
)
