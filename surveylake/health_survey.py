"""Definition of the monthly household health survey handled by this library.

Monthly extracts carry one row per person interviewed, every answer a code in
a STRING column.  This module declares how those codes are read, labelled and
counted.  Column names and label texts are the data contract of the stored
tables and are kept exactly as published (Portuguese, with accents).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from surveylake.functions.codes import age_band, all_of, any_equals, decode, equals_code
from surveylake.model import CodeList, Indicator, MartSpec, Rate, Survey, Variable

PERIOD = "ano_mes"
NOT_INFORMED = "Não informado"

# Raw layer layout: the 148 answer columns of the widest extract, in delivery
# order (the period column is stored first, ahead of these).
RAW_COLUMNS = tuple(
    """
    ano uf capital rm_ride v1008 v1012 v1013 v1016 estrato upa v1022 v1023 v1030 v1031 v1032 posest
    a001 a001a a001b1 a001b2 a001b3 a002 a003 a004 a005 a006 a006a a006b a007 a007a a008 a009
    b0011 b0012 b0013 b0014 b0015 b0016 b0017 b0018 b0019 b00110 b00111 b00112 b00113 b002
    b0031 b0032 b0033 b0034 b0035 b0036 b0037 b0041 b0042 b0043 b0044 b0045 b0046 b005 b006 b007 b008
    b009a b009b b009c b009d b009e b009f b0101 b0102 b0103 b0104 b0105 b0106 b011
    c001 c002 c003 c004 c005 c0051 c0052 c0053 c006 c007 c007a c007b c007c c007d c007e c007e1 c007e2 c007f
    c008 c009 c009a c010 c0101 c01011 c01012 c0102 c01021 c01022 c0103 c0104
    c011a c011a1 c011a11 c011a12 c011a2 c011a21 c011a22 c012 c013 c014 c015 c016 c017a
    d0011 d0013 d0021 d0023 d0031 d0033 d0041 d0043 d0051 d0053 d0061 d0063 d0071 d0073
    e001 e0021 e0022 e0023 e0024 f001 f0021 f0022 f002a1 f002a2 f002a3 f002a4 f002a5 f0061 f006
    """.split()
)

# Columns that older extracts do not carry; they are added as NULL.
OPTIONAL_RAW_COLUMNS = ("a006a", "a006b", "a007a")

# Raw variable → curated column, in curated output order.
VARIABLES = (
    Variable("uf", "uf"),
    Variable("v1013", "mes_pesquisa"),
    Variable("v1022", "tipo_area"),
    Variable("a002", "idade"),
    Variable("a003", "sexo"),
    Variable("a004", "cor_raca"),
    Variable("a005", "escolaridade"),
    Variable("b0011", "sintoma_febre"),
    Variable("b0012", "sintoma_tosse"),
    Variable("b0013", "sintoma_dor_garganta"),
    Variable("b0014", "sintoma_dificuldade_respirar"),
    Variable("b00111", "sintoma_perda_cheiro_sabor"),
    Variable("b002", "procurou_estabelecimento_saude"),
    Variable("b006", "foi_internado"),
    Variable("b011", "possui_plano_saude"),
    Variable("b005", "fez_restricao_contato"),
    Variable("c001", "trabalhou_semana_passada"),
    Variable("c011a", "trabalho_remoto"),
    Variable("d0021", "recebeu_bolsa_familia"),
    Variable("e001", "solicitou_auxilio_emergencial"),
)

SYMPTOMS = (
    "sintoma_febre",
    "sintoma_tosse",
    "sintoma_dor_garganta",
    "sintoma_dificuldade_respirar",
    "sintoma_perda_cheiro_sabor",
)

# The thirteen answers labelled with the yes/no code list.
YES_NO_COLUMNS = (
    *SYMPTOMS,
    "procurou_estabelecimento_saude",
    "foi_internado",
    "possui_plano_saude",
    "fez_restricao_contato",
    "trabalhou_semana_passada",
    "trabalho_remoto",
    "recebeu_bolsa_familia",
    "solicitou_auxilio_emergencial",
)

# State code → (state name, region).
STATES = {
    11: ("Rondônia", "Norte"),
    12: ("Acre", "Norte"),
    13: ("Amazonas", "Norte"),
    14: ("Roraima", "Norte"),
    15: ("Pará", "Norte"),
    16: ("Amapá", "Norte"),
    17: ("Tocantins", "Norte"),
    21: ("Maranhão", "Nordeste"),
    22: ("Piauí", "Nordeste"),
    23: ("Ceará", "Nordeste"),
    24: ("Rio Grande do Norte", "Nordeste"),
    25: ("Paraíba", "Nordeste"),
    26: ("Pernambuco", "Nordeste"),
    27: ("Alagoas", "Nordeste"),
    28: ("Sergipe", "Nordeste"),
    29: ("Bahia", "Nordeste"),
    31: ("Minas Gerais", "Sudeste"),
    32: ("Espírito Santo", "Sudeste"),
    33: ("Rio de Janeiro", "Sudeste"),
    35: ("São Paulo", "Sudeste"),
    41: ("Paraná", "Sul"),
    42: ("Santa Catarina", "Sul"),
    43: ("Rio Grande do Sul", "Sul"),
    50: ("Mato Grosso do Sul", "Centro-Oeste"),
    51: ("Mato Grosso", "Centro-Oeste"),
    52: ("Goiás", "Centro-Oeste"),
    53: ("Distrito Federal", "Centro-Oeste"),
}

# Code lists: code → label, and the label for any other code or NULL.
STATE_NAME = CodeList({k: name for k, (name, _) in STATES.items()}, NOT_INFORMED)
REGION = CodeList({k: region for k, (_, region) in STATES.items()}, NOT_INFORMED)
SEX = CodeList({1: "Masculino", 2: "Feminino"}, NOT_INFORMED)
RACE = CodeList({1: "Branca", 2: "Preta", 3: "Amarela", 4: "Parda", 5: "Indígena"}, "Ignorado")
SCHOOLING = CodeList(
    {
        1: "Sem instrução",
        2: "Fundamental incompleto",
        3: "Fundamental completo",
        4: "Médio incompleto",
        5: "Médio completo",
        6: "Superior incompleto",
        7: "Superior completo",
        8: "Pós-graduação",
    },
    NOT_INFORMED,
)
AREA = CodeList({1: "Urbana", 2: "Rural"}, NOT_INFORMED)
PERIOD_LABEL = CodeList(
    {"202009": "Setembro/2020", "202010": "Outubro/2020", "202011": "Novembro/2020"},
    "Desconhecido",
)
YES_NO = CodeList({1: "Sim", 2: "Não", 3: "Não sabe", 9: "Ignorado"}, "Não aplicável")

# Age bands: inclusive upper bounds, then the open last band.
AGE_BOUNDS = (17, 29, 39, 49, 59, 69)
AGE_LABELS = ("0-17", "18-29", "30-39", "40-49", "50-59", "60-69", "70+")

# Curated label columns, in output order after the period.
LABEL_COLUMNS = (
    "nome_uf",
    "regiao",
    "sexo_desc",
    "cor_raca_desc",
    "escolaridade_desc",
    "tipo_area_desc",
    "faixa_etaria",
    "mes_desc",
    *(f"{c}_desc" for c in YES_NO_COLUMNS),
)


def state_name(uf: Column) -> Column:
    return decode(uf, STATE_NAME)


def region(uf: Column) -> Column:
    return decode(uf, REGION)


def period_label(period: Column) -> Column:
    return decode(period, PERIOD_LABEL)


def _labels() -> dict:
    col = F.col
    labels = {
        "nome_uf": lambda: state_name(col("uf")),
        "regiao": lambda: region(col("uf")),
        "sexo_desc": lambda: decode(col("sexo"), SEX),
        "cor_raca_desc": lambda: decode(col("cor_raca"), RACE),
        "escolaridade_desc": lambda: decode(col("escolaridade"), SCHOOLING),
        "tipo_area_desc": lambda: decode(col("tipo_area"), AREA),
        "faixa_etaria": lambda: age_band(col("idade"), AGE_BOUNDS, AGE_LABELS, NOT_INFORMED),
        "mes_desc": lambda: period_label(col(PERIOD)),
    }
    for c in YES_NO_COLUMNS:
        labels[f"{c}_desc"] = (lambda name: lambda: decode(col(name), YES_NO))(c)
    return labels


def _eq(column: str, code: int):
    return lambda: equals_code(column, code)


# Row conditions counted by the marts, keyed by their default count suffix.
INDICATORS = {
    i.name: i
    for i in (
        Indicator("sintomaticos", lambda: any_equals(SYMPTOMS, 1)),
        Indicator("febre", _eq("sintoma_febre", 1)),
        Indicator("tosse", _eq("sintoma_tosse", 1)),
        Indicator("dor_garganta", _eq("sintoma_dor_garganta", 1)),
        Indicator("dificuldade_respirar", _eq("sintoma_dificuldade_respirar", 1)),
        Indicator("perda_cheiro_sabor", _eq("sintoma_perda_cheiro_sabor", 1)),
        Indicator("procurou_saude", _eq("procurou_estabelecimento_saude", 1)),
        Indicator("internados", _eq("foi_internado", 1)),
        Indicator("plano_saude", _eq("possui_plano_saude", 1)),
        Indicator("trabalhou", _eq("trabalhou_semana_passada", 1)),
        Indicator("remoto", _eq("trabalho_remoto", 1)),
        Indicator("bolsa_familia", _eq("recebeu_bolsa_familia", 1)),
        Indicator("auxilio", _eq("solicitou_auxilio_emergencial", 1)),
        Indicator("ficou_em_casa", _eq("fez_restricao_contato", 1)),
        Indicator("reduziu_contato", _eq("fez_restricao_contato", 2)),
        Indicator("vida_normal", _eq("fez_restricao_contato", 3)),
        # Fever or cough (two symptoms only) while having worked last week.
        Indicator(
            "sintomatico_trabalhando",
            lambda: all_of(
                any_equals(("sintoma_febre", "sintoma_tosse"), 1),
                equals_code("trabalhou_semana_passada", 1),
            ),
        ),
    )
}


def _counts(*pairs: str | tuple[str, str]) -> tuple[tuple[str, str], ...]:
    out = []
    for p in pairs:
        column, indicator = (f"qtd_{p}", p) if isinstance(p, str) else p
        out.append((column, indicator))
    return tuple(out)


def _share_rates(counts: tuple[tuple[str, str], ...]) -> tuple[Rate, ...]:
    return tuple(Rate("pct_" + c[len("qtd_"):], c) for c, _ in counts)


_PROFILE_COUNTS = _counts(
    "febre",
    "tosse",
    "dor_garganta",
    "dificuldade_respirar",
    "perda_cheiro_sabor",
    ("qtd_pelo_menos_1_sintoma", "sintomaticos"),
)
SYMPTOMS_BY_PROFILE = MartSpec(
    table="spec_sintomas_por_perfil",
    keys=("faixa_etaria", "sexo_desc", "regiao"),
    counts=_PROFILE_COUNTS,
    rates=_share_rates(_PROFILE_COUNTS),
    sort_keys=("regiao", "faixa_etaria", "sexo_desc"),
)

_CARE_COUNTS = _counts("procurou_saude", ("qtd_internado", "internados"), "plano_saude", "sintomaticos")
CARE_SEEKING = MartSpec(
    table="spec_busca_atendimento",
    keys=("faixa_etaria", "sexo_desc", "regiao"),
    counts=_CARE_COUNTS,
    rates=(
        *_share_rates(_CARE_COUNTS),
        Rate("taxa_internacao_sintomaticos", "qtd_internado", "qtd_sintomaticos"),
    ),
    sort_keys=("regiao", "faixa_etaria", "sexo_desc"),
)

_ECONOMIC_COUNTS = _counts(
    "trabalhou",
    ("qtd_trabalho_remoto", "remoto"),
    "bolsa_familia",
    ("qtd_auxilio_emergencial", "auxilio"),
    "sintomaticos",
)
ECONOMIC_IMPACT = MartSpec(
    table="spec_impacto_economico",
    keys=("faixa_etaria", "sexo_desc", "cor_raca_desc", "escolaridade_desc"),
    counts=_ECONOMIC_COUNTS,
    rates=(
        Rate("pct_trabalhou", "qtd_trabalhou"),
        Rate("pct_trabalho_remoto", "qtd_trabalho_remoto", "qtd_trabalhou"),
        Rate("pct_bolsa_familia", "qtd_bolsa_familia"),
        Rate("pct_auxilio_emergencial", "qtd_auxilio_emergencial"),
        Rate("pct_sintomaticos", "qtd_sintomaticos"),
    ),
    sort_keys=("faixa_etaria", "sexo_desc"),
)

BEHAVIOUR = MartSpec(
    table="spec_comportamento_pandemia",
    keys=("faixa_etaria", "sexo_desc", "regiao", "escolaridade_desc"),
    counts=_counts(
        "ficou_em_casa",
        "reduziu_contato",
        "vida_normal",
        "trabalhou",
        ("qtd_trabalho_remoto", "remoto"),
        "sintomatico_trabalhando",
    ),
    rates=(
        Rate("pct_ficou_em_casa", "qtd_ficou_em_casa"),
        Rate("pct_reduziu_contato", "qtd_reduziu_contato"),
        Rate("pct_vida_normal", "qtd_vida_normal"),
        Rate("pct_trabalho_remoto", "qtd_trabalho_remoto", "qtd_trabalhou"),
        Rate("pct_sintomatico_trabalhando", "qtd_sintomatico_trabalhando"),
    ),
    sort_keys=("regiao", "faixa_etaria"),
)

_REGIONAL_COUNTS = _counts(
    "sintomaticos",
    "dificuldade_respirar",
    "procurou_saude",
    "internados",
    "plano_saude",
    "trabalhou",
    "remoto",
    "bolsa_familia",
    "auxilio",
    "ficou_em_casa",
)
REGIONAL = MartSpec(
    table="spec_indicadores_regionais",
    keys=("uf", "nome_uf", "regiao"),
    counts=_REGIONAL_COUNTS,
    rates=_share_rates(_REGIONAL_COUNTS),
    sort_keys=("regiao", "nome_uf"),
    mean_age=True,
)

_MONTHLY_COUNTS = _counts(
    "sintomaticos",
    "febre",
    "tosse",
    "dor_garganta",
    "dificuldade_respirar",
    "perda_cheiro_sabor",
    "procurou_saude",
    "internados",
    "plano_saude",
    "trabalhou",
    "remoto",
    "bolsa_familia",
    "auxilio",
    "ficou_em_casa",
    "reduziu_contato",
    "vida_normal",
)
MONTHLY = MartSpec(
    table="spec_evolucao_mensal",
    keys=(),
    counts=_MONTHLY_COUNTS,
    rates=(
        *_share_rates(_MONTHLY_COUNTS),
        Rate("taxa_internacao_sintomaticos", "qtd_internados", "qtd_sintomaticos"),
    ),
    mean_age=True,
)

MARTS = (SYMPTOMS_BY_PROFILE, CARE_SEEKING, ECONOMIC_IMPACT, BEHAVIOUR, REGIONAL, MONTHLY)

# Keys that are functions of another key: grouping by the source key alone and
# deriving the label after aggregation keeps the shuffle narrow.
DERIVED_KEYS = {
    "mes_desc": (PERIOD, period_label),
    "nome_uf": ("uf", state_name),
    "regiao": ("uf", region),
}

HEALTH_SURVEY = Survey(
    raw_columns=RAW_COLUMNS,
    optional_raw_columns=OPTIONAL_RAW_COLUMNS,
    variables=VARIABLES,
    label_columns=LABEL_COLUMNS,
    labels=_labels(),
    age_column="idade",
    indicators=INDICATORS,
    marts=MARTS,
    derived_keys=DERIVED_KEYS,
)
