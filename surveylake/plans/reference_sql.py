"""Plain SQL statements of what the jobs return, for checking them with another engine (DuckDB).

The statements read the delivery manifest and the three monthly extracts as
tables named after them, and rebuild each result independently of the Spark
code: curation as CASE expressions, marts as filtered counts, rates with the
same exact half-up integer rounding.  Tests run them in DuckDB and compare.
"""

from __future__ import annotations


def _share(q: str, n: str, digits: int = 2) -> str:
    """SQL for 100·q/n rounded half up exactly to ``digits`` decimals; NULL when n is 0."""
    unit = 10**digits
    return (
        f"CASE WHEN ({n}) = 0 THEN NULL ELSE "
        f"CAST((CAST({2 * 100 * unit} AS HUGEINT) * ({q}) + ({n})) // (2 * ({n})) AS DOUBLE) / {unit} END"
    )


def _share_or_zero(q: str, n: str) -> str:
    return f"CASE WHEN ({n}) = 0 THEN 0.0 ELSE {_share(q, n)} END"


def _mean(total: str, n: str) -> str:
    return f"CAST((CAST(20 AS HUGEINT) * ({total}) + ({n})) // (2 * ({n})) AS DOUBLE) / 10"


def _hundredths(x: str) -> str:
    return f"CAST(round(({x}) * 100) AS BIGINT)"


def _delta(cur: str, prev: str) -> str:
    return f"CAST({_hundredths(cur)} - {_hundredths(prev)} AS DOUBLE) / 100"


def _relative(cur: str, prev: str) -> str:
    d = f"({_hundredths(cur)} - {_hundredths(prev)})"
    p = _hundredths(prev)
    mag = f"(CAST(20000 AS HUGEINT) * abs({d}) + {p}) // (2 * {p})"
    return f"CASE WHEN {p} = 0 THEN NULL ELSE sign({d}) * CAST({mag} AS DOUBLE) / 100 END"


# Raw layer: each delivered extract tagged with its manifest period, aligned by column name.
RAW_SURVEY = """
SELECT m.ano_mes, e.* FROM extract_202011 e JOIN extract_manifest m ON m.source_table = 'extract_202011'
UNION ALL BY NAME
SELECT m.ano_mes, e.* FROM extract_202009 e JOIN extract_manifest m ON m.source_table = 'extract_202009'
UNION ALL BY NAME
SELECT m.ano_mes, e.* FROM extract_202010 e JOIN extract_manifest m ON m.source_table = 'extract_202010'
"""

_YES_NO = (
    "sintoma_febre",
    "sintoma_tosse",
    "sintoma_dor_garganta",
    "sintoma_dificuldade_respirar",
    "sintoma_perda_cheiro_sabor",
    "procurou_estabelecimento_saude",
    "foi_internado",
    "possui_plano_saude",
    "fez_restricao_contato",
    "trabalhou_semana_passada",
    "trabalho_remoto",
    "recebeu_bolsa_familia",
    "solicitou_auxilio_emergencial",
)
_YES_NO_LABELS = ",\n  ".join(
    f"CASE {c} WHEN 1 THEN 'Sim' WHEN 2 THEN 'Não' WHEN 3 THEN 'Não sabe' WHEN 9 THEN 'Ignorado' "
    f"ELSE 'Não aplicável' END AS {c}_desc"
    for c in _YES_NO
)

# Curated layer: typed codes, valid ages only, codebook labels.
CURATED_SURVEY = f"""
SELECT
  uf, mes_pesquisa, tipo_area, idade, sexo, cor_raca, escolaridade,
  sintoma_febre, sintoma_tosse, sintoma_dor_garganta, sintoma_dificuldade_respirar, sintoma_perda_cheiro_sabor,
  procurou_estabelecimento_saude, foi_internado, possui_plano_saude, fez_restricao_contato,
  trabalhou_semana_passada, trabalho_remoto, recebeu_bolsa_familia, solicitou_auxilio_emergencial,
  ano_mes,
  CASE uf WHEN 11 THEN 'Rondônia' WHEN 12 THEN 'Acre' WHEN 13 THEN 'Amazonas' WHEN 14 THEN 'Roraima'
    WHEN 15 THEN 'Pará' WHEN 16 THEN 'Amapá' WHEN 17 THEN 'Tocantins' WHEN 21 THEN 'Maranhão'
    WHEN 22 THEN 'Piauí' WHEN 23 THEN 'Ceará' WHEN 24 THEN 'Rio Grande do Norte' WHEN 25 THEN 'Paraíba'
    WHEN 26 THEN 'Pernambuco' WHEN 27 THEN 'Alagoas' WHEN 28 THEN 'Sergipe' WHEN 29 THEN 'Bahia'
    WHEN 31 THEN 'Minas Gerais' WHEN 32 THEN 'Espírito Santo' WHEN 33 THEN 'Rio de Janeiro' WHEN 35 THEN 'São Paulo'
    WHEN 41 THEN 'Paraná' WHEN 42 THEN 'Santa Catarina' WHEN 43 THEN 'Rio Grande do Sul'
    WHEN 50 THEN 'Mato Grosso do Sul' WHEN 51 THEN 'Mato Grosso' WHEN 52 THEN 'Goiás' WHEN 53 THEN 'Distrito Federal'
    ELSE 'Não informado' END AS nome_uf,
  CASE WHEN uf BETWEEN 11 AND 17 THEN 'Norte' WHEN uf BETWEEN 21 AND 29 THEN 'Nordeste'
    WHEN uf IN (31, 32, 33, 35) THEN 'Sudeste' WHEN uf IN (41, 42, 43) THEN 'Sul'
    WHEN uf IN (50, 51, 52, 53) THEN 'Centro-Oeste' ELSE 'Não informado' END AS regiao,
  CASE sexo WHEN 1 THEN 'Masculino' WHEN 2 THEN 'Feminino' ELSE 'Não informado' END AS sexo_desc,
  CASE cor_raca WHEN 1 THEN 'Branca' WHEN 2 THEN 'Preta' WHEN 3 THEN 'Amarela' WHEN 4 THEN 'Parda'
    WHEN 5 THEN 'Indígena' ELSE 'Ignorado' END AS cor_raca_desc,
  CASE escolaridade WHEN 1 THEN 'Sem instrução' WHEN 2 THEN 'Fundamental incompleto'
    WHEN 3 THEN 'Fundamental completo' WHEN 4 THEN 'Médio incompleto' WHEN 5 THEN 'Médio completo'
    WHEN 6 THEN 'Superior incompleto' WHEN 7 THEN 'Superior completo' WHEN 8 THEN 'Pós-graduação'
    ELSE 'Não informado' END AS escolaridade_desc,
  CASE tipo_area WHEN 1 THEN 'Urbana' WHEN 2 THEN 'Rural' ELSE 'Não informado' END AS tipo_area_desc,
  CASE WHEN idade IS NULL THEN 'Não informado' WHEN idade <= 17 THEN '0-17' WHEN idade <= 29 THEN '18-29'
    WHEN idade <= 39 THEN '30-39' WHEN idade <= 49 THEN '40-49' WHEN idade <= 59 THEN '50-59'
    WHEN idade <= 69 THEN '60-69' ELSE '70+' END AS faixa_etaria,
  CASE ano_mes WHEN '202009' THEN 'Setembro/2020' WHEN '202010' THEN 'Outubro/2020'
    WHEN '202011' THEN 'Novembro/2020' ELSE 'Desconhecido' END AS mes_desc,
  {_YES_NO_LABELS}
FROM (
  SELECT
    CAST(trim(uf) AS INTEGER) AS uf, CAST(trim(v1013) AS INTEGER) AS mes_pesquisa,
    CAST(trim(v1022) AS INTEGER) AS tipo_area, CAST(trim(a002) AS INTEGER) AS idade,
    CAST(trim(a003) AS INTEGER) AS sexo, CAST(trim(a004) AS INTEGER) AS cor_raca,
    CAST(trim(a005) AS INTEGER) AS escolaridade, CAST(trim(b0011) AS INTEGER) AS sintoma_febre,
    CAST(trim(b0012) AS INTEGER) AS sintoma_tosse, CAST(trim(b0013) AS INTEGER) AS sintoma_dor_garganta,
    CAST(trim(b0014) AS INTEGER) AS sintoma_dificuldade_respirar,
    CAST(trim(b00111) AS INTEGER) AS sintoma_perda_cheiro_sabor,
    CAST(trim(b002) AS INTEGER) AS procurou_estabelecimento_saude, CAST(trim(b006) AS INTEGER) AS foi_internado,
    CAST(trim(b011) AS INTEGER) AS possui_plano_saude, CAST(trim(b005) AS INTEGER) AS fez_restricao_contato,
    CAST(trim(c001) AS INTEGER) AS trabalhou_semana_passada, CAST(trim(c011a) AS INTEGER) AS trabalho_remoto,
    CAST(trim(d0021) AS INTEGER) AS recebeu_bolsa_familia, CAST(trim(e001) AS INTEGER) AS solicitou_auxilio_emergencial,
    ano_mes
  FROM raw_survey
) typed
WHERE idade >= 0
"""

_ANY_SYMPTOM = (
    "(sintoma_febre = 1 OR sintoma_tosse = 1 OR sintoma_dor_garganta = 1 "
    "OR sintoma_dificuldade_respirar = 1 OR sintoma_perda_cheiro_sabor = 1)"
)


def _n(cond: str) -> str:
    return f"count(*) FILTER (WHERE {cond})"


# Symptom mart: month × age band × sex × region.
SPEC_SINTOMAS_POR_PERFIL = f"""
SELECT ano_mes, mes_desc, faixa_etaria, sexo_desc, regiao, total_pessoas,
  qtd_febre, qtd_tosse, qtd_dor_garganta, qtd_dificuldade_respirar, qtd_perda_cheiro_sabor, qtd_pelo_menos_1_sintoma,
  {_share('qtd_febre', 'total_pessoas')} AS pct_febre,
  {_share('qtd_tosse', 'total_pessoas')} AS pct_tosse,
  {_share('qtd_dor_garganta', 'total_pessoas')} AS pct_dor_garganta,
  {_share('qtd_dificuldade_respirar', 'total_pessoas')} AS pct_dificuldade_respirar,
  {_share('qtd_perda_cheiro_sabor', 'total_pessoas')} AS pct_perda_cheiro_sabor,
  {_share('qtd_pelo_menos_1_sintoma', 'total_pessoas')} AS pct_pelo_menos_1_sintoma
FROM (
  SELECT ano_mes, mes_desc, faixa_etaria, sexo_desc, regiao, count(*) AS total_pessoas,
    {_n('sintoma_febre = 1')} AS qtd_febre, {_n('sintoma_tosse = 1')} AS qtd_tosse,
    {_n('sintoma_dor_garganta = 1')} AS qtd_dor_garganta,
    {_n('sintoma_dificuldade_respirar = 1')} AS qtd_dificuldade_respirar,
    {_n('sintoma_perda_cheiro_sabor = 1')} AS qtd_perda_cheiro_sabor,
    {_n(_ANY_SYMPTOM)} AS qtd_pelo_menos_1_sintoma
  FROM curated_survey GROUP BY ano_mes, mes_desc, faixa_etaria, sexo_desc, regiao
) g
"""

# Care mart: month × age band × sex × region.
SPEC_BUSCA_ATENDIMENTO = f"""
SELECT ano_mes, mes_desc, faixa_etaria, sexo_desc, regiao, total_pessoas,
  qtd_procurou_saude, qtd_internado, qtd_plano_saude, qtd_sintomaticos,
  {_share('qtd_procurou_saude', 'total_pessoas')} AS pct_procurou_saude,
  {_share('qtd_internado', 'total_pessoas')} AS pct_internado,
  {_share('qtd_plano_saude', 'total_pessoas')} AS pct_plano_saude,
  {_share('qtd_sintomaticos', 'total_pessoas')} AS pct_sintomaticos,
  {_share_or_zero('qtd_internado', 'qtd_sintomaticos')} AS taxa_internacao_sintomaticos
FROM (
  SELECT ano_mes, mes_desc, faixa_etaria, sexo_desc, regiao, count(*) AS total_pessoas,
    {_n('procurou_estabelecimento_saude = 1')} AS qtd_procurou_saude,
    {_n('foi_internado = 1')} AS qtd_internado, {_n('possui_plano_saude = 1')} AS qtd_plano_saude,
    {_n(_ANY_SYMPTOM)} AS qtd_sintomaticos
  FROM curated_survey GROUP BY ano_mes, mes_desc, faixa_etaria, sexo_desc, regiao
) g
"""

# Economic mart: month × age band × sex × race × schooling.
SPEC_IMPACTO_ECONOMICO = f"""
SELECT ano_mes, mes_desc, faixa_etaria, sexo_desc, cor_raca_desc, escolaridade_desc, total_pessoas,
  qtd_trabalhou, qtd_trabalho_remoto, qtd_bolsa_familia, qtd_auxilio_emergencial, qtd_sintomaticos,
  {_share('qtd_trabalhou', 'total_pessoas')} AS pct_trabalhou,
  {_share_or_zero('qtd_trabalho_remoto', 'qtd_trabalhou')} AS pct_trabalho_remoto,
  {_share('qtd_bolsa_familia', 'total_pessoas')} AS pct_bolsa_familia,
  {_share('qtd_auxilio_emergencial', 'total_pessoas')} AS pct_auxilio_emergencial,
  {_share('qtd_sintomaticos', 'total_pessoas')} AS pct_sintomaticos
FROM (
  SELECT ano_mes, mes_desc, faixa_etaria, sexo_desc, cor_raca_desc, escolaridade_desc, count(*) AS total_pessoas,
    {_n('trabalhou_semana_passada = 1')} AS qtd_trabalhou, {_n('trabalho_remoto = 1')} AS qtd_trabalho_remoto,
    {_n('recebeu_bolsa_familia = 1')} AS qtd_bolsa_familia,
    {_n('solicitou_auxilio_emergencial = 1')} AS qtd_auxilio_emergencial,
    {_n(_ANY_SYMPTOM)} AS qtd_sintomaticos
  FROM curated_survey GROUP BY ano_mes, mes_desc, faixa_etaria, sexo_desc, cor_raca_desc, escolaridade_desc
) g
"""

# Behaviour mart: month × age band × sex × region × schooling.
SPEC_COMPORTAMENTO_PANDEMIA = f"""
SELECT ano_mes, mes_desc, faixa_etaria, sexo_desc, regiao, escolaridade_desc, total_pessoas,
  qtd_ficou_em_casa, qtd_reduziu_contato, qtd_vida_normal, qtd_trabalhou, qtd_trabalho_remoto,
  qtd_sintomatico_trabalhando,
  {_share('qtd_ficou_em_casa', 'total_pessoas')} AS pct_ficou_em_casa,
  {_share('qtd_reduziu_contato', 'total_pessoas')} AS pct_reduziu_contato,
  {_share('qtd_vida_normal', 'total_pessoas')} AS pct_vida_normal,
  {_share_or_zero('qtd_trabalho_remoto', 'qtd_trabalhou')} AS pct_trabalho_remoto,
  {_share('qtd_sintomatico_trabalhando', 'total_pessoas')} AS pct_sintomatico_trabalhando
FROM (
  SELECT ano_mes, mes_desc, faixa_etaria, sexo_desc, regiao, escolaridade_desc, count(*) AS total_pessoas,
    {_n('fez_restricao_contato = 1')} AS qtd_ficou_em_casa, {_n('fez_restricao_contato = 2')} AS qtd_reduziu_contato,
    {_n('fez_restricao_contato = 3')} AS qtd_vida_normal, {_n('trabalhou_semana_passada = 1')} AS qtd_trabalhou,
    {_n('trabalho_remoto = 1')} AS qtd_trabalho_remoto,
    {_n('(sintoma_febre = 1 OR sintoma_tosse = 1) AND trabalhou_semana_passada = 1')} AS qtd_sintomatico_trabalhando
  FROM curated_survey GROUP BY ano_mes, mes_desc, faixa_etaria, sexo_desc, regiao, escolaridade_desc
) g
"""

# Regional mart: month × state.
SPEC_INDICADORES_REGIONAIS = f"""
SELECT ano_mes, mes_desc, uf, nome_uf, regiao, total_pessoas,
  qtd_sintomaticos, qtd_dificuldade_respirar, qtd_procurou_saude, qtd_internados, qtd_plano_saude,
  qtd_trabalhou, qtd_remoto, qtd_bolsa_familia, qtd_auxilio, qtd_ficou_em_casa,
  {_mean('soma_idade', 'total_pessoas')} AS idade_media,
  {_share('qtd_sintomaticos', 'total_pessoas')} AS pct_sintomaticos,
  {_share('qtd_dificuldade_respirar', 'total_pessoas')} AS pct_dificuldade_respirar,
  {_share('qtd_procurou_saude', 'total_pessoas')} AS pct_procurou_saude,
  {_share('qtd_internados', 'total_pessoas')} AS pct_internados,
  {_share('qtd_plano_saude', 'total_pessoas')} AS pct_plano_saude,
  {_share('qtd_trabalhou', 'total_pessoas')} AS pct_trabalhou,
  {_share('qtd_remoto', 'total_pessoas')} AS pct_remoto,
  {_share('qtd_bolsa_familia', 'total_pessoas')} AS pct_bolsa_familia,
  {_share('qtd_auxilio', 'total_pessoas')} AS pct_auxilio,
  {_share('qtd_ficou_em_casa', 'total_pessoas')} AS pct_ficou_em_casa
FROM (
  SELECT ano_mes, mes_desc, uf, nome_uf, regiao, count(*) AS total_pessoas, sum(idade) AS soma_idade,
    {_n(_ANY_SYMPTOM)} AS qtd_sintomaticos, {_n('sintoma_dificuldade_respirar = 1')} AS qtd_dificuldade_respirar,
    {_n('procurou_estabelecimento_saude = 1')} AS qtd_procurou_saude, {_n('foi_internado = 1')} AS qtd_internados,
    {_n('possui_plano_saude = 1')} AS qtd_plano_saude, {_n('trabalhou_semana_passada = 1')} AS qtd_trabalhou,
    {_n('trabalho_remoto = 1')} AS qtd_remoto, {_n('recebeu_bolsa_familia = 1')} AS qtd_bolsa_familia,
    {_n('solicitou_auxilio_emergencial = 1')} AS qtd_auxilio, {_n('fez_restricao_contato = 1')} AS qtd_ficou_em_casa
  FROM curated_survey GROUP BY ano_mes, mes_desc, uf, nome_uf, regiao
) g
"""

# Monthly mart: one row per month.
SPEC_EVOLUCAO_MENSAL = f"""
SELECT ano_mes, mes_desc, total_pessoas,
  qtd_sintomaticos, qtd_febre, qtd_tosse, qtd_dor_garganta, qtd_dificuldade_respirar, qtd_perda_cheiro_sabor,
  qtd_procurou_saude, qtd_internados, qtd_plano_saude, qtd_trabalhou, qtd_remoto, qtd_bolsa_familia, qtd_auxilio,
  qtd_ficou_em_casa, qtd_reduziu_contato, qtd_vida_normal,
  {_mean('soma_idade', 'total_pessoas')} AS idade_media,
  {_share('qtd_sintomaticos', 'total_pessoas')} AS pct_sintomaticos,
  {_share('qtd_febre', 'total_pessoas')} AS pct_febre,
  {_share('qtd_tosse', 'total_pessoas')} AS pct_tosse,
  {_share('qtd_dor_garganta', 'total_pessoas')} AS pct_dor_garganta,
  {_share('qtd_dificuldade_respirar', 'total_pessoas')} AS pct_dificuldade_respirar,
  {_share('qtd_perda_cheiro_sabor', 'total_pessoas')} AS pct_perda_cheiro_sabor,
  {_share('qtd_procurou_saude', 'total_pessoas')} AS pct_procurou_saude,
  {_share('qtd_internados', 'total_pessoas')} AS pct_internados,
  {_share('qtd_plano_saude', 'total_pessoas')} AS pct_plano_saude,
  {_share('qtd_trabalhou', 'total_pessoas')} AS pct_trabalhou,
  {_share('qtd_remoto', 'total_pessoas')} AS pct_remoto,
  {_share('qtd_bolsa_familia', 'total_pessoas')} AS pct_bolsa_familia,
  {_share('qtd_auxilio', 'total_pessoas')} AS pct_auxilio,
  {_share('qtd_ficou_em_casa', 'total_pessoas')} AS pct_ficou_em_casa,
  {_share('qtd_reduziu_contato', 'total_pessoas')} AS pct_reduziu_contato,
  {_share('qtd_vida_normal', 'total_pessoas')} AS pct_vida_normal,
  {_share_or_zero('qtd_internados', 'qtd_sintomaticos')} AS taxa_internacao_sintomaticos
FROM (
  SELECT ano_mes, mes_desc, count(*) AS total_pessoas, sum(idade) AS soma_idade,
    {_n(_ANY_SYMPTOM)} AS qtd_sintomaticos, {_n('sintoma_febre = 1')} AS qtd_febre,
    {_n('sintoma_tosse = 1')} AS qtd_tosse, {_n('sintoma_dor_garganta = 1')} AS qtd_dor_garganta,
    {_n('sintoma_dificuldade_respirar = 1')} AS qtd_dificuldade_respirar,
    {_n('sintoma_perda_cheiro_sabor = 1')} AS qtd_perda_cheiro_sabor,
    {_n('procurou_estabelecimento_saude = 1')} AS qtd_procurou_saude, {_n('foi_internado = 1')} AS qtd_internados,
    {_n('possui_plano_saude = 1')} AS qtd_plano_saude, {_n('trabalhou_semana_passada = 1')} AS qtd_trabalhou,
    {_n('trabalho_remoto = 1')} AS qtd_remoto, {_n('recebeu_bolsa_familia = 1')} AS qtd_bolsa_familia,
    {_n('solicitou_auxilio_emergencial = 1')} AS qtd_auxilio, {_n('fez_restricao_contato = 1')} AS qtd_ficou_em_casa,
    {_n('fez_restricao_contato = 2')} AS qtd_reduziu_contato, {_n('fez_restricao_contato = 3')} AS qtd_vida_normal
  FROM curated_survey GROUP BY ano_mes, mes_desc
) g
"""

MARTS = {
    "spec_sintomas_por_perfil": SPEC_SINTOMAS_POR_PERFIL,
    "spec_busca_atendimento": SPEC_BUSCA_ATENDIMENTO,
    "spec_impacto_economico": SPEC_IMPACTO_ECONOMICO,
    "spec_comportamento_pandemia": SPEC_COMPORTAMENTO_PANDEMIA,
    "spec_indicadores_regionais": SPEC_INDICADORES_REGIONAIS,
    "spec_evolucao_mensal": SPEC_EVOLUCAO_MENSAL,
}

_MART_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS tabela, CAST(count(*) AS BIGINT) AS linhas, {i} AS i FROM {name}"
    for i, name in enumerate(MARTS)
)
MART_ROW_COUNTS = f"SELECT tabela, linhas FROM ({_MART_COUNTS}) ORDER BY i"

LOADED_MONTHS = "SELECT ano_mes, mes_desc, total_pessoas FROM spec_evolucao_mensal ORDER BY ano_mes"

SYMPTOM_TREND = """
SELECT ano_mes, mes_desc, total_pessoas, pct_sintomaticos, pct_febre, pct_tosse, pct_dor_garganta,
  pct_dificuldade_respirar, pct_perda_cheiro_sabor, pct_internados, taxa_internacao_sintomaticos
FROM spec_evolucao_mensal ORDER BY ano_mes
"""

SYMPTOM_MONTH_OVER_MONTH = f"""
SELECT ano_mes, mes_desc, pct_sintomaticos, pct_mes_anterior,
  {_delta('pct_sintomaticos', 'pct_mes_anterior')} AS delta_pp,
  {_relative('pct_sintomaticos', 'pct_mes_anterior')} AS variacao_pct
FROM (
  SELECT ano_mes, mes_desc, pct_sintomaticos, lag(pct_sintomaticos) OVER (ORDER BY ano_mes) AS pct_mes_anterior
  FROM spec_evolucao_mensal
) ORDER BY ano_mes
"""


def _symptoms_by(key: str) -> str:
    return f"""
SELECT {key}, total_pessoas, qtd_sintomaticos, {_share('qtd_sintomaticos', 'total_pessoas')} AS pct_sintomaticos
FROM (
  SELECT {key}, CAST(sum(total_pessoas) AS BIGINT) AS total_pessoas,
    CAST(sum(qtd_pelo_menos_1_sintoma) AS BIGINT) AS qtd_sintomaticos
  FROM spec_sintomas_por_perfil GROUP BY {key}
) ORDER BY pct_sintomaticos DESC, {key}
"""


SYMPTOMS_BY_AGE = _symptoms_by("faixa_etaria")
SYMPTOMS_BY_SEX = _symptoms_by("sexo_desc")

SYMPTOMS_BY_REGION = f"""
SELECT ano_mes, mes_desc, regiao, total_pessoas, qtd_sintomaticos,
  {_share('qtd_sintomaticos', 'total_pessoas')} AS pct_sintomaticos
FROM (
  SELECT ano_mes, mes_desc, regiao, CAST(sum(total_pessoas) AS BIGINT) AS total_pessoas,
    CAST(sum(qtd_sintomaticos) AS BIGINT) AS qtd_sintomaticos
  FROM spec_indicadores_regionais GROUP BY ano_mes, mes_desc, regiao
) ORDER BY ano_mes, regiao
"""

REGION_PERIOD_DELTA = f"""
SELECT regiao, pct_out, pct_nov, {_delta('pct_nov', 'pct_out')} AS delta_pp
FROM (
  SELECT regiao,
    max(pct) FILTER (WHERE ano_mes = '202010') AS pct_out,
    max(pct) FILTER (WHERE ano_mes = '202011') AS pct_nov
  FROM (
    SELECT regiao, ano_mes, {_share('sum(qtd_sintomaticos)', 'sum(total_pessoas)')} AS pct
    FROM spec_indicadores_regionais GROUP BY regiao, ano_mes
  ) GROUP BY regiao
) ORDER BY delta_pp DESC NULLS LAST, regiao
"""

CARE_TREND = f"""
SELECT ano_mes, mes_desc,
  {_share('sum(qtd_procurou_saude)', 'sum(total_pessoas)')} AS pct_procurou_saude,
  {_share('sum(qtd_internado)', 'sum(total_pessoas)')} AS pct_internado,
  {_share('sum(qtd_internado)', 'sum(qtd_sintomaticos)')} AS taxa_internacao_sintomaticos
FROM spec_busca_atendimento GROUP BY ano_mes, mes_desc ORDER BY ano_mes
"""

HEALTH_PLAN_TREND = f"""
SELECT ano_mes, mes_desc, {_share('sum(qtd_plano_saude)', 'sum(total_pessoas)')} AS pct_plano_saude
FROM spec_busca_atendimento GROUP BY ano_mes, mes_desc ORDER BY ano_mes
"""

WORK_BY_SCHOOLING = f"""
SELECT escolaridade_desc, CAST(sum(total_pessoas) AS BIGINT) AS total_pessoas,
  {_share('sum(qtd_trabalhou)', 'sum(total_pessoas)')} AS pct_trabalhou,
  {_share('sum(qtd_trabalho_remoto)', 'sum(qtd_trabalhou)')} AS pct_remoto_entre_ocupados,
  {_share('sum(qtd_auxilio_emergencial)', 'sum(total_pessoas)')} AS pct_auxilio
FROM spec_impacto_economico GROUP BY escolaridade_desc ORDER BY pct_trabalhou DESC, escolaridade_desc
"""

ECONOMY_TREND = """
SELECT ano_mes, mes_desc, pct_trabalhou, pct_auxilio, pct_bolsa_familia FROM spec_evolucao_mensal ORDER BY ano_mes
"""

BEHAVIOUR_BY_RATE_PROFILE = f"""
SELECT ano_mes, mes_desc, pct_ficou_em_casa, pct_reduziu_contato, pct_vida_normal,
  {_share('sum(qtd_sintomatico_trabalhando)', 'sum(total_pessoas)')} AS pct_sintomatico_trabalhando
FROM spec_comportamento_pandemia
GROUP BY ano_mes, mes_desc, pct_ficou_em_casa, pct_reduziu_contato, pct_vida_normal
ORDER BY ano_mes, pct_ficou_em_casa, pct_reduziu_contato, pct_vida_normal
"""

TOP_WORKING_SYMPTOMATIC = """
SELECT ano_mes, mes_desc, regiao, faixa_etaria, sexo_desc, escolaridade_desc, total_pessoas,
  qtd_sintomatico_trabalhando, pct_sintomatico_trabalhando
FROM spec_comportamento_pandemia
ORDER BY pct_sintomatico_trabalhando DESC, ano_mes, regiao, faixa_etaria, sexo_desc, escolaridade_desc
LIMIT 10
"""

MONTHLY_KPIS = """
SELECT ano_mes, mes_desc, total_pessoas, pct_sintomaticos, pct_internados, taxa_internacao_sintomaticos,
  pct_procurou_saude, pct_trabalhou, pct_auxilio
FROM spec_evolucao_mensal ORDER BY ano_mes
"""


def _rank_states(rate: str, count: str, digits: int) -> str:
    return f"""
SELECT nome_uf, regiao, {_share(f'sum({count})', 'sum(total_pessoas)', digits)} AS {rate}
FROM spec_indicadores_regionais WHERE ano_mes = '202011'
GROUP BY nome_uf, regiao ORDER BY {rate} DESC, nome_uf, regiao
"""


RANK_STATES_SYMPTOMS = _rank_states("pct_sintomaticos", "qtd_sintomaticos", 2)
RANK_STATES_ADMISSIONS = _rank_states("pct_internados", "qtd_internados", 3)

SYMPTOM_TREND_BRIEF = """
SELECT mes_desc, pct_sintomaticos, pct_febre, pct_tosse, pct_dificuldade_respirar, pct_perda_cheiro_sabor,
  taxa_internacao_sintomaticos
FROM spec_evolucao_mensal ORDER BY ano_mes
"""

REGION_RATES_UNROUNDED = """
SELECT ano_mes, regiao,
  100.0 * sum(qtd_sintomaticos) / sum(total_pessoas) AS pct_sint,
  100.0 * sum(qtd_internados) / sum(total_pessoas) AS pct_int
FROM spec_indicadores_regionais GROUP BY ano_mes, regiao ORDER BY ano_mes, regiao
"""

FEVER_BY_MONTH = """
SELECT ano_mes, count(*) AS total, count(*) FILTER (WHERE sintoma_febre = 1) AS febre
FROM curated_survey GROUP BY ano_mes ORDER BY ano_mes
"""

RAW_LAYER_SUMMARY = """
SELECT count(*) AS linhas, CAST(149 AS INTEGER) AS colunas,
  count(DISTINCT ano_mes) AS periodos
FROM raw_survey
"""

RAW_PERIOD_COUNTS = """
SELECT m.ano_mes, CAST(count(r.ano_mes) AS BIGINT) AS linhas
FROM extract_manifest m LEFT JOIN raw_survey r ON r.ano_mes = m.ano_mes
GROUP BY m.ano_mes ORDER BY m.ano_mes
"""

CURATED_LAYER_SUMMARY = """
SELECT count(*) AS linhas, 42 AS colunas, count(DISTINCT ano_mes) AS periodos FROM curated_survey
"""

CURATED_PERIOD_COUNTS = "SELECT ano_mes, count(*) AS linhas FROM curated_survey GROUP BY ano_mes ORDER BY ano_mes"

DISTINCT_PERIODS = "SELECT DISTINCT ano_mes FROM curated_survey ORDER BY ano_mes"

REJECTION_AUDIT = """
SELECT rows_before, rows_after, rows_before - rows_after AS rows_removed
FROM (SELECT (SELECT count(*) FROM raw_survey) AS rows_before, (SELECT count(*) FROM curated_survey) AS rows_after)
"""

LATE_INTERVIEW_AUDIT = f"""
SELECT ano_mes, linhas, linhas_mes_divergente, {_share('linhas_mes_divergente', 'linhas')} AS pct_mes_divergente
FROM (
  SELECT ano_mes, count(*) AS linhas,
    count(*) FILTER (WHERE mes_pesquisa IS NULL OR mes_pesquisa <> CAST(substr(ano_mes, 5, 2) AS INTEGER))
      AS linhas_mes_divergente
  FROM curated_survey GROUP BY ano_mes
) ORDER BY ano_mes
"""

DUPLICATE_LINE_AUDIT = """
SELECT ano_mes, count(*) AS linhas, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_survey d
  WHERE d.ano_mes = r.ano_mes)) AS linhas_repetidas
FROM raw_survey r GROUP BY ano_mes ORDER BY ano_mes
"""

_UNMAPPED_PARTS = [
    ("uf", "nome_uf", "uf IS NULL OR uf NOT IN (11,12,13,14,15,16,17,21,22,23,24,25,26,27,28,29,31,32,33,35,41,42,43,50,51,52,53)"),
    ("sexo", "sexo_desc", "sexo IS NULL OR sexo NOT IN (1, 2)"),
    ("cor_raca", "cor_raca_desc", "cor_raca IS NULL OR cor_raca NOT IN (1, 2, 3, 4, 5)"),
    ("escolaridade", "escolaridade_desc", "escolaridade IS NULL OR escolaridade NOT IN (1, 2, 3, 4, 5, 6, 7, 8)"),
    ("tipo_area", "tipo_area_desc", "tipo_area IS NULL OR tipo_area NOT IN (1, 2)"),
    *[(c, f"{c}_desc", f"{c} IS NULL OR {c} NOT IN (1, 2, 3, 9)") for c in _YES_NO],
]
UNMAPPED_CODE_AUDIT = (
    "SELECT variavel, codigo, rotulo, linhas FROM ("
    + " UNION ALL ".join(
        f"SELECT '{v}' AS variavel, {v} AS codigo, {lab} AS rotulo, count(*) AS linhas "
        f"FROM curated_survey WHERE {cond} GROUP BY {v}, {lab}"
        for v, lab, cond in _UNMAPPED_PARTS
    )
    + ") ORDER BY variavel, codigo NULLS FIRST"
)

_SHARED_COUNTS = (
    "total_pessoas",
    "qtd_sintomaticos",
    "qtd_dificuldade_respirar",
    "qtd_procurou_saude",
    "qtd_internados",
    "qtd_plano_saude",
    "qtd_trabalhou",
    "qtd_remoto",
    "qtd_bolsa_familia",
    "qtd_auxilio",
    "qtd_ficou_em_casa",
)
REGIONAL_ROLLUP_CHECK = (
    "SELECT ano_mes, medida, soma_regional, valor_mensal, soma_regional = valor_mensal AS confere FROM ("
    + " UNION ALL ".join(
        f"SELECT r.ano_mes, '{c}' AS medida, {i} AS i, CAST(r.s AS BIGINT) AS soma_regional, m.{c} AS valor_mensal "
        f"FROM (SELECT ano_mes, sum({c}) AS s FROM spec_indicadores_regionais GROUP BY ano_mes) r "
        f"JOIN spec_evolucao_mensal m ON m.ano_mes = r.ano_mes"
        for i, c in enumerate(_SHARED_COUNTS)
    )
    + ") ORDER BY ano_mes, i"
)

RECONCILE_MART_TOTALS = (
    "SELECT tabela, ano_mes, total_pessoas, linhas_curadas, total_pessoas = linhas_curadas AS confere FROM ("
    + " UNION ALL ".join(
        f"SELECT '{name}' AS tabela, {i} AS i, t.ano_mes, CAST(t.s AS BIGINT) AS total_pessoas, c.n AS linhas_curadas "
        f"FROM (SELECT ano_mes, sum(total_pessoas) AS s FROM {name} GROUP BY ano_mes) t "
        f"JOIN (SELECT ano_mes, count(*) AS n FROM curated_survey GROUP BY ano_mes) c ON c.ano_mes = t.ano_mes"
        for i, name in enumerate(MARTS)
    )
    + ") ORDER BY i, ano_mes"
)

_RAW_VARIABLES = (
    "uf", "v1013", "v1022", "a002", "a003", "a004", "a005", "b0011", "b0012", "b0013",
    "b0014", "b00111", "b002", "b006", "b011", "b005", "c001", "c011a", "d0021", "e001",
)
CODE_FORMAT_CHECK = (
    "SELECT ano_mes, variavel, linhas, nulos, invalidos FROM ("
    + " UNION ALL ".join(
        f"SELECT ano_mes, '{v}' AS variavel, {i} AS i, count(*) AS linhas, count(*) FILTER (WHERE {v} IS NULL) AS nulos, "
        f"count(*) FILTER (WHERE {v} IS NOT NULL AND (NOT regexp_full_match({v}, '[\\x00-\\x20\\x7F]*[+-]?[0-9]+[\\x00-\\x20\\x7F]*') "
        f"OR TRY_CAST(regexp_extract({v}, '[+-]?[0-9]+') AS INTEGER) IS NULL)) AS invalidos FROM raw_survey GROUP BY ano_mes"
        for i, v in enumerate(_RAW_VARIABLES)
    )
    + ") ORDER BY ano_mes, i"
)

_CURATED_COLUMNS = """uf, mes_pesquisa, tipo_area, idade, sexo, cor_raca, escolaridade, sintoma_febre, sintoma_tosse,
  sintoma_dor_garganta, sintoma_dificuldade_respirar, sintoma_perda_cheiro_sabor, procurou_estabelecimento_saude,
  foi_internado, possui_plano_saude, fez_restricao_contato, trabalhou_semana_passada, trabalho_remoto,
  recebeu_bolsa_familia, solicitou_auxilio_emergencial, ano_mes, nome_uf, regiao, sexo_desc, cor_raca_desc,
  escolaridade_desc, tipo_area_desc, faixa_etaria, mes_desc, sintoma_febre_desc, sintoma_tosse_desc,
  sintoma_dor_garganta_desc, sintoma_dificuldade_respirar_desc, sintoma_perda_cheiro_sabor_desc,
  procurou_estabelecimento_saude_desc, foi_internado_desc, possui_plano_saude_desc, fez_restricao_contato_desc,
  trabalhou_semana_passada_desc, trabalho_remoto_desc, recebeu_bolsa_familia_desc, solicitou_auxilio_emergencial_desc"""

CURATED_ROWS = f"SELECT {_CURATED_COLUMNS} FROM curated_survey"
CURATED_PERIOD_ROWS = f"SELECT {_CURATED_COLUMNS} FROM curated_survey WHERE ano_mes = '202011'"
_ORDER_ALL = ", ".join(f"{c.strip()} ASC NULLS FIRST" for c in _CURATED_COLUMNS.split(","))
CURATED_PREVIEW = f"""
SELECT {_CURATED_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY ano_mes ORDER BY {_ORDER_ALL}) AS rn FROM curated_survey
) WHERE rn <= 100 ORDER BY ano_mes, {_ORDER_ALL}
"""

STORED_TABLE_COUNTS = (
    "SELECT tabela, linhas FROM (SELECT 'raw_survey' AS tabela, CAST(count(*) AS BIGINT) AS linhas, -2 AS i FROM raw_survey "
    "UNION ALL SELECT 'curated_survey', CAST(count(*) AS BIGINT), -1 FROM curated_survey UNION ALL "
    + _MART_COUNTS
    + ") ORDER BY i"
)

MONTHLY_MART = "SELECT * FROM spec_evolucao_mensal ORDER BY ano_mes"

INDICATOR_TREND_LABELS = (
    "WITH long AS ("
    + " UNION ALL ".join(
        f"SELECT {i} AS i, '{c}' AS indicador, ano_mes, {c} AS valor FROM spec_evolucao_mensal"
        for i, c in enumerate(
            ("pct_sintomaticos", "pct_febre", "pct_tosse", "pct_dor_garganta", "pct_dificuldade_respirar", "pct_perda_cheiro_sabor")
        )
    )
    + f"""), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY indicador ORDER BY ano_mes DESC) AS r FROM long
), wide AS (
  SELECT i, indicador,
    max(valor) FILTER (WHERE ano_mes = '202009') AS pct_202009,
    max(valor) FILTER (WHERE ano_mes = '202010') AS pct_202010,
    max(valor) FILTER (WHERE ano_mes = '202011') AS pct_202011,
    {_delta('max(valor) FILTER (WHERE r = 1)', 'max(valor) FILTER (WHERE r = 2)')} AS delta_pp
  FROM ranked GROUP BY i, indicador
)
SELECT indicador, pct_202009, pct_202010, pct_202011, delta_pp,
  CASE WHEN delta_pp IS NULL THEN NULL WHEN {_hundredths('delta_pp')} >= 10 THEN 'rising'
    WHEN {_hundredths('delta_pp')} <= -10 THEN 'falling' ELSE 'stable' END AS tendencia
FROM wide ORDER BY i
"""
)

REGION_ALERTS = f"""
SELECT regiao, pct_out, pct_nov, delta_pp,
  CASE WHEN delta_pp IS NULL THEN NULL WHEN {_hundredths('delta_pp')} <= 0 THEN 'green'
    WHEN {_hundredths('delta_pp')} < 25 THEN 'yellow' ELSE 'red' END AS alerta
FROM ({REGION_PERIOD_DELTA}) ORDER BY delta_pp DESC NULLS LAST, regiao
"""

TOP_STATES = f"SELECT * FROM ({RANK_STATES_SYMPTOMS}) ORDER BY pct_sintomaticos DESC, nome_uf, regiao LIMIT 10"

INDICATOR_CHANGE = (
    "SELECT indicador, ano_mes_inicio, pct_inicio, ano_mes_fim, pct_fim, "
    + _delta("pct_fim", "pct_inicio")
    + " AS delta_pp FROM ("
    + " UNION ALL ".join(
        f"SELECT {i} AS i, '{c}' AS indicador, min(ano_mes) AS ano_mes_inicio, arg_min({c}, ano_mes) AS pct_inicio, "
        f"max(ano_mes) AS ano_mes_fim, arg_max({c}, ano_mes) AS pct_fim FROM spec_evolucao_mensal"
        for i, c in enumerate(("pct_trabalhou", "pct_remoto", "pct_auxilio", "pct_bolsa_familia"))
    )
    + ") ORDER BY i"
)

STATE_AID_GROWTH = f"""
SELECT uf, nome_uf, regiao, ano_mes_inicio, pct_inicio, ano_mes_fim, pct_fim, {_delta('pct_fim', 'pct_inicio')} AS delta_pp
FROM (
  SELECT uf, nome_uf, regiao, min(ano_mes) AS ano_mes_inicio, arg_min(pct_auxilio, ano_mes) AS pct_inicio,
    max(ano_mes) AS ano_mes_fim, arg_max(pct_auxilio, ano_mes) AS pct_fim
  FROM spec_indicadores_regionais GROUP BY uf, nome_uf, regiao
) ORDER BY delta_pp DESC, nome_uf, uf NULLS FIRST
"""

VULNERABLE_STATES = """
SELECT nome_uf, regiao, pct_plano_saude, pct_sintomaticos, pct_auxilio
FROM spec_indicadores_regionais WHERE ano_mes = '202011'
ORDER BY pct_plano_saude, nome_uf, regiao LIMIT 8
"""

BEHAVIOUR_TREND = f"""
SELECT ano_mes, mes_desc, total_pessoas, pct_ficou_em_casa, pct_reduziu_contato, pct_vida_normal,
  pct_sintomatico_trabalhando,
  {_relative('pct_sintomatico_trabalhando', 'lag(pct_sintomatico_trabalhando) OVER (ORDER BY ano_mes)')} AS variacao_pct
FROM (
  SELECT ano_mes, mes_desc, CAST(sum(total_pessoas) AS BIGINT) AS total_pessoas,
    {_share('sum(qtd_ficou_em_casa)', 'sum(total_pessoas)')} AS pct_ficou_em_casa,
    {_share('sum(qtd_reduziu_contato)', 'sum(total_pessoas)')} AS pct_reduziu_contato,
    {_share('sum(qtd_vida_normal)', 'sum(total_pessoas)')} AS pct_vida_normal,
    {_share('sum(qtd_sintomatico_trabalhando)', 'sum(total_pessoas)')} AS pct_sintomatico_trabalhando
  FROM spec_comportamento_pandemia GROUP BY ano_mes, mes_desc
) ORDER BY ano_mes
"""

STATE_SYMPTOM_PIVOT = """
SELECT uf, nome_uf, regiao,
  max(pct_sintomaticos) FILTER (WHERE ano_mes = '202009') AS pct_202009,
  max(pct_sintomaticos) FILTER (WHERE ano_mes = '202010') AS pct_202010,
  max(pct_sintomaticos) FILTER (WHERE ano_mes = '202011') AS pct_202011
FROM spec_indicadores_regionais GROUP BY uf, nome_uf, regiao ORDER BY regiao, nome_uf, uf NULLS FIRST
"""

# Respondent panel: one row per person (sampling unit as trimmed text, other key parts as INT codes) and period
# among rows with a valid age,
# then each person's previous loaded month by LAG.
_PERSON_KEY = "upa, v1008, a001, a001b1, a001b2, a001b3, a003"
_PANEL_SYMPTOMATIC = " OR ".join(
    f"coalesce(CAST(trim({c}) AS INT) = 1, false)" for c in ("b0011", "b0012", "b0013", "b0014", "b00111")
)
PERSON_MONTHS = f"""
person_months AS (
  SELECT ano_mes, upa, v1008, a001, a001b1, a001b2, a001b3, a003,
    bool_or(sintomatico) AS sintomatico, min(trabalhou) AS trabalhou
  FROM (
    SELECT ano_mes, trim(upa) AS upa, CAST(trim(v1008) AS INT) AS v1008, CAST(trim(a001) AS INT) AS a001,
      CAST(trim(a001b1) AS INT) AS a001b1, CAST(trim(a001b2) AS INT) AS a001b2, CAST(trim(a001b3) AS INT) AS a001b3,
      CAST(trim(a003) AS INT) AS a003, {_PANEL_SYMPTOMATIC} AS sintomatico, CAST(trim(c001) AS INT) AS trabalhou
    FROM raw_survey WHERE CAST(trim(a002) AS INT) >= 0
  )
  GROUP BY ano_mes, upa, v1008, a001, a001b1, a001b2, a001b3, a003
),
panel AS (
  SELECT *, lag(ano_mes) OVER w AS ano_mes_anterior, lag(sintomatico) OVER w AS sintomatico_antes,
    lag(trabalhou) OVER w AS trabalhou_antes
  FROM person_months WINDOW w AS (PARTITION BY {_PERSON_KEY} ORDER BY ano_mes)
)"""


def _yes_no_label(code: str) -> str:
    return (
        f"CASE {code} WHEN 1 THEN 'Sim' WHEN 2 THEN 'Não' WHEN 3 THEN 'Não sabe' WHEN 9 THEN 'Ignorado' "
        "ELSE 'Não aplicável' END"
    )


_PRIOR_STATE = "sum(pessoas) OVER (PARTITION BY ano_mes_anterior, ano_mes, indicador, estado_anterior)"
RESPONDENT_PANEL = f"""
WITH {PERSON_MONTHS},
moves AS (
  SELECT ano_mes_anterior, ano_mes, 'sintomatico' AS indicador,
    CASE WHEN sintomatico_antes THEN 'Sim' ELSE 'Não' END AS estado_anterior,
    CASE WHEN sintomatico THEN 'Sim' ELSE 'Não' END AS estado_atual
  FROM panel WHERE ano_mes_anterior IS NOT NULL
  UNION ALL
  SELECT ano_mes_anterior, ano_mes, 'trabalhou', {_yes_no_label("trabalhou_antes")}, {_yes_no_label("trabalhou")}
  FROM panel WHERE ano_mes_anterior IS NOT NULL
),
counted AS (
  SELECT ano_mes_anterior, ano_mes, indicador, estado_anterior, estado_atual, count(*) AS pessoas
  FROM moves GROUP BY ALL
)
SELECT ano_mes_anterior, ano_mes, indicador, estado_anterior, estado_atual, pessoas,
  {_share("pessoas", _PRIOR_STATE)} AS pct_do_estado_anterior
FROM counted ORDER BY ano_mes_anterior, ano_mes, indicador, estado_anterior, estado_atual
"""

PANEL_OVERLAP = f"""
WITH {PERSON_MONTHS},
counted AS (
  SELECT ano_mes, count(*) AS pessoas, count(*) FILTER (WHERE ano_mes_anterior IS NOT NULL) AS pessoas_retornando
  FROM panel GROUP BY ano_mes
)
SELECT ano_mes, pessoas, pessoas_retornando, pessoas - pessoas_retornando AS pessoas_novas,
  {_share("pessoas_retornando", "pessoas")} AS pct_retornando
FROM counted ORDER BY ano_mes
"""

# Population estimates: per month and indicator, the sample count and rate beside the sum of the design
# weight v1032 (8 decimals, summed exactly as whole units of 10^-8) over the same curated rows.
_ESTIMATE_CONDITIONS = (
    ("sintomaticos", " OR ".join(f"coalesce(CAST(trim({c}) AS INT) = 1, false)" for c in ("b0011", "b0012", "b0013", "b0014", "b00111"))),
    ("febre", "CAST(trim(b0011) AS INT) = 1"),
    ("tosse", "CAST(trim(b0012) AS INT) = 1"),
    ("dor_garganta", "CAST(trim(b0013) AS INT) = 1"),
    ("dificuldade_respirar", "CAST(trim(b0014) AS INT) = 1"),
    ("perda_cheiro_sabor", "CAST(trim(b00111) AS INT) = 1"),
    ("procurou_saude", "CAST(trim(b002) AS INT) = 1"),
    ("internados", "CAST(trim(b006) AS INT) = 1"),
    ("plano_saude", "CAST(trim(b011) AS INT) = 1"),
    ("trabalhou", "CAST(trim(c001) AS INT) = 1"),
    ("remoto", "CAST(trim(c011a) AS INT) = 1"),
    ("bolsa_familia", "CAST(trim(d0021) AS INT) = 1"),
    ("auxilio", "CAST(trim(e001) AS INT) = 1"),
    ("ficou_em_casa", "CAST(trim(b005) AS INT) = 1"),
    ("reduziu_contato", "CAST(trim(b005) AS INT) = 2"),
    ("vida_normal", "CAST(trim(b005) AS INT) = 3"),
)
WEIGHTED_MONTHLY_ESTIMATES = (
    "WITH weighted AS (SELECT ano_mes, CAST(CAST(trim(v1032) AS DECIMAL(20,8)) * 100000000 AS HUGEINT) AS peso, "
    + ", ".join(f"coalesce({cond}, false) AS c{i}" for i, (_, cond) in enumerate(_ESTIMATE_CONDITIONS))
    + " FROM raw_survey WHERE CAST(trim(a002) AS INT) >= 0),\n"
    + "per_month AS (SELECT ano_mes, count(*) AS n, coalesce(sum(peso), 0) AS pop, "
    + ", ".join(
        f"count(*) FILTER (WHERE c{i}) AS q{i}, coalesce(sum(peso) FILTER (WHERE c{i}), 0) AS w{i}"
        for i in range(len(_ESTIMATE_CONDITIONS))
    )
    + " FROM weighted GROUP BY ano_mes)\n"
    + "SELECT ano_mes, mes_desc, indicador, pessoas_amostra, qtd_amostra, pct_amostra, populacao_estimada, estimativa, "
    + "pct_estimado FROM (\n"
    + "\nUNION ALL\n".join(
        f"SELECT {i} AS i, ano_mes, CASE ano_mes WHEN '202009' THEN 'Setembro/2020' WHEN '202010' THEN 'Outubro/2020' "
        f"WHEN '202011' THEN 'Novembro/2020' ELSE 'Desconhecido' END AS mes_desc, '{name}' AS indicador, "
        f"CAST(n AS BIGINT) AS pessoas_amostra, CAST(q{i} AS BIGINT) AS qtd_amostra, {_share(f'q{i}', 'n')} AS pct_amostra, "
        f"CAST((2 * pop + 100000000) // 200000000 AS BIGINT) AS populacao_estimada, "
        f"CAST((2 * w{i} + 100000000) // 200000000 AS BIGINT) AS estimativa, {_share(f'w{i}', 'pop')} AS pct_estimado "
        "FROM per_month"
        for i, (name, _) in enumerate(_ESTIMATE_CONDITIONS)
    )
    + "\n) ORDER BY ano_mes, i"
)

# The same estimates per month and state, for the regional mart's indicators; state labels as in the curated layer.
_REGIONAL_INDICATORS = (
    "sintomaticos", "dificuldade_respirar", "procurou_saude", "internados", "plano_saude",
    "trabalhou", "remoto", "bolsa_familia", "auxilio", "ficou_em_casa",
)
_REGIONAL_CONDITIONS = [(n, c) for n, c in _ESTIMATE_CONDITIONS if n in _REGIONAL_INDICATORS]
WEIGHTED_REGIONAL_ESTIMATES = (
    "WITH weighted AS (SELECT ano_mes, CAST(trim(uf) AS INT) AS uf, "
    "CAST(CAST(trim(v1032) AS DECIMAL(20,8)) * 100000000 AS HUGEINT) AS peso, "
    + ", ".join(f"coalesce({cond}, false) AS c{i}" for i, (_, cond) in enumerate(_REGIONAL_CONDITIONS))
    + " FROM raw_survey WHERE CAST(trim(a002) AS INT) >= 0),\n"
    + "per_state AS (SELECT ano_mes, uf, count(*) AS n, coalesce(sum(peso), 0) AS pop, "
    + ", ".join(
        f"count(*) FILTER (WHERE c{i}) AS q{i}, coalesce(sum(peso) FILTER (WHERE c{i}), 0) AS w{i}"
        for i in range(len(_REGIONAL_CONDITIONS))
    )
    + " FROM weighted GROUP BY ano_mes, uf),\n"
    + "labels AS (SELECT DISTINCT uf, nome_uf, regiao, ano_mes, mes_desc FROM curated_survey)\n"
    + "SELECT p.ano_mes, l.mes_desc, p.uf, l.nome_uf, l.regiao, indicador, pessoas_amostra, qtd_amostra, pct_amostra, "
    + "populacao_estimada, estimativa, pct_estimado FROM (\n"
    + "\nUNION ALL\n".join(
        f"SELECT {i} AS i, ano_mes, uf, '{name}' AS indicador, CAST(n AS BIGINT) AS pessoas_amostra, "
        f"CAST(q{i} AS BIGINT) AS qtd_amostra, {_share(f'q{i}', 'n')} AS pct_amostra, "
        f"CAST((2 * pop + 100000000) // 200000000 AS BIGINT) AS populacao_estimada, "
        f"CAST((2 * w{i} + 100000000) // 200000000 AS BIGINT) AS estimativa, {_share(f'w{i}', 'pop')} AS pct_estimado "
        "FROM per_state"
        for i, (name, _) in enumerate(_REGIONAL_CONDITIONS)
    )
    + "\n) p JOIN labels l ON p.uf IS NOT DISTINCT FROM l.uf AND p.ano_mes = l.ano_mes\n"
    + "ORDER BY p.ano_mes, l.regiao, l.nome_uf, p.uf NULLS FIRST, i"
)

# Each stored mart, read whole.
SYMPTOMS_BY_PROFILE_MART = "SELECT * FROM spec_sintomas_por_perfil"
CARE_SEEKING_MART = "SELECT * FROM spec_busca_atendimento"
ECONOMIC_IMPACT_MART = "SELECT * FROM spec_impacto_economico"
BEHAVIOUR_MART = "SELECT * FROM spec_comportamento_pandemia"
REGIONAL_MART = "SELECT * FROM spec_indicadores_regionais"

# Result of each job, as a final statement over the layer and mart CTEs.
STATEMENTS = {
    "mart_row_counts": MART_ROW_COUNTS,
    "loaded_months": LOADED_MONTHS,
    "symptom_trend": SYMPTOM_TREND,
    "symptom_month_over_month": SYMPTOM_MONTH_OVER_MONTH,
    "symptoms_by_age": SYMPTOMS_BY_AGE,
    "symptoms_by_sex": SYMPTOMS_BY_SEX,
    "symptoms_by_region": SYMPTOMS_BY_REGION,
    "region_period_delta": REGION_PERIOD_DELTA,
    "care_trend": CARE_TREND,
    "health_plan_trend": HEALTH_PLAN_TREND,
    "work_by_schooling": WORK_BY_SCHOOLING,
    "economy_trend": ECONOMY_TREND,
    "behaviour_by_rate_profile": BEHAVIOUR_BY_RATE_PROFILE,
    "top_working_symptomatic": TOP_WORKING_SYMPTOMATIC,
    "monthly_kpis": MONTHLY_KPIS,
    "rank_states_symptoms": RANK_STATES_SYMPTOMS,
    "rank_states_admissions": RANK_STATES_ADMISSIONS,
    "symptom_trend_brief": SYMPTOM_TREND_BRIEF,
    "region_rates_unrounded": REGION_RATES_UNROUNDED,
    "raw_layer_summary": RAW_LAYER_SUMMARY,
    "raw_period_counts": RAW_PERIOD_COUNTS,
    "curated_layer_summary": CURATED_LAYER_SUMMARY,
    "curated_period_counts": CURATED_PERIOD_COUNTS,
    "distinct_periods": DISTINCT_PERIODS,
    "rejection_audit": REJECTION_AUDIT,
    "unmapped_code_audit": UNMAPPED_CODE_AUDIT,
    "late_interview_audit": LATE_INTERVIEW_AUDIT,
    "duplicate_line_audit": DUPLICATE_LINE_AUDIT,
    "reconcile_mart_totals": RECONCILE_MART_TOTALS,
    "regional_rollup_check": REGIONAL_ROLLUP_CHECK,
    "code_format_check": CODE_FORMAT_CHECK,
    "curate_layer": CURATED_ROWS,
    "curate_stream": CURATED_ROWS,
    "curated_period_rows": CURATED_PERIOD_ROWS,
    "curated_preview": CURATED_PREVIEW,
    "build_marts": MART_ROW_COUNTS,
    "export_mart_csv": MART_ROW_COUNTS,
    "run_all_layers": STORED_TABLE_COUNTS,
    "refresh_period": MONTHLY_MART,
    "monthly_mart_stream": MONTHLY_MART,
    "fever_by_month": FEVER_BY_MONTH,
    "indicator_trend_labels": INDICATOR_TREND_LABELS,
    "region_alerts": REGION_ALERTS,
    "top_states": TOP_STATES,
    "indicator_change": INDICATOR_CHANGE,
    "state_aid_growth": STATE_AID_GROWTH,
    "vulnerable_states": VULNERABLE_STATES,
    "behaviour_trend": BEHAVIOUR_TREND,
    "state_symptom_pivot": STATE_SYMPTOM_PIVOT,
    "respondent_panel": RESPONDENT_PANEL,
    "panel_overlap": PANEL_OVERLAP,
    "weighted_monthly_estimates": WEIGHTED_MONTHLY_ESTIMATES,
    "weighted_regional_estimates": WEIGHTED_REGIONAL_ESTIMATES,
}
STATEMENTS.update(
    {
        "mart_symptoms_by_profile": SYMPTOMS_BY_PROFILE_MART,
        "mart_care_seeking": CARE_SEEKING_MART,
        "mart_economic_impact": ECONOMIC_IMPACT_MART,
        "mart_behaviour": BEHAVIOUR_MART,
        "mart_regional": REGIONAL_MART,
        "mart_monthly": MONTHLY_MART,
    }
)


def with_layers(statement: str) -> str:
    """Prefixes a statement with the raw, curated and mart CTEs it may read."""
    ctes = [("raw_survey", RAW_SURVEY), ("curated_survey", CURATED_SURVEY), *MARTS.items()]
    head = "WITH " + ",\n".join(f"{name} AS ({body})" for name, body in ctes)
    if statement.lstrip().upper().startswith("WITH "):
        return head + ",\n" + statement.lstrip()[len("WITH "):]
    return head + "\n" + statement


def reference_statements() -> dict[str, str]:
    """Job name → complete DuckDB statement over the manifest and extract tables."""
    return {name: with_layers(sql) for name, sql in STATEMENTS.items()}
