"""Analysis statements over the marts.

Every function takes mart DataFrames (stored tables or freshly built ones)
and returns a small sorted result.  Rolled-up rates are always recomputed from
summed counts, never averaged, and rounded exactly (see
:mod:`surveylake.functions.rates`).  The inputs hold one row per group of a
bounded code list, so these plans are cheap whatever the survey size.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylake.functions.rates import percent, point_delta, relative_change, unrounded_percent
from surveylake.operators.aggregations import roll_up_rates
from surveylake.operators.ordering import previous_period, sort_rows, top_k, union_all
from surveylake.sources.catalog import list_tables

MONTH = ("ano_mes", "mes_desc")
LAST_PERIOD = "202011"


def _monthly_columns(monthly: DataFrame, *columns: str) -> DataFrame:
    return monthly.select(*MONTH, *columns).orderBy("ano_mes")


def list_marts(spark: SparkSession, database: str) -> DataFrame:
    """Mart tables (names starting with ``spec_``) declared in ``database``."""
    return list_tables(spark, database, "spec_*")


def mart_row_counts(marts: Mapping[str, DataFrame]) -> DataFrame:
    """``tabela, linhas``: one row per mart, in the given order, as one stacked result."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("linhas")).select(F.lit(name).alias("tabela"), F.col("linhas"), F.lit(i).alias("_i"))
        for i, (name, df) in enumerate(marts.items())
    ]
    return union_all(parts).orderBy("_i").drop("_i")


def loaded_months(monthly: DataFrame) -> DataFrame:
    """Months loaded and the people each holds."""
    return _monthly_columns(monthly, "total_pessoas")


def symptom_trend(monthly: DataFrame) -> DataFrame:
    """Monthly symptom, admission and admission-among-symptomatic rates."""
    return _monthly_columns(
        monthly,
        "total_pessoas",
        "pct_sintomaticos",
        "pct_febre",
        "pct_tosse",
        "pct_dor_garganta",
        "pct_dificuldade_respirar",
        "pct_perda_cheiro_sabor",
        "pct_internados",
        "taxa_internacao_sintomaticos",
    )


def month_over_month(df: DataFrame, rate: str, previous: str | None = None) -> DataFrame:
    """Adds the previous row's ``rate`` (period order), the point change and the relative change."""
    prev = previous or f"_{rate}_prev"
    out = previous_period(df, rate, prev)
    out = out.withColumn("delta_pp", point_delta(rate, prev)).withColumn("variacao_pct", relative_change(rate, prev))
    return out if previous else out.drop(prev)


def symptom_month_over_month(monthly: DataFrame) -> DataFrame:
    """Change of the symptomatic rate against the previous loaded month, in points and percent."""
    base = monthly.select(*MONTH, "pct_sintomaticos")
    out = month_over_month(base, "pct_sintomaticos", "pct_mes_anterior")
    return out.select(*MONTH, "pct_sintomaticos", "pct_mes_anterior", "delta_pp", "variacao_pct").orderBy("ano_mes")


def _symptoms_by(profile: DataFrame, key: str) -> DataFrame:
    src = profile.select(key, "total_pessoas", F.col("qtd_pelo_menos_1_sintoma").alias("qtd_sintomaticos"))
    out = roll_up_rates(
        src, [key], ["total_pessoas", "qtd_sintomaticos"], {"pct_sintomaticos": ("qtd_sintomaticos", "total_pessoas")}
    )
    return sort_rows(out, ["-pct_sintomaticos", key])


def symptoms_by_age(profile: DataFrame) -> DataFrame:
    """Symptomatic share by age band over all months, highest first."""
    return _symptoms_by(profile, "faixa_etaria")


def symptoms_by_sex(profile: DataFrame) -> DataFrame:
    """Symptomatic share by sex over all months, highest first."""
    return _symptoms_by(profile, "sexo_desc")


def symptoms_by_region(regional: DataFrame) -> DataFrame:
    """Symptomatic share per month and region (unknown states form their own region)."""
    out = roll_up_rates(
        regional,
        [*MONTH, "regiao"],
        ["total_pessoas", "qtd_sintomaticos"],
        {"pct_sintomaticos": ("qtd_sintomaticos", "total_pessoas")},
    )
    return sort_rows(out, ["ano_mes", "regiao"])


def region_rates(regional: DataFrame, first: str, second: str) -> DataFrame:
    """Per region: rolled-up symptomatic rate in two periods (NULL where a region has no rows)."""
    by_period = roll_up_rates(
        regional, ["regiao", "ano_mes"], [], {"pct": ("qtd_sintomaticos", "total_pessoas")}
    )
    return by_period.groupBy("regiao").agg(
        F.max(F.when(F.col("ano_mes") == F.lit(first), F.col("pct"))).alias("pct_out"),
        F.max(F.when(F.col("ano_mes") == F.lit(second), F.col("pct"))).alias("pct_nov"),
    )


def region_period_delta(regional: DataFrame, first: str = "202010", second: str = "202011") -> DataFrame:
    """Per region, the symptomatic rate in two months and the change in points, biggest rise first."""
    out = region_rates(regional, first, second).withColumn("delta_pp", point_delta("pct_nov", "pct_out"))
    return sort_rows(out.select("regiao", "pct_out", "pct_nov", "delta_pp"), ["-delta_pp", "regiao"])


def care_trend(care: DataFrame) -> DataFrame:
    """Monthly care seeking, admissions, and admissions among the symptomatic (NULL when none)."""
    out = roll_up_rates(
        care,
        list(MONTH),
        [],
        {
            "pct_procurou_saude": ("qtd_procurou_saude", "total_pessoas"),
            "pct_internado": ("qtd_internado", "total_pessoas"),
            "taxa_internacao_sintomaticos": ("qtd_internado", "qtd_sintomaticos"),
        },
    )
    return out.orderBy("ano_mes")


def health_plan_trend(care: DataFrame) -> DataFrame:
    """Monthly share of people with a health plan."""
    out = roll_up_rates(care, list(MONTH), [], {"pct_plano_saude": ("qtd_plano_saude", "total_pessoas")})
    return out.orderBy("ano_mes")


def work_by_schooling(economic: DataFrame) -> DataFrame:
    """Work, remote work among workers (NULL when none worked) and emergency aid by schooling."""
    out = roll_up_rates(
        economic,
        ["escolaridade_desc"],
        ["total_pessoas"],
        {
            "pct_trabalhou": ("qtd_trabalhou", "total_pessoas"),
            "pct_remoto_entre_ocupados": ("qtd_trabalho_remoto", "qtd_trabalhou"),
            "pct_auxilio": ("qtd_auxilio_emergencial", "total_pessoas"),
        },
    )
    return sort_rows(out, ["-pct_trabalhou", "escolaridade_desc"])


def economy_trend(monthly: DataFrame) -> DataFrame:
    """Monthly work, emergency-aid and cash-transfer rates."""
    return _monthly_columns(monthly, "pct_trabalhou", "pct_auxilio", "pct_bolsa_familia")


def behaviour_by_rate_profile(behaviour: DataFrame) -> DataFrame:
    """Symptomatic-and-working rate grouped by month and the three stored contact rates."""
    keys = [*MONTH, "pct_ficou_em_casa", "pct_reduziu_contato", "pct_vida_normal"]
    out = roll_up_rates(
        behaviour, keys, [], {"pct_sintomatico_trabalhando": ("qtd_sintomatico_trabalhando", "total_pessoas")}
    )
    return sort_rows(out, ["ano_mes", "pct_ficou_em_casa", "pct_reduziu_contato", "pct_vida_normal"])


def top_working_symptomatic(behaviour: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` behaviour groups with the highest symptomatic-and-working share; no minimum size."""
    cols = [
        "ano_mes",
        "mes_desc",
        "regiao",
        "faixa_etaria",
        "sexo_desc",
        "escolaridade_desc",
        "total_pessoas",
        "qtd_sintomatico_trabalhando",
        "pct_sintomatico_trabalhando",
    ]
    order = ["-pct_sintomatico_trabalhando", "ano_mes", "regiao", "faixa_etaria", "sexo_desc", "escolaridade_desc"]
    return top_k(behaviour.select(*cols), order, k)


def monthly_kpis(monthly: DataFrame) -> DataFrame:
    """The monthly key indicators."""
    return _monthly_columns(
        monthly,
        "total_pessoas",
        "pct_sintomaticos",
        "pct_internados",
        "taxa_internacao_sintomaticos",
        "pct_procurou_saude",
        "pct_trabalhou",
        "pct_auxilio",
    )


def _states_in(regional: DataFrame, period: str, rate: str, count: str, digits: int) -> DataFrame:
    rows = regional.where(F.col("ano_mes") == F.lit(period))
    agg = rows.groupBy("nome_uf", "regiao").agg(
        F.sum(count).cast("bigint").alias("_q"), F.sum("total_pessoas").cast("bigint").alias("_n")
    )
    out = agg.select("nome_uf", "regiao", percent("_q", "_n", digits).alias(rate))
    return sort_rows(out, [f"-{rate}", "nome_uf", "regiao"])


def rank_states_symptoms(regional: DataFrame, period: str = LAST_PERIOD) -> DataFrame:
    """All states by symptomatic share in one month, highest first."""
    return _states_in(regional, period, "pct_sintomaticos", "qtd_sintomaticos", 2)


def rank_states_admissions(regional: DataFrame, period: str = LAST_PERIOD) -> DataFrame:
    """All states by hospital-admission share in one month, to three decimals."""
    return _states_in(regional, period, "pct_internados", "qtd_internados", 3)


def symptom_trend_brief(monthly: DataFrame) -> DataFrame:
    """Month label with the symptom rates (no sore throat), in period order."""
    return monthly.orderBy("ano_mes").select(
        "mes_desc",
        "pct_sintomaticos",
        "pct_febre",
        "pct_tosse",
        "pct_dificuldade_respirar",
        "pct_perda_cheiro_sabor",
        "taxa_internacao_sintomaticos",
    )


def region_rates_unrounded(regional: DataFrame) -> DataFrame:
    """Per month and region, symptomatic and admission shares as unrounded doubles."""
    agg = regional.groupBy("ano_mes", "regiao").agg(
        F.sum("qtd_sintomaticos").alias("_s"), F.sum("qtd_internados").alias("_i"), F.sum("total_pessoas").alias("_n")
    )
    out = agg.select(
        "ano_mes", "regiao", unrounded_percent("_s", "_n").alias("pct_sint"), unrounded_percent("_i", "_n").alias("pct_int")
    )
    return sort_rows(out, ["ano_mes", "regiao"])


def fever_by_month(curated: DataFrame) -> DataFrame:
    """Rows and fever cases per month, straight from the curated layer."""
    out = curated.groupBy("ano_mes").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("sintoma_febre") == F.lit(1)).alias("febre")
    )
    return out.orderBy("ano_mes")


def curated_period_rows(curated: DataFrame, period: str = LAST_PERIOD) -> DataFrame:
    """Every curated row of one period (a partition filter on a stored layer)."""
    return curated.where(F.col("ano_mes") == F.lit(period))


def statements(marts: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Every analysis statement over the six marts, keyed by name, in reading order."""
    profile = marts["spec_sintomas_por_perfil"]
    care = marts["spec_busca_atendimento"]
    economic = marts["spec_impacto_economico"]
    behaviour = marts["spec_comportamento_pandemia"]
    regional = marts["spec_indicadores_regionais"]
    monthly = marts["spec_evolucao_mensal"]
    return {
        "mart_row_counts": mart_row_counts(marts),
        "loaded_months": loaded_months(monthly),
        "symptom_trend": symptom_trend(monthly),
        "symptom_month_over_month": symptom_month_over_month(monthly),
        "symptoms_by_age": symptoms_by_age(profile),
        "symptoms_by_sex": symptoms_by_sex(profile),
        "symptoms_by_region": symptoms_by_region(regional),
        "region_period_delta": region_period_delta(regional),
        "care_trend": care_trend(care),
        "health_plan_trend": health_plan_trend(care),
        "work_by_schooling": work_by_schooling(economic),
        "economy_trend": economy_trend(monthly),
        "behaviour_by_rate_profile": behaviour_by_rate_profile(behaviour),
        "top_working_symptomatic": top_working_symptomatic(behaviour),
        "monthly_kpis": monthly_kpis(monthly),
        "rank_states_symptoms": rank_states_symptoms(regional),
        "rank_states_admissions": rank_states_admissions(regional),
        "symptom_trend_brief": symptom_trend_brief(monthly),
        "region_rates_unrounded": region_rates_unrounded(regional),
    }


MART_TABLES = (
    "spec_sintomas_por_perfil",
    "spec_busca_atendimento",
    "spec_impacto_economico",
    "spec_comportamento_pandemia",
    "spec_indicadores_regionais",
    "spec_evolucao_mensal",
)


def analysis_report(spark: SparkSession, database: str) -> DataFrame:
    """All statements over ``database``'s mart tables, stacked as (consulta, ordem, resultado).

    One output row per result row: ``consulta`` names the statement, ``ordem``
    is its place in the statement set and ``resultado`` the row as JSON.  Rows
    keep each statement's own order; no statement's result is gathered into
    one task or one value, and all statements run as one Spark job.
    """
    marts = {t: spark.table(f"`{database}`.`{t}`") for t in MART_TABLES}
    parts = [_tag("list_marts", list_marts(spark, database), 0)]
    for i, (name, df) in enumerate(statements(marts).items(), start=1):
        parts.append(_tag(name, df, i))
    return union_all(parts).orderBy("ordem", "_n").drop("_n")


def _tag(name: str, rows: DataFrame, i: int) -> DataFrame:
    """A statement's rows as JSON, tagged with its name and place; ``_n`` keeps the statement's row order."""
    return rows.select(
        F.lit(name).alias("consulta"),
        F.lit(i).alias("ordem"),
        F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"}).alias("resultado"),
        F.monotonically_increasing_id().alias("_n"),
    )
