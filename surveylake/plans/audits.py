"""Data-quality audits over the layers.

Each audit is one aggregation pass with map-side partial aggregation; none
collects rows on the driver.  They report what the source looks like (layout
drift, codes outside the codebook, late interviews, repeated lines,
non-integer codes) and check that the marts reconcile with each other and with
the curated layer.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from surveylake.functions.codes import is_integer_text
from surveylake.functions.rates import percent
from surveylake.health_survey import HEALTH_SURVEY, PERIOD, YES_NO
from surveylake.model import CodeList, Survey
from surveylake.operators.ordering import union_all


def extract_schema_drift(spark: SparkSession, extracts: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """(ano_mes, coluna) for every column some delivered extract has and this period's lacks.

    Compares names without regard to case.  It reads only the extracts'
    schemas (file footers), never their rows.
    """
    layouts = {period: [c.lower() for c in df.columns] for period, df in extracts}
    every = list(dict.fromkeys(c for cols in layouts.values() for c in cols))
    rows = [(p, c) for p, cols in layouts.items() for c in every if c not in set(cols)]
    schema = StructType([StructField("ano_mes", StringType(), False), StructField("coluna", StringType(), False)])
    return spark.createDataFrame(rows, schema).orderBy("ano_mes", "coluna")


def decoded_variables(survey: Survey = HEALTH_SURVEY) -> dict[str, tuple[str, CodeList]]:
    """Code column → (label column, code list) for every variable labelled by a code list."""
    from surveylake.health_survey import AREA, RACE, SCHOOLING, SEX, STATE_NAME, YES_NO_COLUMNS

    out = {
        "uf": ("nome_uf", STATE_NAME),
        "sexo": ("sexo_desc", SEX),
        "cor_raca": ("cor_raca_desc", RACE),
        "escolaridade": ("escolaridade_desc", SCHOOLING),
        "tipo_area": ("tipo_area_desc", AREA),
    }
    out.update({c: (f"{c}_desc", YES_NO) for c in YES_NO_COLUMNS})
    return out


def unmapped_code_audit(curated: DataFrame, variables: Mapping[str, tuple[str, CodeList]] | None = None) -> DataFrame:
    """Per labelled variable, each code (NULL included) outside its code list, with the label given and its rows.

    Each row contributes one entry per unmapped answer; entries are counted
    with a partial aggregation, so the shuffle is bounded by the distinct
    (variable, code) pairs per task.
    """
    variables = variables or decoded_variables()
    entries = []
    for code_col, (label_col, codes) in variables.items():
        listed = [int(k) for k in codes.labels]
        unmapped = F.col(code_col).isNull() | ~F.col(code_col).isin(listed)
        entries.append(
            F.when(
                unmapped,
                F.struct(
                    F.lit(code_col).alias("variavel"),
                    F.col(code_col).cast("int").alias("codigo"),
                    F.col(label_col).alias("rotulo"),
                ),
            )
        )
    exploded = curated.select(F.explode(F.array(*entries)).alias("e")).where(F.col("e").isNotNull()).select("e.*")
    out = exploded.groupBy("variavel", "codigo", "rotulo").agg(F.count(F.lit(1)).alias("linhas"))
    return out.orderBy(F.col("variavel"), F.col("codigo").asc_nulls_first(), F.col("rotulo"))


def late_interview_audit(curated: DataFrame) -> DataFrame:
    """Per period, rows whose interview month is NULL or differs from the period's month."""
    period_month = F.substring(F.col(PERIOD), 5, 2).cast("int")
    diverging = F.col("mes_pesquisa").isNull() | (F.col("mes_pesquisa") != period_month)
    agg = curated.groupBy(PERIOD).agg(
        F.count(F.lit(1)).alias("linhas"), F.count_if(diverging).alias("linhas_mes_divergente")
    )
    return agg.select(
        PERIOD, "linhas", "linhas_mes_divergente", percent("linhas_mes_divergente", "linhas").alias("pct_mes_divergente")
    ).orderBy(PERIOD)


def duplicate_line_audit(raw: DataFrame, identity: Sequence[str] | None = None) -> DataFrame:
    """Per period, rows and how many repeat an earlier identical row.

    Rows are compared on ``identity`` columns when the source guarantees that
    rows equal on them are exact copies (one person-line key); otherwise on
    every column, NULL equal to NULL.  The first aggregation counts copies per
    distinct row with a map-side partial step; the second folds those counts
    per period.
    """
    cols = list(identity) if identity else [c for c in raw.columns if c != PERIOD]
    per_line = raw.groupBy(PERIOD, *cols).agg(F.count(F.lit(1)).alias("_copies"))
    out = per_line.groupBy(PERIOD).agg(
        F.sum("_copies").cast("bigint").alias("linhas"), F.count(F.lit(1)).alias("_distintas")
    )
    return out.select(PERIOD, "linhas", (F.col("linhas") - F.col("_distintas")).alias("linhas_repetidas")).orderBy(PERIOD)


def reconcile_mart_totals(curated: DataFrame, marts: Mapping[str, DataFrame]) -> DataFrame:
    """Per mart and period: summed people against curated rows, and whether they agree."""
    curated_counts = curated.groupBy(PERIOD).agg(F.count(F.lit(1)).alias("linhas_curadas"))
    parts = []
    for i, (name, mart) in enumerate(marts.items()):
        totals = mart.groupBy(PERIOD).agg(F.sum("total_pessoas").cast("bigint").alias("total_pessoas"))
        parts.append(
            totals.join(curated_counts, PERIOD, "full").select(
                F.lit(name).alias("tabela"),
                PERIOD,
                "total_pessoas",
                F.coalesce("linhas_curadas", F.lit(0)).cast("bigint").alias("linhas_curadas"),
                F.coalesce(F.col("total_pessoas") == F.col("linhas_curadas"), F.lit(False)).alias("confere"),
                F.lit(i).alias("_i"),
            )
        )
    return union_all(parts).orderBy("_i", PERIOD).drop("_i")


REGIONAL_MONTHLY_SHARED = (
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


def _stack(df: DataFrame, columns: Sequence[str], value: str) -> DataFrame:
    pairs = [
        F.struct(F.lit(i).alias("_i"), F.lit(c).alias("medida"), F.col(c).cast("bigint").alias(value))
        for i, c in enumerate(columns)
    ]
    return df.select(PERIOD, F.inline(F.array(*pairs)))


def regional_rollup_check(regional: DataFrame, monthly: DataFrame, columns: Sequence[str] = REGIONAL_MONTHLY_SHARED) -> DataFrame:
    """Per period and shared count: the regional mart summed over states against the monthly mart."""
    summed = regional.groupBy(PERIOD).agg(*[F.sum(c).alias(c) for c in columns])
    left = _stack(summed, columns, "soma_regional")
    right = _stack(monthly, columns, "valor_mensal")
    joined = left.join(right, [PERIOD, "_i", "medida"], "full")
    out = joined.select(
        PERIOD,
        "medida",
        "soma_regional",
        "valor_mensal",
        F.coalesce(F.col("soma_regional") == F.col("valor_mensal"), F.lit(False)).alias("confere"),
        "_i",
    )
    return out.orderBy(PERIOD, "_i").drop("_i")


def code_format_check(raw: DataFrame, survey: Survey = HEALTH_SURVEY) -> DataFrame:
    """Per period and decoded raw variable: rows, NULLs, and non-NULL values that are not integers."""
    present = {c.lower(): c for c in raw.columns}
    aggs = [F.count(F.lit(1)).alias("linhas")]
    for i, v in enumerate(survey.variables):
        src = present.get(v.raw.lower())
        if src is None:
            aggs += [F.count(F.lit(1)).alias(f"_nulos_{i}"), F.lit(0).cast("bigint").alias(f"_invalidos_{i}")]
            continue
        c = F.col(src)
        aggs += [
            F.count_if(c.isNull()).alias(f"_nulos_{i}"),
            F.count_if(c.isNotNull() & ~F.coalesce(is_integer_text(src), F.lit(False))).alias(f"_invalidos_{i}"),
        ]
    agg = raw.groupBy(PERIOD).agg(*aggs)
    pairs = [
        F.struct(
            F.lit(i).alias("_i"),
            F.lit(v.raw.lower()).alias("variavel"),
            F.col(f"_nulos_{i}").cast("bigint").alias("nulos"),
            F.col(f"_invalidos_{i}").cast("bigint").alias("invalidos"),
        )
        for i, v in enumerate(survey.variables)
    ]
    out = agg.select(PERIOD, "linhas", F.inline(F.array(*pairs)))
    return out.orderBy(PERIOD, "_i").select(PERIOD, "variavel", "linhas", "nulos", "invalidos")
