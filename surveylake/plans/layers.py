"""The two person-level layers: raw (all answers as delivered) and curated (typed and labelled).

Both are narrow transformations: a union of per-month scans, then one
projection and one filter.  Neither shuffles, so at any scale they run as
map-only stages whose parallelism is the number of input splits.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from surveylake.functions.codes import (
    integer_code_sql,
    integer_or_null_sql,
    is_integer_text,
    quote,
    require_ansi,
    sql_literal,
)
from surveylake.health_survey import HEALTH_SURVEY, NOT_INFORMED, PERIOD
from surveylake.model import Survey
from surveylake.operators.ordering import union_periods
from surveylake.operators.projections import missing_variables, valid_minimum

# Label columns that can come out of a lookup as NULL and are filled afterwards.
FILLED_LABELS = ("nome_uf", "regiao", "sexo_desc", "cor_raca_desc", "escolaridade_desc", "tipo_area_desc", "faixa_etaria")


def raw_schema(survey: Survey = HEALTH_SURVEY) -> StructType:
    """Period first, then every raw answer column as a nullable STRING."""
    return StructType([StructField(c, StringType(), True) for c in (PERIOD, *survey.raw_columns)])


def extract_schema(survey: Survey = HEALTH_SURVEY) -> StructType:
    """An extract as delivered: every raw answer column as a nullable STRING, no period."""
    return StructType([StructField(c, StringType(), True) for c in survey.raw_columns])


def curated_schema(survey: Survey = HEALTH_SURVEY) -> StructType:
    """Codes as INT, the period as STRING, labels as STRING, in curated output order."""
    fields = [StructField(c, IntegerType(), True) for c in survey.code_columns]
    fields.append(StructField(PERIOD, StringType(), True))
    fields += [StructField(c, StringType(), True) for c in survey.label_columns]
    return StructType(fields)


def align_extract(
    df: DataFrame, period: str, survey: Survey = HEALTH_SURVEY, columns: Sequence[str] | None = None
) -> DataFrame:
    """One month in the raw layout: the period first, then every raw column by name.

    Names match without regard to case; a column the month lacks (such as the
    three added in later layouts) is NULL.  Columns outside the raw layout are
    named in a warning and not carried.  ``columns`` narrows the layout to the columns a job reads.
    """
    present = {c.lower(): c for c in df.columns}
    if unknown := sorted(present.keys() - {c.lower() for c in (PERIOD, *survey.raw_columns)}):
        warnings.warn(f"extract for period {period} has columns outside the raw layout: {', '.join(unknown)}", stacklevel=2)
    exprs = [f"CAST({sql_literal(period)} AS STRING) AS {quote(PERIOD)}"]
    for c in columns or survey.raw_columns:
        src = present.get(c.lower())
        value = f"CAST({quote(src)} AS STRING)" if src is not None else "CAST(NULL AS STRING)"
        exprs.append(f"{value} AS {quote(c)}")
    return df.selectExpr(*exprs)


def build_raw(
    extracts: Sequence[tuple[str, DataFrame]], survey: Survey = HEALTH_SURVEY, columns: Sequence[str] | None = None
) -> DataFrame:
    """Raw layer from (period, extract) pairs: tagged, aligned and appended by name.

    An empty delivery list is an error rather than an empty layer.
    """
    if not extracts:
        raise ValueError("no extract was delivered for any planned period; nothing to ingest")
    return union_periods([align_extract(df, period, survey, columns) for period, df in extracts])


def curated_from_extracts(extracts: Sequence[tuple[str, DataFrame]], survey: Survey = HEALTH_SURVEY) -> DataFrame:
    """Curated rows straight from the extracts, as one lazy plan.

    Only the mapped variables are aligned, so the plan stays narrow (21
    columns per month instead of 149); the scans read the same columns
    either way, but planning a narrow plan is much cheaper.  A variable the
    extracts lack fails the job, as in :func:`typed_codes`.
    """
    present = {c.lower() for _, df in extracts for c in df.columns}
    missing = [v.raw for v in survey.variables if v.raw.lower() not in present]
    if missing:
        raise ValueError(f"extracts lack variables needed for curation: {', '.join(missing)}")
    return build_curated(build_raw(extracts, survey, [v.raw for v in survey.variables]), survey)


def typed_codes(
    raw: DataFrame, survey: Survey = HEALTH_SURVEY, keep: Sequence[str] = (), check: bool = True
) -> DataFrame:
    """The mapped variables renamed and cast to INT, plus the period and any ``keep`` columns as they are.

    Fails early, naming them, when any mapped variable is absent.  A malformed
    code in any of them fails the job, also on a row that a later filter drops
    and in a column that the job doesn't use.  Only rows without a malformed
    code can go without that ``check``.
    """
    missing = missing_variables(raw, survey.variables)
    if missing:
        raise ValueError(f"raw layer lacks variables needed for curation: {', '.join(missing)}")
    require_ansi(raw.sparkSession)
    present = {c.lower(): c for c in raw.columns}
    codes = {present[v.raw.lower()]: v.curated for v in survey.variables}
    checked = refuse_malformed(raw, list(codes)) if check else raw
    exprs = [f"{integer_code_sql(quote(c))} AS {quote(name)}" for c, name in codes.items()]
    kept = [f"{quote(present[c.lower()])} AS {quote(c)}" for c in keep]
    return checked.selectExpr(*exprs, f"{quote(present[PERIOD.lower()])} AS {quote(PERIOD)}", *kept)


def refuse_malformed(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """All rows of ``raw``; the job fails, naming it, if a value of ``columns`` is not an integer.

    The tests are filters, so they are made on every row whatever the job selects.  There is one for each column: Spark
    notes a filter once for each combination of old and new names of its columns, a million times for one test on twenty.
    """
    for c in columns:
        failure = F.raise_error(F.concat(F.lit(f"answer code is not an integer: {c} = "), F.col(c))).cast("boolean")
        raw = raw.where(F.coalesce(is_integer_text(c), F.lit(True)) | failure)
    return raw


def age_is_valid(survey: Survey = HEALTH_SURVEY) -> Column:
    """The curation filter: age present and non-negative."""
    return valid_minimum(survey.age_column, 0)


def label(typed: DataFrame, survey: Survey = HEALTH_SURVEY) -> DataFrame:
    """Appends the codebook labels to typed codes, in curated column order."""
    def labelled(name: str) -> Column:
        expr = survey.labels[name]()
        return F.coalesce(expr, F.lit(NOT_INFORMED)) if name in FILLED_LABELS else expr

    return typed.select(
        *[F.col(c) for c in (*survey.code_columns, PERIOD)],
        *[labelled(name).alias(name) for name in survey.label_columns],
    )


def build_curated(raw: DataFrame, survey: Survey = HEALTH_SURVEY) -> DataFrame:
    """Curated layer: typed codes, rows with a valid age only, labels from the codebook.

    Repeated lines stay; the period label comes from the period, not from the
    interview month.
    """
    return label(typed_codes(raw, survey).where(age_is_valid(survey)), survey)


def raw_with_age(raw: DataFrame, survey: Survey = HEALTH_SURVEY) -> DataFrame:
    """Raw rows whose age answer is present.

    The test is on the raw column itself, so the Parquet reader receives it as
    a pushed ``IsNotNull`` filter; the typed age test that follows cannot be
    pushed because of the cast.
    """
    source = next(v.raw for v in survey.variables if v.curated == survey.age_column)
    present = {c.lower(): c for c in raw.columns}
    if source.lower() not in present:
        return raw
    return raw.where(F.col(present[source.lower()]).isNotNull())


def code_problems(raw: DataFrame, survey: Survey = HEALTH_SURVEY) -> dict[str, Column]:
    """Per raw variable, what keeps a row from being curated, NULL if nothing does.

    ``invalid`` is text that is not an integer; an age can also be ``missing`` or ``negative``.
    """
    present = {c.lower(): c for c in raw.columns}
    reasons = {}
    for v in survey.variables:
        name = present[v.raw.lower()]
        reasons[name] = F.when(~is_integer_text(name), "invalid")
        if v.curated == survey.age_column:
            negative = F.expr(integer_or_null_sql(quote(name))) < 0
            reasons[name] = reasons[name].when(F.col(name).isNull(), "missing").when(negative, "negative")
    return reasons


def rejected_rows(raw: DataFrame, survey: Survey = HEALTH_SURVEY) -> DataFrame:
    """One row per raw row and problem that keeps it from being curated, with the line's identity as delivered."""
    found = [
        F.struct(F.lit(name.lower()).alias("variavel"), F.col(name).alias("valor"), reason.alias("motivo"))
        for name, reason in code_problems(raw, survey).items()
    ]
    return raw.select(PERIOD, "upa", "v1008", "a001", F.inline(F.array(*found))).where("motivo IS NOT NULL")


def build_accepted(raw: DataFrame, survey: Survey = HEALTH_SURVEY) -> DataFrame:
    """Curated layer of the rows without a problem; unlike :func:`build_curated`, a malformed code stops nothing."""
    good = raw
    for reason in code_problems(raw, survey).values():
        good = good.where(reason.isNull())
    return label(typed_codes(good, survey, check=False), survey)
