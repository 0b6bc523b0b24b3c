"""Which questions are asked only after a certain answer, recovered from the answers themselves.

A question that follows an answer is answered on nearly the same rows as those that hold the answer, so the two correlate.
There are some 20,000 pairs of columns and any number of values, but few can correlate at all: an answer on ten rows can't
decide a question answered on a thousand.  One scan counts values and answers.  A second one, of the columns that remain,
counts the rows on which both hold, only for pairs whose counts allow a correlation high enough.  That leaves out no result.

Frequent values are few, however many rows there are, so each task counts their pairs with sets of rows as bits.  A rare value
only goes with a question that few rows answer; those rows are joined with the pairs.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveylake.functions.codes import quote
from surveylake.health_survey import HEALTH_SURVEY, PERIOD
from surveylake.model import Survey
from surveylake.operators.ordering import union_all
from surveylake.operators.values import count_values
from surveylake.plans.layers import build_raw
from surveylake.sources.storage import shared_folder


#: A value is frequent if at least one row in so many holds it; a column has no more frequent values than that.
FREQUENT = 1000

#: Pairs compared at a time: some 2 MB of bits for a batch of 10,000 rows.
_PAIRS = 1000


def _answers(columns: Sequence[str]) -> Column:
    """A row for each of the columns: its name as ``filtro`` and its text without outer blanks as ``valor``."""
    entries = [F.struct(F.lit(c).alias("filtro"), F.trim(quote(c)).alias("valor")) for c in columns]
    return F.inline(F.array(*entries))


def _correlation(both: Column) -> Column:
    """Correlation of "the question is answered" and "the answer is given" if ``both`` rows have both; NULL if one is constant."""
    rows, answered, given = (F.col(c).cast("double") for c in ("linhas", "respondidas", "com_valor"))
    spread = F.sqrt(answered * (rows - answered) * given * (rows - given))
    return F.try_divide(rows * both - answered * given, spread)


def _count_frequent(raw: DataFrame, pairs: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Partial counts ``variavel, filtro, valor, ambas`` of the rows on which both hold, one for each pair and task."""
    asked = {name: i for i, name in enumerate(sorted({question for question, _, _ in pairs}))}
    values: dict[str, dict[str, None]] = {}
    for _, column, value in pairs:
        values.setdefault(column, {})[value] = None
    place = {held: i for i, held in enumerate((column, value) for column, found in values.items() for value in found)}
    question = np.array([asked[question] for question, _, _ in pairs])
    given = np.array([place[column, value] for _, column, value in pairs])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros(len(pairs), np.int64)
        for batch in batches:
            answered = np.stack([np.packbits(batch.column(c).is_valid().to_numpy(zero_copy_only=False)) for c in asked])
            holds = []
            for column, found in values.items():
                texts = pc.utf8_trim(batch.column(column), " ")
                at = pc.fill_null(pc.index_in(texts, pa.array(list(found), texts.type)), -1).to_numpy(zero_copy_only=False)
                holds += [np.packbits(at == i) for i in range(len(found))]
            holds = np.stack(holds)
            for start in range(0, len(pairs), _PAIRS):
                some = slice(start, start + _PAIRS)
                both[some] += np.bitwise_count(answered[question[some]] & holds[given[some]]).sum(axis=1, dtype=np.int64)
        names = [pa.array(each, pa.string()) for each in zip(*pairs)]
        yield pa.RecordBatch.from_arrays([*names, pa.array(both)], names=["variavel", "filtro", "valor", "ambas"])

    columns = [c for c in raw.columns if c in asked or c in values]
    return raw.select(*map(quote, columns)).mapInArrow(count, "variavel string, filtro string, valor string, ambas long")


def _count_rare(raw: DataFrame, pairs: DataFrame, asked: Sequence[str], given: Sequence[str]) -> DataFrame:
    """As :func:`_count_frequent`, from the rows that answer one of the questions ``asked``."""
    answered = F.array_compact(F.array(*[F.when(F.col(quote(c)).isNotNull(), F.lit(c)) for c in asked]))
    return (
        raw.where(F.coalesce(*[F.col(quote(c)) for c in asked]).isNotNull())
        .select(answered.alias("answered"), _answers(given))
        .select(F.explode("answered").alias("variavel"), "filtro", "valor")
        .join(pairs, ["variavel", "filtro", "valor"], "left_semi")
        .select("*", F.lit(1).cast("long").alias("ambas"))
    )


def question_routing(
    extracts: Sequence[tuple[str, DataFrame]],
    least_rows: int = 30,
    least_correlation: float = 0.8,
    survey: Survey = HEALTH_SURVEY,
) -> DataFrame:
    """Per question ``variavel``, and ``valor`` of another column ``filtro`` that it goes with: row counts and correlation.

    ``extracts`` are pairs of a period and its rows as delivered.  A pair of columns is counted over the periods that have
    both.  Returned are pairs with ``least_rows`` rows where both hold (``ambas``) and ``least_correlation``.
    """
    raw = build_raw(extracts, survey)
    spark = raw.sparkSession
    columns = survey.raw_columns
    present = {c: frozenset(p for p, df in extracts if c in {name.lower() for name in df.columns}) for c in columns}
    scopes = sorted({periods for periods in present.values() if periods}, key=sorted)  # one for each layout at most

    # One scan counts each column's values and NULLs; what may matter of that is read back twice.
    folder = f"{shared_folder(spark)}/routing-{uuid.uuid4().hex}"
    in_scope = [F.sum(F.when(F.col(PERIOD).isin(*scope), F.col("n")).otherwise(0)) for scope in scopes]
    (
        count_values(raw, PERIOD, columns)
        .groupBy(F.col("variavel").alias("filtro"), F.trim("valor").alias("valor"))
        .agg(F.array(*in_scope).alias("by_scope"))
        .where((F.array_max("by_scope") >= least_rows) | F.col("valor").isNull())
        .write.parquet(f"{folder}/values")
    )
    values = spark.read.parquet(f"{folder}/values")

    # A row for each period and one for each column reach the driver, and become a row for each column and layout.
    sizes = {r[PERIOD]: r["count"] for r in raw.groupBy(PERIOD).count().collect()}
    missing = {r["filtro"]: r["by_scope"] for r in values.where("valor IS NULL").collect()}
    questions = [
        (
            c,
            scopes.index(present[c]),
            i,
            sum(sizes.get(p, 0) for p in scope & present[c]),
            sum(sizes.get(p, 0) for p in scope) - (missing[c][i] if c in missing else 0),
        )
        for c in columns
        if present[c]
        for i, scope in enumerate(scopes)
    ]
    questions = spark.createDataFrame(questions, "variavel string, scope int, layout int, linhas long, respondidas long")
    layouts = spark.createDataFrame([(c, scopes.index(p)) for c, p in present.items() if p], "filtro string, layout int")
    pairs = (
        values.where("valor IS NOT NULL")
        .join(F.broadcast(layouts), "filtro")
        .join(F.broadcast(questions), "layout")
        .where("variavel != filtro")
        .select("variavel", "filtro", "valor", "linhas", "respondidas", F.col("by_scope")[F.col("scope")].alias("com_valor"))
        .where(F.least("respondidas", "com_valor") >= least_rows)
        .where(_correlation(F.least("respondidas", "com_valor")) >= least_correlation - 1e-9)
    )
    # Read back, the pairs have a known size: while they are few, Spark sends them to the rows and shuffles no answers.
    pairs.write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    frequent = F.col("com_valor") * FREQUENT >= F.col("linhas")
    names = ["variavel", "filtro", "valor"]
    common = [tuple(row) for row in pairs.where(frequent).select(*names).collect()]
    rare = pairs.where(~frequent).select(*names)
    asked, given = ({row[0] for row in rare.select(c).distinct().collect()} for c in ("variavel", "filtro"))  # column names
    counts = [_count_frequent(raw, common)] if common else []
    if asked:
        counts.append(_count_rare(raw, rare, sorted(asked), sorted(given)))
    if not counts:
        return pairs.select("*", F.lit(0).cast("long").alias("ambas"), F.lit(0.0).alias("correlacao"))
    both = union_all(counts).groupBy(*names).agg(F.sum("ambas").alias("ambas")).where(F.col("ambas") >= least_rows)
    both.write.parquet(f"{folder}/both")  # sorting would count twice: to find its ranges, then to fill them
    return (
        pairs.join(spark.read.parquet(f"{folder}/both"), names)
        .withColumn("correlacao", _correlation(F.col("ambas")))
        .where(F.col("correlacao") >= least_correlation)
        .orderBy("variavel", F.desc("correlacao"), "filtro", "valor")
    )
