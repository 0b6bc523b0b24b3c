"""Counts of answers by column and value, for jobs that look at every column of the raw layer at once.

A row for each answer would be 148 rows for each person. Arrow counts the values of one column of a batch in one go instead,
so what Spark groups and shuffles are a batch's distinct values.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from surveylake.functions.codes import quote


def count_values(rows: DataFrame, group: str, columns: Sequence[str]) -> DataFrame:
    """Partial counts ``group, variavel, valor, n`` of each string column's values, NULL included; their sums are the counts.

    Rows without a ``group`` are not counted.
    """
    columns = list(columns)
    fields = pa.schema([(group, pa.string()), ("variavel", pa.string()), ("valor", pa.string()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(columns, pa.string())
        for batch in batches:
            groups = batch.column(0).unique().drop_null()
            for key in groups:
                here = batch if len(groups) == 1 and not batch.column(0).null_count else batch.filter(pc.equal(batch.column(0), key))
                found = [pc.value_counts(column) for column in here.columns[1:]]
                values = pa.concat_arrays([each.field("values") for each in found]).cast(pa.string())
                name = names.take(pa.array(np.repeat(np.arange(len(found)), [len(each) for each in found])))
                counts = pa.concat_arrays([each.field("counts") for each in found])
                yield pa.RecordBatch.from_arrays([pa.repeat(key.cast(pa.string()), len(values)), name, values, counts], schema=fields)

    return rows.select(quote(group), *map(quote, columns)).mapInArrow(
        count, f"{quote(group)} string, variavel string, valor string, n long"
    )
