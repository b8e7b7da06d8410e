"""Tables of a job's own constants, and columns computed from one column in Python."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def constant_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A table of rules or the like, whose size the planner knows, so that it may choose to broadcast it."""
    fields = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1).select(F.inline(fields))


def map_column(rows: DataFrame, column: str, new: dict[str, str],
               work: Callable[[pa.Array], list[pa.Array]]) -> DataFrame:
    """``rows`` with ``column`` replaced by the columns ``new`` (name: type), which ``work`` makes from its values.

    Other columns stay as they are, but for those named like a new one, which are replaced.
    """
    columns = [c for c in rows.columns if c != column and c not in new]
    kept = rows.select(*columns, column)
    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields[:-1]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 1000):
                part = batch.slice(i, 1000)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *work(part.column(len(columns)))],
                                                 [*columns, *new])

    return kept.mapInArrow(run, ", ".join([*kinds, *(f"`{c}` {kind}" for c, kind in new.items())]))
