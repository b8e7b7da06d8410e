"""Contiguous key ranges cut at approximate quantiles.

Used to split a table into a fixed number of ordered pieces (chunks of a
resumable job, batches of an incremental one, ingest-time buckets) without a
global sort: ``percentile_approx`` is a partial aggregate merged across tasks,
and only its ``n_parts - 1`` cut points reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def quantile_cuts(df: DataFrame, column: str, n_parts: int, accuracy: int = 10000) -> list:
    """Approximate cut points splitting ``column`` into ``n_parts`` ranges."""
    if n_parts <= 1:
        return []
    probs = [i / n_parts for i in range(1, n_parts)]
    row = df.agg(F.percentile_approx(column, probs, accuracy)).first()
    return list(row[0]) if row is not None and row[0] is not None else []


def with_range_index(df: DataFrame, column: str, cuts: list, name: str) -> DataFrame:
    """Add ``name``: the number of cut points strictly below ``column`` (0 .. len(cuts)).

    Equal keys always share a range, so a range never splits a key.
    """
    if not cuts:
        return df.withColumn(name, F.lit(0))
    index = sum((F.col(column) > F.lit(c)).cast("int") for c in cuts)
    return df.withColumn(name, index)
