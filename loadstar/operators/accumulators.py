"""Aggregates and window functions written by the caller.

An aggregate is four functions: ``create`` an empty state, ``add`` a row to it, ``merge``
it with the state of later rows, and turn it into a ``result``. Rows are added in order.
They are cut into value ranges first, so a key with very many rows is handled by many
tasks, and only one state for each range meets the others. If ``merge`` joins the states of
two neighbouring stretches of rows, the result is the same for any partitioning.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, islice
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from loadstar.operators.sequence import BUCKET, default_buckets, numeric_key, range_bounds, with_bucket


@dataclass(frozen=True)
class Accumulator:
    """Functions of an aggregate. A row is a dictionary; a state is any value that can be pickled."""

    create: Callable[[], Any]
    add: Callable[[Any, dict], Any]
    merge: Callable[[Any, Any], Any]
    result: Callable[[Any], tuple]


def _grouped(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    """Sorted rows by their first ``keys`` columns."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    return groupby(rows, lambda row: row[:keys])


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, 10_000)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)


def accumulate(df: DataFrame, keys: Sequence[str], order: str, work: Accumulator, result: str,
               num_buckets: int | None = None) -> DataFrame:
    """``keys`` and the columns ``result`` (a schema text) of each key's rows, taken by ``order``.

    ``order`` is a number or a time without repeated values within a key. NULL keys are a
    key of their own, and a table without rows gives none.
    """
    keys = list(keys)
    bounds = range_bounds(df, order, num_buckets or default_buckets(df))
    others = [c for c in df.columns if c not in (*keys, order)]
    rows = with_bucket(df, numeric_key(df, order), bounds, BUCKET).select(*keys, BUCKET, order, *others)
    names = [order, *others]
    key_fields = [df.schema[k] for k in keys]
    partial = T.StructType([*key_fields, T.StructField(BUCKET, T.IntegerType()), T.StructField("state", T.BinaryType())])
    final = T.StructType([*key_fields, *T.StructType.fromDDL(result).fields])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def states() -> Iterator[tuple]:
            for key, group in _grouped(batches, len(keys) + 1):
                state = work.create()
                for row in group:
                    state = work.add(state, dict(zip(names, row[len(keys) + 1:])))
                yield *key, pickle.dumps(state)

        return _batches(states(), to_arrow_schema(partial))

    def join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def results() -> Iterator[tuple]:
            for key, group in _grouped(batches, len(keys)):
                state = work.create()
                for row in group:
                    state = work.merge(state, pickle.loads(row[-1]))
                yield *key, *work.result(state)

        return _batches(results(), to_arrow_schema(final))

    states = (rows.repartition(*keys, BUCKET).sortWithinPartitions(*keys, BUCKET, order)
              .mapInArrow(add_up, partial))
    met = states.repartition(*keys) if keys else states.coalesce(1)  # a state for each range at most
    return met.sortWithinPartitions(*keys, BUCKET).mapInArrow(join_up, final)


def apply_to_windows(df: DataFrame, time_col: str, size: str, function: Callable[[pd.DataFrame], pd.DataFrame],
                     schema: str) -> DataFrame:
    """Give each time window's rows to ``function``, which returns any number of rows.

    Windows are half-open and aligned to the epoch; rows with a NULL time are ignored. The
    function gets all columns and ``window_start``, in no certain order. A window must fit
    into one worker's memory, so select the needed columns first.
    """
    windowed = df.where(F.col(time_col).isNotNull()).withColumn("window_start", F.window(time_col, size).start)
    return windowed.groupBy("window_start").applyInPandas(function, schema)
