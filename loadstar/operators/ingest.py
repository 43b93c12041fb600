"""Snapshot and cursor-based incremental loads into load-date partitioned tables.

A load has three steps:

1. the cursor: the newest change day the target already holds, as one small
   aggregate (partial then final ``max``) that returns a single value;
2. the extract: the source filtered by that cursor as a typed literal, so the
   predicate reaches the source scan (Parquet row groups or the database query);
3. the write: the rows stamped with a constant load date and appended to, or
   replacing, the partitioned target.

Day values are ``yyyyMMdd`` text and compare as text. A cursor is recomputed from
the target on every run and stored nowhere else, so one writer per target is
assumed; a half-written load is undone by dropping its load-date partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loadstar.functions.dates import parse_day
from loadstar.sources import tables

LOAD_DATE_COL = "etl_date"


# --- cursors -----------------------------------------------------------------

def cursor_of(df: DataFrame, time_cols: Sequence[str]) -> DataFrame:
    """One row, column ``cursor``: the greatest value over ``time_cols``.

    Each column's ``max`` skips NULLs; ``greatest`` then skips columns with no
    value, so the cursor is NULL only when every column is empty.
    """
    maxes = [F.max(F.col(c)) for c in time_cols]
    value = maxes[0] if len(maxes) == 1 else F.greatest(*maxes)
    return df.select(*time_cols).agg(value.cast("string").alias("cursor"))


def read_cursor(df: DataFrame | None, time_cols: Sequence[str]) -> str | None:
    """The cursor as a driver-side value, or None for a missing or empty target."""
    if df is None:
        return None
    return cursor_of(df, time_cols).first()["cursor"]


def target_or_none(spark: SparkSession, table: str) -> DataFrame | None:
    return spark.table(table) if tables.table_exists(spark, table) else None


# --- predicates ----------------------------------------------------------------

def all_before(time_cols: Sequence[str], cutoff: str) -> Column:
    """Every time column is present and strictly before ``cutoff`` (text order)."""
    cond = None
    for c in time_cols:
        part = F.col(c).isNotNull() & (F.col(c) < F.lit(cutoff))
        cond = part if cond is None else cond & part
    return cond


def after_cursor(time_col: str, cursor: str | None) -> Column:
    """Present and strictly after the cursor; every present value without a cursor."""
    cond = F.col(time_col).isNotNull()
    if cursor is not None:
        cond = cond & (F.col(time_col) > F.lit(cursor))
    return cond


def all_between(time_cols: Sequence[str], lower: str | None, upper: str) -> Column:
    """Every time column present and in ``[lower, upper]``; no lower bound when None."""
    cond = None
    for c in time_cols:
        col = F.col(c)
        part = col.isNotNull() & (col <= F.lit(upper))
        if lower is not None:
            part = part & (col >= F.lit(lower))
        cond = part if cond is None else cond & part
    return cond


def any_newer(time_cols: Sequence[str], cursor: str | None, upper: str) -> Column:
    """At least one present time newer than the cursor and none beyond ``upper``.

    NULL times neither qualify nor disqualify a row. Without a cursor, any present
    time qualifies.
    """
    newer = None
    too_new = None
    for c in time_cols:
        col = F.col(c)
        n = col.isNotNull() if cursor is None else (col.isNotNull() & (col > F.lit(cursor)))
        t = col.isNotNull() & (col > F.lit(upper))
        newer = n if newer is None else newer | n
        too_new = t if too_new is None else too_new | t
    return newer & ~too_new


def stamp(df: DataFrame, load_date: str, col: str = LOAD_DATE_COL) -> DataFrame:
    """Add the constant load-date partition column."""
    return df.withColumn(col, F.lit(load_date).cast("string"))


def load_status(time_col: str, cursor: str | None, load_date: str) -> Column:
    """What a load does with a row: the first of ``bad_day`` (no calendar day in eight
    digits), ``old`` (not after the cursor), ``future_day`` (after the load date), ``loaded``."""
    day = F.col(time_col)
    valid = day.rlike(r"\A[0-9]{8}\z") & parse_day(day).isNotNull()
    status = F.when(~F.coalesce(valid, F.lit(False)), "bad_day")
    if cursor is not None:
        status = status.when(day <= cursor, "old")
    return status.when(day > load_date, "future_day").otherwise("loaded")


# --- jobs ----------------------------------------------------------------------

@dataclass
class LoadResult:
    """Outcome of one load: the cursor used, the rows written (read from the target) and their count."""

    table: str
    cursor: str | None
    rows: DataFrame
    n_rows: int


def snapshot_load(source: DataFrame, target: str, cutoff: str,
                  time_cols: Sequence[str] = ("modified_time",),
                  partition_col: str = LOAD_DATE_COL) -> DataFrame:
    """Replace ``target`` with source rows whose times are all before ``cutoff``.

    Rows are stamped with the cutoff as their load date. Every partition the
    target held before is removed. Returns the target as read back.
    """
    rows = stamp(source.where(all_before(time_cols, cutoff)), cutoff, partition_col)
    tables.overwrite_table(rows, target, [partition_col])
    return source.sparkSession.table(target)


def incremental_load(source: DataFrame, target: str, load_date: str,
                     time_col: str = "modified_time",
                     partition_col: str = LOAD_DATE_COL) -> LoadResult:
    """Append source rows changed strictly after the target's cursor.

    The cursor is read from the target first and applied as a literal filter on
    the source, so the source scan sees it. An empty or missing target loads every
    row with a change day. Rows changed on the cursor's own day are not taken, and
    an updated row lands as a second version; both are by design of a day-level
    cursor (see ``load_gap_report``).
    """
    spark = source.sparkSession
    cursor = read_cursor(target_or_none(spark, target), [time_col])
    rows = stamp(source.where(after_cursor(time_col, cursor)), load_date, partition_col)
    return _append(rows, target, cursor, partition_col, load_date)


def redo_load(source: DataFrame, target: str, load_date: str, time_col: str = "modified_time",
              partition_col: str = LOAD_DATE_COL) -> LoadResult:
    """Undo a failed or partial load and every later one, then load again.

    Partitions of the managed table ``target`` from ``load_date`` on are dropped and
    earlier ones stay untouched. The cursor comes from what remains, so one load brings
    back all changes since. If this fails halfway, run it again.
    """
    spark = source.sparkSession
    late = spark.table(target).where(F.col(partition_col) >= load_date).select(partition_col).distinct()
    for row in late.collect():  # load days
        tables.drop_partition(spark, target, {partition_col: row[0]})
    return incremental_load(source, target, load_date, time_col, partition_col)


def incremental_load_columns(source: DataFrame, target: str, upper: str,
                             time_cols: Sequence[str] = ("get_time", "used_time", "pay_time"),
                             any_column: bool = False,
                             partition_col: str = LOAD_DATE_COL) -> LoadResult:
    """Append rows by a cursor over several time columns, up to a fixed upper day.

    Default: every time lies in ``[cursor, upper]`` (inclusive, so rows at the
    cursor are taken again on a rerun; a row with one older or NULL time is
    skipped). With ``any_column``: a row is taken when any present time is newer
    than the cursor and none is beyond ``upper``. Rows are stamped with ``upper``.
    """
    spark = source.sparkSession
    cursor = read_cursor(target_or_none(spark, target), time_cols)
    cond = any_newer(time_cols, cursor, upper) if any_column else all_between(time_cols, cursor, upper)
    rows = stamp(source.where(cond), upper, partition_col)
    return _append(rows, target, cursor, partition_col, upper)


def _append(rows: DataFrame, target: str, cursor: str | None, partition_col: str, load_date: str) -> LoadResult:
    spark = rows.sparkSession
    before = target_or_none(spark, target)
    earlier = [] if before is None else [
        path.rsplit("/", 1)[-1] for path in before.where(F.col(partition_col) == load_date).inputFiles()]
    n_rows = append_counted(rows, target, partition_col, F.count(F.lit(1)).alias("n_rows"))["n_rows"]
    written = spark.table(target).where(F.col(partition_col) == load_date)
    if earlier:  # a second load on the same date
        written = written.where(~F.col("_metadata.file_name").isin(earlier))
    return LoadResult(target, cursor, written, n_rows)


def append_counted(rows: DataFrame, target: str, partition_col: str, *measures: Column) -> dict:
    """Append rows and return ``measures`` of them, taken while they are written.

    The source is read once, so the measures hold for the written rows even if it
    changes meanwhile. A day's changes are spread thinly over every source split;
    rebalancing lets adaptive execution pack them into files of the advisory size.
    """
    seen = Observation()
    # Behind the shuffle, a task that runs again isn't counted twice.
    tables.append_partitioned(rows.hint("rebalance").observe(seen, *measures), target, [partition_col])
    return seen.get


def pending_rows(source: DataFrame, target: DataFrame | None,
                 time_col: str = "modified_time") -> DataFrame:
    """Rows the next incremental load would append, before stamping. Writes nothing."""
    cursor = read_cursor(target, [time_col])
    return source.where(after_cursor(time_col, cursor))


def preview(source: DataFrame, target: DataFrame | None, key: str = "id",
            n: int = 20, time_col: str = "modified_time") -> DataFrame:
    """The ``n`` pending rows with the smallest key, for a person to inspect."""
    return pending_rows(source, target, time_col).orderBy(F.col(key).asc_nulls_last()).limit(n)
