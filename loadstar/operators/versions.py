"""Latest versions of keyed rows in append-only warehouse tables.

Incremental loads append a new version of a changed row and reruns append exact
repeats. The current state keeps, per key, the version with the greatest change
day, then the greatest load date, then the row that sorts first over all columns
(NULL first), so the choice is total and repeatable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadstar.operators.ingest import LOAD_DATE_COL, stamp
from loadstar.sources import tables


def latest_versions(df: DataFrame, key: str = "id", time_col: str = "modified_time",
                    load_col: str = LOAD_DATE_COL) -> DataFrame:
    """One row per key: the latest version under the order described above."""
    order = [F.col(time_col).desc_nulls_last(), F.col(load_col).desc_nulls_last()]
    order += [F.col(c).asc_nulls_first() for c in df.columns]
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_v", F.row_number().over(w)).where(F.col("_v") == 1).drop("_v")


def _pick(a: Column, b: Column, rank_a: Column, rank_b: Column) -> Column:
    """Choose between two versions of a key: the greater rank (change day, then
    load date, NULL lowest), then the smaller row; either side may be absent."""
    return (F.when(a.isNull(), b).when(b.isNull(), a)
             .when(rank_b > rank_a, b).when(rank_a > rank_b, a)
             .when(b < a, b).otherwise(a))


def merge_latest(current: DataFrame, updates: DataFrame, load_date: str, target: str,
                 key: str = "id", time_col: str = "modified_time", load_col: str = LOAD_DATE_COL,
                 current_is_state: bool = False, buckets: int | None = None) -> DataFrame:
    """Upsert source rows into a current-state table with one version per key.

    Candidates are every row of ``current`` and every update with a change day,
    stamped ``load_date``. ``current`` is either history with several versions
    per key, or (``current_is_state``) an earlier result of this merge with one
    row per key. The result is stored in ``buckets`` buckets of ``key`` (the
    session's shuffle partitions by default). When ``current`` is such a
    bucketed state table, the merge joins it bucket by bucket: only the updates
    are shuffled, so a daily merge costs a scan of the state plus the day's
    changes. The table is replaced by a staging write and swap, so ``current``
    may be the target itself. Running it again with the same inputs gives the
    same table.
    """
    spark = current.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    merged = merged_versions(current, updates, load_date, key, time_col, load_col, current_is_state)
    tables.overwrite_table(merged, target, bucket_by=(n, key))
    return spark.table(target)


def merged_versions(current: DataFrame, updates: DataFrame, load_date: str, key: str = "id",
                    time_col: str = "modified_time", load_col: str = LOAD_DATE_COL,
                    current_is_state: bool = False) -> DataFrame:
    """The rows :func:`merge_latest` writes, without writing them."""
    cols = current.columns
    fresh = latest_versions(stamp(updates.where(F.col(time_col).isNotNull()), load_date).select(*cols),
                            key, time_col, load_col)
    state = current if current_is_state else latest_versions(current, key, time_col, load_col)
    a = state.select(key, F.struct(*cols).alias("_a"))
    b = fresh.select(key, F.struct(*cols).alias("_b"))

    def rank(side: str) -> Column:
        return F.struct(F.col(f"{side}.{time_col}"), F.col(f"{side}.{load_col}"))

    merged = (a.join(b, key, "full_outer")
              .select(_pick(F.col("_a"), F.col("_b"), rank("_a"), rank("_b")).alias("_r"))
              .select("_r.*"))
    return merged


def partition_summary(df: DataFrame, part_col: str = LOAD_DATE_COL, key: str = "id",
                      time_col: str = "modified_time") -> DataFrame:
    """Per load date: stored rows, distinct keys and range of change days."""
    return df.groupBy(part_col).agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct(key).alias("n_ids"),
        F.min(time_col).alias("min_time"), F.max(time_col).alias("max_time"))


def load_gaps(source: DataFrame, target: DataFrame, cursor: str | None, key: str = "id",
              time_col: str = "modified_time") -> DataFrame:
    """Source rows the target should hold by its cursor but does not.

    A row qualifies when its change day is at most the cursor and no target row
    has the same key and change day; ``in_target`` tells whether the key is there
    at all (an older version). Typical cause: changes on the cursor's own day,
    which a strict day-level cursor never takes.
    """
    if cursor is None:
        return (source.limit(0).select(key, time_col, F.lit(None).cast("string").alias("cursor"),
                                       F.lit(False).alias("in_target")))
    due = source.where(F.col(time_col).isNotNull() & (F.col(time_col) <= F.lit(cursor))).select(key, time_col)
    # One pass over the history: per key, the set of change days it holds (a
    # key's distinct days are few, and the set merges map-side).
    held = target.groupBy(key).agg(F.collect_set(time_col).alias("_days"))
    return (due.join(held, key, "left")
            .where(F.col("_days").isNull() | ~F.array_contains(F.col("_days"), F.col(time_col)))
            .select(key, time_col, F.lit(cursor).alias("cursor"), F.col("_days").isNotNull().alias("in_target")))


def version_history(current: DataFrame, updates: DataFrame, load_date: str, key: str = "id",
                    time_col: str = "modified_time", load_col: str = LOAD_DATE_COL) -> DataFrame:
    """Every version of every key with ``valid_to``, the change day that ended it.

    Candidates are those of :func:`merge_latest`. Rows with one key and change day are
    one version, and of these the latest load is kept (then the row that sorts first).
    A version without a change day comes first. The last version has no ``valid_to``.
    """
    fresh = stamp(updates.where(F.col(time_col).isNotNull()), load_date, load_col)
    candidates = current.unionByName(fresh.select(*current.columns))
    one_each = Window.partitionBy(key, time_col).orderBy(
        F.col(load_col).desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in current.columns])
    # Repeats are dropped before the rows of a key meet, so few are left of a hot one.
    kept = candidates.withColumn("_v", F.row_number().over(one_each)).where(F.col("_v") == 1).drop("_v")
    by_time = Window.partitionBy(key).orderBy(F.col(time_col).asc_nulls_first())
    return kept.withColumn("valid_to", F.lead(time_col).over(by_time))


def order_lines_wide(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """The latest version of each order line beside the latest version of its order.

    They meet on ``order_sn`` as it is written. If several orders share it, the one with
    the smallest id counts; a line without an order has NULL in the order's columns.
    """
    order_cols = ("customer_id", "city", "order_status", "create_time")
    by_sn = (latest_versions(orders).where(F.col("order_sn").isNotNull()).groupBy("order_sn")
             .agg(F.min(F.struct(F.col("id").alias("order_id"), *order_cols)).alias("_o")))
    return (latest_versions(lines).join(by_sn, "order_sn", "left")
            .select(F.col("id").alias("line_id"), "order_sn", "product_id", "product_name", "product_cnt",
                    "product_price", (F.col("product_cnt") * F.col("product_price")).alias("line_amount"),
                    "_o.order_id", *[f"_o.{c}" for c in order_cols]))
