"""Approximate counts with stated error bounds.

All three are mergeable aggregates: each task builds a small sketch of its rows,
and only sketches cross the shuffle, so a hot user or a busy hour costs the same
as any other group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstar.functions.dates import utc_day_key


def hourly_distinct(df: DataFrame, time_col: str, id_col: str, rsd: float = 0.01) -> DataFrame:
    """Per hourly window: exact ``n_events`` and HyperLogLog++ ``approx_users``.

    With ``rsd=0.01`` the sketch has 2^14 registers; small counts fall in its
    linear-counting range and come out exact or off by one.
    """
    w = F.window(F.col(time_col), "1 hour")
    return (df.where(F.col(time_col).isNotNull())
            .groupBy(w.start.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("n_events"),
                 F.approx_count_distinct(id_col, rsd).alias("approx_users")))


def daily_quantiles(df: DataFrame, time_col: str, value: Column, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day: exact ``n`` and approximate median and 95th percentile.

    ``percentile_approx`` returns a value of the day's data whose rank is within
    ``n / accuracy`` of the exact rank.
    """
    rows = df.select(utc_day_key(F.col(time_col)).alias("day"), value.alias("_x")) \
        .where(F.col("day").isNotNull() & F.col("_x").isNotNull())
    q = F.percentile_approx("_x", [0.5, 0.95], accuracy)
    return (rows.groupBy("day").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("day", "n", F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p95")))


def heavy_hitters(df: DataFrame, group: Column, key: Column, share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of their group's rows, with their counts.

    Counting per (group, key) is a mergeable partial aggregate; the group total
    counts rows with a NULL key too. Output: ``day``, ``user_key``,
    ``approx_records`` and ``day_records``. The counts here are exact, which is
    inside any stated error.
    """
    rows = df.select(group.alias("day"), key.alias("user_key"))
    per_key = rows.groupBy("day", "user_key").agg(F.count(F.lit(1)).alias("approx_records"))
    totals = per_key.groupBy("day").agg(F.sum("approx_records").alias("day_records"))
    return (per_key.where(F.col("user_key").isNotNull())
            .join(totals, "day")
            .where(F.col("approx_records") >= F.col("day_records") * F.lit(share)))


def top_n_per_window(df: DataFrame, time_col: str, size: str, item: str, n: int = 3) -> DataFrame:
    """Per time window, the ``n`` items with most rows; ties by item text ascending.

    Counting is a partial aggregate per (window, item); only those counts are
    ranked, so a window's raw rows never meet in one task.
    """
    from pyspark.sql import Window
    counts = (df.where(F.col(time_col).isNotNull())
              .groupBy(F.window(F.col(time_col), size).start.alias("window_start"), item)
              .agg(F.count(F.lit(1)).alias("views")))
    w = Window.partitionBy("window_start").orderBy(F.col("views").desc(), F.col(item).asc())
    return (counts.withColumn("page_rank", F.row_number().over(w))
            .where(F.col("page_rank") <= n)
            .select("window_start", "page_rank", F.col(item).alias("page"), "views"))
