"""Time, session, count and trigger windows over whole tables.

Time windows are half-open and aligned to the epoch, computed with Spark's
``window`` grouping so partial aggregates are merged after the shuffle. Count,
trigger and session windows depend on arrival order; they use
:mod:`loadstar.operators.sequence` to number rows or carry running values
without moving the table into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadstar.operators.sequence import BUCKET, default_buckets, ordered_scan, range_bounds, with_bucket


def interval_micros(text: str) -> int:
    """Microseconds in an interval text such as ``'5 seconds'`` or ``'1 hour'``."""
    n, unit = text.split()
    unit = unit.lower().rstrip("s")
    scale = {"microsecond": 1, "millisecond": 1_000, "second": 1_000_000,
             "minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}[unit]
    return int(float(n) * scale)


def time_windows(df: DataFrame, time_col: str, size: str, slide: str | None = None,
                 keys: Sequence[str] = (), aggs: Sequence[Column] = ()) -> DataFrame:
    """Aggregate per (key, window): ``window_start``, ``window_end`` and ``aggs``.

    Rows with a NULL time are ignored. With ``slide`` the windows overlap and a
    row counts in ``size / slide`` windows. Only windows holding a row appear.
    """
    w = F.window(F.col(time_col), size, slide) if slide else F.window(F.col(time_col), size)
    grouped = (df.where(F.col(time_col).isNotNull())
               .groupBy(*keys, w.alias("w"))
               .agg(*aggs))
    rest = [c for c in grouped.columns if c not in (*keys, "w")]
    return grouped.select(*keys, F.col("w.start").alias("window_start"),
                          F.col("w.end").alias("window_end"), *rest)


def qty_totals(qty: str = "qty") -> list[Column]:
    return [F.sum(F.col(qty)).cast("bigint").alias("total_qty"),
            F.count(F.lit(1)).alias("n_rows")]


def count_windows(df: DataFrame, order: Sequence[str], size: int, slide: int | None = None,
                  keys: Sequence[str] = (), value: str = "qty", total_name: str = "total_qty",
                  full_only: bool = True, num_buckets: int | None = None) -> DataFrame:
    """Windows of ``size`` consecutive rows, a new one every ``slide`` rows.

    Rows are numbered ``i`` from 1 per key in ``order``. Window ``k`` holds rows
    ``max(1, k*slide - size + 1)`` to ``k*slide`` and exists while
    ``k*slide <= N``; with ``slide == size`` (tumbling) the windows are disjoint.
    With ``full_only`` a tumbling window shorter than ``size`` (the tail) is not
    emitted. Output: keys, ``window_no``, ``first_seq``, ``last_seq``, ``n_rows``
    and the sum of ``value``.
    """
    slide = slide or size
    if slide != size:
        return _sliding_count_windows(df, order, size, slide, keys, value, total_name, num_buckets)
    first = order[0]
    numbered = ordered_scan(df, order, keys, num_buckets=num_buckets, rn_col="_i")
    members = numbered.withColumn("window_no", F.floor((F.col("_i") - 1) / size).cast("bigint") + 1)
    out = members.groupBy(*keys, "window_no").agg(
        F.min(first).alias("first_seq"), F.max(first).alias("last_seq"),
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.col(value)).cast("bigint").alias(total_name))
    return out.where(F.col("n_rows") == size) if full_only else out


def _sliding_count_windows(df: DataFrame, order: Sequence[str], size: int, slide: int,
                             keys: Sequence[str], value: str, total_name: str,
                             num_buckets: int | None) -> DataFrame:
    """Sliding count windows from running sums: a window ending at row ``e``
    totals ``cum(e) - cum(s - 1)`` with ``s = max(1, e - size + 1)``. One
    equi-join of window ends with window starts; no row is copied."""
    first = order[0]
    flagged = df.withColumn("_nn", F.col(value).isNotNull().cast("int"))
    numbered = ordered_scan(flagged, order, keys, cum_sums=[value, "_nn"], num_buckets=num_buckets,
                            rn_col="_i").checkpoint(eager=True)
    ends = (numbered.where(F.col("_i") % slide == 0)
            .select(*keys, F.col("_i").alias("_e"), F.col(first).alias("last_seq"),
                    F.col(f"{value}_cum").alias("_cum_e"), F.col("_nn_cum").alias("_nn_e"))
            .withColumn("_s", F.greatest(F.lit(1).cast("bigint"), F.col("_e") - size + 1)))
    starts = numbered.select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.col("_i").alias("_s2"),
                             F.col(first).alias("first_seq"),
                             (F.col(f"{value}_cum") - F.coalesce(F.col(value), F.lit(0))).alias("_cum_b"),
                             (F.col("_nn_cum") - F.col("_nn")).alias("_nn_b"))
    cond = [ends["_s"] == starts["_s2"]] + [ends[k].eqNullSafe(starts[f"_k_{k}"]) for k in keys]
    joined = ends.join(starts, cond, "inner")
    total = F.when(F.col("_nn_e") > F.col("_nn_b"), F.col("_cum_e") - F.col("_cum_b"))
    return joined.select(*keys, (F.col("_e") / slide).cast("bigint").alias("window_no"), "first_seq", "last_seq",
                         (F.col("_e") - F.col("_s") + 1).alias("n_rows"),
                         total.cast("bigint").alias(total_name))


def count_window_members(df: DataFrame, order: Sequence[str], size: int,
                         keys: Sequence[str] = (), num_buckets: int | None = None) -> DataFrame:
    """Every row of every full tumbling count window, tagged with ``window_no``.

    A final window with fewer than ``size`` rows gives nothing.
    """
    numbered = ordered_scan(df, order, keys, num_buckets=num_buckets, rn_col="_i", total_col="_n")
    tagged = numbered.withColumn("window_no", F.floor((F.col("_i") - 1) / size).cast("bigint") + 1)
    return tagged.where(F.col("window_no") * size <= F.col("_n")).drop("_i", "_n")


def trigger_windows(df: DataFrame, order: Sequence[str], keys: Sequence[str], fires: Column,
                    value: str = "qty", num_buckets: int | None = None) -> DataFrame:
    """One open-ended window per key that emits and clears when ``fires`` is true.

    A firing row closes the window holding every row since the key's previous
    firing, itself included. Rows after the last firing stay pending and are not
    emitted. Output: keys, ``fire_seq`` (the firing row's first order value),
    ``n_rows``, ``total_qty``.
    """
    first = order[0]
    flagged = df.withColumn("_fire", F.when(fires, 1).otherwise(0))
    scanned = ordered_scan(flagged, order, keys, cum_sums=["_fire"], num_buckets=num_buckets)
    # Firings strictly before this row: the index of the window the row is in.
    grouped = scanned.withColumn("_g", F.col("_fire_cum") - F.col("_fire"))
    out = grouped.groupBy(*keys, "_g").agg(
        F.max(F.when(F.col("_fire") == 1, F.col(first))).alias("fire_seq"),
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.col(value)).cast("bigint").alias("total_qty"))
    return out.where(F.col("fire_seq").isNotNull()).drop("_g")


def sessions(df: DataFrame, time_col: str, gap: str, keys: Sequence[str] = (),
             aggs: Sequence[Column] = (), num_buckets: int | None = None) -> DataFrame:
    """Activity sessions: a row joins the current session when its time is at most
    ``gap`` after the previous row's time (exactly ``gap`` apart still joins).

    Output per session: keys, ``session_start``, ``session_end`` (latest time +
    gap), ``n_rows`` and ``aggs``. Sessions of one key never overlap.

    One distributed pass: rows are cut into time buckets per key (so a hot key
    is spread out); a window marks session starts inside each bucket, treating a
    bucket's first row as a start; a per-bucket summary (first and last time,
    number of starts) then decides whether that first row really starts a
    session, given the previous bucket's last time, and gives each bucket the
    number of sessions before it.
    """
    keys = list(keys)
    gap_us = interval_micros(gap)
    rows = df.where(F.col(time_col).isNotNull())
    nb = num_buckets or default_buckets(rows)
    bounds = range_bounds(rows, time_col, nb)
    t = F.unix_micros(F.col(time_col).cast("timestamp"))
    # As fields of a struct, NULL keys equal each other, in windows and in the join.
    key = [F.struct(*keys).alias("_key")] if keys else []
    data = with_bucket(rows, t, bounds, BUCKET).select("*", t.alias("_t"), *key)
    by = ["_key"] if keys else []
    local = Window.partitionBy(*by, BUCKET).orderBy("_t")
    prev = F.lag("_t").over(local)
    marked = (data.withColumn("_start", F.when(prev.isNull() | (F.col("_t") - prev > gap_us), 1).otherwise(0))
              .withColumn("_lcum", F.sum("_start").over(local.rowsBetween(Window.unboundedPreceding, 0))))
    summary = marked.groupBy(*by, BUCKET).agg(
        F.min("_t").alias("_first"), F.max("_t").alias("_last"), F.sum("_start").alias("_starts"))
    by_bucket = Window.partitionBy(*by).orderBy(BUCKET)
    prev_last = F.lag("_last").over(by_bucket)
    real = F.when(prev_last.isNull() | (F.col("_first") - prev_last > gap_us), 1).otherwise(0)
    fixed = (summary.withColumn("_real", real)
             .withColumn("_corr", F.col("_starts") - 1 + F.col("_real"))
             .withColumn("_off", F.coalesce(
                 F.sum("_corr").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
             .select(*by, BUCKET, "_real", "_off"))
    # With keys the summary grows with the table, so it must not be broadcast; without
    # them it has at most one row per bucket.
    joined = marked.join(fixed.hint("merge") if keys else F.broadcast(fixed), [*by, BUCKET], "inner")
    numbered = joined.withColumn("_sid", F.col("_off") + F.col("_lcum") - 1 + F.col("_real"))
    out = numbered.groupBy(*keys, "_sid").agg(
        F.min(time_col).alias("session_start"),
        (F.max(time_col) + F.expr(f"INTERVAL {gap_us} MICROSECONDS")).alias("session_end"),
        F.count(F.lit(1)).alias("n_rows"), *aggs)
    return out.drop("_sid")


def largest_per_window(df: DataFrame, time_col: str, size: str, by: str, tie: str,
                       carry: Sequence[str]) -> DataFrame:
    """Fold each time window to its record with the greatest ``by``; ties go to
    the smallest ``tie``. A mergeable ``max`` over a struct, so it pre-aggregates
    before the shuffle."""
    best = F.max(F.struct(F.col(by).alias("_by"), (-F.col(tie)).alias("_neg_tie"),
                          *[F.col(c).alias(c) for c in carry], F.col(tie).alias("_tie")))
    grouped = time_windows(df, time_col, size, aggs=[best.alias("_best")])
    return grouped.select("window_start", F.col("_best._tie").alias(tie),
                          *[F.col(f"_best.{c}").alias(c) for c in carry if c != tie])
