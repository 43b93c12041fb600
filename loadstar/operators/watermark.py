"""Record-by-record watermarks on a finished stream.

A bounded out-of-orderness watermark trails the greatest event time seen so far
by a fixed delay. Evaluated after every record (the strictest schedule), a record
is late when its window has already closed: ``window_end <= max(event time of
all earlier records) - delay``. Records without an event time are left out and do
not move the watermark. The running maximum comes from a distributed ordered
scan, so no task holds the whole stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadstar.operators.sequence import ordered_scan
from loadstar.operators.windows import interval_micros, qty_totals, time_windows


def flag_late(df: DataFrame, time_col: str, order_col: str, size: str, delay: str,
              num_buckets: int | None = None) -> DataFrame:
    """Add ``window_start``, ``window_end``, ``watermark`` and ``late`` to rows with a time.

    The first record is never late. All records are kept, so late ones stay
    available for inspection.
    """
    rows = df.where(F.col(time_col).isNotNull())
    scanned = ordered_scan(rows, [order_col], max_before=[time_col], num_buckets=num_buckets)
    delay_us = interval_micros(delay)
    w = F.window(F.col(time_col), size)
    wm = F.col(f"{time_col}_max_before") - F.expr(f"INTERVAL {delay_us} MICROSECONDS")
    return (scanned
            .withColumn("window_start", w.start)
            .withColumn("window_end", w.end)
            .withColumn("watermark", wm)
            .withColumn("late", F.coalesce(F.col("window_end") <= F.col("watermark"), F.lit(False)))
            .drop(f"{time_col}_max_before", "_rn"))


def watermark_window_totals(df: DataFrame, time_col: str, order_col: str, size: str,
                            delay: str, qty: str = "qty", num_buckets: int | None = None) -> DataFrame:
    """Window totals of on-time records; every window is emitted at end of input."""
    kept = flag_late(df, time_col, order_col, size, delay, num_buckets).where(~F.col("late"))
    return time_windows(kept.drop("window_start", "window_end", "watermark", "late"),
                        time_col, size, aggs=qty_totals(qty))
