"""Ordered scans over a whole table without a single-partition window.

Count windows, record-by-record watermarks, trigger windows and sessions all need
per-row facts that depend on *every earlier row* in some order: the row's
ordinal, a running sum, the greatest earlier value, the previous value. A plain
``Window.orderBy`` without a partition key moves the whole table into one task,
and ``Window.partitionBy(key)`` puts a hot key (a third of all rows) into one
task. This module computes the same facts in two distributed passes:

1. **Buckets by value.** The first order column is cut into ``num_buckets``
   ranges at approximate quantiles (one small aggregate returns the bounds to the
   driver). Rows go to ``(key, bucket)`` groups, so a hot key is spread over all
   buckets, and equal order values always share a bucket.
2. **Local scan.** Within each ``(key, bucket)`` group a window computes the
   local ordinal, running sums, earlier maxima and previous values.
3. **Prefix over buckets.** A summary with one row per ``(key, bucket)`` (count,
   sums, maxima, last values) gets a prefix over buckets per key. Without keys
   the summary has at most ``num_buckets`` rows, a proven bound, and is
   broadcast; with keys it is joined back by ``(key, bucket)``.

Adding the prefix of earlier buckets to the local values gives exact results for
any partitioning of the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET = "__os_bucket"


def numeric_key(df: DataFrame, col: str) -> Column:
    dtype = df.schema[col].dataType
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(F.col(col).cast("timestamp"))
    if isinstance(dtype, T.DateType):
        return F.unix_date(F.col(col)).cast("bigint")
    return F.col(col).cast("double")


def range_bounds(df: DataFrame, col: str, num_buckets: int, rel_err: float | None = None) -> list[float]:
    """Approximate quantile cut points of ``col`` splitting rows into ``num_buckets``."""
    if num_buckets <= 1:
        return []
    probs = [i / num_buckets for i in range(1, num_buckets)]
    err = rel_err if rel_err is not None else 1.0 / (10 * num_buckets)
    qs = df.select(numeric_key(df, col).alias("_k")).approxQuantile("_k", probs, err)
    return sorted(set(q for q in qs if q is not None))


def bucketize(x: Column, bounds: Sequence[float]) -> Column:
    """Bucket index of ``x``: the number of bounds ``<= x`` (NULL goes to 0).

    Built as a balanced tree of comparisons, so each row costs log2(bounds)
    comparisons inside generated code.
    """
    def tree(lo: int, hi: int) -> Column:
        # Buckets lo..hi; bounds[lo..hi-1] separate them.
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi + 1) // 2
        return F.when(x < F.lit(bounds[mid - 1]), tree(lo, mid - 1)).otherwise(tree(mid, hi))
    if not bounds:
        return F.lit(0)
    return F.when(x.isNull(), F.lit(0)).otherwise(tree(0, len(bounds)))


# Above this many cut points, bucket numbers come from a JVM binary search
# (Bucketizer) instead of an inline comparison tree, which would outgrow the
# size limit of generated code.
INLINE_BOUNDS_LIMIT = 512


def with_bucket(df: DataFrame, key: Column, bounds: Sequence[float], name: str) -> DataFrame:
    """Add bucket numbers of ``key`` under ``bounds`` as column ``name``."""
    if len(bounds) <= INLINE_BOUNDS_LIMIT:
        return df.withColumn(name, bucketize(key, bounds))
    from pyspark.ml.feature import Bucketizer
    tmp = f"{name}__key"
    splits = [float("-inf"), *bounds, float("inf")]
    staged = df.withColumn(tmp, key.cast("double"))
    cut = Bucketizer(splits=splits, inputCol=tmp, outputCol=f"{name}__b", handleInvalid="keep").transform(staged)
    bucket = F.when(F.col(tmp).isNull(), F.lit(0)).otherwise(F.col(f"{name}__b").cast("int"))
    return cut.withColumn(name, bucket).drop(tmp, f"{name}__b")


def default_buckets(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def ordered_scan(df: DataFrame, order: Sequence[str], keys: Sequence[str] = (),
                 cum_sums: Sequence[str] = (), max_before: Sequence[str] = (),
                 previous: Sequence[str] = (), num_buckets: int | None = None,
                 rn_col: str = "_rn", bounds: Sequence[float] | None = None,
                 total_col: str | None = None, per_key: DataFrame | None = None) -> DataFrame:
    """Add per-row scan results in ``order`` within each key (the whole table when
    ``keys`` is empty).

    Added columns:

    * ``rn_col``: ordinal from 1;
    * ``<c>_cum``: running sum of ``c`` including the row (NULL counts as 0);
    * ``<c>_max_before``: greatest ``c`` over strictly earlier rows (NULL if none);
    * ``<c>_prev``: ``c`` of the previous row (NULL for the first);
    * ``total_col``: number of rows of the key, if a name is given;
    * the columns of ``per_key``, a table with one row per key at most (NULL for
      keys that it lacks).

    The last two come through the summary, so rows of a hot key stay spread.

    ``order`` should be unique within a key for ordinals to be deterministic; the
    first order column decides the buckets. Pass ``bounds`` from
    :func:`range_bounds` to reuse cut points across scans of the same rows.
    """
    keys = list(keys)
    nb = num_buckets or default_buckets(df)
    if bounds is None:
        bounds = range_bounds(df, order[0], nb)
    data = with_bucket(df, numeric_key(df, order[0]), bounds, BUCKET)

    local = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    upto = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = local.rowsBetween(Window.unboundedPreceding, -1)
    cols = [F.row_number().over(local).alias("__os_lrn")]
    cols += [F.sum(F.coalesce(F.col(c), F.lit(0))).over(upto).alias(f"__os_lcum_{c}") for c in cum_sums]
    cols += [F.max(c).over(before).alias(f"__os_lmax_{c}") for c in max_before]
    cols += [F.lag(c).over(local).alias(f"__os_lprev_{c}") for c in previous]
    scanned = data.select("*", *cols)

    order_struct = F.struct(*[F.col(c) for c in order])
    summary = data.groupBy(*keys, BUCKET).agg(
        F.count(F.lit(1)).alias("__os_bcnt"),
        *[F.sum(F.coalesce(F.col(c), F.lit(0))).alias(f"__os_bsum_{c}") for c in cum_sums],
        *[F.max(c).alias(f"__os_bmax_{c}") for c in max_before],
        *[F.max_by(F.col(c), order_struct).alias(f"__os_blast_{c}") for c in previous],
    )
    over_buckets = Window.partitionBy(*keys).orderBy(BUCKET)
    earlier = over_buckets.rowsBetween(Window.unboundedPreceding, -1)
    prefix = summary.select(
        *keys, BUCKET,
        F.coalesce(F.sum("__os_bcnt").over(earlier), F.lit(0)).alias("__os_pcnt"),
        *[F.coalesce(F.sum(f"__os_bsum_{c}").over(earlier), F.lit(0)).alias(f"__os_psum_{c}") for c in cum_sums],
        *[F.max(f"__os_bmax_{c}").over(earlier).alias(f"__os_pmax_{c}") for c in max_before],
        *[F.lag(f"__os_blast_{c}").over(over_buckets).alias(f"__os_plast_{c}") for c in previous],
        *([F.sum("__os_bcnt").over(Window.partitionBy(*keys)).alias(total_col)] if total_col else []),
    )
    if per_key is not None:
        extra = per_key.withColumnsRenamed({k: f"__os_key_{k}" for k in keys})
        prefix = prefix.join(extra, [prefix[k].eqNullSafe(extra[f"__os_key_{k}"]) for k in keys], "left") \
            .drop(*[f"__os_key_{k}" for k in keys])
    if keys:
        cond = [scanned[BUCKET] == prefix[BUCKET]] + [scanned[k].eqNullSafe(prefix[k]) for k in keys]
        joined = scanned.join(prefix, cond, "inner").drop(prefix[BUCKET], *[prefix[k] for k in keys])
    else:
        # At most num_buckets rows: a bounded broadcast.
        joined = scanned.join(F.broadcast(prefix), BUCKET, "inner")

    out = joined.withColumn(rn_col, F.col("__os_pcnt") + F.col("__os_lrn"))
    for c in cum_sums:
        out = out.withColumn(f"{c}_cum", F.col(f"__os_psum_{c}") + F.col(f"__os_lcum_{c}"))
    for c in max_before:
        out = out.withColumn(f"{c}_max_before", F.greatest(F.col(f"__os_pmax_{c}"), F.col(f"__os_lmax_{c}")))
    for c in previous:
        out = out.withColumn(f"{c}_prev", F.when(F.col("__os_lrn") == 1, F.col(f"__os_plast_{c}"))
                             .otherwise(F.col(f"__os_lprev_{c}")))
    return out.drop(*[c for c in out.columns if c.startswith("__os_")])


def row_numbers(df: DataFrame, order: Sequence[str], keys: Sequence[str] = (),
                num_buckets: int | None = None, rn_col: str = "rn") -> DataFrame:
    """Ordinal from 1 in ``order`` within each key, computed without a global window."""
    return ordered_scan(df, order, keys, num_buckets=num_buckets, rn_col=rn_col)
