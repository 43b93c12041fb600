"""Properties of loads and ordered scans over generated inputs."""

import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from loadstar.operators import ingest, windows
from loadstar.operators.sequence import ordered_scan
from loadstar.plans.warehouse import fresh_database

DAYS = st.sampled_from(["20241101", "20241105", "20241109", "20241110", "20241118", "2024-11-03", None])


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 3), DAYS), min_size=0, max_size=40),
       st.sampled_from(["20241105", "20241110"]))
def test_snapshot_plus_increment_covers_the_source(spark, rows, cutoff):
    src = spark.createDataFrame([(i, k, d) for i, (k, d) in enumerate(rows)], "id long, k int, modified_time string")
    db = fresh_database(spark, "prop")
    snapshot_rows = ingest.snapshot_load(src, f"{db}.t", cutoff).count()
    inc = ingest.incremental_load(src, f"{db}.t", "20241120")
    rerun = ingest.incremental_load(src, f"{db}.t", "20241121")
    assert rerun.n_rows == 0
    # With an unchanged source, snapshot plus increment hold every row with a change day once.
    target = spark.table(f"{db}.t").drop("etl_date")
    with_day = src.where(F.col("modified_time").isNotNull())
    assert snapshot_rows + inc.n_rows == with_day.count()
    assert target.exceptAll(with_day).isEmpty() and with_day.exceptAll(target).isEmpty()


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(-5, 5)), min_size=1, max_size=60),
       st.integers(1, 6), st.integers(1, 4), st.integers(1, 5))
def test_count_windows_match_brute_force(spark, rows, size, slide, parts):
    df = spark.createDataFrame([(i * 10, k, q) for i, (k, q) in enumerate(rows)], "seq long, shop long, qty int") \
        .repartition(parts)
    got = sorted(tuple(r) for r in windows.count_windows(df, ["seq"], size, slide, keys=["shop"],
                                                          num_buckets=3).collect())
    want = []
    for shop in sorted({k for k, _ in rows}):
        seqs = [(i * 10, q) for i, (k, q) in enumerate(rows) if k == shop]
        n = len(seqs)
        k = 1
        while k * slide <= n:
            members = seqs[max(1, k * slide - size + 1) - 1:k * slide]
            if not (slide == size and len(members) < size):
                want.append((shop, k, members[0][0], members[-1][0], len(members), sum(q for _, q in members)))
            k += 1
    assert got == sorted(want)


def test_ordered_scan_ignores_input_partitioning(spark):
    base = spark.range(0, 500).select((F.col("id") * 7 % 500).alias("seq"), (F.col("id") % 3).alias("k"))
    w = Window.partitionBy("k").orderBy("seq")
    want = sorted(tuple(r) for r in base.select("seq", F.row_number().over(w)).collect())
    for parts in (1, 7):
        got = ordered_scan(base.repartition(parts), ["seq"], ["k"], num_buckets=5).select("seq", "_rn")
        assert sorted(tuple(r) for r in got.collect()) == want
