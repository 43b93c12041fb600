"""Operators on small hand-built inputs with known answers."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from loadstar.functions import json as J
from loadstar.functions import text
from loadstar.operators import ingest, partitions, watermark, windows
from loadstar.operators.sequence import ordered_scan
from loadstar.plans.warehouse import fresh_database

EPOCH = dt.datetime(1970, 1, 1)


def values_0_to_9(spark):
    rows = [(i, i, EPOCH + dt.timedelta(seconds=i)) for i in range(10)]
    return spark.createDataFrame(rows, "seq long, qty int, ts timestamp")


def totals(df, col="total_qty", order="window_no"):
    return [r[col] for r in df.orderBy(order).collect()]


def test_time_windows_over_0_to_9(spark):
    df = values_0_to_9(spark)
    assert totals(windows.time_windows(df, "ts", "5 seconds", aggs=windows.qty_totals()),
                  order="window_start") == [10, 35]
    assert totals(windows.time_windows(df, "ts", "1 second", aggs=windows.qty_totals()),
                  order="window_start") == list(range(10))
    assert totals(windows.time_windows(df, "ts", "10 seconds", "2 seconds", aggs=windows.qty_totals()),
                  order="window_start") == [1, 6, 15, 28, 45, 44, 39, 30, 17]


def test_count_windows_over_0_to_9(spark):
    df = values_0_to_9(spark)
    assert totals(windows.count_windows(df, ["seq"], 2)) == [1, 5, 9, 13, 17]
    assert totals(windows.count_windows(df, ["seq"], 5)) == [10, 35]
    assert totals(windows.count_windows(df, ["seq"], 3)) == [3, 12, 21]
    assert totals(windows.count_windows(df, ["seq"], 2, 1)) == [0, 1, 3, 5, 7, 9, 11, 13, 15, 17]
    assert totals(windows.count_windows(df, ["seq"], 2, 3)) == [3, 9, 15]
    members = windows.count_window_members(df, ["seq"], 5).orderBy("seq").collect()
    assert [(r.seq, r.window_no) for r in members] == [(i, i // 5 + 1) for i in range(10)]


def test_sessions_split_by_gap(spark):
    rows = [(i, 1, EPOCH + dt.timedelta(seconds=s)) for i, s in enumerate([0, 10, 21])]
    df = spark.createDataFrame(rows, "seq long, qty int, ts timestamp")
    out = windows.sessions(df, "ts", "10 seconds").orderBy("session_start").collect()
    assert [r.n_rows for r in out] == [2, 1]
    assert out[0].session_end == EPOCH + dt.timedelta(seconds=20)


def test_trigger_windows(spark):
    # Made-up order stream of one shop: a settle fires, trailing rows stay pending.
    rows = [(1, 7, "order", 1), (2, 7, "settle", 2), (3, 7, "order", 4), (4, 7, "Settle", 8),
            (5, 7, "settle", 16), (6, 7, "order", 32), (7, 8, "settle", 64)]
    df = spark.createDataFrame(rows, "seq long, shop_id long, event_type string, qty int")
    out = windows.trigger_windows(df, ["seq"], ["shop_id"], F.col("event_type") == "settle")
    got = sorted((r.shop_id, r.fire_seq, r.n_rows, r.total_qty) for r in out.collect())
    assert got == [(7, 2, 2, 3), (7, 5, 3, 28), (8, 7, 1, 64)]


def test_late_flags_record_by_record(spark):
    rows = [(i, 1, EPOCH + dt.timedelta(seconds=s)) for i, s in enumerate([1, 7, 3, 100])]
    df = spark.createDataFrame(rows, "seq long, qty int, event_ts timestamp")
    out = watermark.flag_late(df, "event_ts", "seq", "5 seconds", "2 seconds").orderBy("seq").collect()
    assert [r.late for r in out] == [False, False, True, False]
    rows = [(i, 1, EPOCH + dt.timedelta(seconds=s)) for i, s in enumerate([1, 7, 8, 3, 100])]
    df = spark.createDataFrame(rows, "seq long, qty int, event_ts timestamp")
    kept = watermark.watermark_window_totals(df, "event_ts", "seq", "5 seconds", "2 seconds")
    assert totals(kept, "total_qty", "window_start")[0] == 1


def test_ordered_scan_spreads_a_hot_key(spark):
    # One key holds most rows; nulls and repeated values appear in the summed column.
    rows = [(i, 0 if i % 3 else i % 7, None if i % 11 == 0 else i % 5) for i in range(3000)]
    df = spark.createDataFrame(rows, "seq long, k long, v long")
    out = ordered_scan(df, ["seq"], ["k"], cum_sums=["v"], max_before=["v"], previous=["seq"], num_buckets=16)
    w = Window.partitionBy("k").orderBy("seq")
    ref = df.select("seq", F.row_number().over(w).alias("rn"),
                    F.sum(F.coalesce("v", F.lit(0))).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("c"),
                    F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("m"),
                    F.lag("seq").over(w).alias("p"))
    j = out.join(ref, "seq")
    assert j.count() == 3000
    bad = j.where((F.col("_rn") != F.col("rn")) | (F.col("v_cum") != F.col("c")) |
                  ~F.col("v_max_before").eqNullSafe(F.col("m")) | ~F.col("seq_prev").eqNullSafe(F.col("p")))
    assert bad.count() == 0


def test_delimited_lines(spark):
    # Made-up landing lines covering the lenient parsing rules.
    lines = ["1\tzs\tbj", "x\tls\t\\N", "3\tww", '4\t\t"q"\textra', "", "5\r", "+6\tn\tl\r", "99999999999\ta\tb"]
    df = spark.createDataFrame([(f"/landing/day=20241106/hour=08/f.tsv", i, s) for i, s in enumerate(lines)],
                               "file_path string, line_no long, line string")
    out = partitions.landing_rows(df, ("day", "hour")).collect()
    got = [(r.id, r.name, r.location) for r in out]
    assert got == [(1, "zs", "bj"), (None, "ls", None), (3, "ww", None), (4, "", '"q"'),
                   (None, None, None), (None, None, None), (6, "n", "l\r"), (None, "a", "b")]
    assert {(r.day, r.hour) for r in out} == {("20241106", "08")}
    strict = partitions.strict_lines(df).orderBy("line_no").collect()
    assert [r.status for r in strict] == ["ok", "bad_id", "field_count", "field_count", "empty",
                                          "field_count", "ok", "bad_id"]


def test_json_rules(spark):
    # Made-up log payloads: strings, numbers, containers, nulls and broken text.
    rows = ['{"event":"a\\u00e9","user_id":"42","ts":17,"amount":12.5,"device":{"os":"ios"}}',
            '{"event":{"x":1},"user_id":4.5,"ts":"1x","amount":"9.90","device":[1]}',
            '{"event":null,"user_id":-3}', '["event"]', '"plain"', '{"event":"a"', 'null']
    df = spark.createDataFrame([(r,) for r in rows], "value string").withColumn("_v", J.parse(F.col("value")))
    v = F.col("_v")
    out = df.select(J.text_at(v, "event").alias("e"), J.text_at(v, "device.os").alias("os"),
                    J.text_at(v, "amount").alias("amount"), J.int_at(v, "user_id").alias("u"),
                    J.int_at(v, "ts").alias("ts"), J.text_at(v, "$").alias("root")).collect()
    assert [tuple(r) for r in out] == [
        ("aé", "ios", "12.5", 42, 17, ""),
        ("", None, "9.90", None, None, ""),
        (None, None, None, -3, None, ""),
        (None, None, None, None, None, ""),
        (None, None, None, None, None, "plain"),
        (None, None, None, None, None, None),
        (None, None, None, None, None, None),
    ]


def test_cursor_rules(spark):
    db = fresh_database(spark, "cursor_test")
    src = spark.createDataFrame([(1, "20241109"), (2, "20241110"), (3, None)], "id long, modified_time string")
    # Empty target: every row with a change day loads.
    first = ingest.incremental_load(src, f"{db}.t", "20241111")
    assert first.cursor is None and first.n_rows == 2
    again = ingest.incremental_load(src, f"{db}.t", "20241112")
    assert again.cursor == "20241110" and again.n_rows == 0
    # Strict bound: a row on the cursor's own day is not taken.
    ingest.snapshot_load(src, f"{db}.s", "20241110")
    r = ingest.incremental_load(src, f"{db}.s", "20241118")
    assert r.cursor == "20241109" and [x.id for x in r.rows.collect()] == [2]
    assert {x.etl_date for x in spark.table(f"{db}.s").collect()} == {"20241110", "20241118"}


def test_three_column_bounds(spark):
    db = fresh_database(spark, "coupon_test")
    cols = "id long, get_time string, used_time string, pay_time string"
    target = spark.createDataFrame([(0, "20241101", "20241105", "20241109")], cols)
    ingest.snapshot_load(target, f"{db}.c", "20241110", ("get_time", "used_time", "pay_time"))
    src = spark.createDataFrame([(1, "20241109", "20241109", "20241109"), (2, "20241110", "20241112", "20241118"),
                                 (3, "20241108", "20241112", "20241112"), (4, "20241110", "20241112", "20241119"),
                                 (5, "20241110", None, "20241112")], cols)
    r = ingest.incremental_load_columns(src, f"{db}.c", "20241118")
    assert r.cursor == "20241109" and sorted(x.id for x in r.rows.collect()) == [1, 2]
    db2 = fresh_database(spark, "coupon_test")
    ingest.snapshot_load(target, f"{db2}.c", "20241110", ("get_time", "used_time", "pay_time"))
    any_col = ingest.incremental_load_columns(src, f"{db2}.c", "20241118", any_column=True)
    assert sorted(x.id for x in any_col.rows.collect()) == [2, 3, 5]


def test_partition_rewrite_keeps_other_partitions(spark):
    db = fresh_database(spark, "part_test")
    rows = [(1, "a", "p1"), (1, "a", "p1"), (2, "b", "p1"), (1, "a", "p2"), (1, "a", "p2")]
    df = spark.createDataFrame(rows, "id long, name string, etl_date string")
    table = f"{db}.t"
    df.write.partitionBy("etl_date").saveAsTable(table)
    partitions.copy_partition(spark, table, {"etl_date": "p1"}, {"etl_date": "p1"}, dedupe=True)
    got = sorted(tuple(r) for r in spark.table(table).collect())
    assert got == [(1, "a", "p1"), (1, "a", "p2"), (1, "a", "p2"), (2, "b", "p1")]
    partitions.copy_partition(spark, table, {"etl_date": "none"}, {"etl_date": "p2"})
    assert spark.table(table).where("etl_date = 'p2'").count() == 0


def test_ordered_scan_with_many_buckets(spark):
    # Enough buckets to take the binary-search path for bucket numbers.
    rows = [(i * 3, i % 4) for i in range(4000)]
    df = spark.createDataFrame(rows, "seq long, k long")
    out = ordered_scan(df, ["seq"], ["k"], num_buckets=900)
    w = Window.partitionBy("k").orderBy("seq")
    ref = df.select("seq", F.row_number().over(w).alias("rn"))
    assert out.join(ref, "seq").where(F.col("_rn") != F.col("rn")).count() == 0
    assert out.count() == 4000


def test_long_sliding_count_windows_from_running_sums(spark):
    # Made-up stream with NULL quantities; windows of 20 rows every 2 rows.
    rows = [(i * 5, i % 2, None if i % 9 == 0 else i % 13) for i in range(1, 121)]
    df = spark.createDataFrame(rows, "seq long, k long, qty int")
    got = sorted(tuple(r) for r in windows.count_windows(df, ["seq"], 20, 2, keys=["k"], num_buckets=4).collect())
    want = []
    for key in (0, 1):
        seq = [(s, q) for s, k, q in rows if k == key]
        for e in range(2, len(seq) + 1, 2):
            members = seq[max(1, e - 20 + 1) - 1:e]
            vals = [q for _, q in members if q is not None]
            want.append((key, e // 2, members[0][0], members[-1][0], len(members), sum(vals) if vals else None))
    assert got == sorted(want)


def test_sessions_across_many_buckets(spark):
    import random
    rnd = random.Random(5)
    # Made-up activity: one key holds most rows; gaps straddle the session gap.
    rows = []
    for i in range(1500):
        k = 0 if i % 4 else rnd.randint(1, 5)
        rows.append((k, EPOCH + dt.timedelta(seconds=i * 7 + rnd.choice([0, 3, 25, 60, 61]))))
    df = spark.createDataFrame(rows, "k long, ts timestamp")
    got = sorted((r.k, r.session_start, r.session_end, r.n_rows)
                 for r in windows.sessions(df, "ts", "60 seconds", keys=["k"], num_buckets=9).collect())
    want = []
    for key in sorted({k for k, _ in rows}):
        times = sorted(t for k, t in rows if k == key)
        start = last = times[0]
        n = 1
        for t in times[1:]:
            if (t - last).total_seconds() > 60:
                want.append((key, start, last + dt.timedelta(seconds=60), n))
                start, n = t, 0
            last = t
            n += 1
        want.append((key, start, last + dt.timedelta(seconds=60), n))
    assert got == sorted(want)


def test_landing_files_read_in_place(spark, tmp_path):
    # Made-up landing files in day/hour folders, read where they lie.
    folder = tmp_path / "store_visits" / "day=20241106" / "hour=08"
    folder.mkdir(parents=True)
    path = folder / "visits-000-1.tsv"
    path.write_bytes("1\tzs\tbj\nx\tls\t\\N\n\n3\tww\r\n".encode())
    lines = partitions.read_landing_files(spark, [str(path)])
    rows = partitions.landing_rows(lines, ("day", "hour")).collect()
    assert sorted((r.id, r.name, r.location) for r in rows if r.id is not None) == [(1, "zs", "bj"), (3, "ww\r", None)]
    assert {(r.day, r.hour) for r in rows} == {("20241106", "08")}
    assert path.exists()


def test_inclusive_cursor_reloads_rows_at_the_cursor(spark):
    db = fresh_database(spark, "inclusive_test")
    cols = "id long, get_time string, used_time string, pay_time string"
    times = ("get_time", "used_time", "pay_time")
    ingest.snapshot_load(spark.createDataFrame([(0, "20241101", "20241105", "20241109")], cols),
                         f"{db}.c", "20241110", times)
    src = spark.createDataFrame([(1, "20241109", "20241109", "20241109"), (2, "20241108", "20241109", "20241109")],
                                cols)
    first = ingest.incremental_load_columns(src, f"{db}.c", "20241118")
    again = ingest.incremental_load_columns(src, f"{db}.c", "20241118")
    assert first.n_rows == 1 and again.n_rows == 1 and again.cursor == "20241109"
    assert spark.table(f"{db}.c").where("id = 1").count() == 2


def test_command_line_writes_a_job_result(spark, sf0001, tmp_path):
    from loadstar.cli import main
    out = tmp_path / "window_keyed"
    main(["window_keyed", sf0001, "--output", str(out)])
    written = spark.read.parquet(str(out))
    assert written.columns == ["shop_id", "window_start", "window_end", "n_rows", "total_qty", "total_amount"]
    from loadstar.plans import reports
    assert written.count() == reports.window_keyed(spark, sf0001).count()
