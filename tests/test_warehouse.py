"""Warehouse writes, database tables and generators on small made-up rows."""

import uuid

import pytest
from pyspark.sql import functions as F
from loadstar.operators import ingest, partitions, versions
from loadstar.plans.warehouse import fresh_database
from loadstar.sources import tables

ORDER_SCHEMA = "id long, name string, modified_time string"


def orders(spark, rows):
    return spark.createDataFrame(rows, ORDER_SCHEMA)


def test_append_creates_then_keeps_partitions(spark):
    db = fresh_database(spark, "append_test")
    t = f"{db}.t"
    tables.append_partitioned(ingest.stamp(orders(spark, [(1, "a", "20241101")]), "20241101"), t, ["etl_date"])
    tables.append_partitioned(ingest.stamp(orders(spark, [(1, "a", "20241101")]), "20241101"), t, ["etl_date"])
    tables.append_partitioned(ingest.stamp(orders(spark, [(2, "b", "20241102")]), "20241102"), t, ["etl_date"])
    assert spark.table(t).columns == ["id", "name", "modified_time", "etl_date"]
    assert sorted(tuple(r) for r in spark.table(t).collect()) == [
        (1, "a", "20241101", "20241101"), (1, "a", "20241101", "20241101"), (2, "b", "20241102", "20241102")]
    assert [r.partition for r in tables.show_partitions(spark, t).orderBy("partition").collect()] == [
        "etl_date=20241101", "etl_date=20241102"]


def test_overwrite_drops_every_old_partition(spark):
    db = fresh_database(spark, "overwrite_test")
    t = f"{db}.t"
    tables.overwrite_table(ingest.stamp(orders(spark, [(1, "a", "x")]), "20241101"), t, ["etl_date"])
    tables.overwrite_table(ingest.stamp(orders(spark, [(2, "b", "y")]), "20241118"), t, ["etl_date"])
    assert [tuple(r) for r in spark.table(t).collect()] == [(2, "b", "y", "20241118")]
    assert [r.partition for r in tables.show_partitions(spark, t).collect()] == ["etl_date=20241118"]
    # Replacing a table from its own rows works, because the swap follows the write.
    tables.overwrite_table(spark.table(t).withColumn("name", F.upper("name")), t, ["etl_date"])
    assert [tuple(r) for r in spark.table(t).collect()] == [(2, "B", "y", "20241118")]


def test_failed_swap_leaves_the_old_table(spark, monkeypatch):
    db = fresh_database(spark, "swap_test")
    t = f"{db}.t"
    tables.overwrite_table(ingest.stamp(orders(spark, [(1, "a", "x")]), "20241101"), t, ["etl_date"])
    rename = tables.rename_table

    def fail_for_new_table(session, table, name):
        if name == t and not table.endswith("_old"):
            raise RuntimeError("no rename")
        rename(session, table, name)

    monkeypatch.setattr(tables, "rename_table", fail_for_new_table)
    with pytest.raises(RuntimeError):
        tables.overwrite_table(ingest.stamp(orders(spark, [(2, "b", "y")]), "20241118"), t, ["etl_date"])
    assert [tuple(r) for r in spark.table(t).collect()] == [(1, "a", "x", "20241101")]


def test_load_reports_what_it_wrote(spark):
    t = f"{fresh_database(spark, 'count_test')}.t"
    first = ingest.incremental_load(orders(spark, [(1, "a", "20241101"), (2, "b", None)]), t, "20241118")
    assert (first.cursor, first.n_rows) == (None, 1)
    # A second load on the same date, with a repeated row, and one without new rows.
    again = orders(spark, [(1, "a", "20241101"), (3, "c", "20241102"), (3, "c", "20241102")])
    second = ingest.incremental_load(again, t, "20241118")
    assert (second.cursor, second.n_rows) == ("20241101", 2)
    assert [tuple(r) for r in second.rows.collect()] == [(3, "c", "20241102", "20241118")] * 2
    third = ingest.incremental_load(again, t, "20241118")
    assert third.n_rows == 0 and third.rows.isEmpty() and spark.table(t).count() == 3


def test_redo_replaces_a_failed_load_and_later_ones(spark):
    t = f"{fresh_database(spark, 'redo_test')}.t"
    for day in ("20241101", "20241103", "20241105"):
        rows = orders(spark, [(1, f"old {day}", day)] * 2)
        tables.append_partitioned(ingest.stamp(rows, day), t, ["etl_date"])
    source = orders(spark, [(1, "seen", "20241101"), (2, "lost", "20241102"), (3, "new", "20241107"), (4, "no day", None)])
    want = [(1, "old 20241101", "20241101", "20241101")] * 2 + [
        (2, "lost", "20241102", "20241103"), (3, "new", "20241107", "20241103")]
    for _ in range(2):
        assert ingest.redo_load(source, t, "20241103").n_rows == 2
        assert sorted(tuple(r) for r in spark.table(t).collect()) == want
    # Without an earlier partition, every row with a change day is loaded.
    assert ingest.redo_load(source, t, "20241101").n_rows == 3 and spark.table(t).count() == 3


def test_funnel_follows_each_user_in_order(spark):
    import random
    from loadstar.operators.funnel import funnel
    chance = random.Random(3)
    names = ["view", "cart", "order", "other"]
    rows = [(chance.choice([1, 1, 1, *range(2, 30), None]), chance.choice(names), chance.randrange(4 * 86_400) // 7200 * 7200)
            for _ in range(400)] + [(1, "view", None), (None, "view", 5)]
    events = spark.createDataFrame(rows * 2, "user_id int, event string, s long").withColumn(
        "event_time", F.timestamp_seconds("s"))
    want = {}
    for user in range(1, 30):
        at, depth = -1, 0
        for name in names[:3]:
            later = [s for u, e, s in rows if u == user and e == name and s is not None and s >= at]
            if not later:
                break
            at, depth = min(later), depth + 1
            day = at // 86_400 if depth == 1 else day
            want.setdefault(f"1970010{day + 1}", [0, 0, 0])[depth - 1] += 1
    got = funnel(events, {"viewed": "view", "carted": "cart", "ordered": "order"}).collect()
    assert {r.cohort_day: list(r)[1:] for r in got} == want


def test_snapshot_is_repeatable(spark):
    db = fresh_database(spark, "snapshot_test")
    src = orders(spark, [(1, " A ", "20241109"), (2, "b", "2024-11-05"), (3, "c", "20241110"), (4, None, None)])
    first = sorted(tuple(r) for r in ingest.snapshot_load(src, f"{db}.s", "20241110").collect())
    second = sorted(tuple(r) for r in ingest.snapshot_load(src, f"{db}.s", "20241110").collect())
    assert first == second == [(1, " A ", "20241109", "20241110"), (2, "b", "2024-11-05", "20241110")]


def test_value_named_partitions_keep_nulls_and_odd_days(spark):
    db = fresh_database(spark, "dynamic_test")
    src = orders(spark, [(1, "a", "20241101"), (2, "b", None), (3, "c", "2024-11-05"), (4, "d", "20991231")])
    out = partitions.write_by_value(src, f"{db}.d", "part_day", F.col("modified_time"))
    assert sorted((r.id, r.part_day) for r in out.collect()) == [
        (1, "20241101"), (2, None), (3, "2024-11-05"), (4, "20991231")]


def test_load_gaps(spark):
    target = spark.createDataFrame([(1, "20241109"), (2, "20241101")], ORDER_SCHEMA.replace("name string, ", ""))
    src = orders(spark, [(1, "a", "20241109"), (2, "b", "20241109"), (3, "c", "20241108"), (4, "d", "20241110"),
                         (5, "e", None)])
    cursor = ingest.read_cursor(target, ["modified_time"])
    got = sorted(tuple(r) for r in versions.load_gaps(src, target, cursor).collect())
    assert got == [(2, "20241109", "20241109", True), (3, "20241108", "20241109", False)]


def test_merge_is_repeatable(spark, sf0001):
    from loadstar.sources.tables import read_table
    db = fresh_database(spark, "merge_again")
    ods = read_table(spark, sf0001, "ods_order_master")
    src = read_table(spark, sf0001, "order_master")
    # A DataFrame read before its table is replaced keeps the old file list, so
    # count the first result before merging again.
    first_count = versions.merge_latest(ods, src, "20241118", f"{db}.a", buckets=4).count()
    twice = versions.merge_latest(ods, src, "20241118", f"{db}.a", buckets=4)
    again = spark.table(f"{db}.a")
    assert twice.count() == first_count == again.select("id").distinct().count()
    assert versions.merged_versions(ods, src, "20241118").exceptAll(again).isEmpty()
