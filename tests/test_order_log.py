"""Orders of the log topic, own aggregates and own window functions."""

import json
import random
import statistics
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loadstar.operators import balances, order_log
from loadstar.operators.accumulators import Accumulator, accumulate, apply_to_windows
from loadstar.plans import reports


def test_orders_and_lines(spark):
    """Made-up records: a retry, lists that are missing or no lists, and broken texts."""
    head = {"event": "order", "ts": 0, "order_sn": "A", "customer_id": "7", "order_money": "12.345"}
    line = {"product_id": 1, "product_cnt": 2, "product_price": 1.5}
    texts = [json.dumps(x) for x in (
        {**head, "lines": [line, None, {**line, "product_id": "3", "product_cnt": None}, 5]},
        {**head, "order_sn": "B", "lines": []}, {**head, "order_sn": "C"}, {**head, "order_sn": "D", "lines": line},
        {**head, "order_sn": "E", "lines": None}, {**head, "order_sn": None}, {**head, "event": "pay"}, [head])]
    texts += [texts[0], texts[0][:-5], None, texts[1] + " x"]
    rows = order_log.order_facts(spark.createDataFrame([(t,) for t in texts], "value string")).collect()
    found = {(r.order_sn, r.line_no): r for r in rows}
    assert len(rows) == len(found)
    assert set(found) == {("A", 0), ("A", 1), ("A", 3), ("B", 0), ("C", 0), ("D", 0), ("E", 0)}
    assert (found["A", 0].customer_id, found["A", 0].order_money, found["A", 0].product_id) == (7, Decimal("12.35"), None)
    assert (found["A", 1].product_cnt, found["A", 1].product_price, found["A", 1].order_money) == (2, Decimal("1.50"), None)
    assert (found["A", 3].product_id, found["A", 3].product_cnt) == (3, None)


@pytest.mark.parametrize("buckets", [1, 7, 40])
def test_a_fold_in_which_order_matters(spark, buckets):
    """Texts joined in order: the same for any number of ranges, also for a key with most rows."""
    rng = random.Random(3)
    rows = [(None if k == 3 else k, i, chr(97 + i % 26)) for i in range(500) for k in [rng.choice([0, 0, 0, 1, 2, 3])]]
    want = {}
    for k, _, letter in rows:
        want[k] = want.get(k, "") + letter
    rng.shuffle(rows)
    joined = Accumulator(str, lambda text, row: text + row["letter"], str.__add__, lambda text: (text, len(text)))
    df = spark.createDataFrame(rows, "k int, i long, letter string").repartition(5)
    got = accumulate(df, ["k"], "i", joined, "text string, n long", buckets).collect()
    assert {r.k: (r.text, r.n) for r in got} == {k: (t, len(t)) for k, t in want.items()} and len(got) == 4
    whole = accumulate(df.drop("k"), [], "i", joined, "text string, n long", buckets).collect()
    assert [r.text for r in whole] == ["".join(letter for *_, letter in sorted(rows, key=lambda r: r[1]))]
    assert accumulate(df.limit(0), ["k"], "i", joined, "text string, n long", buckets).count() == 0


def test_windows_give_none_one_or_many_rows(spark):
    df = spark.createDataFrame([(m * 60 + s,) for m in range(4) for s in range(m)] + [(None,)], "t long") \
        .select(F.timestamp_seconds("t").alias("t"))
    out = apply_to_windows(df, "t", "1 minute", lambda w: w[1:][["t"]], "t timestamp")
    assert out.groupBy(F.minute("t").alias("m")).count().orderBy("m").collect() == [(2, 1), (3, 2)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_balances_and_unusual_amounts(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    rows = [r.asDict() for r in reports._events(spark, base).withColumn("amount", reports._amount()).collect()]
    seen, want = set(), {}
    for r in sorted(rows, key=lambda r: r["seq"]):
        event = tuple(v for k, v in r.items() if k not in ("seq", "arrival_ts"))
        if event in seen:
            continue
        seen.add(event)
        n, balance, low, low_seq = want.get(r["shop_id"], (0, 0, 0, None))
        sign = {"pay": 1, "refund": -1}.get(r["event_type"], 0)
        balance = 0 if r["event_type"] == "settle" else balance + sign * (r["amount"] or 0)
        want[r["shop_id"]] = (n + 1, balance, *((balance, r["seq"]) if balance < low else (low, low_seq)))
    got = {r[0]: tuple(r)[1:] for r in reports.shop_balances(spark, base).collect()}
    assert got == want

    hours = {}
    for r in rows:
        if r["event_ts"] is not None and r["amount"] is not None:
            hours.setdefault(r["event_ts"].replace(minute=0, second=0, microsecond=0), []).append((r["seq"], r["amount"]))
    medians = {hour: statistics.median(a for _, a in found) for hour, found in hours.items()}
    assert sorted(map(tuple, reports.unusual_amounts(spark, base, 3).collect())) == sorted(
        (seq, hour, a, medians[hour]) for hour, found in hours.items() for seq, a in found if a > 3 * medians[hour])


def test_balance_that_ends_in_a_settlement():
    events = [("pay", 5), ("refund", 9), ("settle", None), ("order", 3), ("refund", 4), ("refund", None)]
    state = balances.Stretch()
    for seq, (kind, amount) in enumerate(events):
        state = balances.add(state, {"seq": seq, "event_type": kind, "amount": amount})
    assert balances.balances(state) == (6, -4, -4, 1)
