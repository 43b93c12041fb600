"""JSON validity and numbers as written; count windows with NULL keys."""

import decimal

import pytest
from pyspark.sql import functions as F

from loadstar.functions import json as J
from loadstar.operators import windows

# Made-up payloads: valid JSON with its root and amount as text, then invalid text.
VALID = {
    '{"amount": 12345678.9}': ("", "12345678.9"), '{"amount":0.0005}': ("", "0.0005"), '{"amount":12.50}': ("", "12.50"),
    '{"amount":39.0}': ("", "39.0"), '{"amount":"7.0"}': ("", "7.0"), " 12.50 ": ("12.50", None), "null": (None, None),
    "true": ("true", None), '"text"': ("text", None), "[1,2]": ("", None), "1E3": ("1E3", None)}
INVALID = ['{"amount":5} xyz', '{"a":1}{"b":2}', "1,2", "1,1", "1],[2", "", "{", None]


def test_only_complete_values_are_valid(spark):
    rows = spark.createDataFrame([(t,) for t in [*VALID, *INVALID]], "value string")
    v = F.col("_v")
    got = J.with_variant(rows, "value").select(
        "value", v.isNotNull().alias("valid"), J.root_text(v, F.col("value")).alias("root"),
        J.text_at(v, "amount", F.col("value")).alias("amount")).collect()
    assert {r.value: (r.root, r.amount) for r in got if r.valid} == VALID
    assert {r.value for r in got if not r.valid} == set(INVALID)


@pytest.mark.parametrize("size, slide", [(2, 1), (9, 1), (4, 2), (3, 3)])
def test_null_keys_have_windows_of_every_size(spark, size, slide):
    rows = [(i, None if i % 3 else 5, i) for i in range(1, 31)]
    df = spark.createDataFrame(rows, "seq long, shop int, qty int")
    got = windows.count_windows(df, ["seq"], size, slide, keys=["shop"]).collect()
    want = []
    for shop in (None, 5):
        own = [i for i, s, _ in rows if s == shop]
        for k in range(1, len(own) // slide + 1):
            members = own[max(0, k * slide - size):k * slide]
            want.append((shop, k, members[0], members[-1], len(members), sum(members)))
    key = lambda r: (r[0] or 0, r[1])
    assert sorted((tuple(r) for r in got), key=key) == sorted(want, key=key)


def test_rows_are_never_moved_by_a_hot_key_alone(spark):
    """Exchanges of table rows name the range or the row number beside the key."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        df = spark.range(100).select(F.col("id").alias("seq"), F.lit(1).alias("shop"), F.col("id").alias("qty"))
        plan = windows.count_window_members(df, ["seq"], 5, keys=["shop"])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    alone = [line for line in plan.splitlines() if "Exchange hashpartitioning(shop" in line and "__os_bucket" not in line]
    assert len(alone) <= 1  # the summary, with a row for each key and range
