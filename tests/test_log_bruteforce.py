"""Log decoding and validation against a plain Python reading of each record."""

import json
import os
import re

import pytest

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from loadstar.plans import reports

INT64 = (-(2 ** 63), 2 ** 63 - 1)
FOLDERS = pytest.mark.parametrize("folder", ["sf0.01", "odd"])


def _reject_constant(name):
    raise ValueError(name)


def _load(text):
    if text is None:
        return False, None
    try:
        return True, json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return False, None


def _int(x):
    if isinstance(x, bool):
        return None
    if isinstance(x, int):
        return x if INT64[0] <= x <= INT64[1] else None
    if isinstance(x, str) and re.fullmatch(r"[0-9]+", x):
        n = int(x)
        return n if n <= INT64[1] else None
    return None


def _expected(value):
    ok, o = _load(value)
    if not ok:
        return "bad_json", None, None, None
    if not isinstance(o, dict):
        return "not_object", None, None, None
    event = o.get("event")
    if not isinstance(event, str):
        return "no_event", None, None, None
    user = _int(o.get("user_id"))
    if user is None:
        return "no_user", None, None, None
    ms = _int(o.get("ts"))
    if ms is None:
        return "no_ts", None, None, None
    return "ok", event, user, ms


@FOLDERS
def test_member_json_matches_python(spark, data_dir, folder):
    sf001 = os.path.join(data_dir, folder)
    path = f"{sf001}/member_json.parquet"
    rows = pq.read_table(path, columns=["doc_id", "payload"]).to_pylist()
    got = {r.doc_id: r for r in reports.json_decode(spark, sf001).collect()}
    encoded = {r.doc_id: r.json for r in reports.json_encode(spark, sf001).collect()}
    for r in rows:
        ok, o = _load(r["payload"])
        valid = ok and isinstance(o, dict)
        name = o.get("name2") if valid and isinstance(o.get("name2"), str) else None
        age = _int(o.get("age2")) if valid else None
        age = age if age is not None and -(2 ** 31) <= age < 2 ** 31 else None
        g = got[r["doc_id"]]
        assert (g.valid, g.name, g.age) == (valid, name, age), r["payload"]
        if valid:
            back = json.loads(encoded[r["doc_id"]])
            assert (back.get("name2"), back.get("age2")) == (name, age)
    assert spark.read.parquet(path).where(F.col("doc_id").isNull()).count() == 0
