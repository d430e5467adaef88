"""The grouping-set request join equals filtering postings once per request."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from wagelens.operators.requests import join_requests, request_keys, rolled_partials

VALUES = {"a": ["x", "y", "z", None], "b": ["p", "q", None], "c": ["m", "n"]}


def _brute(rows, requests):
    out = {}
    for rid, la, lb, lc in requests:
        total = 0
        for a, b, c, k, v in rows:
            ok = all(not lst or (val is not None and val in lst) for val, lst in ((a, la), (b, lb), (c, lc)))
            if ok:
                out[(rid, k)] = out.get((rid, k), 0) + v
                total += v
    return out


def test_matches_brute_force(spark):
    rnd = random.Random(7)
    # Invented rows: three filter attributes (with nulls), one output key and a value.
    rows = [
        (rnd.choice(VALUES["a"]), rnd.choice(VALUES["b"]), rnd.choice(VALUES["c"]), rnd.choice(["k1", "k2"]),
         rnd.randint(1, 9))
        for _ in range(300)
    ]

    def pick(vals):
        vals = [v for v in vals if v is not None] + ["unseen"]
        return rnd.sample(vals, rnd.randint(0, 2)) + ([vals[0]] if rnd.random() < 0.2 else [])

    requests = [(i, pick(VALUES["a"]), pick(VALUES["b"]), pick(VALUES["c"])) for i in range(40)]
    df = spark.createDataFrame(rows, "a string, b string, c string, k string, v long")
    req = spark.createDataFrame(requests, "request_id long, la array<string>, lb array<string>, lc array<string>")
    fine = df.groupBy("a", "b", "c", "k").agg(F.sum("v").alias("v"))
    partials = rolled_partials(fine, ["a", "b", "c"], ["k"], ["v"])
    keys = request_keys(req, {"a": "la", "b": "lb", "c": "lc"})
    got = join_requests(keys, partials, ["a", "b", "c"]).groupBy("request_id", "k").agg(F.sum("v").alias("v"))
    assert {(r["request_id"], r["k"]): r["v"] for r in got.collect()} == _brute(rows, requests)
