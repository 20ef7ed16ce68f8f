"""Lookups by key and by validity give what plain joins give, with busy and missing keys."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import lookups
from ledgerlens.plans.prepare import anomaly_flagging, valid_versions
from ledgerlens.sources.sinks import clustered_write


@pytest.mark.parametrize("size", [None, "n"])
def test_attached_values_equal_a_plain_join(spark, monkeypatch, size):
    monkeypatch.setattr(lookups, "FREQUENT_KEYS", 2)
    keys = [1] * 300 + [2] * 50 + [None] * 100 + [3, 4, 5, 6, 6, -1]
    rows = spark.createDataFrame(list(enumerate(keys)), "id long, k long")
    table = spark.createDataFrame([(1, None, 300), (2, "b", 50), (3, "c", 1), (6, "f", 2), (9, "x", 0)], "k long, v string, n long")
    found = {r["id"]: (r["k"], r["v"], r["n"]) for r in lookups.attach_per_key(rows, table, "k", size).collect()}
    values = {1: (None, 300), 2: ("b", 50), 3: ("c", 1), 6: ("f", 2)}
    assert found == {i: (k, *values.get(k, (None, None))) for i, k in enumerate(keys)}


def test_rows_of_a_busy_key_stay_spread(spark):
    """Where tables are too large to be broadcast as a whole, no task gets a third of the rows."""
    rows = spark.range(0, 20_000, 1, 8).select("id", F.when(F.col("id") % 3 > 0, F.col("id") % 3).alias("k"))
    table = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    kept = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        joined = lookups.attach_per_key(rows, table, "k")
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name, value in kept.items():
            spark.conf.set(name, value)
    assert sum(sizes) == 20_000 and max(sizes) < 20_000 / 4


def test_overlapping_versions(spark):
    day = lambda n: dt.date(2025, 1, n)
    versions = [("a", 1, day(1), day(20)), ("a", 2, day(5), day(10)), ("a", 3, day(5), day(8)), ("a", 4, day(25), day(25)), ("b", 5, day(3), None), (None, 6, day(1), day(30))]
    dim = spark.createDataFrame([(*v, f"d{v[1]}") for v in versions], "id string, key long, effective_date date, expiry_date date, dep string")
    events = spark.createDataFrame([(i, d) for i in ("a", "b", None) for d in [day(n) for n in range(1, 31)] + [None]], "who string, on date")

    def expected(who, on):
        held = [(v[2], v[1]) for v in versions if who and on and v[0] == who and v[3] and v[2] <= on < v[3]]
        return max(held)[1] if held else None

    found = valid_versions(events, "who", "on", dim, "id", "key", ("dep",)).collect()
    assert len(found) == 93
    for r in found:
        key = expected(r["who"], r["on"])
        assert (r["valid_key"], r["dep"]) == (key, key and f"d{key}")


def test_anomalies_of_customers_with_few_or_no_amounts(spark):
    rows = [(i, 1, 10) for i in range(20)] + [(20, 1, 1000), (21, 1, None), (22, 2, 5), (23, 3, None), (20, 1, 1000)]
    txn = spark.createDataFrame(rows, "transaction_key long, customer_key long, transaction_amount int")
    found = {r["transaction_key"]: r for r in anomaly_flagging(txn).collect()}
    assert [k for k, r in found.items() if r["is_anomaly"]] == [20] and len(found) == 24
    assert found[22]["group_stddev"] is None and found[23]["group_mean"] is None


def test_one_day_fills_several_files(spark, tmp_path):
    rows = spark.range(20_000).select(F.lit("2025-01-01").alias("day"), "id")
    stored = clustered_write(rows, f"{tmp_path}/t", ["day"], ["id"], partitions=4)
    assert stored.count() == 20_000 and len(stored.inputFiles()) == 4
