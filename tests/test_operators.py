"""Operators agree with Spark's single-task forms and with exact decimal arithmetic."""

from __future__ import annotations

import decimal
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import divide_half_up
from ledgerlens.operators.latest import latest_per_key
from ledgerlens.operators.ranking import ntile_buckets, number_rows
from ledgerlens.operators.running import segmented_previous, segmented_running_sum


def _rows(spark, n=3000, keys=5, seed=1):
    rnd = random.Random(seed)
    data = [(i, rnd.choice([1] * 8 + list(range(2, keys + 1))), rnd.randint(1, 40), rnd.randint(-500, 500)) for i in range(n)]
    return spark.createDataFrame(data, "id long, k long, day int, v long").repartition(7)


def test_ntile_matches_sparks_ntile_with_ties(spark):
    df = _rows(spark).select("id", (F.col("v") % 13).alias("s"))
    ours = ntile_buckets(df, 4, ["s", "id"], "b", partitions=5)
    theirs = df.withColumn("b2", F.ntile(4).over(Window.orderBy("s", "id")))
    diff = ours.join(theirs, "id").where(F.col("b") != F.col("b2"))
    assert diff.count() == 0 and ours.count() == df.count()


def test_row_numbers_run_one_to_n_without_gaps(spark):
    df = _rows(spark)
    numbered, _ = number_rows(df, ["day", "id"], "n", partitions=6)
    stats = numbered.agg(F.min("n"), F.max("n"), F.count_distinct("n")).first()
    assert tuple(stats) == (1, df.count(), df.count())


def test_segmented_running_sum_equals_window_sum(spark):
    df = _rows(spark)
    ours = segmented_running_sum(df, "k", ["day", "id"], F.col("v"), [F.col("day")], "rs")
    theirs = df.withColumn(
        "rs2", F.sum("v").over(Window.partitionBy("k").orderBy("day", "id").rowsBetween(Window.unboundedPreceding, 0))
    )
    assert ours.join(theirs, "id").where(F.col("rs") != F.col("rs2")).count() == 0
    assert ours.count() == df.count()


def test_segmented_previous_equals_lag(spark):
    df = _rows(spark).withColumn("label", F.when(F.col("v") > 0, F.lit("up")))
    ours = segmented_previous(df, "k", ["day", "id"], ["v", "label"], [F.floor(F.col("day") / 7)])
    w = Window.partitionBy("k").orderBy("day", "id")
    theirs = df.select("id", F.lag("v").over(w).alias("pv"), F.lag("label").over(w).alias("pl"))
    bad = ours.join(theirs, "id").where(
        ~F.col("prev_v").eqNullSafe(F.col("pv")) | ~F.col("prev_label").eqNullSafe(F.col("pl"))
    )
    assert bad.count() == 0


def test_latest_per_key_takes_highest_order_tuple(spark):
    df = spark.createDataFrame(
        [(1, 20250101, 5, "a"), (1, 20250102, 1, "b"), (1, 20250102, 3, "c"), (2, None, 9, "d"), (2, 20200101, 1, "e")],
        "k long, d long, t long, p string",
    )
    got = {r.k: r.p for r in latest_per_key(df, ["k"], ["d", "t"], ["p"]).collect()}
    assert got == {1: "c", 2: "e"}


def test_divide_half_up_is_exact(spark):
    rnd = random.Random(5)
    cases = [(decimal.Decimal(rnd.randint(-10**9, 10**9)) / 100, rnd.randint(1, 10**6)) for _ in range(400)]
    cases += [(decimal.Decimal("0.05"), 10), (decimal.Decimal("-0.05"), 10), (decimal.Decimal("1.00"), 16)]
    df = spark.createDataFrame([(str(a), b) for a, b in cases], "a string, b long").select(
        F.col("a").cast("decimal(18,2)").alias("a"), "b"
    )
    got = df.select("a", "b", divide_half_up(F.col("a"), F.col("b"), 8).alias("q")).collect()
    for r in got:
        quotient = decimal.Context(prec=60).divide(r.a, decimal.Decimal(r.b))
        exact = quotient.quantize(decimal.Decimal("1E-8"), rounding=decimal.ROUND_HALF_UP)
        assert r.q == exact, (r.a, r.b, r.q, exact)


def test_cross_sell_joins_on_the_score(spark, odd_dir):
    from ledgerlens.plans import scenarios
    from ledgerlens.warehouse import Warehouse

    plan = scenarios.cross_sell_candidates(Warehouse(spark, odd_dir))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastNestedLoopJoin" not in plan
