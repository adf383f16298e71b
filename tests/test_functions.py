"""Exact half-up rounding and distributed positions."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from loadlens.functions import ratio_half_up, run_name
from loadlens.operators.ordering import with_position


def half_up(num, den, places):
    q = Decimal(num) / Decimal(den)
    return float(q.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def test_ratio_half_up_is_exact(spark):
    rnd = random.Random(3)
    cases = [(2250, 1000, 1), (450, 1000, 1), (-450, 1000, 1), (1050, 1000, 1), (0, 7, 1), (5, 0, 1),
             (10_000_000 * 1049 + 9_999_999, 10_000_000 * 1000, 1), (123456789012345, 977, 4), (-7, 2, 0)]
    cases += [(rnd.randint(-10**15, 10**15), rnd.randint(1, 10**9), rnd.choice([0, 1, 4])) for _ in range(200)]
    df = spark.createDataFrame(cases, "num bigint, den bigint, places int")
    got = {}
    for places in (0, 1, 4):
        part = df.where(F.col("places") == places).select("num", "den", ratio_half_up("num", "den", places).alias("v"))
        got.update({(r.num, r.den, places): r.v for r in part.collect()})
    for num, den, places in cases:
        want = None if den == 0 else half_up(num, den, places)
        assert got[(num, den, places)] == want, (num, den, places)


def test_with_position_is_a_total_order_across_partitions(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice([None, "a", "b", "c", "Z"]), rnd.randint(0, 50)) for _ in range(2000)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(7)
    out = with_position(df, [F.col("k").asc_nulls_first(), F.col("v").desc_nulls_first()]).collect()
    positions = sorted(r.position for r in out)
    assert positions == list(range(1, len(rows) + 1))
    ordered = [(r.k, r.v) for r in sorted(out, key=lambda r: r.position)]
    want = sorted(rows, key=lambda kv: (kv[0] is not None, kv[0] or "", -kv[1]))
    assert ordered == want


def test_run_name(spark):
    df = spark.createDataFrame([("LT_2026W10_P000A.SQL",), ("x.sql",), ("abc",)], "f string")
    assert [r[0] for r in df.select(run_name("f")).collect()] == ["lt_2026w10_p000a", "x", ""]


@pytest.mark.parametrize("partitions", [3, 32])
@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_positions_keep_every_row_when_columns_lie_outside_the_sort_keys(spark, partitions, adaptive):
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        df = spark.range(200_000).select((F.col("id") * 7919 % 1000).alias("k"), F.col("id").alias("other"), F.repeat(F.lit("x"), 50).alias("pad"))
        out = with_position(df, [F.col("k").asc()])
        row = out.agg(F.count("*"), F.countDistinct("position"), F.min("position"), F.max("position"), F.countDistinct("other")).first()
        assert tuple(row) == (200_000, 200_000, 1, 200_000, 200_000)
        assert out.groupBy("k").agg((F.max("position") - F.min("position")).alias("d")).where("d <> 199").count() == 0
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
