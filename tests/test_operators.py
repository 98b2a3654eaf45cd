"""Operators against brute force: exact quantiles, latest version per key, top-k, keyed upsert."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.operators.latest import latest_per_key
from skyledger.operators.merge import upsert_latest
from skyledger.operators.quantiles import exact_quantile, kept_quantiles, value_counts
from skyledger.operators.ranking import top_k_per_group


def numpy_quantile(values, p):
    return float(np.quantile(np.array(values, dtype=float), p, method="linear"))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_quantile_matches_linear_interpolation(spark, seed):
    rng = random.Random(seed)
    # A third of the rows share one value (a hot key), the rest are spread out.
    values = [42.5] * 300 + [round(rng.uniform(-1000, 1000), 2) for _ in range(600)] + [None] * 20
    df = spark.createDataFrame([(v,) for v in values], "x double")
    clean = [v for v in values if v is not None]
    for p in [0.0, 0.25, 0.5, 0.6, 0.75, 1.0]:
        got = exact_quantile(df, F.col("x"), p, "q", ranges=7).first()["q"]
        assert got == pytest.approx(numpy_quantile(clean, p), rel=1e-12, abs=1e-12)


def test_exact_quantile_edge_cases(spark):
    empty = spark.createDataFrame([(None,)], "x double")
    assert exact_quantile(empty, F.col("x"), 0.5, "q").first()["q"] is None
    one = spark.createDataFrame([(3.0,)], "x double")
    assert exact_quantile(one, F.col("x"), 0.6, "q").first()["q"] == 3.0
    two = spark.createDataFrame([(1.0,), (2.0,)], "x double")
    assert exact_quantile(two, F.col("x"), 0.25, "q").first()["q"] == 1.25


def test_latest_per_key(spark):
    rows = [("a", 1, "old"), ("a", 3, "new"), ("a", 3, "new"), ("b", 2, "only"), ("c", None, "nulltime")]
    df = spark.createDataFrame(rows, "k string, ts int, v string")
    got = {r["k"]: r["v"] for r in latest_per_key(df, "k", "ts").collect()}
    assert got == {"a": "new", "b": "only", "c": "nulltime"}


def test_latest_per_key_sorts_rows_once(spark):
    df = spark.createDataFrame([("a", 1)], "k string, ts int")
    assert latest_per_key(df, "k", "ts")._jdf.queryExecution().executedPlan().toString().count("Sort [") == 1


def test_top_k_per_group(spark):
    df = spark.createDataFrame([("g", i, f"x{i % 3}") for i in range(10)] + [("h", 1, "y")], "g string, n int, t string")
    got = top_k_per_group(df, ["g"], [F.col("n").desc(), F.col("t")], 3).collect()
    assert sorted((r["g"], r["rank"], r["n"]) for r in got) == [("g", 1, 9), ("g", 2, 8), ("g", 3, 7), ("h", 1, 1)]


def test_upsert_latest_any_batch_order(spark, scratch):
    rng = random.Random(5)
    rows = [(f"k{i % 40}", i, f"v{i}") for i in range(200)]
    want = {}
    for k, ts, v in rows:
        if k not in want or ts > want[k][0]:
            want[k] = (ts, v)
    rng.shuffle(rows)
    batches = [rows[i::4] for i in range(4)]
    table, staging = f"{scratch}/t", f"{scratch}/s"
    for i, b in enumerate(batches + [batches[1]]):  # the last batch is a re-delivery
        df = spark.createDataFrame(b, "k string, ts int, v string")
        upsert_latest(spark, df, table, staging, f"b{i}", "k", "ts", buckets=8)
    got = {r["k"]: (r["ts"], r["v"]) for r in spark.read.parquet(table).collect()}
    assert got == want


def test_approximate_at_risk_rule_is_consistent(spark, data_root):
    from skyledger.plans import dims, rules
    from skyledger.sources.catalog import Sources

    src = Sources(spark, f"{data_root}/sf0.01")
    got = rules.rule_atrisk_approx(src).collect()
    d = dims.dim_customer(src).collect()
    cohort = [r for r in d if r["is_high_value_segment"] and r["is_premium_loyalty"] and r["earn_events_per_booking"] is not None]
    n = len(cohort)
    if not got:
        return
    med = {r["cohort_median_engagement"] for r in got}
    p60 = {r["cohort_p60_revenue"] for r in got}
    assert len(med) == 1 and len(p60) == 1
    med, p60 = med.pop(), p60.pop()
    for values, p, t in [(sorted(r["earn_events_per_booking"] for r in cohort), 0.5, med),
                         (sorted(r["lifetime_revenue_usd"] for r in cohort), 0.6, p60)]:
        ranks = [i for i, v in enumerate(values) if v == t]
        assert ranks and min(abs(i - p * (n - 1)) for i in ranks) <= max(0.001 * n, 1)
    want = {
        r["customer_id"] for r in d
        if r["is_high_value_segment"] and r["is_premium_loyalty"]
        and (r["earn_events_per_booking"] or 0.0) < med and r["lifetime_revenue_usd"] > p60
    }
    assert {r["customer_id"] for r in got} == want


def test_exact_quantiles_several_columns_in_one_pass(spark):
    from skyledger.operators.quantiles import exact_quantiles

    rows = [(float(i), float(i % 7) if i % 3 else None, None) for i in range(50)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = exact_quantiles(df, {"qa": (F.col("a"), 0.6), "qb": (F.col("b"), 0.25), "qc": (F.col("c"), 0.5)}, ranges=5).first()
    assert got["qa"] == pytest.approx(numpy_quantile([r[0] for r in rows], 0.6))
    assert got["qb"] == pytest.approx(numpy_quantile([r[1] for r in rows if r[1] is not None], 0.25))
    assert got["qc"] is None


def test_exact_quantile_without_shuffle_reuse(spark):
    df = spark.range(300_000).select((F.xxhash64("id") % 1_000_000).cast("double").alias("x"))
    want = numpy_quantile([r["x"] for r in df.collect()], 0.25)
    try:
        for reuse in ["true", "false"]:
            spark.conf.set("spark.sql.exchange.reuse", reuse)
            assert exact_quantile(df, F.col("x"), 0.25, "q", ranges=16).first()["q"] == want
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_quantiles_of_kept_counts_equal_those_of_all_values(spark):
    rng = random.Random(4)
    first = [42.5] * 200 + [round(rng.lognormvariate(3, 2), 2) for _ in range(400)] + [None] * 9
    second = [-0.01, 0.0, -0.0, 1e12, -1e12] + [round(rng.uniform(-50, 50), 2) for _ in range(300)]
    frames = [spark.createDataFrame([(v,) for v in values], "x double") for values in (first, second)]
    measures = {"all": F.col("x"), "negative": F.when(F.col("x") < 0, F.col("x")), "none": F.lit(None)}
    values = value_counts(frames[0], measures).union(value_counts(frames[1], measures))
    everything = [v for v in first + second if v is not None]
    for p in [0.0, 0.25, 0.5, 0.77, 1.0]:
        got = kept_quantiles(values, values, {"a": ("all", p), "b": ("negative", p), "m": ("all", 0.5), "c": ("none", p)}).first()
        want = [numpy_quantile(everything, p), numpy_quantile([v for v in everything if v < 0], p), numpy_quantile(everything, 0.5)]
        assert list(got)[:3] == pytest.approx(want, rel=1e-12, abs=1e-12)
        assert got["c"] is None
