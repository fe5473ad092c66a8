"""Seeded draws, positions, batches and substitution."""

from __future__ import annotations

from pyspark.sql import functions as F

from lmkit.functions.draws import uniform_draw
from lmkit.operators import sampling


def test_draw_values_are_fixed(spark):
    df = spark.createDataFrame([("img/0.pgm",), ("img/1.pgm",), ("img/2.pgm",)], "k string")
    got = [round(r[0], 6) for r in df.select(uniform_draw("split", F.col("k"), 42)).collect()]
    assert got == [0.028663, 0.699209, 0.293848]


def test_positions_are_dense_and_partition_independent(spark):
    df = spark.range(0, 1000).select(
        F.format_string("s%04d", F.col("id")).alias("sample_id"),
        F.when(F.col("id") % 10 == 0, "valid").otherwise("train").alias("split"),
    )
    a = sampling.shuffle_batches(df.repartition(3), epochs=2, seed=7)
    b = sampling.shuffle_batches(df.repartition(11), epochs=2, seed=7)
    ra = {(r["sample_id"], r["epoch"]): (r["position"], r["batch"]) for r in a.collect()}
    rb = {(r["sample_id"], r["epoch"]): (r["position"], r["batch"]) for r in b.collect()}
    assert ra == rb and len(ra) == 2000
    for split, n, bs in (("train", 900, 64), ("valid", 100, 8)):
        for e in (1, 2):
            pos = sorted(v[0] for (s, ep), v in ra.items() if ep == e and (s[1:] and int(s[1:]) % 10 == 0) == (split == "valid"))
            assert pos == list(range(n))
    orders = [
        [s for (s, ep), v in sorted(ra.items(), key=lambda kv: kv[1][0]) if ep == e and int(s[1:]) % 10 != 0]
        for e in (1, 2)
    ]
    assert orders[0] != orders[1]


def test_short_last_batch(spark):
    df = spark.range(130).select(F.col("id").cast("string").alias("sample_id"), F.lit("train").alias("split"))
    out = sampling.shuffle_batches(df, epochs=1)
    sizes = sorted((r["batch"], r["count"]) for r in out.groupBy("batch").count().collect())
    assert [c for _, c in sizes] == [64, 64, 2]


def test_substitute_forward_wraps(spark):
    rows = [("a", "t", True), ("b", "t", False), ("c", "t", True), ("d", "t", False), ("x", "v", False)]
    df = spark.createDataFrame(rows, "sample_id string, split string, ok boolean")
    got = {r["sample_id"]: r["used"] for r in sampling.substitute_forward(df, ["split"], "sample_id", "ok", "used").collect()}
    assert got == {"a": "a", "b": "c", "c": "c", "d": "a", "x": None}


def test_substitute_forward_many_partitions(spark):
    df = spark.range(500).select(
        F.format_string("k%03d", F.col("id")).alias("sample_id"),
        F.lit("t").alias("split"),
        ((F.col("id") % 37) == 5).alias("ok"),
    )
    got = {r["sample_id"]: r["used"] for r in sampling.substitute_forward(df, ["split"], "sample_id", "ok", "used", ).collect()}
    keys = sorted(got)
    oks = [k for k in keys if int(k[1:]) % 37 == 5]
    for k in keys:
        later = [o for o in oks if o >= k]
        assert got[k] == (later[0] if later else oks[0])


def test_sample_batch_is_fixed_and_distinct(spark):
    df = spark.range(50).select(F.col("id").cast("string").alias("sample_id"))
    a = [r["sample_id"] for r in sampling.sample_batch(df, 8, 42, 3).orderBy("slot").collect()]
    b = [r["sample_id"] for r in sampling.sample_batch(df.repartition(5), 8, 42, 3).orderBy("slot").collect()]
    c = [r["sample_id"] for r in sampling.sample_batch(df, 8, 42, 4).orderBy("slot").collect()]
    assert a == b and len(set(a)) == 8 and a != c
    small = sampling.sample_batch(df.limit(3), 8, 42, 0).count()
    assert small == 3


def test_split_sizes(spark):
    df = spark.createDataFrame([("train",)] * 130 + [("valid",)] * 9, "split string")
    got = {r["split"]: (r["samples"], r["batch_size"], r["steps"]) for r in sampling.split_sizes(df).collect()}
    assert got == {"train": (130, 64, 3), "valid": (9, 8, 2)}


def test_random_split_method_is_disjoint_and_complete(spark):
    df = spark.range(2000).select(F.col("id").cast("string").alias("image_path"))
    out = sampling.split_samples(df, method="spark").collect()
    assert len(out) == 2000 and len({r["image_path"] for r in out}) == 2000
    share = sum(r["split"] == "train" for r in out) / 2000
    assert abs(share - 0.9) < 0.03
    hashed = sampling.split_samples(df).collect()
    assert abs(sum(r["split"] == "train" for r in hashed) / 2000 - 0.9) < 0.02


def test_running_totals_and_later_minimum_on_one_hot_group(spark):
    import math
    import random

    rng = random.Random(3)
    vals = [None if rng.random() < 0.1 else rng.random() for _ in range(3000)]
    vals[1500] = float("nan")
    rows = [("hot", i, v, rng.random()) for i, v in enumerate(vals)] + [("cold", 0, 1.0, 0.5)]
    df = spark.createDataFrame(rows, "g string, step int, v double, t double").repartition(9)
    got = {(r["g"], r["step"]): r for r in sampling.running_totals(df, ["g"], ["step"], "v").collect()}
    s, n = None, 0
    for i, v in enumerate(vals):
        if v is not None:
            s = v if s is None else s + v
            n += 1
        r = got[("hot", i)]
        assert r["_run_n"] == n
        assert (s is None and r["_run_sum"] is None) or (math.isnan(s) and math.isnan(r["_run_sum"])) or abs(r["_run_sum"] - s) < 1e-9
    mins = {(r["g"], r["step"]): r["m"] for r in sampling.later_minimum(df, ["g"], ["step"], "t", "m").collect()}
    ts = [r[3] for r in rows if r[0] == "hot"]
    for i in range(3000):
        want = min(ts[i + 1 :]) if i < 2999 else None
        assert mins[("hot", i)] == want
    assert mins[("cold", 0)] is None


def test_samples_dealt_to_shards_keep_the_shuffled_order_and_move_once(spark):
    names = [f"s{i}" for i in range(300)]
    df = spark.createDataFrame([(name, "train", float(i)) for i, name in enumerate(names)], "sample_id string, split string, x double")
    for shards in (1, 3):
        order = sampling.shuffle_batches(df.select("sample_id", "split"), epochs=2, seed=5, shards=shards).where("epoch = 2")
        wanted = {(r["sample_id"], r["shard"] if shards > 1 else 0, r["position"], r["batch"]) for r in order.collect()}
        dealt = sampling.deal_to_shards(df, 2, seed=5, shards=shards)
        assert {(r["sample_id"], r["shard"], r["position"], r["batch"]) for r in dealt.collect()} == wanted
        assert dealt.where(F.spark_partition_id() != F.col("shard")).count() == 0
        not_run = dealt.select("*")._jdf.queryExecution().executedPlan().toString()
        assert not_run.count("Exchange") == 1
