"""Properties of the scale operators against plain single-partition formulations."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from shelterstar.operators.keys import with_dense_keys
from shelterstar.operators.positions import with_positions
from shelterstar.operators.quantiles import discrete_quantiles
from shelterstar.operators.running import running_total
from shelterstar.operators.topk import top_k_per_group


def _rows(spark):
    # small made-up rows with repeats, nulls and one hot value
    data = [(i % 7, None if i % 11 == 0 else f"v{i % 5}", i % 3) for i in range(300)]
    data += [(99, "hot", 1)] * 120
    return spark.createDataFrame(data, "a int, b string, c int")


def test_dense_keys_are_1_to_n_and_unique(spark):
    df = _rows(spark)
    keyed = with_dense_keys(df, "k", buckets=16)
    keys = [r.k for r in keyed.select("k").collect()]
    assert sorted(keys) == list(range(1, df.count() + 1))
    assert keyed.drop("k").exceptAll(df).count() == 0 and df.exceptAll(keyed.drop("k")).count() == 0


def test_dense_keys_do_not_depend_on_partitioning(spark):
    df = _rows(spark)
    one = with_dense_keys(df.coalesce(1), "k", buckets=16)
    many = with_dense_keys(df.repartition(13), "k", buckets=16)
    # identical rows are interchangeable, so compare the multiset of (row, key)
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_dense_keys_expand_large_copy_groups(spark, monkeypatch):
    from shelterstar.operators import keys

    monkeypatch.setattr(keys, "COPY_CHUNK", 7)
    df = _rows(spark)
    keyed = keys.with_dense_keys(df, "k", buckets=4, start=101)
    assert sorted(r.k for r in keyed.collect()) == list(range(101, 101 + df.count()))


def test_running_total_matches_a_global_window(spark):
    data = [(i * 37 % 1000, i % 9) for i in range(500)]
    df = spark.createDataFrame(data, "t int, v int").groupBy("t").agg(F.sum("v").alias("v"))
    got = running_total(df, "t", "v", "run", buckets=8)
    want = df.withColumn("run", F.sum("v").over(Window.orderBy("t").rowsBetween(Window.unboundedPreceding, 0)))
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_discrete_quantiles_match_brute_force(spark):
    data = [(g, (i * 7919) % 101 - 30) for g in ("a", "b", None) for i in range(1, 60 + (g == "b") * 7)]
    df = spark.createDataFrame(data, "g string, v int")
    got = {r.g: (r.n, r.p50, r.p90) for r in discrete_quantiles(df, ["g"], "v", {"p50": 0.5, "p90": 0.9}).collect()}
    for g in ("a", "b", None):
        vals = sorted(v for gg, v in data if gg == g)
        n = len(vals)
        def q(p):
            return next(v for i, v in enumerate(vals, 1) if i >= p * n)
        assert got[g] == (n, q(0.5), q(0.9))


def test_top_k_two_stage_matches_one_window(spark):
    data = [(i % 3, f"n{i % 40:02d}", (i * 13) % 17) for i in range(400)]
    df = spark.createDataFrame(data, "g int, name string, score int").groupBy("g", "name").agg(F.sum("score").alias("s"))
    order = [F.desc("s"), F.asc("name")]
    got = top_k_per_group(df, ["g"], order, 5, spread_col="name", buckets=4)
    want = df.withColumn("rnk", F.row_number().over(Window.partitionBy("g").orderBy(*order))).where("rnk <= 5")
    assert got.exceptAll(want.select(*got.columns)).count() == 0 and got.count() == 15


def test_positions_match_row_number(spark):
    data = [(f"k{(i * 31) % 97:03d}", i % 4) for i in range(250)]
    df = spark.createDataFrame(data, "k string, x int")
    order = [F.asc("k"), F.asc("x")]
    got = with_positions(df, order, "pos", partitions=5)
    assert sorted(r.pos for r in got.collect()) == list(range(1, 251))
    want = df.withColumn("pos", F.row_number().over(Window.orderBy(*order)))
    # rows equal in both sort columns may swap positions; compare the (k, x) at each position
    assert [tuple(r) for r in got.orderBy("pos").select("k", "x").collect()] == [
        tuple(r) for r in want.orderBy("pos").select("k", "x").collect()
    ]
