from pyspark.sql import functions as F

from cyclescope.operators.ordering import ordered_positions, prefix_sums, top_n_per_key


def test_positions_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v"), (F.col("id") % 3).alias("k"))
    for ranges in (1, 3, 17):
        got = ordered_positions(df.repartition(5), ["v"], ranges=ranges)
        assert [r.position for r in got.orderBy("v").collect()] == list(range(5000))
        keyed = ordered_positions(df, ["v"], keys=["k"], ranges=ranges, start=1)
        per_key = keyed.groupBy("k").agg(F.min("position").alias("lo"), F.max("position").alias("hi"),
                                         F.count("*").alias("n")).collect()
        assert all(r.lo == 1 and r.hi == r.n for r in per_key)


def test_prefix_sums_match_running_totals(spark):
    df = spark.createDataFrame([("a", float(i), i % 2) for i in range(100)] + [("b", 1.0, 1)],
                               "k string, s double, t int")
    got = prefix_sums(df, [F.col("s").desc()], ["t"], keys=["k"], ranges=7)
    rows = {r.s: (r.position, r.cum_t) for r in got.where("k = 'a'").collect()}
    assert rows[99.0] == (0, 1) and rows[0.0] == (99, 50)


def test_top_n_per_key(spark):
    df = spark.createDataFrame([("a", i) for i in range(10)] + [("b", 1)], "k string, v int")
    got = top_n_per_key(df, ["k"], [F.col("v").desc()], 3).collect()
    assert sorted((r.k, r.rank, r.v) for r in got) == [("a", 1, 9), ("a", 2, 8), ("a", 3, 7), ("b", 1, 1)]
