from pyspark.sql import functions as F

from demandkit.operators.numbering import dense_index, with_consecutive_ids


def test_consecutive_and_partition_independent(spark):
    # A hot key: a third of the rows share one value of the leading sort column.
    df = spark.range(0, 3000).select(
        F.col("id"),
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 17).alias("k"),
    )
    order = [F.col("k"), F.col("id")]
    a = with_consecutive_ids(df.repartition(5), order, "n").collect()
    b = with_consecutive_ids(df.repartition(11, "k"), order, "n", start=1).collect()
    ids_a = sorted(r.n for r in a)
    assert ids_a == list(range(1, 3001))
    assert {(r.id, r.n) for r in a} == {(r.id, r.n) for r in b}
    expected = {rid: i + 1 for i, rid in enumerate(r.id for r in sorted(a, key=lambda r: (r.k, r.id)))}
    assert all(expected[r.id] == r.n for r in a)


def test_start_can_be_a_column(spark):
    df = spark.range(5)
    got = sorted(r.n for r in with_consecutive_ids(df, [F.col("id")], "n", start=F.lit(100)).collect())
    assert got == [100, 101, 102, 103, 104]


def test_dense_index(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), (None,), ("é",)], "p string")
    got = {r.p: r.i for r in dense_index(df, "p", "i").collect()}
    assert got == {"a": 0, "b": 1, "é": 2}
