"""Surrogate keys are dense, follow the key order and do not depend on partitioning."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from starloom.operators.keys import assign_surrogate_keys, max_key, number_rows


def test_dense_ordered_ids(spark):
    rows = spark.range(0, 5000).select(F.format_string("k%05d", (F.col("id") * 7919) % 5000).alias("k"))
    rows = rows.union(spark.createDataFrame([(None,)], "k string"))
    for parts in (1, 3, 17):
        got = assign_surrogate_keys(rows.repartition(parts), "id", ["k"], 100).collect()
        ids = sorted(r.id for r in got)
        assert ids == list(range(101, 101 + 5001))
        by_key = sorted((r.k is None, r.k or "", r.id) for r in got)
        assert [x[2] for x in by_key] == ids
    expected = rows.withColumn("id", 100 + F.row_number().over(Window.orderBy(F.col("k").asc_nulls_last())))
    assert sorted(map(tuple, expected.collect()), key=str) == sorted(
        map(tuple, assign_surrogate_keys(rows, "id", ["k"], 100).select("k", "id").collect()), key=str)


def test_max_key_of_empty_table(spark):
    assert max_key(spark.createDataFrame([], "id long"), "id") == 0


def test_rows_numbered_in_place(spark):
    rows = spark.range(0, 5000, numPartitions=7).where("id % 3 > 0 and (id < 1000 or id > 3000)")
    numbered = number_rows(rows.withColumnRenamed("id", "value"), "id", 100)
    plan = numbered._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning" not in plan and "Sort [value" not in plan
    got = numbered.collect()
    assert sorted(r.id for r in got) == list(range(101, 101 + rows.count()))
    assert sorted(r.value for r in got) == sorted(r.id for r in rows.collect())
    assert {tuple(r) for r in numbered.collect()} == {tuple(r) for r in got}
