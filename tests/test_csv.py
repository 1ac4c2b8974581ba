"""The CSV feed source reads back exactly what was written, and types fields by position."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from starloom.schema import FEED_COLUMNS, FEED_SCHEMA
from starloom.sources.csv import read_feed_csv, read_landed_csv, write_feed_csv


def made_up_row(**changes):
    """A feed row with made-up values, for the test."""
    row = {c: f"v-{c}" for c in FEED_COLUMNS}
    row.update(PurchaseDate=dt.date(2025, 11, 1), OpeningDate=dt.date(2020, 1, 2), IsActivePromotion=1)
    row.update(changes)
    return tuple(row[c] for c in FEED_COLUMNS)


def test_round_trip_is_exact(spark):
    rows = [
        made_up_row(FirstName="  padded  ", LastName='say "hi", ok', Address="line one\nline two"),
        made_up_row(FirstName="", LastName=None, City="Glen Çamlıbel", Email="nóbriain133@post.example"),
        made_up_row(Price="$1,234.50", QuantitySold="2.5 kg", IsActivePromotion=None, PurchaseDate=None),
        made_up_row(NetSales="back\\slash", State="\"", Country=","),
        made_up_row(FirstName="x", LastName="y"),
        made_up_row(FirstName="x", LastName="y"),
    ]
    feed = spark.createDataFrame(rows, FEED_SCHEMA).withColumn("SourceFile", F.lit("retail_sales_20251101_r00.csv"))
    out = tempfile.mkdtemp(prefix="starloom-csv-") + "/files"
    write_feed_csv(feed, out)
    back = read_feed_csv(spark, out)
    assert back.schema == FEED_SCHEMA
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_bad_typed_fields_and_short_lines(spark):
    folder = tempfile.mkdtemp(prefix="starloom-csv-")
    header = ",".join(f"h{i}" for i in range(30))
    good = ["a"] * 30
    good[14], good[18], good[25] = "nope", "2020-01-02", "x1"
    short = ["b"] * 5
    extra = ["c"] * 30 + ["overflow"]
    extra[14], extra[18], extra[25] = "2025-11-01", "2020-01-02", "1"
    with open(f"{folder}/f.csv", "w") as fh:
        fh.write("\n".join([header, ",".join(good), ",".join(short), ",".join(extra)]) + "\n")
    rows = {r.FirstName: r for r in read_feed_csv(spark, folder).collect()}
    assert rows["a"].PurchaseDate is None and rows["a"].IsActivePromotion is None
    assert rows["a"].OpeningDate == dt.date(2020, 1, 2)
    assert rows["b"].Address == "b" and rows["b"].City is None and rows["b"].NetSales is None
    assert rows["c"].NetSales == "c" and rows["c"].IsActivePromotion == 1


def test_many_tasks_number_the_lines_of_one_file(spark):
    folder = tempfile.mkdtemp(prefix="starloom-csv-")
    for name, n in (("a.csv", 3000), ("b.csv", 10)):
        with open(f"{folder}/{name}", "w") as fh:
            fh.write("\n".join([",".join(FEED_COLUMNS), *(f"{name}-{i}," + "x," * 28 + "x" for i in range(1, n + 1))]) + "\n")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        lines = read_landed_csv(spark, folder, line_breaks=False)
        assert lines.select(F.spark_partition_id()).distinct().count() > 1
        assert read_feed_csv(spark, folder, multiLine="false").rdd.getNumPartitions() > 8
        found = lines.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert len(found) == 3010
    assert all(r.FirstName == f"{r.SourceFile}-{r.LineNo}" for r in found)
    assert sorted(map(tuple, found)) == sorted(map(tuple, read_landed_csv(spark, folder).collect()))


def test_lines_are_numbered_where_they_are_read(spark):
    folder = tempfile.mkdtemp(prefix="starloom-csv-") + "/files"
    feed = spark.createDataFrame([made_up_row()], FEED_SCHEMA).withColumn("SourceFile", F.lit("a.csv"))
    write_feed_csv(feed, folder)
    most = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for files too large to estimate
    try:
        plan = read_landed_csv(spark, folder)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", most)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
