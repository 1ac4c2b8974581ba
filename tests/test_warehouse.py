"""The warehouse layout: segments count once, generations replace, empty tables keep their schema."""

import tempfile

from starloom.plans.refresh import open_warehouse


def test_segments_generations_and_compaction(spark):
    wh = open_warehouse(spark, tempfile.mkdtemp(prefix="starloom-wh-"))
    wh.create_tables(["payment_method_dim"])
    assert wh.read("payment_method_dim").count() == 0
    rows = spark.createDataFrame([(1, "cash", None), (2, "debit card", "Maestro")],
                                 "PaymentMethodID long, PaymentType string, Provider string")
    assert wh.append("payment_method_dim", rows, segment="a")
    assert not wh.append("payment_method_dim", rows, segment="a")
    wh.append("payment_method_dim", rows.limit(1), segment="b")
    assert wh.read("payment_method_dim").count() == 3
    assert wh.read("payment_method_dim", exclude_segment="b").count() == 2
    wh.compact("payment_method_dim")
    assert wh.read("payment_method_dim").count() == 3
    wh.truncate("payment_method_dim")
    assert wh.read("payment_method_dim").count() == 0
    assert wh.read("payment_method_dim").columns == ["PaymentMethodID", "PaymentType", "Provider"]
