"""Staging raw features and stacking layers; prefixed joins."""

from pyspark.sql import functions as F
from layerlake.operators.register import join_prefixed


def test_join_prefixed(spark, sf001):
    cust = spark.read.parquet(f"{sf001}/customer.parquet").select("c_custkey", "c_name")
    orders = spark.read.parquet(f"{sf001}/orders.parquet").select("o_orderkey", "o_custkey", "o_totalprice")
    out = join_prefixed(cust, orders, "c_custkey", "o_custkey", ("GIS", "EAM"))
    assert out.columns == ["GIS_C_CUSTKEY", "GIS_C_NAME", "EAM_O_ORDERKEY", "EAM_O_CUSTKEY", "EAM_O_TOTALPRICE"]
    lonely = cust.join(orders, cust.c_custkey == orders.o_custkey, "left_anti").count()
    assert out.count() == orders.join(cust, orders.o_custkey == cust.c_custkey).count() + lonely
