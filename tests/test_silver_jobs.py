"""Rebuilds, merges, upserts and landings are repeatable."""

import tempfile

from pyspark.sql import functions as F

from layerlake.operators.register import upsert_current
from layerlake.plans.tables import  read_table
from layerlake.sources.raw import read_raw


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_register_upsert_is_idempotent_and_monotone(spark, sf01):
    export = read_table(spark, sf01, "asset_register")
    once = upsert_current(None, export)
    twice = upsert_current(once, export)
    assert rows(once) == rows(twice)
    older = export.withColumn("LAST_UPDATE_TS", F.col("LAST_UPDATE_TS") - F.expr("INTERVAL 3650 DAYS")).withColumn("STATUS", F.lit("OLD"))
    assert rows(upsert_current(once, older)) == rows(once)
