"""Micro-batches of the raw stream: as many as the data needs, not one for each file."""

import datetime

from layerlake.sources.raw import RAW_SCHEMA
from layerlake.spec import LayerSpec
from layerlake.streaming import fetch_windows, raw_to_bronze


def land(spark, folder, files):
    """Made-up features, one file for each."""
    at = datetime.datetime(2024, 9, 1, 6)
    rows = [(f"gis-raw/T/20240901T060000Z/{i}", "T", at, at, f'{{"id":{i}}}') for i in range(files)]
    spark.createDataFrame(rows, RAW_SCHEMA).repartitionByRange(files, "source_file").write.parquet(folder)


def windows(spark, root, **limit):
    query = fetch_windows.start_fetch_windows(spark, f"{root}/landing", f"{root}/log", f"{root}/checkpoint", **limit)
    query.awaitTermination()
    found = fetch_windows.read_fetch_windows(spark, f"{root}/log").select("rows", "features").collect()
    return len([p for p in query.recentProgress if p["numInputRows"]]), [tuple(r) for r in found]


def test_small_files_share_a_batch(spark, tmp_path):
    land(spark, f"{tmp_path}/landing", 5)
    assert windows(spark, tmp_path) == (1, [(5, 5)])


def test_batches_stay_below_the_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(raw_to_bronze, "BATCH_BYTES", 1)
    land(spark, f"{tmp_path}/landing", 3)
    assert windows(spark, tmp_path) == (3, [(3, 3)])


def test_bronze_ingest_takes_small_files_together(spark, tmp_path):
    land(spark, f"{tmp_path}/landing", 5)
    fields = [{"name": "id", "type": "esriFieldTypeOID"}]
    spec = LayerSpec.from_metadata("T", {"type": "Table", "fields": fields})
    query = raw_to_bronze.start_raw_to_bronze(spark, f"{tmp_path}/landing", spec, f"{tmp_path}/bronze", f"{tmp_path}/checkpoint")
    query.awaitTermination()
    assert len([p for p in query.recentProgress if p["numInputRows"]]) == 1
    assert spark.read.parquet(f"{tmp_path}/bronze").count() == 5
