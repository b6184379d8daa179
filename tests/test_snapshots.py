"""Current snapshot, change feed and history on small built inputs."""

from pyspark.sql import functions as F

from layerlake.operators import snapshots as S

# Bronze rows in these tests are made up for the test.
SCHEMA = "OBJECTID string, GlobalID string, STATUS string, CONDITION string, INGEST_FILE string, INGEST_TS string"


def bronze(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_current_snapshot_cases(spark):
    rows = [
        ("1", "g", "a", "c", "a", "2024-01-01"),
        ("2", "g", "a", "c", "a", "2024-01-01"),
        ("1", "g", "b", "c", "b", "2024-01-02"),
        ("1", "g", "c", "c", "c", "2024-01-02"),
        ("01", "g", "d", "c", "b", "2024-01-02"),
        (None, "g", "e", "c", "b", "2024-01-02"),
        (None, "g", "f", "c", "c", "2024-01-02"),
        ("3", "g", "z", "c", "z", None),
    ]
    got = {(r.OBJECTID, r.STATUS) for r in S.current_snapshot(bronze(spark, rows)).collect()}
    assert got == {("1", "c"), ("01", "d"), (None, "f")}


def test_current_snapshot_equals_two_window_query(spark, sf01):
    df = spark.read.parquet(f"{sf01}/bronze_amenity.parquet")
    df.createOrReplaceTempView("b")
    literal = spark.sql(
        """SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY OBJECTID ORDER BY INGEST_TS DESC, INGEST_FILE DESC) rn,
           RANK() OVER (ORDER BY INGEST_TS DESC) rk FROM b) WHERE rn = 1 AND rk = 1"""
    ).select("OBJECTID", "INGEST_FILE")
    ours = S.current_snapshot(df).select("OBJECTID", "INGEST_FILE")
    assert sorted(map(tuple, literal.collect())) == sorted(map(tuple, ours.collect()))
    again = S.current_snapshot(S.current_snapshot(df)).select("OBJECTID", "INGEST_FILE")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, ours.collect()))
    shuffled = S.current_snapshot(df.repartition(7)).select("OBJECTID", "INGEST_FILE")
    assert sorted(map(tuple, shuffled.collect())) == sorted(map(tuple, ours.collect()))


def test_all_null_timestamps_are_newest(spark):
    rows = [("1", "g", "a", "c", "a", None), ("2", "g", "a", "c", "b", None)]
    assert S.current_snapshot(bronze(spark, rows)).count() == 2
    assert S.current_snapshot(spark.createDataFrame([], SCHEMA)).count() == 0


def test_plan_has_no_single_partition_window(spark, sf01):
    df = S.current_snapshot(spark.read.parquet(f"{sf01}/bronze_amenity.parquet"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # only the one-row partial maximum may be gathered, never the rows
            assert "partial_max" in lines[i + 1]
    assert "rank(" not in plan.lower()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_change_feed_and_history(spark):
    rows = [
        ("1", "g1", "active", "good", "f", "t1"),
        ("2", "g2", "active", "good", "f", "t1"),
        ("1", "g1", "active", "good", "f", "t2"),
        ("2", "g2", "closed", "good", "f", "t2"),
        ("3", "g3", "active", "good", "f", "t2"),
        ("1", "g1", "active", "good", "f", "t3"),
        ("3", "g3", "active", "good", "f", "t3"),
        ("2", "g2", "closed", "good", "f", "t4"),
        ("3", "g3", None, "good", "f", "t4"),
    ]
    df = bronze(spark, rows)
    changes = {tuple(r) for r in S.snapshot_changes(df).collect()}
    assert changes == {
        ("t1", "1", "added"), ("t1", "2", "added"),
        ("t2", "2", "changed"), ("t2", "3", "added"),
        ("t3", "2", "deleted"),
        ("t4", "1", "deleted"), ("t4", "2", "added"), ("t4", "3", "changed"),
    }
    hist = {(r.objectid, r.version): (r.valid_from, r.valid_to, r.status) for r in S.feature_history(df).collect()}
    assert hist == {
        ("1", 1): ("t1", "t4", "active"),
        ("2", 1): ("t1", "t2", "active"),
        ("2", 2): ("t2", "t3", "closed"),
        ("2", 3): ("t4", None, "closed"),
        ("3", 1): ("t2", "t4", "active"),
        ("3", 2): ("t4", None, None),
    }
    gone = {(r.objectid, r.last_seen) for r in S.deleted_features(df).collect()}
    assert gone == {("1", "t3")}


def test_duplicates_and_volume(spark):
    rows = [
        ("1", "g", "a", "c", "f1", "t1"),
        ("1", "g", "a", "c", "f1", "t1"),
        ("1", "g", "b", "c", "f2", "t1"),
        ("2", "g", "a", "c", "f1", "t1"),
        ("2", "g", "a", "c", "f1", None),
    ]
    df = bronze(spark, rows)
    dup = S.duplicate_groups(df).collect()
    assert [(r.objectid, r.copies, r.variants, r.files) for r in dup] == [("1", 3, 2, 2)]
    extra = S.extra_copies(df).collect()
    assert len(extra) == 2 and all(r.INGEST_FILE in ("f1",) for r in extra)
    vol = {r.ingest_ts: (r.rows, r.features, r.repeats, r.files) for r in S.snapshot_volume(df).collect()}
    assert vol == {"t1": (4, 2, 1, 2), None: (1, 1, 0, 1)}
    est = S.approx_distinct_features(df).collect()
    assert [(r.ingest_ts, r.features_estimate) for r in est] == [("t1", 2.0)]


def test_latest_batch_literal_prunes(spark, tmp_path):
    rows = [("1", "g", "a", "c", "f", "t1"), ("1", "g", "b", "c", "f", "t2")]
    path = str(tmp_path / "bronze")
    bronze(spark, rows).write.partitionBy("INGEST_TS").parquet(path)
    df = spark.read.schema(SCHEMA).parquet(path)
    out = S.latest_batch(df, literal=True)
    assert [r.STATUS for r in out.collect()] == ["b"]
    assert "PartitionFilters: [isnotnull(INGEST_TS" in out._jdf.queryExecution().executedPlan().toString()
    assert F is not None
