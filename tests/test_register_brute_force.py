"""Asset version history against a plain-Python recomputation."""

from layerlake.plans import register

SKIP = ("LASTSAVED", "INPUT_FILE", "LAST_UPDATE_TS", "CODE")


def test_asset_versions(spark, sf01):
    rows = spark.read.parquet(f"{sf01}/asset_register.parquet").collect()
    cols = [c for c in rows[0].__fields__ if c not in SKIP]
    versions = {}
    for r in rows:
        versions.setdefault(r.CODE, {})[r.LAST_UPDATE_TS] = r
    want = {}
    for code, by_ts in versions.items():
        order = sorted(by_ts)
        for i, ts in enumerate(order):
            r = by_ts[ts]
            if i == 0:
                changed = None
            else:
                p = by_ts[order[i - 1]]
                changed = ",".join(sorted(c for c in cols if getattr(r, c) != getattr(p, c)))
            want[(code, i + 1)] = (ts, order[i + 1] if i + 1 < len(order) else None, r.STATUS, changed)
    got = {(r.code, r.version): (r.valid_from, r.valid_to, r.status, r.changed) for r in register.asset_versions(spark, sf01).collect()}
    assert got == want


def test_values_of_all_snapshots_are_not_broadcast(spark, sf01, capsys):
    register.park_value_history(spark, sf01).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
