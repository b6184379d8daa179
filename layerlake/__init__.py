"""layerlake: GIS layer snapshots to clean, current analytics tables on Spark.

The package turns repeated fetches of GIS layers into an all-text bronze history
and a typed, current silver table per layer, with geometry measures and zone
lookups computed by distributed joins.

Sub-packages:

* ``functions`` - Column expressions: casts, JSON value text, geometry.
* ``operators`` - DataFrame -> DataFrame building blocks (snapshots, columns,
  spatial joins, register reconciliation, quality checks).
* ``sources``   - readers and writers (layer registry, raw features, bronze, silver).
* ``plans``     - complete jobs that read the layer tables and return results.
* ``streaming`` - Structured Streaming versions of the ingest and refresh jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
