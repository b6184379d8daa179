"""Mending of a layer's bronze history, so that every snapshot can be typed and compared with the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import casts as C
from ..spec import LayerSpec
from .columns import rejected_values
from .snapshots import FILE, KEY, TS, row_fingerprint


def mend_rows(bronze: DataFrame, spec: LayerSpec) -> DataFrame:
    """Every row mended, with what was done to it.

    A missing snapshot time is taken from the file's path, an id loses a decimal ending
    of zeros, and any other value that a silver cast would reject becomes NULL. Added:
    ``time_filled``, ``id_mended``, ``cleared`` (names of the cleared columns),
    ``aside`` (the row still has no time or no 32-bit integer id) and ``delivered``
    (the time, id and cleared values as they came).
    """
    path_time = F.nullif(F.regexp_extract(FILE, "INGEST_TS=([^/]*)/", 1), F.lit(""))
    names = [f.name for f in spec.silver_fields() if f.name != KEY]
    rejected = F.array_compact(F.array(*rejected_values(spec)))
    marked = bronze.withColumns(
        {
            "__time": F.coalesce(TS, path_time),
            "__id": F.regexp_replace(KEY, r"\.0+\z", ""),
            "cleared": F.array_remove(rejected, KEY),
        }
    )
    changed = {n: F.when(~F.array_contains("cleared", n), F.col(f"`{n}`")) for n in names}
    values = F.map_from_arrays(F.array(*map(F.lit, names)), F.array(*[F.col(f"`{n}`") for n in names]))
    found = {
        "time_filled": F.col(TS).isNull() & F.col("__time").isNotNull(),
        "id_mended": F.coalesce(F.col("__id") != F.col(KEY), F.lit(False)),
        "aside": F.col("__time").isNull() | C.cast_oid(F.col("__id"), on_error="null").isNull(),
        "delivered": F.struct(TS, KEY, F.map_filter(values, lambda n, _: F.array_contains("cleared", n)).alias("cleared")),
    }
    return marked.withColumns(found | changed | {TS: F.col("__time"), KEY: F.col("__id")}).drop("__time", "__id")


def without_copies(rows: DataFrame) -> DataFrame:
    """One row for each snapshot and id: that of the greatest file."""
    last = Window.partitionBy(TS, KEY).orderBy(F.col(FILE).desc_nulls_last(), row_fingerprint(rows).desc())
    return rows.withColumn("__n", F.row_number().over(last)).where("__n = 1").drop("__n")
