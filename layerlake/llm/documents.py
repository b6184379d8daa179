"""Run a per-text function over a document table in Arrow batches."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import lru_cache

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from layerlake.session import checkpoint_dir


@lru_cache(1)
def share_package(context: SparkContext) -> None:
    """Send this package to the executors, once per application, so that tasks can import it."""
    package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    target = os.path.join(tempfile.mkdtemp(prefix="package-"), os.path.basename(package))
    root, name = os.path.split(package)
    context.addPyFile(shutil.make_archive(target, "zip", root, name))


def use_small_batches(spark: SparkSession) -> None:
    """Send texts to Python 500 at a time, unless the session has a batch size of its own.

    Spark's default of 10,000 rows suits narrow rows; as many texts with all that
    is made from them can take gigabytes.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(key) == "10000":
        spark.conf.set(key, "500")


@contextmanager
def one_row_batches(spark: SparkSession) -> Iterator[None]:
    """Send the rows of the jobs that run meanwhile to Python one by one, for rows of many megabytes."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, "1")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def new_table(spark: SparkSession, name: str) -> str:
    """Path of a table that does not exist yet, in the folder that all executors share."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def map_texts(
    docs: DataFrame,
    start: Callable[[], Callable[[str], tuple]],
    fields: dict[str, pa.DataType],
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """One row per document: its id, the columns in ``keep``, and ``fields``.

    ``start()`` runs once per task and returns the function that turns a text
    into the tuple of field values. A NULL text counts as an empty one. Only
    the named columns are read, so other columns of ``docs`` may have any name.
    """

    def start_batches():
        value_of = start()

        def columns_of(texts: list[str]) -> list[pa.Array]:
            rows = [value_of(text) for text in texts]
            return [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(fields.values())]

        return columns_of

    return map_text_batches(docs, start_batches, fields, id_col, text_col, keep)


def map_text_batches(
    docs: DataFrame,
    start: Callable[[], Callable[[list[str]], list[pa.Array]]],
    fields: dict[str, pa.DataType],
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Like ``map_texts``, with a function that turns many texts into one array per field."""
    share_package(docs.sparkSession.sparkContext)
    use_small_batches(docs.sparkSession)
    carried = [id_col, *keep]
    schema = pa.schema(
        [pa.field(c, to_arrow_type(docs.schema[c].dataType)) for c in carried]
        + [pa.field(name, kind) for name, kind in fields.items()]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns_of = start()
        for batch in batches:
            made = columns_of([text or "" for text in batch.column(len(carried)).to_pylist()])
            yield pa.RecordBatch.from_arrays(batch.columns[: len(carried)] + made, schema=schema)

    wanted = docs.select(*carried, F.col(text_col).alias("__text"))
    return wanted.mapInArrow(run, from_arrow_schema(schema))


def held_out(id_col: str = "doc_id"):
    """Whether a document is kept apart for testing: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def labelled_sample(labels: DataFrame, label: str, value: int, rows: int, id_col: str = "doc_id") -> DataFrame:
    """Ids of up to ``rows`` labelled documents outside the held-out fifth, the same on every run."""
    chosen = labels.filter((F.col(label) == value) & ~held_out(id_col)).select(id_col).distinct()
    return chosen.orderBy(F.xxhash64(id_col), id_col).limit(rows)
