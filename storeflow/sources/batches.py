"""Tables made of batches.

Every batch is written once, straight into a folder of its own below the table's folder, and
counts from the moment a marker with its kind and number of rows stands in that folder:

    <table>/batch=<id>/<time>-<random>/part-*.parquet
    <table>/batch=<id>/<time>-<random>/_add-<rows> or _replace-<rows>

So a batch that was committed before is not written again, an attempt that broke off is never
read, and all writers share one layout. A replacing batch with rows hides the batches committed
before it. :func:`remove_hidden` removes the files of hidden batches that this process wrote; others stay
until someone clears them away. One job at a time should replace a table.
"""

from __future__ import annotations

import time
import uuid
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Folders that this process has written, and may therefore clear.
_written: set[str] = set()


class Batch(NamedTuple):
    """A committed batch; ``at`` is when its writing began, in nanoseconds."""

    at: int
    name: str
    replaces: bool
    rows: int
    folder: str


def _path(spark: SparkSession, path: str):
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed(spark: SparkSession, table: str) -> dict[str, Batch]:
    """Every committed batch by its name, oldest first."""
    found = []
    for kind in ("add", "replace"):
        pattern, fs = _path(spark, f"{table.rstrip('/')}/batch=*/*/_{kind}-*")
        for status in fs.globStatus(pattern) or []:
            folder = status.getPath().getParent()
            found.append(Batch(int(folder.getName().removeprefix("attempt=").split("-")[0]), folder.getParent().getName().removeprefix("batch="), kind == "replace",
                               int(status.getPath().getName().rpartition("-")[2]), folder.toString()))
    batches: dict[str, Batch] = {}
    for batch in sorted(found):
        batches.setdefault(batch.name, batch)
    return batches


def current(spark: SparkSession, table: str) -> list[Batch]:
    """The batches with rows that make up the table: the last replacing one and all after it."""
    batches: list[Batch] = []
    for batch in committed(spark, table).values():
        if batch.rows:
            batches = [batch] if batch.replaces else [*batches, batch]
    return batches


def write(rows: DataFrame, table: str, batch_id: str, replace: bool = False) -> Batch:
    """Commit a batch, unless its id is committed already."""
    spark, name = rows.sparkSession, quote(batch_id, safe="")
    known = committed(spark, table).get(name)
    if known:
        return known
    at = time.time_ns()
    folder = f"{table.rstrip('/')}/batch={name}/{at:020d}-{uuid.uuid4().hex}"
    rows.write.parquet(folder)
    count = spark.read.schema(rows.schema).parquet(folder).count()  # from the files' footers
    return _commit(spark, Batch(at, name, replace, count, folder))


def _commit(spark: SparkSession, batch: Batch) -> Batch:
    marker, fs = _path(spark, f"{batch.folder}/_{'replace' if batch.replaces else 'add'}-{batch.rows}")
    fs.create(marker, False).close()
    _written.add(_path(spark, batch.folder)[0].toUri().getPath())
    return batch


def write_each(rows: DataFrame, table: str, names: list[str], replace: bool = False) -> dict[str, Batch]:
    """Commit many small batches that one job writes: the rows with each of the ``names`` in their column
    ``batch``, in this order. Names hold letters, digits and hyphens only; one without rows gives no batch,
    and one that is committed already stays as it is."""
    spark, table = rows.sparkSession, table.rstrip("/")
    known = committed(spark, table)
    new = [name for name in names if name not in known]
    if new:
        at, attempt = time.time_ns(), uuid.uuid4().hex
        attempts = F.create_map(*[F.lit(x) for i, name in enumerate(new) for x in (name, f"{at + i:020d}-{attempt}")])
        rows = rows.filter(F.col("batch").isin(new)).checkpoint()
        rows.withColumn("attempt", attempts[F.col("batch")]).write.mode("append").partitionBy("batch", "attempt").parquet(table)
        counts = {r.batch: r["count"] for r in rows.groupBy("batch").count().collect()}
        for i, name in enumerate(new):
            if name in counts:
                known[name] = _commit(spark, Batch(at + i, name, replace, counts[name], f"{table}/batch={name}/attempt={at + i:020d}-{attempt}"))
    return {name: known[name] for name in names if name in known}


def remove_hidden(spark: SparkSession, table: str) -> list[str]:
    """Remove the data files of batches that a later one replaced, as far as this process wrote them;
    returns the folders of the others that still hold files. Markers stay, so that no batch is loaded again."""
    shown, left = {batch.folder for batch in current(spark, table)}, []
    for batch in committed(spark, table).values():
        if batch.folder in shown:
            continue
        folder, fs = _path(spark, batch.folder)
        files = [status.getPath() for status in fs.listStatus(folder) if status.getPath().getName().startswith("part-")]
        if files and folder.toUri().getPath() not in _written:
            left.append(batch.folder)
            continue
        for file in files:
            fs.delete(file, False)
    return left


def read(spark: SparkSession, table: str, schema) -> DataFrame:
    """All rows of the table's current batches; no rows if it has none."""
    folders = [batch.folder for batch in current(spark, table)]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
