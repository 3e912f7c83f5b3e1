"""Exports read as streams, and the stored tables that their micro-batches change."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.operators.storage import Stored, TableStore
from orderhouse.sources import ARRIVAL_FILE, ARRIVAL_ROW, EXPORT_COLUMNS, export_schema


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def export_stream(spark: SparkSession, root: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """An export read as a stream, with its arrival position (file, row index).

    The export is either a folder of Parquet files (streamed file by file, in
    arrival order) or a single `<name>.parquet` file in `root`.
    """
    reader = spark.readStream.schema(export_schema(name))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    folder = f"{root.rstrip('/')}/{name}"
    if _is_folder(spark, folder):
        stream = reader.parquet(folder)
    elif _is_folder(spark, f"{folder}.parquet"):
        stream = reader.parquet(f"{folder}.parquet")
    else:
        stream = reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return stream.select(
        *EXPORT_COLUMNS[name],
        F.col("_metadata.file_path").alias(ARRIVAL_FILE),
        F.col("_metadata.row_index").alias(ARRIVAL_ROW),
    )


class Target:
    """Stored tables that a stream keeps up to date, one step per micro-batch.

    `apply` gets the store, its tables and a batch's rows, and returns the tables that
    change. The number of the batch is stored with them, so a batch replayed after a
    restart changes nothing, and readers see all of a batch or nothing of it.
    """

    def __init__(self, spark: SparkSession, folder: str, empty: Callable[[TableStore], list[Stored]], apply):
        self.store, self.apply = TableStore(spark, folder), apply
        if not self.store.record().tables:
            self.store.publish(*empty(self.store), notes={"batch": -1})

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        record = self.store.record()
        if batch_id > record.notes["batch"]:
            self.store.publish(*self.apply(self.store, record.tables, rows), notes={"batch": batch_id})


def drain(stream: DataFrame, target: Target) -> TableStore:
    """Apply every micro-batch of the data available now to `target`, then stop.

    Progress is recorded beside the tables; a later run resumes after the last batch.
    """
    query = (
        stream.writeStream.foreachBatch(target)
        .option("checkpointLocation", f"{target.store.folder}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return target.store
