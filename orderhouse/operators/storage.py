"""Stored tables: several of them replaced together, in one step, and the fact layout.

Every write goes to new files. Which files make up a table is said by a numbered
record; the newest one counts. A reader therefore sees all of a change or nothing of
it, and a write that is refused or interrupted leaves every table as it was. Files
that no record names any more are left for a retention job: a reader may still use
them. Files are reached through the Hadoop FileSystem of their path, so the same code
serves local disks, HDFS and object stores. A folder has one writer at a time.
"""

from __future__ import annotations

import json
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


T = TypeVar("T")

# Ids are hexadecimal text, which zstd stores in about half the room of the default codec.
CODEC = "zstd"


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared scratch folder: spark.checkpoint.dir.

    A local session without one gets a fresh local folder, registered as the
    checkpoint folder. On a cluster that would be a different disk on every
    machine, so there the setting is required.
    """
    sc = spark.sparkContext
    folder = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        folder = tempfile.mkdtemp(prefix="orderhouse-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run's outputs under the shared folder."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def together(steps: Iterable[Callable[[], T]], at_once: int = 8) -> list[T]:
    """The results of independent steps, run side by side so that small ones share the cluster."""
    with ThreadPoolExecutor(at_once) as pool:
        return [running.result() for running in [pool.submit(step) for step in steps]]


def set_down(df: DataFrame, name: str) -> DataFrame:
    """Write `df` under the shared folder and read it back, for rows that several steps read.

    Cuts the lineage: a lost executor costs a reread of files.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path, compression=CODEC)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class Stored:
    """The files of a table: one folder per part, and the column that splits it into parts."""

    name: str
    schema: str
    split: str | None
    parts: dict[str, str]

    def key(self, value) -> str:
        """The name of the part that holds `value` of the splitting column."""
        return f"{self.split}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"

    def with_parts(self, new: Stored, values: Iterable) -> Stored:
        """This table after the parts of the given values were written anew."""
        gone = {self.key(v) for v in values}
        return Stored(self.name, new.schema, self.split, {k: p for k, p in self.parts.items() if k not in gone} | new.parts)

    def with_rows(self, new: Stored) -> Stored:
        """This unsplit table with the rows of `new` added."""
        return Stored(self.name, new.schema, None, self.parts | new.parts)

    def without(self, value) -> Stored:
        """This table without the part that holds `value` of the splitting column."""
        return Stored(self.name, self.schema, self.split, {k: p for k, p in self.parts.items() if k != self.key(value)})

    def sharing(self, name: str, columns: Sequence[str], values: Iterable | None = None) -> Stored:
        """An unsplit table `name` over the same files: some columns, of all parts or of those with the given values."""
        fields = StructType.fromJson(json.loads(self.schema))
        keys = self.parts if values is None else {self.key(v) for v in values} & self.parts.keys()
        return Stored(name, StructType([fields[c] for c in columns]).json(), None, {self.parts[k]: self.parts[k] for k in keys})


@dataclass(frozen=True)
class Record:
    """What a folder held at one moment: its tables, and notes that were stored with them."""

    version: int = 0
    tables: dict[str, Stored] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


class TableStore:
    """Named tables under one folder, readable as of their newest record."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._fs = self._path().getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _path(self, *below: str):
        return self._jvm.org.apache.hadoop.fs.Path("/".join((self.folder, *below)))

    def record(self) -> Record:
        """The newest record; an empty one for a new folder."""
        folder = self._path("_records")
        names = [s.getPath().getName() for s in self._fs.listStatus(folder)] if self._fs.exists(folder) else []
        names = sorted(n for n in names if n.endswith(".json"))
        if not names:
            return Record()
        stream = self._fs.open(self._path("_records", names[-1]))
        try:
            read = json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()
        return Record(read["version"], {n: Stored(**t) for n, t in read["tables"].items()}, read["notes"])

    def stage(
        self, df: DataFrame, name: str, split: tuple[str, Column] | None = None,
        options: dict[str, str] | None = None, schema: str | None = None,
    ) -> Stored:
        """Write `df` to new files that no reader sees before they are published.

        `split` names a column to add and its value; each value gets its own part. With
        `schema`, the columns must be the declared ones, in order and type.
        """
        if schema is not None:
            declared = [(f.name, f.dataType) for f in StructType.fromDDL(schema)]
            given = [(f.name, f.dataType) for f in df.schema]
            if declared != given:
                raise ValueError(f"{name} is declared as {declared}, not {given}")
        folder = f"{name}/stored_as=t{uuid.uuid4().hex[:16]}"
        if split:
            df = df.withColumn(*split)
        writer = df.write.mode("error").options(**{"compression": CODEC} | (options or {}))
        (writer.partitionBy(split[0]) if split else writer).parquet(f"{self.folder}/{folder}")
        parts = {folder: folder}
        if split:
            found = [s.getPath().getName() for s in self._fs.listStatus(self._path(folder))]
            parts = {leaf: f"{folder}/{leaf}" for leaf in found if leaf.startswith(f"{split[0]}=")}
        return Stored(name, df.schema.json(), split[0] if split else None, parts)

    def discard(self, staged: Stored) -> None:
        """Delete files that this store staged and nobody published."""
        for part in {"/".join(p.split("/")[: staged.name.count("/") + 2]) for p in staged.parts.values()}:
            self._fs.delete(self._path(part), True)

    def publish(self, *tables: Stored, notes: dict | None = None, without: Iterable[str] = ()) -> Record:
        """Replace the given tables, and drop those named in `without`, in one step."""
        now = self.record()
        kept = {n: t for n, t in now.tables.items() if n not in set(without)}
        new = Record(now.version + 1, kept | {t.name: t for t in tables}, now.notes | (notes or {}))
        text = json.dumps({"version": new.version, "tables": {n: asdict(t) for n, t in new.tables.items()}, "notes": new.notes})
        draft, final = self._path("_records", f"{uuid.uuid4().hex}.draft"), self._path("_records", f"{new.version:012d}.json")
        stream = self._fs.create(draft, False)
        stream.write(bytearray(text.encode()))
        stream.close()
        if self._fs.exists(final) or not self._fs.rename(draft, final):
            raise OSError(f"{self.folder} was changed by another writer; its tables are unchanged by this one")
        return new

    def write(self, df: DataFrame, name: str, **how) -> DataFrame:
        """Replace one table and read it back."""
        staged = self.stage(df, name, **how)
        self.publish(staged)
        return self.read(staged)

    def read(self, table: Stored | str, with_split: bool = False) -> DataFrame:
        """A table by name, or one that was staged; without the column that splits it unless asked for."""
        if isinstance(table, str):
            table = self.record().tables[table]
        schema = StructType.fromJson(json.loads(table.schema))
        columns = [c for c in schema.names if with_split or c != table.split]
        if not table.parts:
            # The limit tells the optimizer that there are no rows, so joins with them vanish.
            return self.spark.createDataFrame([], schema).limit(0).select(*columns)
        if with_split:
            reader = self.spark.read.schema(schema).option("basePath", f"{self.folder}/{table.name}")
        else:
            # The parts may come from tables split in different ways, so folder names are not read as columns.
            reader = self.spark.read.schema(StructType([schema[c] for c in columns])).option("recursiveFileLookup", "true")
        return reader.parquet(*[f"{self.folder}/{p}" for p in table.parts.values()]).select(*columns)

    def rewrite(
        self, table: Stored, values: list, change: Callable[[DataFrame], DataFrame], write: Callable[[DataFrame], Stored],
    ) -> Stored:
        """`table` with the parts of some values written anew from what they hold; others keep their files."""
        keys = {table.key(v) for v in values}
        touched = Stored(table.name, table.schema, table.split, {k: p for k, p in table.parts.items() if k in keys})
        return table.with_parts(write(change(self.read(touched))), values)

    def follow(self, target: Stored, before: Stored, after: Stored, change: Callable[[DataFrame], DataFrame]) -> Stored:
        """`target` after its source table changed from `before` to `after`.

        Both are split by the same column, which `change` has to keep. Only the parts
        whose files differ are computed again.
        """
        keys = {k for k in before.parts | after.parts if before.parts.get(k) != after.parts.get(k)}
        source = Stored(after.name, after.schema, after.split, {k: p for k, p in after.parts.items() if k in keys})
        new = self.stage(change(self.read(source, with_split=True)), target.name, split=(after.split, F.col(after.split)))
        return Stored(target.name, new.schema, new.split, {k: p for k, p in target.parts.items() if k not in keys} | new.parts)


# Parquet writer options: bloom filters on the lookup keys, so reads by one
# customer, product or seller skip row groups that cannot hold it.
# Their size follows the number of keys in a file; otherwise each takes a megabyte.
LAYOUT_OPTIONS = {
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.enabled#customer_key": "true",
    "parquet.bloom.filter.enabled#product_key": "true",
    "parquet.bloom.filter.enabled#seller_key": "true",
}

LOOKUP_KEYS = ("customer_key", "product_key", "seller_key")


def short_id(column: str) -> Column:
    """An id as bytes: 32 lower-case hexadecimal digits become 16 bytes, any other text keeps its own and 17 more."""
    text = F.col(column)
    return F.when(text.rlike(r"\A[0-9a-f]{32}\z"), F.unhex(text)).otherwise(F.concat(text.cast("binary"), F.lit(bytes(17))))


def full_id(column: str) -> Column:
    """The id that `short_id` made short."""
    short = F.col(column)
    rest = F.substring(short, F.lit(1), F.length(short) - 17).cast("string")
    return F.when(F.length(short) == 16, F.lower(F.hex(short))).otherwise(rest)


def moved(df: DataFrame, ids: Iterable[str], how: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """`how(df)`, a shuffle, with the given id columns short on their way: they are most of what it moves."""
    ids = list(ids)
    return how(df.withColumns({c: short_id(c) for c in ids})).withColumns({c: full_id(c) for c in ids})


def purchase_month(key: str = "purchase_date_key") -> F.Column:
    """The yyyymm part of a yyyymmdd date key (NULL stays NULL)."""
    return (F.col(key) / 100).cast("int")


def curve_position(keys: list[str], bits: int = 10) -> Column:
    """Position on a space-filling curve through the leading hex digits of several ids.

    Rows close on the curve are close in every key, so files sorted by it have narrow
    ranges for all keys at once, not just for the first.
    """
    lead = [F.coalesce(F.conv(F.substring(k, 1, 4), 16, 10).try_cast("long"), F.lit(0)) for k in keys]
    position = F.lit(0).cast("long")
    for bit in range(15, 15 - bits, -1):
        for value in lead:
            position = F.shiftleft(position, 1) + F.getbit(value, F.lit(bit))
    return position


def stage_by_month(store: TableStore, fact: DataFrame, name: str, parts: int | None = None, schema: str | None = None) -> Stored:
    """Stage a fact in one part per purchase month, arranged for lookups by any of its keys.

    Range partitioning on (month, curve) keeps a busy month spread over many tasks
    while each task writes into few months; inside a month every file covers a narrow
    range of customers, products and sellers, and bloom filters cover the rest.
    """
    parts = parts or int(store.spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [k for k in LOOKUP_KEYS if k in fact.columns] or ["order_id"]
    laid = moved(
        fact.select("*", purchase_month().alias("_month"), curve_position(keys).alias("_curve")), {"order_id", *keys},
        lambda rows: rows.repartitionByRange(parts, "_month", "_curve").sortWithinPartitions("_month", "_curve"),
    ).drop("_month", "_curve")
    return store.stage(laid, name, split=("purchase_month", purchase_month()), options=LAYOUT_OPTIONS, schema=schema)


def stage_orders(store: TableStore, orders: DataFrame, name: str) -> Stored:
    """Stage orders in one part per purchase month, each spread over a few tasks.

    Months are dealt by hash: a range would have to be sampled first, which finds the
    orders twice.
    """
    dealt = moved(orders, ("order_id", "customer_id"), lambda rows: rows.repartition(purchase_month(), F.crc32("order_id") % 16))
    return store.stage(dealt, name, split=("purchase_month", purchase_month()))
