"""Writers for published tables: replace, create-once and resumable append.

A target is either a folder (Parquet) or a :class:`JdbcTable`.  Jobs that
publish several tables compute and checkpoint all of them before replacing
any, so a failure while computing leaves the earlier tables intact.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import Union

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class JdbcTable:
    """A table in a database reached over JDBC."""

    url: str
    table: str
    properties: dict = field(default_factory=dict)
    batchsize: int = 1_000_000
    num_partitions: int | None = None


# A table location: a folder holding Parquet files, or a JDBC table.
Target = Union[str, JdbcTable]


def _jdbc_ready(df: DataFrame) -> DataFrame:
    """Arrays and maps become JSON text, which every database accepts."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            cols.append(F.to_json(F.col(f"`{f.name}`")).alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    return df.select(*cols)


def write_table(df: DataFrame, target: Target, mode: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` to ``target`` with a Spark save mode."""
    if isinstance(target, JdbcTable):
        writer = _jdbc_ready(df).write.mode(mode).option("batchsize", target.batchsize)
        if target.num_partitions:
            writer = writer.option("numPartitions", target.num_partitions)
        writer.jdbc(target.url, target.table, properties=dict(target.properties))
        return
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)


def read_table(spark, target: Target) -> DataFrame:
    """Read a table written by :func:`write_table`."""
    if isinstance(target, JdbcTable):
        return spark.read.jdbc(target.url, target.table, properties=dict(target.properties))
    return spark.read.parquet(target)


def _file_system(spark, path: str):
    """The Hadoop file system of a path, and the path in its terms."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


class _OpenFile:
    """A file of any store that Spark reads, opened on the driver to look at its ends."""

    def __init__(self, spark, path: str):
        system, place = _file_system(spark, path)
        self._stream, self._jvm = system.open(place), spark._jvm

    def __enter__(self) -> _OpenFile:
        return self

    def __exit__(self, *error) -> None:
        self._stream.close()

    def readline(self) -> str | None:
        """The first line as UTF-8."""
        reader = self._jvm.java.io.InputStreamReader(self._stream, "UTF-8")
        return self._jvm.java.io.BufferedReader(reader).readLine()

    def last_byte(self, size: int) -> int:
        """The last byte of a file of ``size`` bytes."""
        self._stream.seek(size - 1)
        return self._stream.read()


def open_file(spark, path: str) -> _OpenFile:
    """Open a file on the driver; use it in a ``with`` statement."""
    return _OpenFile(spark, path)


def replace_table(df: DataFrame, target: Target) -> None:
    """Replace a table; one that cannot be computed or written leaves the old one."""
    replace_tables([(df, target)])


def replace_tables(tables: Sequence[tuple[DataFrame, Target]]) -> None:
    """Replace several tables together.

    All folders are first written beside their targets and then renamed into
    place, so a failed write changes nothing, and a failed rename is undone.
    The earlier version stays beside the table as ``<target>.old-<run>``, for its
    owner to remove.  JDBC tables are rewritten last.
    """
    run = uuid.uuid4().hex
    folders = [(df, t.rstrip("/")) for df, t in tables if not isinstance(t, JdbcTable)]
    for df, target in folders:
        write_table(df, f"{target}.new-{run}", "errorifexists")
    moved: list[tuple] = []

    def move(spark, source: str, to: str) -> None:
        system, place = _file_system(spark, source)
        if not system.rename(place, _file_system(spark, to)[1]):
            raise OSError(f"cannot rename {source} to {to}")
        moved.append((spark, source, to))

    try:
        for df, target in folders:
            if table_exists(df.sparkSession, target):
                move(df.sparkSession, target, f"{target}.old-{run}")
            move(df.sparkSession, f"{target}.new-{run}", target)
    except Exception:
        for spark, source, to in reversed(moved):
            system, place = _file_system(spark, to)
            system.rename(place, _file_system(spark, source)[1])
        raise
    for df, target in tables:
        if isinstance(target, JdbcTable):
            write_table(df, target, "overwrite")


class TableSet:
    """Tables in one folder that are published together, each time as a new version.

    A version is written beside the others and becomes visible by one rename, so
    readers always meet tables of one version, and a run that fails leaves the last one
    in use.  Earlier versions stay for their owner to remove.  One job at a time may write.
    """

    def __init__(self, spark, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def versions(self) -> list[int]:
        """The published versions, ascending."""
        if not table_exists(self.spark, self.path):
            return []
        system, place = _file_system(self.spark, self.path)
        names = (status.getPath().getName() for status in system.listStatus(place))
        return sorted(int(name[8:]) for name in names if name.startswith("version="))

    def folder(self, version: int) -> str:
        return f"{self.path}/version={version}"

    def read(self, name: str) -> DataFrame:
        """The last published version of a table."""
        return self.spark.read.parquet(f"{self.folder(self.versions()[-1])}/{name}")

    def begin(self) -> NextVersion:
        """A new version, invisible until it is published."""
        return NextVersion(self)


class NextVersion:
    """A version of a :class:`TableSet` that is being written."""

    def __init__(self, tables: TableSet):
        self._tables, self._folder = tables, f"{tables.path}/unpublished-{uuid.uuid4().hex}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write one table; returns it read back, so that others can build on it."""
        write_table(df, f"{self._folder}/{name}", "errorifexists")
        return df.sparkSession.read.schema(df.schema).parquet(f"{self._folder}/{name}")

    def publish(self) -> None:
        """Make all tables written so far the current version, in one step."""
        target = self._tables.folder(max(self._tables.versions(), default=0) + 1)
        system, place = _file_system(self._tables.spark, self._folder)
        if not system.rename(place, _file_system(self._tables.spark, target)[1]):
            raise OSError(f"cannot publish {target}")


def create_table(df: DataFrame, target: Target) -> None:
    """Create a table; fails, leaving it unchanged, when it already exists."""
    write_table(df, target, "errorifexists")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` now and cut its lineage with a reliable checkpoint.

    The checkpoint goes to the cluster's shared checkpoint folder
    (``spark.checkpoint.dir``), so it survives the loss of executors.  The
    rows are persisted while the checkpoint is written, so the plan runs
    once rather than once for the count and once for the files.
    """
    from reelkit.sources.locations import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def table_exists(spark, path: str) -> bool:
    """True when there is a table's folder at ``path``; storage errors are raised."""
    system, place = _file_system(spark, path)
    return bool(system.exists(place))


def append_load(df: DataFrame, target: str, load_id: str) -> int:
    """Append ``df`` to a Parquet table as load ``load_id``; return rows loaded.

    The table is partitioned by ``load_id``.  The load writes only its own
    partition with dynamic partition overwrite, so rows of other loads stay
    as they were, and rerunning a load that stopped part-way replaces what
    it wrote before: every row lands exactly once.  The count is observed
    while writing, in the same pass.
    """
    observation = Observation(f"load_{load_id}")
    tagged = df.withColumn("load_id", F.lit(load_id)).observe(
        observation, F.count(F.lit(1)).alias("rows")
    )
    (
        tagged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("load_id")
        .parquet(target)
    )
    return int(observation.get["rows"])
