"""Reading the input tables and keeping versioned layer snapshots.

A layer (Bronze, Silver, Gold) lives under one base path. Each refresh
writes a complete new snapshot ``v<number>`` beside the older ones, so the
current snapshot stays readable while the next one is written, and a plan
never overwrites the files it is reading. Publishing a staged snapshot is a
single directory rename. This is deliberately not a transaction log: there
is no concurrent-writer protection; use a table format with MERGE for that.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.session import FileSystem, new_run_dir

_VERSION_PREFIX = "v"
_STAGING = "_staging"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a folder of tables."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def written_once(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the run and read it back, for plans that use it several times."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread_narrow_scan(df: DataFrame, keys: list[str], min_tasks: int | None = None) -> DataFrame:
    """Spread a scan that yields far fewer tasks than there are cores.

    A single Parquet row group cannot be split, so a large log delivered as
    one file would be decoded by one task. When the scan has at most half as
    many splits as the session's default parallelism, its rows are hash
    partitioned on ``keys`` before the CPU-heavy work (choose keys that a
    later step groups by, so that step needs no shuffle of its own). A large
    input with many splits, and any streaming frame, is returned unchanged.
    """
    if df.isStreaming:
        return df
    try:
        target = min_tasks or df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:  # a session without RDD access (Spark Connect): leave the plan as is
        return df
    if splits * 2 <= target:
        return df.repartition(target, *keys)
    return df


@dataclass(frozen=True)
class Buckets:
    """Parquet tables dealt to ``n`` buckets by ``key``; joins of two of them on the key need no shuffle.

    Spark knows buckets from its catalog only, so each write and each read
    names an external table for a moment. Dropping it leaves the files.
    """

    key: str
    n: int

    def deal(self, df: DataFrame) -> DataFrame:
        """Shuffle ``df`` so that each task writes one bucket; rows without a key stay where they are."""
        keyed = df.where(F.col(self.key).isNotNull()).repartition(self.n, self.key)
        return keyed.unionByName(df.where(F.col(self.key).isNull()))

    def write(self, df: DataFrame, path: str, sort_by: str | None = None) -> None:
        name = f"ledgerline_{uuid.uuid4().hex}"
        writer = df.write.format("parquet").option("compression", "zstd").option("path", path).bucketBy(self.n, self.key)
        (writer.sortBy(sort_by) if sort_by else writer).saveAsTable(name)
        df.sparkSession.sql(f"DROP TABLE {name}")

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        name = f"ledgerline_{uuid.uuid4().hex}"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        place = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (`{self.key}`) INTO {self.n} BUCKETS LOCATION '{place}'")
        df = spark.table(name)
        spark.sql(f"DROP TABLE {name}")
        return df


class Layer:
    """A layer stored as numbered, complete snapshots under one base path."""

    def __init__(self, spark: SparkSession, path: str, fmt: str = "parquet"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.fmt = fmt
        self._fs = FileSystem(spark)

    def versions(self) -> list[int]:
        names = self._fs.list_dirs(self.path)
        out = []
        for n in names:
            if n.startswith(_VERSION_PREFIX) and n[len(_VERSION_PREFIX):].isdigit():
                out.append(int(n[len(_VERSION_PREFIX):]))
        return sorted(out)

    def version_path(self, version: int) -> str:
        return f"{self.path}/{_VERSION_PREFIX}{version:010d}"

    def current_path(self) -> str | None:
        v = self.versions()
        if v:
            return self.version_path(v[-1])
        if others := [n for n in self._fs.names(self.path) if n != _STAGING]:
            raise ValueError(f"{self.path} holds {others[0]} but no snapshot; move that table away or load it into the layer first")
        return None

    def is_first_run(self) -> bool:
        """True only when the location is missing or empty; anything but snapshots in it raises."""
        return self.current_path() is None

    def read(self) -> DataFrame | None:
        """The current snapshot, or None on a first run.

        Only a missing location counts as a first run; a snapshot that exists
        but cannot be read raises, so a transient failure never causes the
        layer to be recreated from scratch.
        """
        current = self.current_path()
        return None if current is None else self.load(current)

    def load(self, path: str) -> DataFrame:
        """A published or staged snapshot, read in the layer's own format."""
        return self.spark.read.format(self.fmt).load(path)

    def stage(self, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as a candidate snapshot that readers do not see yet."""
        target = f"{self.path}/{_STAGING}/{uuid.uuid4().hex}"
        writer = df.write.format(self.fmt).mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(target)
        return target

    def write_in_buckets(self, df: DataFrame, buckets: Buckets) -> DataFrame:
        """Stage and publish a bucketed snapshot; returns it with its buckets known to Spark."""
        staged = f"{self.path}/{_STAGING}/{uuid.uuid4().hex}"
        buckets.write(df, staged)
        return buckets.read(self.spark, self.publish(staged), df.schema)

    def publish(self, staged: str) -> str:
        """Make a staged snapshot the current one; returns its path."""
        v = self.versions()
        target = self.version_path((v[-1] + 1) if v else 1)
        self._fs.rename(staged, target)
        return target

    def write(self, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Stage and publish in one step; returns the new snapshot's path."""
        return self.publish(self.stage(df, partition_by))
