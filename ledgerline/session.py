"""Session-level helpers: working folders, file-system access, bounded batches and broadcasts.

Jobs that write intermediate or output tables put them under the shared
folder the cluster names in ``spark.checkpoint.dir``. The library never picks
a machine-local folder on its own when running on a cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def work_root(spark: SparkSession) -> str:
    """The shared working folder of the session, from ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode (tests, a laptop),
    a fresh temporary folder is created and registered; on a cluster the
    setting is required.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="ledgerline-")
    spark.conf.set(CHECKPOINT_DIR_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job, under the working root."""
    return f"{work_root(spark)}/ledgerline/{name}/{uuid.uuid4().hex}"


class FileSystem:
    """Minimal access to the Hadoop file system behind a path (any URI scheme)."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        p, fs = self._fs(path)
        return bool(fs.exists(p))

    def list_dirs(self, path: str) -> list[str]:
        """Names of the sub-folders of ``path``; empty when it does not exist."""
        p, fs = self._fs(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]

    def is_dir(self, path: str) -> bool:
        p, fs = self._fs(path)
        return fs.exists(p) and fs.getFileStatus(p).isDirectory()

    def names(self, path: str) -> list[str]:
        """Names of the files and folders in ``path``; empty when it does not exist."""
        p, fs = self._fs(path)
        return [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []

    def rename(self, src: str, dst: str) -> None:
        ps, fs = self._fs(src)
        pd, _ = self._fs(dst)
        fs.mkdirs(pd.getParent())
        if not fs.rename(ps, pd):
            raise RuntimeError(f"could not move {src} to {dst}")


def bound_arrow_batches(spark: SparkSession, size: int = 1 << 20) -> None:
    """Let the session hand rows to Python in batches of about ``size`` bytes.

    Spark's default of 10,000 rows makes batches of long texts large, and both
    the JVM and the Python workers keep the memory of the largest one. A limit
    that the session already has stays.
    """
    if spark.conf.get(BATCH_BYTES_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_KEY, size)


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only after proving it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. When the side is larger the
    frame is returned unchanged and Spark plans a shuffled join (adaptive
    execution may still broadcast it once runtime sizes are known).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
