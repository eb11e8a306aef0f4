"""Session-level helpers: where durable intermediate state goes, and table loading."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """Folder for durable intermediate state (solver rounds, stream checkpoints).

    The cluster names a shared folder in ``spark.checkpoint.dir`` (or through
    ``SparkContext.setCheckpointDir``); that is always used when set. Only a
    local-mode session without one gets a fresh temporary folder, because on a
    cluster a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "tiematch needs a shared folder for solver state: set spark.checkpoint.dir"
            )
        root = tempfile.mkdtemp(prefix="tiematch-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under :func:`work_root` for one run."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df``, computed once and read back from a fresh folder under :func:`work_root`."""
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller itself wrote during this run, on any file system."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def folders_with(spark: SparkSession, pattern: str) -> list[str]:
    """Folders of the files that match ``pattern``, on any file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return [f.getPath().getParent().toString() for f in found or []]


def written_once(spark: SparkSession, folder: str, write: Callable[[str], None]) -> str:
    """The complete output under ``folder``; ``write`` makes it, in a new place, if no earlier start did."""
    if not folders_with(spark, f"{folder}/*/_SUCCESS"):
        write(f"{folder}/{uuid.uuid4().hex[:12]}")
    return min(folders_with(spark, f"{folder}/*/_SUCCESS"))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
