"""Session settings the operators rely on, and the shared folder for stored tables."""

from __future__ import annotations

import sys
import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

T = TypeVar("T")


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings that results depend on.

    Timestamps are zone-free, but a UTC session keeps any zoned conversion
    stable. ANSI mode stays as Spark ships it; operators use ``try_divide``.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A cluster names a shared file system path there. Only when it is unset,
    as in a local session, is a fresh local folder created and registered.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get(CHECKPOINT_KEY, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="tillroll-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, for tables a job stores.

    Later sessions with the same ``spark.checkpoint.dir`` get the same path; the folder
    that Spark itself makes there for its checkpoints is new in each session.
    """
    root = (spark.sparkContext.getConf().get(CHECKPOINT_KEY, None) or checkpoint_dir(spark)).rstrip("/")
    return "/".join([root, *parts])


def fresh_shared_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the shared folder, unique to this call."""
    return shared_path(spark, "tillroll", f"{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it from there.

    That cuts lineage, so that the plan runs once and the loss of an executor costs no more
    than the step at hand. Unlike a checkpoint, the copy keeps its columns apart, so later
    steps read only those they need and see its true size. It is deleted when the session's
    JVM ends.
    """
    spark = df.sparkSession
    path = fresh_shared_path(spark, name)
    df.write.parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)


def file_state(spark: SparkSession, path: str) -> tuple[int, int, int] | None:
    """Time of change, size in bytes and number of files of a file or folder; None if
    there is none."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(target):
        return None
    summary = files.getContentSummary(target)
    return files.getFileStatus(target).getModificationTime(), summary.getLength(), summary.getFileCount()


def pickle_by_value(module_name: str) -> None:
    """Ship a module's functions to Python workers by value.

    Grouped maps and pandas UDFs call NumPy routines defined in this package;
    pickling them by value means executors need only NumPy and pandas, not an
    installed copy of the package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def fit_partitions(df: DataFrame, rows_per_partition: int = 200_000) -> int:
    """Partitions for an iterative model fit: enough for the data and no more,
    so small inputs do not pay task overhead on every iteration, while large
    ones keep about ``rows_per_partition`` rows per task."""
    return max(1, -(-df.count() // rows_per_partition))


def side_by_side(jobs: Sequence[Callable[[], T]]) -> list[T]:
    """Results of independent jobs that share the cluster, in their order.

    Each waits for its own Spark jobs in a thread, so that one that leaves cores idle does
    not hold up the others. The first error is raised once the rest have ended."""
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        return [f.result() for f in [pool.submit(job) for job in jobs]]
