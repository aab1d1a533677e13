"""Session helpers: where jobs keep their outputs and lineage checkpoints.

Jobs that write tables or checkpoint iterative plans use the shared folder
the cluster names in ``spark.checkpoint.dir``, so that every executor and a
restarted driver see the same files.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
#: Names a shared folder in which jobs keep their outputs and progress, one folder for each input.
JOBS_CONF = "spark.linkstats.jobs.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    ``spark.checkpoint.dir``; only a local session may leave it unset and gets a folder inside its
    warehouse, since on a cluster that could lie on one machine's disk.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_linkstats_checkpoints"
    spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint folder, unique to this call."""
    return os.path.join(checkpoint_root(spark), "linkstats", f"{name}-{uuid.uuid4().hex}")


def resumes(spark: SparkSession) -> bool:
    """Whether the session names a folder where jobs find what an earlier run finished."""
    return bool(spark.conf.get(JOBS_CONF, None))


def job_path(spark: SparkSession, name: str) -> str:
    """Where the job ``name`` writes: below the folder in ``spark.linkstats.jobs.dir``, else a fresh folder."""
    return os.path.join(spark.conf.get(JOBS_CONF), name) if resumes(spark) else scratch_path(spark, name)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Reliable checkpoints survive lost executors; iterative jobs call this so
    that their plans do not grow with the number of rounds.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder all executors share and read it back.

    What follows can read the table any number of times without computing it again, a lost executor
    costs one task, and the planner knows the table's true size when it chooses joins.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Deal rows over ``partitions`` tasks (default: the session's number of shuffle partitions).

    For input that grows a lot in the next step, such as texts about to become phrases: a file is read by as
    many tasks as it has splits, which can be a single one.
    """
    return df.repartition(partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, in whatever file system it names."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` committed (its ``_SUCCESS`` marker exists)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def _versions(spark: SparkSession, path: str) -> list[str]:
    """The existing versions of an output, oldest first: ``path``, ``path.v2``, ``path.v3`` and so on."""
    path, found = path.rstrip("/"), []
    while exists(spark, name := f"{path}.v{len(found) + 1}" if found else path):
        found.append(name)
    return found


def latest_output(spark: SparkSession, path: str) -> str | None:
    """The newest version of a job's output ``path`` whose write committed; None without one."""
    return next((p for p in reversed(_versions(spark, path)) if is_complete(spark, p)), None)


def next_output(spark: SparkSession, path: str) -> str:
    """Where the next version of the output ``path`` goes. Nothing that is there already is touched."""
    n = len(_versions(spark, path))
    return f"{path.rstrip('/')}.v{n + 1}" if n else path
