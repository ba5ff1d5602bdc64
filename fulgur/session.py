"""Spark session settings and the shared work folder.

Every job reads its inputs by path and writes intermediate tables under the
cluster's checkpoint folder (``spark.checkpoint.dir``), which must be a shared
file system on a real cluster. A local folder is chosen only when that setting
is absent, as in tests and single-machine runs.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC times, adaptive execution (runtime
# re-planning, skew splitting, partition coalescing) and Arrow transfer for the
# few Python steps.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "fulgur", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(BASE_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder named by ``spark.checkpoint.dir``.

    Only a local-mode session without the setting gets a fresh local folder;
    on a cluster the setting must name a shared folder, since a folder on one
    machine is invisible to the others and lost with them.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    if not current:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        current = tempfile.mkdtemp(prefix="fulgur-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    spark.sparkContext.setCheckpointDir(current)
    return current


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint folder for an intermediate table."""
    root = ensure_checkpoint_dir(spark)
    return os.path.join(root, "fulgur-work", f"{name}-{uuid.uuid4().hex[:12]}")


def ship_by_value(module) -> None:
    """Serialize a module's functions by value for Python workers.

    Functions handed to ``mapInPandas`` / ``applyInPandas`` are pickled; by
    default a function defined in an importable module is pickled by name and
    the executors would need this package installed. Registering the module
    makes the function and the helpers it uses travel with the task.
    """
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(module)


#: Rows of strikes that one task puts in order; with all their features these take about 500 MB.
TASK_ROWS = 250_000


def dealt(df, rows: int, *keys: str):
    """``df``, of so many ``rows``, dealt by ``keys`` to so many tasks that the memory of one doesn't grow with the table.

    A table that the cores at hand can hold in such shares is left to adaptive execution.
    """
    tasks = -(-rows // TASK_ROWS)
    return df.repartition(tasks, *keys) if tasks > df.sparkSession.sparkContext.defaultParallelism else df


def stored(df, name: str):
    """``df``, written to the shared work folder as Parquet, which takes far less room than a checkpoint.

    Later reads fetch only the columns that they use.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize(df):
    """Write ``df`` to the checkpoint folder and return it with a cut lineage.

    Used between the stages of long pipelines: later stages read the written
    partitions instead of re-planning and re-running the whole history, and a
    lost executor costs only the work since the last checkpoint.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
