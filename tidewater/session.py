"""Session settings the jobs rely on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Window bounds and formatted times are defined in UTC; the session zone
    decides how ``date_format`` renders an instant, so every job sets it.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and staged tables.

    A cluster names it in ``spark.checkpoint.dir``; only when that is unset
    (a local test session) does this fall back to a fresh folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = tempfile.mkdtemp(prefix="tidewater-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path in a folder of its own under the shared checkpoint folder.

    The folder is made in whatever file system the checkpoint folder lives in
    and is deleted when the application ends; the returned path inside it
    does not exist yet.
    """
    folder = f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(target)
    files.deleteOnExit(target)
    return f"{folder}/data"


def keep(df: DataFrame, name: str, *partition_by: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back.

    For a table that several steps read: each of them then costs a scan, also
    after the loss of an executor, instead of the whole plan before it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prepare_streaming(spark: SparkSession) -> SparkSession:
    """Session settings for the streaming jobs.

    Stateful processors run in Python workers, so the package must be
    installed, or on PYTHONPATH, on every node. They need the RocksDB state store. The provider is fixed
    per checkpoint, so it is only set when the session has not chosen one.
    """
    prepare(spark)
    current = spark.conf.get("spark.sql.streaming.stateStore.providerClass", None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    return spark
