"""The shared directory for checkpoints and for the output of runs without an explicit target."""

import atexit
import shutil
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """This application's own folder under `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
            sc.setCheckpointDir(configured_dir or _get_local_checkpoint_dir(sc.master))
        return sc.getCheckpointDir()


def _get_local_checkpoint_dir(master: str) -> str:
    if master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="cardmill-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def resolve_target_path(spark: SparkSession, target: str | None, name: str) -> str:
    """Return `target` if provided, otherwise a new unique path in the shared directory."""
    return target or f"{get_shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` as a reliable checkpoint, which survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Materialize `df` as a Parquet table in the shared directory, for loops that join their own output.

    Unlike the checkpoint from `materialize`, a table resets Spark's size estimate to the actual size.
    Otherwise every join squares the estimate until query planning stalls.
    """
    path = resolve_target_path(df.sparkSession, None, "pinned")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
