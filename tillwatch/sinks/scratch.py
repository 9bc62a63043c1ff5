"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillwatch.session import configured, is_local_mode
from tillwatch.sinks.folders import Folder

# Without this setting, Spark keeps a finished job's shuffle files until its next garbage collection.
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Callbacks that delete the scratch tables created during the current :func:`materialize_and_clean_up` call.
_cleanup_callbacks: ContextVar[list[Callable[[], None]]] = ContextVar("made")


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillwatch-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, for a job with no explicit target."""
    return f"{shared_folder(spark).rstrip('/')}/tillwatch/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once by writing it to a scratch table and reading it back.

    This truncates lineage in a way that survives executor loss, and gives the planner accurate size
    statistics. The table is deleted on application exit.
    """
    spark = rows.sparkSession
    scratch_dir = Folder(spark, new_scratch_path(spark, "working"))
    _cleanup_callbacks.get([]).append(scratch_dir.create_for_this_run())
    rows.write.parquet(scratch_dir.path, "append")
    return spark.read.schema(rows.schema).parquet(scratch_dir.path)


def materialize_and_clean_up(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build``, and delete its intermediate scratch tables and shuffle files."""
    callbacks = []
    with configured(
        spark,
        (
            {}
            if spark.conf.get(_SHUFFLE_CLEANUP_CONF, None)
            else {_SHUFFLE_CLEANUP_CONF: "true"}
        ),
    ):
        token = _cleanup_callbacks.set(callbacks)
        try:
            rows = build()
        finally:
            _cleanup_callbacks.reset(token)
        result = materialize(rows)
    for callback in callbacks:
        callback()
    return result
