"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from loadbay.sources.files import resolve_hadoop_path

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Callback that takes a step's name and plan, and returns the step's materialized output.
Store = Callable[[str, Callable[[], DataFrame]], DataFrame]

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the session names in ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="loadbay-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/loadbay/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch directory as Parquet and read it back.

    This truncates the lineage and survives executor loss. Unlike ``checkpoint()``, it also gives
    the optimizer accurate size statistics and allows column pruning. Each call creates its own
    directory, which is deleted when the application or the enclosing ``scratch_scope`` exits.
    """
    spark = df.sparkSession
    scratch_dir = new_scratch_path(spark, "step")
    df.write.parquet(scratch_dir)
    file_system, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
    file_system.deleteOnExit(hadoop_path)
    if (scratch_dirs := _scoped_folders.get()) is not None:
        scratch_dirs.append(scratch_dir)
    return spark.read.schema(df.schema).parquet(scratch_dir)


def in_scratch(_: str, plan: Callable[[], DataFrame]) -> DataFrame:
    """Materialize ``plan``. Use as the ``Store`` for output that is not needed after the job."""
    return materialize(plan())


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the directories ``materialize`` created on this thread within the block."""
    scratch_dirs: list[str] = []
    token = _scoped_folders.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for scratch_dir in scratch_dirs:
            file_system, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
            file_system.cancelDeleteOnExit(hadoop_path)
            file_system.delete(hadoop_path, True)
