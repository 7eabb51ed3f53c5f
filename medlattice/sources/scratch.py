"""Scratch storage and caching for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from medlattice.session import configured, is_local
from medlattice.sources.filesystem import Location, OwnFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_SCOPE: ContextVar[list[OwnFolder] | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="medlattice-"))
    return context.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty checkpoint subdirectory, deleted when its scope exits or, if unscoped, on application exit."""
    path = f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    _register_for_cleanup(Location(spark, path).create_folder())
    return path


@contextmanager
def scratch_scope(keep_last: bool = False) -> Iterator[None]:
    """Delete scratch directories created inside the block on exit, so they do not accumulate in long-running jobs.

    With ``keep_last``, the most recent directory, which holds the block's result, passes to the enclosing scope.
    """
    folders = []
    token = _SCOPE.set(folders)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        if keep_last and folders:
            _register_for_cleanup(folders.pop())
        for folder in folders:
            folder.delete()


def materialize(
    rows: DataFrame, prefix: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Compute the DataFrame once and truncate its lineage by writing it to the checkpoint directory.

    Downstream reads benefit from column pruning, and Spark has accurate size statistics for join planning.
    Upstream shuffle files are no longer needed, so they are cleaned up immediately.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark, prefix)}/rows"
    with configured(spark, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(path, partitionBy=list(partition_by), compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame within the context unless already cached. Lineage is kept to recompute lost blocks."""
    if rows.storageLevel.useMemory or rows.storageLevel.useDisk:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _register_for_cleanup(folder: OwnFolder) -> None:
    if (scope := _SCOPE.get()) is None:
        folder.delete_when_application_ends()
    else:
        scope.append(folder)
