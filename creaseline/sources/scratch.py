"""Materialize intermediate results in the shared checkpoint directory so they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from creaseline.sources.files import FileSystem

CHECKPOINT_DIR = "spark.checkpoint.dir"

Materializer = Callable[[DataFrame], DataFrame]
Query = Callable[[SparkSession, str], DataFrame]

_SCOPE: ContextVar[Materializer | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that every executor can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="creaseline-"))
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{shared_folder(spark)}/{_unique_name(label)}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to scratch storage and read them back, so multiple plans can reuse the result.

    The files are deleted when the enclosing :func:`scratch_scope` exits. Outside a scope they are not cleaned up.
    """
    return (_SCOPE.get() or _materialize_unscoped)(rows)


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a unique path under the checkpoint directory and delete it recursively on exit."""
    root = shared_folder(spark)
    temp_dir_name = _unique_name("steps")
    try:
        yield f"{root}/{temp_dir_name}"
    finally:
        FileSystem(spark, root).remove(temp_dir_name)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a variant of :func:`materialize` whose files are deleted on exit.

    Iterative jobs use it to truncate lineage at each iteration without leaving intermediate files behind.
    """
    with temporary_folder(spark) as temp_dir:
        yield lambda rows: _round_trip(rows, f"{temp_dir}/{uuid4().hex}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Materializer]:
    """Delete everything materialized within the block on exit.

    To keep a result, write it to a table or use the yielded function to materialize it in the enclosing scope.
    """
    outer_materializer = _SCOPE.get() or _materialize_unscoped
    with temporary_tables(spark) as materializer:
        token = _SCOPE.set(materializer)
        try:
            yield outer_materializer
        finally:
            _SCOPE.reset(token)


def with_scratch_scope(query: Query) -> Query:
    """Decorate a query to run in a :func:`scratch_scope`. The query must return a stored table."""

    @wraps(query)
    def wrapper(spark: SparkSession, data_dir: str) -> DataFrame:
        with scratch_scope(spark):
            return query(spark, data_dir)

    return wrapper


def _unique_name(label: str) -> str:
    return f"creaseline-{label}-{uuid4().hex}"


def _materialize_unscoped(rows: DataFrame) -> DataFrame:
    return _round_trip(rows, new_scratch_path(rows.sparkSession, "rows"))


def _round_trip(rows: DataFrame, path: str) -> DataFrame:
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
