"""Intermediate results stored in the shared checkpoint directory to survive executor loss.

Each result is written to a new subdirectory, and only those subdirectories are ever deleted.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from skyledger.session import overriding
from skyledger.sources.locations import Location

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SCRATCH_PREFIX = "skyledger"
_current_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session on a single machine may do without it and use that machine's temporary folder.
    """
    path = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        path = tempfile.gettempdir()
    return Location(spark, path)


def create_scratch_dir(spark: SparkSession) -> Location:
    """Return a new directory, deleted when the enclosing ``scratch_scope`` or application exits."""
    if scope := _current_scope.get():
        return scope.enter_context(
            get_checkpoint_dir(spark).temporary_folder(_SCRATCH_PREFIX)
        )
    return get_checkpoint_dir(spark).new_folder(_SCRATCH_PREFIX)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created in a ``with`` block or decorated job on exit."""
    with ExitStack() as cleanup_stack:
        token = _current_scope.set(cleanup_stack)
        try:
            yield
        finally:
            _current_scope.reset(token)


@contextmanager
def lean_scope(spark: SparkSession) -> Iterator[None]:
    """Open a ``scratch_scope`` that deletes each step's shuffle files once its result is written.

    Otherwise, shuffle files remain on disk until the next JVM garbage collection.
    """
    with overriding(spark, {_SHUFFLE_CLEANUP_KEY: "true"}), scratch_scope():
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch directory and read it back, truncating its lineage."""
    return _write_and_reload(df, create_scratch_dir(df.sparkSession))


def materialized(func: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transform to materialize its result and delete intermediate files."""

    @wraps(func)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        output_dir = create_scratch_dir(df.sparkSession)
        with lean_scope(df.sparkSession):
            return _write_and_reload(func(df, *args, **kwargs), output_dir)

    return wrapper


@contextmanager
def superseding() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a checkpoint function for iterative jobs that retains only the latest result."""
    with ExitStack() as cleanup_stack:

        def checkpoint(df: DataFrame) -> DataFrame:
            temp_dir = get_checkpoint_dir(df.sparkSession).temporary_folder(
                _SCRATCH_PREFIX
            )
            with cleanup_stack.pop_all():
                return _write_and_reload(df, cleanup_stack.enter_context(temp_dir))

        yield checkpoint


def _write_and_reload(df: DataFrame, output_dir: Location) -> DataFrame:
    path = (output_dir / "rows").path
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
