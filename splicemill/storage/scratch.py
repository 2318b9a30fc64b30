"""Scratch directories on the cluster's shared storage, which survive executor loss."""

import tempfile
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock

from pyspark.sql import SparkSession

from splicemill.errors import SpliceMillError
from splicemill.storage.filesystem import locate

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_PROCESS_FOLDER = f"splicemill-{uuid.uuid4().hex}"
_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_cleanup_lock = Lock()
_cleanup_scopes: Counter[SparkSession] = Counter()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is deleted with the enclosing scope, or at application exit."""
    parent = _current_scope.get() or create_process_folder(spark)
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created inside the block on exit.

    Jobs and micro-batches write their results elsewhere, so they leave no scratch data behind.
    """
    scope_dir = new_scratch_path(spark, "scope")
    token = _current_scope.set(scope_dir)
    try:
        yield
    finally:
        _current_scope.reset(token)
        fs, hadoop_path = locate(spark, scope_dir)
        fs.delete(hadoop_path, True)


@contextmanager
def prompt_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files after each action instead of waiting for garbage collection.

    The setting is session-wide, so it is restored when the session's last active block exits.
    """
    with _cleanup_lock:
        owns_setting = (
            _cleanup_scopes[spark] > 0 or spark.conf.get(SHUFFLE_CLEANUP_KEY) != "true"
        )
        if owns_setting:
            _cleanup_scopes[spark] += 1
            spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            if owns_setting:
                _cleanup_scopes[spark] -= 1
                if not _cleanup_scopes[spark]:
                    del _cleanup_scopes[spark]
                    spark.conf.set(SHUFFLE_CLEANUP_KEY, "false")


def create_process_folder(spark: SparkSession) -> str:
    """Create this process's unique scratch directory, which is deleted when the process exits."""
    process_dir = f"{_get_scratch_root(spark)}/{_PROCESS_FOLDER}"
    fs, hadoop_path = locate(spark, process_dir)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
    return process_dir


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise SpliceMillError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    # In local mode, all tasks run on this machine and share its temporary directory.
    return tempfile.gettempdir()
