"""Session helpers: the shared folder for checkpoints and intermediate tables."""

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (`spark.checkpoint.dir`).

    When the session names none and runs in local mode, a fresh folder is
    created and registered; on a cluster an unset folder is an error, since a
    machine-local folder would not be visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="ticklake-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder, for intermediate tables."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


@contextmanager
def shuffle_tasks(spark: SparkSession, least: int):
    """Shuffles that the session plans meanwhile have so many tasks at least."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(max(int(before), least)))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def session_like(spark: SparkSession, settings: dict[str, str] | None = None) -> SparkSession:
    """A session of its own with the caller's settings, some of them replaced."""
    session = spark.newSession()
    for name, value in (spark.conf.getAll | (settings or {})).items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    return session
