"""Session helpers: the shared folder for written tables and checkpoints."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
CHANGELOG_CONF = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Written tables, stream checkpoints and lineage cuts all live below it, so
    that every executor can read them and they survive the loss of a machine.
    The setting must be present; a session without it is a configuration error.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique location below the shared folder for one written table."""
    return f"{shared_dir(spark)}/vecrec/{name}-{uuid.uuid4().hex}"


def default_parallelism(spark: SparkSession) -> int:
    """Number of task slots; the floor for partition counts we choose ourselves."""
    return max(1, spark.sparkContext.defaultParallelism)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, so it may outgrow the executors' memory.

    A batch stores the changes to the state, not a copy of all its files.
    """
    settings = {STATE_STORE_CONF: ROCKSDB, CHANGELOG_CONF: "true"}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _filesystem(spark: SparkSession, path: str):
    """Hadoop FileSystem and Path for ``path`` (local, HDFS or object store)."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _filesystem(spark, path)
    return bool(fs.exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _filesystem(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty if it is missing)."""
    fs, jpath = _filesystem(spark, path)
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath)]


def complete_folder(spark: SparkSession, folder: str, marker: str = "_SUCCESS") -> str | None:
    """The first folder below ``folder`` that holds ``marker``, or None.

    Data kept for reuse are written under a new name on each attempt, so that
    an attempt cut short is passed over and never has to be removed.
    """
    for name in sorted(child_names(spark, folder)):
        if exists(spark, f"{folder}/{name}/{marker}"):
            return f"{folder}/{name}"
    return None


def files_fingerprint(spark: SparkSession, path: str) -> str:
    """A short digest of the files under ``path``: names, sizes, modification times.

    Changes whenever the data at ``path`` is rewritten, so derived tables
    stored under it are rebuilt exactly when their input changes.
    """
    import hashlib

    fs, jpath = _filesystem(spark, path)
    digest = hashlib.sha256()
    it = fs.listFiles(jpath, True)
    entries = []
    while it.hasNext():
        st = it.next()
        entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    for e in sorted(entries):
        digest.update(e.encode("utf-8"))
    return digest.hexdigest()[:16]
