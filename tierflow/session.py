"""Session settings and working locations shared by every job."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """All feed times are UTC instants; dates and display text are UTC too."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Session settings for the time of a ``with`` block; a stream started in it keeps them."""
    previous = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Stream checkpoints and the layer tables of a run live under it, so they
    survive the loss of any executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(e.g. an HDFS or object-store folder) before running a job"
        )
    return root.rstrip("/")


def new_run_root(spark: SparkSession, job: str) -> str:
    """A fresh output root for one run of ``job`` under the checkpoint folder."""
    root = f"{checkpoint_root(spark)}/tierflow/{job}-{uuid.uuid4().hex[:12]}"
    _own_roots.add(root)
    return root


_own_roots: set[str] = set()


def require_own(paths: Iterable[str]) -> None:
    """Refuse paths outside the output roots that this session has made."""
    for path in paths:
        if ".." in path.split("/") or not any(f"{path}/".startswith(f"{root}/") for root in _own_roots):
            raise PermissionError(f"{path} was not made by this session and is not deleted")


def hadoop_path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def hadoop_delete(spark: SparkSession, path: str) -> bool:
    """Recursively delete ``path``, which this session must have made, on whatever file system holds it."""
    require_own([path])
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.delete(p, True))


def hadoop_list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def hadoop_mkdirs(spark: SparkSession, path: str) -> None:
    """Create ``path`` (and parents) if it does not exist."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(p)
