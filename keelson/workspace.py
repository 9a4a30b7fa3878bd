"""Where jobs put the tables, models and stream checkpoints they write.

Every output lands below the folder the session names in ``spark.checkpoint.dir``
(on a cluster: a shared, fault-tolerant file system).  Each run of a job takes a
fresh sub-folder, so a rerun never mixes with an earlier one.  Outputs that other
applications need, such as the tuned model, are published as numbered versions:
a version counts once its marker stands, the newest one is read, and nothing is
overwritten.  Only when the setting is absent in a ``local`` session is a private
temporary folder made and registered, which keeps notebooks and tests
self-contained.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

_ROOT = "keelson"
_COMPLETE = "_COMPLETE"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, registering a local one if it is unset."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder so that "
            "outputs and stream checkpoints survive the loss of an executor"
        )
    local = tempfile.mkdtemp(prefix="keelson-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def _safe(name: str) -> str:
    return re.sub(r"[^A-Za-z0-9_.-]+", "_", name).strip("_") or "x"


def application_dir(spark: SparkSession) -> str:
    """Folder for everything this Spark application writes."""
    app = _safe(spark.sparkContext.applicationId)
    return f"{checkpoint_root(spark)}/{_ROOT}/{app}"


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path for one run of ``purpose``."""
    return f"{application_dir(spark)}/{_safe(purpose)}/{uuid.uuid4().hex}"


def _located(spark: SparkSession, path: str):
    """``path`` and its file system, as the session's Hadoop classes."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its (Hadoop) file system."""
    hpath, fs = _located(spark, path)
    return bool(fs.exists(hpath))


def path_key(spark: SparkSession, path: str) -> str:
    """Short name for ``path`` that is the same in every application that reads it."""
    hpath, fs = _located(spark, path)
    return hashlib.sha1(fs.makeQualified(hpath).toString().encode()).hexdigest()[:16]


def file_stamp(spark: SparkSession, path: str) -> str:
    """Time and size of a single file, so that a replaced file counts as new; ``folder`` for folders."""
    hpath, fs = _located(spark, path)
    status = fs.getFileStatus(hpath)
    return "folder" if status.isDirectory() else f"{status.getModificationTime()}-{status.getLen()}"


def shared_dir(spark: SparkSession, purpose: str, *keys: str) -> str:
    """A folder that every application with the same checkpoint folder finds again."""
    return "/".join([checkpoint_root(spark), _ROOT, "shared", _safe(purpose), *map(_safe, keys)])


def _versions(spark: SparkSession, folder: str) -> list[str]:
    hpath, fs = _located(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath)) if fs.exists(hpath) else []


def new_version(spark: SparkSession, folder: str) -> str:
    """Path of a new version below ``folder``; readers see it after :func:`publish`."""
    number = max((int(name.partition("-")[0]) for name in _versions(spark, folder)), default=0) + 1
    return f"{folder}/{number:08d}-{uuid.uuid4().hex}"


def publish(spark: SparkSession, version: str) -> None:
    """Mark a version as complete, once all of it is written."""
    marker, fs = _located(spark, f"{version}/{_COMPLETE}")
    fs.create(marker, False).close()


def latest_version(spark: SparkSession, folder: str) -> str | None:
    """The newest complete version below ``folder``."""
    for name in reversed(_versions(spark, folder)):
        if path_exists(spark, f"{folder}/{name}/{_COMPLETE}"):
            return f"{folder}/{name}"
    return None
