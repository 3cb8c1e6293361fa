"""Where jobs write their tables.

Jobs write into the shared folder the cluster names in ``spark.checkpoint.dir``
so that every executor can read what another wrote and a lost executor never
takes a written table with it.  A fresh sub-folder is taken for each run, so a
job never overwrites or removes anything it did not create itself.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_PKG = "lendlens"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from the session.  Only a local session without one gets a private
    folder of its own, so that tests and laptop runs work unchanged.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        try:
            value = spark.sparkContext.getCheckpointDir()
        except Exception:
            value = None
    if not value:
        master = spark.conf.get("spark.master", "")
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        value = tempfile.mkdtemp(prefix=f"{_PKG}-")
        spark.conf.set("spark.checkpoint.dir", value)
    ensure_checkpoint_dir(spark, value)
    return value.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, value: str | None = None) -> None:
    """Make ``DataFrame.checkpoint()`` write into the shared folder."""
    try:
        sc = spark.sparkContext
    except Exception:
        return
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(value or shared_dir(spark))


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared folder."""
    return f"{shared_dir(spark)}/{_PKG}/{job}/{uuid.uuid4().hex}"


def stable_dir(spark: SparkSession, job: str, *parts: str) -> str:
    """A folder named by its inputs, so a restarted run finds what it wrote before."""
    import hashlib

    digest = hashlib.sha1("|".join(parts).encode("utf-8")).hexdigest()[:16]
    return f"{shared_dir(spark)}/{_PKG}/{job}/{digest}"


def _place(spark: SparkSession, path: str) -> tuple:
    """The store that holds ``path``, any that Spark reads, and the path in it.

    Errors of the store are let through: a table that can't be seen isn't a missing one.
    """
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def files_under(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Path, size and modification time of each file at or below ``path``."""
    store, place = _place(spark, path)
    found, files = [], store.listFiles(place, True) if store.exists(place) else None
    while files is not None and files.hasNext():
        file = files.next()
        found.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return sorted(found)


def is_directory(spark: SparkSession, path: str) -> bool:
    store, place = _place(spark, path)
    return store.exists(place) and store.getFileStatus(place).isDirectory()


def table_done(spark: SparkSession, path: str) -> bool:
    """True when a table at ``path`` was written completely (Spark's success marker)."""
    store, place = _place(spark, f"{path}/_SUCCESS")
    return store.exists(place)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    store, place = _place(spark, path)
    if not store.exists(place):
        return []
    return sorted(x.getPath().getName() for x in store.listStatus(place) if x.isDirectory())


def completed_attempt(spark: SparkSession, base: str) -> str | None:
    """The first completely written attempt folder under ``base``, if any."""
    for name in list_dirs(spark, base):
        if table_done(spark, f"{base}/{name}"):
            return f"{base}/{name}"
    return None


def new_token() -> str:
    return uuid.uuid4().hex
