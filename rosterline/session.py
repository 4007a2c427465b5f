"""Session settings and the shared work folder.

Jobs that write (feeds, tracking tables, snapshots, stream state) put their
files under the folder the cluster names in ``spark.checkpoint.dir``, or below
the warehouse where that is unset. Both are shared storage, so lost executors
can be replaced without losing state.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Settings for batch runs: adaptive execution re-plans joins and partition
# counts from runtime statistics and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "rosterline", conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and checkpoints.

    That is ``spark.checkpoint.dir``, or where it is unset a folder below the
    warehouse, which is shared storage on a cluster too.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_work"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in whatever store it names."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def change_file_endings(spark: SparkSession, folder: str, old: str, new: str) -> None:
    """Rename the files below ``folder`` that end in ``old``, in whatever store it names."""
    paths = spark._jvm.org.apache.hadoop.fs
    store = paths.Path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    found = store.listFiles(paths.Path(folder), True)
    names = []
    while found.hasNext():
        names.append(found.next().getPath().toString())
    for name in names:
        if name.endswith(old):
            store.rename(paths.Path(name), paths.Path(name.removesuffix(old) + new))


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run's outputs."""
    return f"{checkpoint_root(spark)}/rosterline/{purpose}/{uuid.uuid4().hex}"


def kept_folder(spark: SparkSession, source: str, purpose: str) -> str:
    """The folder under the checkpoint root that holds ``purpose`` for one source from run to run."""
    name = hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/rosterline/kept/{name}/{purpose}"
