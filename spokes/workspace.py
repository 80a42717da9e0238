"""Where jobs keep intermediate tables, checkpoints and outputs.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir`` so that every executor (and a restarted driver)
sees the same files. Only a local-mode session without that setting gets
a fresh private folder, as in tests.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared work folder, taken from the session.

    Raises on a cluster session that names none: a machine-local folder
    would not be visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="spokes-work-"))
        root = spark.sparkContext.getCheckpointDir()
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for ``job`` over the given inputs.

    The same job over the same inputs always gets the same folder, so a
    rerun overwrites its earlier output instead of adding to it.
    """
    digest = hashlib.sha1("\n".join(inputs).encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/spokes/{job}/{digest}"


def run_folder(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of ``job`` (streams start fresh here)."""
    return f"{shared_root(spark)}/spokes/{job}/run-{uuid.uuid4().hex[:12]}"


def file_system(spark: SparkSession, path: str) -> tuple:
    """Hadoop's (FileSystem, Path) for ``path``, so that any store of the cluster answers the same way."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = file_system(spark, path)
    return bool(fs.exists(hpath))
