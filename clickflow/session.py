"""Where jobs keep intermediate tables.

Intermediate tables (materialized dictionaries, training batches, stream
checkpoints) go under the shared folder the cluster names in
``spark.checkpoint.dir``.  Only a local-mode session without that setting
gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set one only for local sessions."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir() or conf_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder; intermediate tables "
            "cannot live on a machine-local folder of a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clickflow-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/clickflow/{name}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of a table stored as ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by local Python workers (once per context).

    When the session's checkpoint root is a local folder (local mode), the
    package is zipped there and added with ``addPyFile``.  On a cluster the
    package is deployed with the application (``--py-files`` or installed on
    the executors), and nothing is written.
    """
    sc = spark.sparkContext
    if getattr(sc, "_clickflow_shipped", False):
        return
    root = scratch_path(spark, "pyfiles")
    if root.startswith("file:"):
        root = root[len("file:"):]
    if "://" in root:
        sc._clickflow_shipped = True
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    os.makedirs(root, exist_ok=True)
    archive = shutil.make_archive(os.path.join(root, "clickflow"), "zip",
                                  root_dir=os.path.dirname(pkg_dir),
                                  base_dir=os.path.basename(pkg_dir))
    sc.addPyFile(archive)
    sc._clickflow_shipped = True
