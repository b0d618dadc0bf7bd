"""Session-level helpers: where jobs keep their tables, checkpoints and state.

Jobs write only below the shared folder that the cluster names in
``spark.checkpoint.dir`` (every executor can reach it). A local-mode session
without that setting gets a fresh folder of its own, which is shared by
definition since everything runs on one machine.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session, as a URI or path."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="dockflow-"))
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder path for one run of ``job`` below the shared folder.

    Each run gets its own folder, so reruns never read a half-written output
    of an earlier run and nothing needs to be deleted first.
    """
    return "/".join([shared_dir(spark).rstrip("/"), "dockflow", job, uuid.uuid4().hex])


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` in a folder of Parquet tables.

    A table is either ``<root>/<name>.parquet`` (a file or a folder of parts)
    or a plain ``<root>/<name>`` folder.
    """
    plain = os.path.join(root, name)
    if "://" not in root and not os.path.exists(plain + ".parquet") and os.path.isdir(plain):
        return plain
    return plain + ".parquet"


def read_table(spark: SparkSession, root: str, name: str):
    return spark.read.parquet(table_path(root, name))


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write a table to shared storage and read it back.

    Later stages, and retries after a lost executor, then start from the
    files instead of computing the table anew.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
