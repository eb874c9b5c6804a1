"""Where jobs keep what they write: models, stage tables, logs and stream checkpoints.

Jobs write under the shared folder that the cluster names in ``spark.checkpoint.dir``
(every executor and a restarted driver can reach it). The folder is read from the
session; the library never picks a machine-local folder itself.
"""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises when the session has none."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder to write to")
    return d.rstrip("/")


def job_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A folder for one input folder's job outputs, below the shared folder.

    Different input folders get different subfolders, so runs over different data
    never overwrite each other's models or tables; the library version is part of the
    path, so state written by another version (models, logs, stream progress) is not
    picked up.
    """
    from rareclass import __version__

    src = data_dir.rstrip("/")
    tag = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(src)) or "data"
    digest = hashlib.sha1(src.encode()).hexdigest()[:10]
    return "/".join([shared_dir(spark), "rareclass", f"v{__version__}", f"{tag}-{digest}", *parts])


def table_path(data_dir: str, name: str) -> str:
    """Path of an input table ``name`` stored as Parquet in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
