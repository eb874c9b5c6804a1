"""A Parquet store that grows by whole parts.

Each write goes to a new part's folder; only after Spark has committed it is a
commit marker created. Readers take all committed parts, so a reader never sees a
half-written one, an interrupted write is simply ignored, and no part is written twice. Paths go through
Hadoop's file system API, so the store works on any file system Spark can write to.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

_MARKER = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is anything at ``path``; storage errors are raised."""
    p, fs = _fs(spark, path)
    return fs.exists(p)


def newest_written(spark: SparkSession, root: str) -> str | None:
    """The last folder by name under ``root`` that Spark has finished writing."""
    if not path_exists(spark, root):
        return None
    p, fs = _fs(spark, root)
    folders = [st.getPath() for st in fs.listStatus(p) if st.isDirectory()]
    return max((str(f) for f in folders if fs.exists(f.suffix("/_SUCCESS"))), default=None)


def content_mark(spark: SparkSession, path: str) -> str:
    """Changes when a file at ``path`` (a file or a folder of files) is replaced, added or removed."""
    p, fs = _fs(spark, path)
    files = fs.listStatus(p)
    listed = sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in files)
    return hashlib.sha1(repr(listed).encode()).hexdigest()[:10]


def committed_parts(spark: SparkSession, root: str) -> list[str]:
    """Folders of the committed parts under ``root``, oldest first."""
    if not path_exists(spark, root):
        return []
    p, fs = _fs(spark, root)
    parts = [st.getPath() for st in fs.listStatus(p) if st.isDirectory() and st.getPath().getName().startswith("part-")]
    return sorted(str(part) for part in parts if fs.exists(part.suffix("/" + _MARKER)))


def read_parts(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The rows of all committed parts, none if nothing was committed yet."""
    parts = committed_parts(spark, root)
    return spark.read.schema(schema).parquet(*parts) if parts else spark.createDataFrame([], schema)


def commit_part(spark: SparkSession, root: str, df: DataFrame) -> str:
    """Write ``df`` as the next part and mark it committed; returns its folder."""
    path = f"{root.rstrip('/')}/part-{len(committed_parts(spark, root)) + 1:08d}"
    df.write.mode("overwrite").parquet(path)
    marker, fs = _fs(spark, path + "/" + _MARKER)
    fs.create(marker, True).close()
    return path
