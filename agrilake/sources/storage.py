"""Where jobs write their outputs and lineage cuts.

Everything goes under the shared folder the cluster names in ``spark.checkpoint.dir``. The
configured folder itself is used, not the per-session folder Spark makes inside it, so a job
that restarts in a new session finds what the last one finished. A session on one machine
that has no such setting (a laptop, a test) gets a folder beside its warehouse instead.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """Root folder for job outputs, the same in every session of one configuration."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that every machine of the cluster shares")
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_agrilake_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def written(df: DataFrame, compression: str = "zstd") -> DataFrame:
    """The same rows, written once as Parquet in a new shared folder and read back.

    Cuts the lineage like ``checkpoint()``, but compressed and column by column, so later
    steps read only what they need and a lost executor never repeats the work before it.
    """
    spark = df.sparkSession
    path = work_dir(spark, "tables", uuid.uuid4().hex)
    df.write.option("compression", compression).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


# Part of every key: raise it when the layout of published tables changes.
LAYOUT_VERSION = "3"


def input_key(*parts: str) -> str:
    """Short stable key of a job's inputs, so different inputs never share an output folder."""
    text = LAYOUT_VERSION + "\x1f" + "\x1f".join(os.path.abspath(p) if "://" not in p else p for p in parts)
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:12]


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for one job under the work root, e.g. ``work_dir(spark, 'star', key)``."""
    return "/".join([work_root(spark), "agrilake", *parts])


def local_path(uri: str) -> str:
    """File-system path of a ``file:`` URI (embedded databases need a plain path)."""
    if uri.startswith("file://"):
        return uri[len("file://") :]
    if uri.startswith("file:"):
        return uri[len("file:") :]
    return uri


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def list_entries(spark: SparkSession, folder: str) -> list[tuple[str, bool]]:
    """(name, is_directory) of the entries of a folder, without recursion."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p) or not fs.getFileStatus(p).isDirectory():
        raise FileNotFoundError(f"folder not found: {folder}")
    return [(s.getPath().getName(), bool(s.isDirectory())) for s in fs.listStatus(p)]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def input_fingerprint(spark: SparkSession, *paths: str) -> str:
    """Key of the inputs' paths, sizes and modification times: changes when an input changes."""
    parts = []
    for path in paths:
        p, fs = _fs(spark, path)
        files = fs.listFiles(p, True)
        while files.hasNext():
            status = files.next()
            parts.append(f"{status.getPath()}|{status.getLen()}|{status.getModificationTime()}")
    return input_key(*sorted(parts))


def mark_done(spark: SparkSession, folder: str, name: str = "_DONE") -> None:
    """Create an empty marker file that records a finished step."""
    p, fs = _fs(spark, f"{folder.rstrip('/')}/{name}")
    fs.create(p, True).close()


def is_done(spark: SparkSession, folder: str, name: str = "_SUCCESS") -> bool:
    """Whether a step's marker exists (``_SUCCESS`` is what Spark writes on commit)."""
    return path_exists(spark, f"{folder.rstrip('/')}/{name}")
