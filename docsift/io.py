"""Table access, scratch locations and shipping the package to Python workers."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

_SHIPPED: set[str] = set()
_PUBLISHING = threading.Lock()


def ship_package(spark: SparkSession | None = None) -> None:
    """Make ``docsift`` importable by the session's Python workers.

    The package is zipped once per SparkContext and added with ``addPyFile``,
    which copies it to every executor; later calls do nothing.
    """
    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    stage = tempfile.mkdtemp(prefix="docsift-pkg-")
    archive = os.path.join(stage, "docsift.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, names in os.walk(root):
            if "__pycache__" in folder:
                continue
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.join("docsift", os.path.relpath(full, root)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` kept as ``<data_dir>/<name>.parquet``."""
    ship_package(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder: ``spark.checkpoint.dir``, or a
    folder under the SQL warehouse when that is not set."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        found = spark.sparkContext._jsc.sc().getCheckpointDir()
        path = found.get() if found.isDefined() else None
    if not path:
        # The warehouse folder holds managed tables, so it is shared storage too.
        path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_docsift_checkpoints"
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/docsift-{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder so a lost executor
    does not recompute (or re-call models for) everything upstream."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_once(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new shared folder as compressed columns and read back, for tables that are
    read several times by some of their columns."""
    path = fresh_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_system(spark: SparkSession, path: str):
    """``(path, file system)`` as Hadoop objects."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    found, fs = file_system(spark, path)
    return fs.exists(found)


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``, sorted; none when it is missing."""
    found, fs = file_system(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(found)) if fs.exists(found) else []


def publish(spark: SparkSession, folder: str, name: str, text: str) -> bool:
    """Create the small file ``folder/name`` in one step; False when it is there already.

    The text is written under another name first, so nobody reads half of it.  The
    rename is exclusive where the file system makes it so, as HDFS does, and always
    among the threads of one driver.
    """
    target, fs = file_system(spark, f"{folder}/{name}")
    draft, _ = file_system(spark, f"{folder}/_{name}-{uuid.uuid4().hex}")
    out = fs.create(draft, True)
    out.write(bytearray(text.encode()))
    out.close()
    with _PUBLISHING:
        done = not fs.exists(target) and fs.rename(draft, target)
    if not done:
        fs.delete(draft, False)
    return done
