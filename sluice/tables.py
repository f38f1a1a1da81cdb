"""Table access and shared working storage.

Every job reads its inputs with :func:`read_table` from a base folder given by
the caller, and writes intermediate or output tables below :func:`work_dir`,
which lives in the cluster's shared checkpoint folder (``spark.checkpoint.dir``)
so that lost executors and restarted jobs find the same files.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and checkpoints.

    That is ``spark.checkpoint.dir`` (set in the configuration or on the
    context), else the warehouse folder; both are on storage that all executors
    see. Without either this raises: jobs never invent a machine-local folder.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root and (warehouse := spark.conf.get("spark.sql.warehouse.dir", None)):
            root = f"{warehouse.rstrip('/')}/_work"
        if not root:
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared checkpoint folder (lineage cut)."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared root and read back."""
    path = f"{work_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def work_dir(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A folder for one job's tables and checkpoints under the shared root.

    ``fresh=True`` gives a new folder per call (one per run); ``fresh=False``
    gives a stable folder so that a rerun resumes from the same checkpoints.
    """
    base = f"{shared_root(spark)}/sluice/{name}"
    return f"{base}/{uuid.uuid4().hex}" if fresh else base


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that Python file APIs can use the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Existence check through Hadoop's FileSystem, for any storage scheme."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_local(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def ensure_dir(path: str) -> None:
    if is_local(path):
        os.makedirs(local_path(path), exist_ok=True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``sluice`` importable in executor Python workers (once per application).

    Zips the package in memory, stores the zip under the shared root (named by
    its content hash, so reruns reuse it) and adds it with ``addPyFile``;
    operators that run Python on executors (``mapInPandas``, ``applyInPandas``)
    call this.
    """
    import hashlib
    import io
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    files = sorted(
        os.path.join(d, f) for d, _, fs in os.walk(pkg_dir) for f in fs if f.endswith(".py") or f.endswith(".sql")
    )
    digest = hashlib.sha1()
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for f in files:
            with open(f, "rb") as fh:
                data = fh.read()
            digest.update(f.encode() + data)
            z.writestr(os.path.relpath(f, os.path.dirname(pkg_dir)), data)
    target = f"{shared_root(spark)}/sluice/pkg/sluice-{digest.hexdigest()[:12]}.zip"
    fs, path = arrow_fs(target)
    if fs.get_file_info(path).size is None:
        fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
        tmp = f"{path}.{uuid.uuid4().hex}.tmp"
        with fs.open_output_stream(tmp) as out:
            out.write(buf.getvalue())
        fs.move(tmp, path)
    sc.addPyFile(target)
    _SHIPPED.add(app)


def arrow_fs(path: str):
    """``(pyarrow FileSystem, path inside it)`` for a local, ``file:`` or remote URI."""
    import pyarrow.fs as pafs

    if is_local(path):
        return pafs.LocalFileSystem(), local_path(path)
    return pafs.FileSystem.from_uri(path)
