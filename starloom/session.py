"""Session helpers: UTC time, the shared work folder and source-table loading."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}
# Folders that work_dir named inside the innermost temporary_folders block.
_TEMPORARY: ContextVar[list[str] | None] = ContextVar("temporary", default=None)


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone; all calendar math in the library is UTC anyway."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only a
    local-mode session without one gets a fresh private folder, so tests can run;
    a cluster session without a shared folder is an error, since executors must see it.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        try:
            base = sc.getCheckpointDir()
        except Exception:
            base = None
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        key = sc.applicationId
        if key not in _LOCAL_FALLBACK:
            _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="starloom-")
        base = _LOCAL_FALLBACK[key]
    try:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(base)
    except Exception:
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of one job."""
    path = f"{shared_dir(spark)}/starloom/{name}-{uuid.uuid4().hex[:12]}"
    made = _TEMPORARY.get()
    if made is not None:
        made.append(path)
    return path


@contextmanager
def temporary_folders(spark: SparkSession) -> Iterator[None]:
    """Delete the folders that ``work_dir`` names inside the block when the block ends.

    Jobs wrap their staged inputs and numbered rows in it. Results that read these
    folders must be written before the end of the block.
    """
    made: list[str] = []
    token = _TEMPORARY.set(made)
    try:
        yield
    finally:
        _TEMPORARY.reset(token)
        jvm = spark.sparkContext._jvm
        for path in made:
            p = jvm.org.apache.hadoop.fs.Path(path)
            p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the source table ``name`` stored as ``{root}/{name}.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def folder_names(spark: SparkSession, root: str) -> list[str]:
    """Names of the folders directly below ``root``, in order."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(p)
    return sorted(f.getPath().getName() for f in found if f.isDirectory())


def qualified_root(spark: SparkSession, root: str) -> str:
    """The encoded absolute path part of ``root`` as its file system names it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.makeQualified(p).toUri().getRawPath()).rstrip("/")


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """``path`` as the nodes' operating system names it; None if it is on no mounted file system."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.makeQualified(p).toUri().getPath()) if fs.getUri().getScheme() == "file" else None


def relative_path(spark: SparkSession, path_col, root: str):
    """Column: the file path of ``path_col`` (a file URI) relative to ``root``.

    ``_metadata.file_path`` is a qualified, percent-encoded URI (``file:/...``,
    ``s3a://bucket/...``). Its path part must start with the qualified root; the rest
    is percent-decoded (a literal ``+`` stays ``+``). Paths outside the root give null.
    """
    from pyspark.sql import functions as F

    prefix = qualified_root(spark, root) + "/"
    path_part = F.regexp_extract(path_col, r"^[A-Za-z][A-Za-z0-9+.\-]*:(?://[^/]*)?(/.*)$", 1)
    rest = path_part.substr(F.lit(len(prefix) + 1), F.lit(1 << 30))
    decoded = F.url_decode(F.regexp_replace(rest, r"\+", "%2B"))
    return F.when(path_part.startswith(prefix), decoded)
