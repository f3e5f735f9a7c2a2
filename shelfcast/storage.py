"""Where jobs write their tables.

Outputs go below a shared folder named by the session: ``shelfcast.output.dir``
when set, else a ``shelfcast`` folder inside ``spark.checkpoint.dir`` (the
cluster's shared checkpoint location). Every run writes into a fresh folder,
so no job ever deletes or overwrites what another run produced; stateful jobs
keep numbered versions and mark each complete one with a commit file.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "shelfcast.output.dir"
COMMIT_MARKER = "_COMMITTED"
#: Stored input of one task that sorts its rows by partition folder.
SORTED_BYTES = 16 << 20


def _local_session(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def storage_root(spark: SparkSession) -> str:
    """Shared root for job outputs, read from the session configuration.

    A cluster session must name a shared folder (``shelfcast.output.dir`` or
    ``spark.checkpoint.dir``). Only a local session without either gets its
    own scratch folder, set as its checkpoint folder too.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    ckpt = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not ckpt:
        if not _local_session(spark):
            raise RuntimeError(
                f"set {OUTPUT_DIR_CONF} or spark.checkpoint.dir to a shared folder for job outputs"
            )
        ckpt = tempfile.mkdtemp(prefix="shelfcast-local-", dir="/tmp")
        spark.conf.set("spark.checkpoint.dir", ckpt)
        spark.sparkContext.setCheckpointDir(ckpt)
    return ckpt.rstrip("/") + "/shelfcast"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders whose path matches ``pattern``, in order; none if nothing does."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(pattern)
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(p)
    return sorted(f.getPath().toString() for f in found or [])


def input_fingerprint(spark: SparkSession, path: str) -> str:
    """Hash of the names, sizes and modification times of every file under ``path``.

    Listing happens on the driver through the file system's own listing; no
    file is opened. Any added, removed or rewritten file changes the hash.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = fs.listFiles(p, True)
    digest = hashlib.sha1()
    entries = []
    while files.hasNext():
        st = files.next()
        entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    for e in sorted(entries):
        digest.update(e.encode())
    return digest.hexdigest()[:16]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has the session's shared folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    ckpt = spark.conf.get("spark.checkpoint.dir", None)
    if not ckpt:
        raise RuntimeError("spark.checkpoint.dir is not set")
    sc.setCheckpointDir(ckpt)
    return sc.getCheckpointDir()


def dataset_tag(data_dir: str) -> str:
    """Short, readable name for an input folder: its base name plus a hash."""
    clean = data_dir.rstrip("/")
    base = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(clean)) or "data"
    return f"{base}-{hashlib.sha1(clean.encode()).hexdigest()[:8]}"


def new_run_dir(spark: SparkSession, job: str, data_dir: str | None = None) -> str:
    """A fresh folder for one run of ``job``; never reused."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    run = f"{stamp}-{uuid.uuid4().hex[:8]}"
    parts = [storage_root(spark), job]
    if data_dir is not None:
        parts.append(dataset_tag(data_dir))
    parts.append(run)
    return "/".join(parts)


@contextmanager
def while_set(df: DataFrame, name: str, value: int) -> Iterator[None]:
    """Give a setting of the session of ``df`` another value for one write."""
    conf = df.sparkSession.conf
    before = conf.get(name)
    conf.set(name, value)
    try:
        yield
    finally:
        conf.set(name, before)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` to a new Parquet location; fails if it already exists.

    A task sorts its rows by partition folder before it writes them. Wide text rows take many times their stored size in
    memory, so each task then reads a small piece of the stored input, or the sort would spill to disk.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        with while_set(df, "spark.sql.files.maxPartitionBytes", SORTED_BYTES):
            writer.partitionBy(*partition_by).parquet(path)
    else:
        writer.parquet(path)
    return path


def write_and_read(spark: SparkSession, df: DataFrame, path: str,
                   partition_by: list[str] | None = None) -> DataFrame:
    """Materialise ``df`` at ``path`` and return the stored table (cuts lineage).

    The table is read with the schema it was written with, so an empty or
    partitioned table comes back with the same columns and types.
    """
    write_parquet(df, path, partition_by)
    return spark.read.schema(df.schema).parquet(path)
