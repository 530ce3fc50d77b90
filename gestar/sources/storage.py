"""Where jobs keep their tables, and file-system checks through Hadoop.

History tables, work tables and lineage cuts live under the shared folder the
cluster names in ``spark.checkpoint.dir``. Paths go through Hadoop's
FileSystem, so any scheme the cluster supports (hdfs, s3a, abfs, file) works.
"""

from __future__ import annotations

import atexit
import gc
import hashlib
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_root(spark: SparkSession) -> str:
    """The folder that the driver and all executors share.

    It is the session's ``spark.checkpoint.dir``, or the folder given to
    ``setCheckpointDir``. Where neither is set, a session that runs in one
    process gets a temporary folder; a cluster gets an error, because a folder
    on one machine's disk would not be seen by the others.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir") or spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="gestar-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir()
    return root.rstrip("/")


class WorkTables:
    """Parquet tables that one job keeps in the shared folder while it runs.

    A kept table cuts the plan's lineage and outlives lost executors. The
    folder is new for each job; ``drop`` removes a table that is no longer
    read, and what is left goes when the process ends.
    """

    _open: list[WorkTables] = []

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = f"{shared_root(spark)}/{job}-{uuid.uuid4().hex}"
        self._open.append(self)

    @classmethod
    @contextmanager
    def step(cls) -> Iterator[None]:
        """Removes the tables of all jobs that begin within it, once what they return has been written."""
        before = list(cls._open)
        try:
            yield
        finally:
            for tables in [t for t in cls._open if t not in before]:
                tables.close()

    @classmethod
    def close_all(cls) -> None:
        for tables in list(cls._open):
            tables.close()

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as table ``name`` and return it as read back."""
        path = f"{self.folder}/{name}"
        df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def cut(self, df: DataFrame) -> DataFrame:
        """``keep`` under a name of its own, for the steps of a long job."""
        kept = self.keep(df, uuid.uuid4().hex)
        release(self.spark)
        return kept

    def close(self) -> None:
        """Remove the folder with all that it holds."""
        self._remove(self.folder)
        if self in self._open:
            self._open.remove(self)

    def drop(self, *names: str) -> None:
        for name in names:
            self._remove(f"{self.folder}/{name}")

    def _remove(self, path: str) -> None:
        if self.spark.sparkContext._jsc is not None:
            fs, jpath = _fs(self.spark, path)
            fs.delete(jpath, True)


atexit.register(WorkTables.close_all)


def release(spark: SparkSession) -> None:
    """Let go of what finished steps still hold: plans and broadcasts in the driver, shuffle files on the executors.

    Spark removes these when the driver collects its garbage, which a job of many steps seldom makes it do."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def history_location(spark: SparkSession, source_location: str) -> str:
    """Stable folder for the history tables built from one source folder."""
    clean = source_location.rstrip("/")
    tail = re.sub(r"[^A-Za-z0-9._-]+", "_", clean.split("/")[-1] or "root")
    digest = hashlib.sha1(clean.encode("utf-8")).hexdigest()[:10]
    return f"{shared_root(spark)}/gestar_history/{tail}-{digest}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hconf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(hconf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.getFileStatus(jpath).isDirectory())


def list_files(spark: SparkSession, folder: str, suffix: str = "") -> list[str]:
    """Plain files directly inside ``folder`` (names only), hidden files skipped."""
    fs, jpath = _fs(spark, folder)
    if not fs.exists(jpath):
        return []
    names = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")) and name.endswith(suffix):
            names.append(name)
    return sorted(names)


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, jsrc = _fs(spark, src)
    _, jdst = _fs(spark, dst)
    return bool(fs.rename(jsrc, jdst))


def files_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Digest of every file (path, size, modification time) under ``paths``.

    It changes whenever a source file is added, replaced or removed, so a
    build can tell whether its inputs are the ones a stored result came from.
    Spark lists the files and reads none of them.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    entry = ("path", "length", "modificationTime")
    row = files.agg(F.count("path"), F.bit_xor(F.xxhash64(*entry)), F.bit_xor(F.hash(*entry))).first()
    return "-".join(map(str, row))


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the cluster's checkpoint folder and cut its lineage.

    Used where one result feeds several branches of a plan, so it is computed
    once.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_root(df.sparkSession)}/gestar_checkpoints")
    return df.checkpoint(eager=True)
