"""Where jobs write, and small file-system calls through Hadoop's FileSystem API.

Jobs that write intermediate tables put them under the folder named by the session's
``spark.checkpoint.dir`` setting, which on a cluster is shared storage every executor can
reach. Nothing here deletes anything: each write goes to a fresh folder.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def work_root(spark: SparkSession) -> str:
    """The shared folder for this session's written tables (spark.checkpoint.dir).

    A local-mode session without the setting gets a new temporary folder, set as its
    checkpoint folder; on a cluster the setting is required, since a machine-local folder
    is not visible to the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir (a folder on storage shared by all executors) before running "
                "jobs that write intermediate tables."
            )
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="transitscope-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the work root."""
    return f"{work_root(spark)}/transitscope/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write a table to a fresh folder and read it back, so that later steps and retries start
    from the finished files. Without `compression` the session's own is used."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def path_in_store(spark: SparkSession, path: str) -> str:
    """The absolute path of a file or folder without its scheme and host."""
    fs, p = _fs(spark, path)
    return str(fs.makeQualified(p).toUri().getPath())


def has_file(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Whether a folder tree holds a file whose name matches the pattern; none is read."""
    if not exists(spark, folder):
        return False
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", pattern)
    return not files.load(folder).select("path").isEmpty()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of a folder; empty when it does not exist."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def fingerprint(spark: SparkSession, path: str) -> list:
    """Number, total size and a digest of the names, sizes and times of the files under a path.

    Tasks list the files and one row comes back, however many there are; no file is read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    digest = F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38)")).cast("string")
    return list(files.agg(F.count("*"), F.sum("length"), digest).first())


def write_json(spark: SparkSession, path: str, payload: dict) -> None:
    """Write a small JSON file atomically: a temporary name, then a rename."""
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(json.dumps(payload, sort_keys=True).encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, p):
        raise RuntimeError(f"could not publish {path}")


def read_json(spark: SparkSession, path: str) -> dict | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
    finally:
        stream.close()
    return json.loads("\n".join(lines))
