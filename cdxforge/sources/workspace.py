"""Where jobs put intermediate tables and default outputs.

On a cluster the shared folder is the one named by ``spark.checkpoint.dir``
(or set with ``SparkContext.setCheckpointDir``).  Only when the session names
none, as in a local run, a fresh private folder is created and registered as
the checkpoint directory.
"""

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, creating a local one only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif not sc.master.startswith("local[") and sc.master != "local":
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    else:
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cdxforge-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder under the shared folder."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through the cluster's Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def arrow_uri(location: str) -> str:
    """``location`` with the scheme pyarrow uses for S3 where Spark has its own."""
    scheme, _, rest = location.partition("://")
    return f"s3://{rest}" if scheme in ("s3a", "s3n") else location


def arrow_filesystem(location: str):
    """A pyarrow file system and path for a Spark-style location.

    Accepts plain paths, ``file:`` URIs in any of their spellings
    (``file:/x``, ``file:///x``) and other URIs pyarrow knows (``s3://``,
    ``hdfs://``, ``gs://``).
    """
    from pyarrow import fs

    if location.startswith("file:"):
        path = "/" + location[len("file:"):].lstrip("/")
        return fs.LocalFileSystem(), path
    if "://" in location:
        return fs.FileSystem.from_uri(arrow_uri(location))
    return fs.LocalFileSystem(), location


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the subfolders of ``path`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def hidden_dirs(spark: SparkSession, path: str) -> list[str]:
    """Subfolders at any depth whose names start with '_' or '.', which Spark's readers skip."""
    found = []
    for name in list_dirs(spark, path):
        child = f"{path.rstrip('/')}/{name}"
        found += [child] * name.startswith(("_", ".")) + hidden_dirs(spark, child)
    return found


def completed_attempts(spark: SparkSession, folder: str) -> list[str]:
    """Full paths of ``folder/attempt=*`` subfolders whose write finished (``_SUCCESS``)."""
    out = []
    for name in list_dirs(spark, folder):
        if name.startswith("attempt=") and path_exists(spark, f"{folder}/{name}/_SUCCESS"):
            out.append(f"{folder}/{name}")
    return out


def new_attempt(folder: str) -> str:
    """A new, unique attempt folder under ``folder``; earlier attempts are left alone."""
    return f"{folder}/attempt={uuid.uuid4().hex}"
