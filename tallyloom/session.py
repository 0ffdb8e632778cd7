"""Where jobs keep intermediate and output data.

Jobs that cut lineage or write their own tables use the folder the cluster
names in ``spark.checkpoint.dir``: it is shared by all executors, so work
survives the loss of any one of them.  On a cluster a missing setting is an
error; only a local-mode session, whose tasks all run in one process, gets a
fresh folder of its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session; raises when none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        try:
            configured = spark.conf.get(CHECKPOINT_CONF)
        except Exception:
            configured = None
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder shared by all executors before running this job"
            )
        # A local-mode session runs every task in this process, so a folder
        # of this machine is shared by all of them.
        import tempfile

        configured = tempfile.mkdtemp(prefix="run-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/tallyloom/{purpose}-{uuid.uuid4().hex}"


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme; one without belongs to Hadoop's default file system."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hadoop_path).toString()


def arrow_uri(spark: SparkSession, path: str) -> str:
    """``path`` as a URI for Arrow's file systems, which tasks use to write single files.

    Arrow knows S3 by ``s3`` only.
    """
    scheme, _, rest = qualified_path(spark, path).partition(":")
    return f"{ARROW_SCHEMES.get(scheme, scheme)}://{rest.removeprefix('//')}"


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; empty when it does not exist."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())
