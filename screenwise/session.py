"""Session settings and the shared work folder.

Jobs in this library cut long lineages by writing intermediate tables (the
fact table, the selected genes, the feature vectors) to a shared folder.  That
folder is the one the cluster names in ``spark.checkpoint.dir``; on a local
session without that setting a fresh temporary folder is created instead.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that the jobs rely on: AQE re-plans joins and partition counts from
# runtime sizes, and UTC keeps timestamps stable.  Joins are broadcast only
# when AQE has measured a side's actual size below its threshold: the static
# planner's estimate comes from compressed file sizes and can be far below
# the real size.  Tables bounded by a parameter (the k selected genes, model
# tables) carry explicit broadcast hints.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10MB",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(app: str = "screenwise", cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and small runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_SHIPPED_KEY = "spark.screenwise.shipped"


def ship_library(spark: SparkSession) -> None:
    """Make this package importable by Python workers.

    Stages that run NumPy code in the workers (moment sums, SVM passes,
    pairwise sums) need the package there.  It is zipped once per session
    on the driver and added with ``addPyFile``, which is how Spark
    distributes Python code to every executor.
    """
    if spark.conf.get(_SHIPPED_KEY, "false") == "true":
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="screenwise-lib-")
    archive = shutil.make_archive(
        os.path.join(staging, "screenwise"), "zip", root_dir=os.path.dirname(package_dir), base_dir=os.path.basename(package_dir)
    )
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_KEY, "true")


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Uses ``spark.checkpoint.dir`` when the session names one.  Only a local
    session may fall back to a new temporary folder; on a cluster a
    machine-local folder would be lost with its executor, so the setting is
    required there.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        root = configured.rstrip("/")
    else:
        master = sc.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="screenwise-")
        spark.conf.set("spark.checkpoint.dir", root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root + "/rdd")
    return root


def kept(df: DataFrame) -> DataFrame:
    """``df`` as a table of its own in the work folder, for reuse within a job.

    A cached plan would also serve later jobs that read the same paths, even
    after the files there have changed; a new table cannot.
    """
    return written(df, "kept")


def collect_frame(df: DataFrame):
    """A small, model-sized result as a pandas DataFrame, always through Arrow
    (independent of the session's Arrow setting), with lists as arrays."""
    return df.toArrow().to_pandas()


def path_kind(spark: SparkSession, path: str) -> str | None:
    """'dir', 'file' or None for a path on any Hadoop-supported file system
    (local, HDFS, object stores), as the cluster sees it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return None
    return "dir" if fs.getFileStatus(hadoop_path).isDirectory() else "file"


def complete_batches(spark: SparkSession, folder: str) -> dict[int, str]:
    """For each batch id below ``folder/batch_id=N/``, the path of one table whose
    write has ended.  Spark marks the end of a write with a file, so no pointer is
    needed that could itself be half written; a batch that ran twice counts once."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/batch_id=*/*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    paths = [status.getPath().getParent().toString() for status in found or []]
    return {int(p.rpartition("batch_id=")[2].partition("/")[0]): p for p in sorted(paths)}


def newest_complete(spark: SparkSession, folder: str, before: int | None = None) -> tuple[int, str] | None:
    """Batch id and path of the newest complete table, or None; with ``before``, among earlier batches only."""
    found = complete_batches(spark, folder)
    return max(((i, p) for i, p in found.items() if before is None or i < before), default=None)


def new_folder(spark: SparkSession, name: str) -> str:
    """A path below the work folder that no other run uses, for output files."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str, **options: str | int) -> DataFrame:
    """Write ``df`` as Parquet under the work folder, with these writer options, and read it back.

    The result has a short lineage and survives the loss of any executor,
    because its input is files on shared storage rather than cached blocks.
    """
    spark = df.sparkSession
    path = new_folder(spark, f"tables/{name}")
    df.write.mode("errorifexists").options(**options).parquet(path)
    return spark.read.parquet(path)
