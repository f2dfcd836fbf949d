"""Session settings and the shared work folder.

Jobs never pick a machine-local scratch folder on a cluster: folders for stream
checkpoints, loaded tables and snapshots live under the cluster's shared
``spark.checkpoint.dir``.  Only when that setting is absent (a laptop, a test)
is a fresh local folder created and registered as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings this library relies on; cluster operators may override the sizes.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def create_session(master: str = "local[*]", app_name: str = "vitrine", **conf: str) -> SparkSession:
    """A session with the recommended settings, for command-line runs and tests."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in one local process, a new local
    folder is created and set.  On a cluster there is no such fallback, since
    executors could not read what the driver or another executor put there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise ValueError(f"set spark.checkpoint.dir to a folder that all machines of {master} share")
    root = tempfile.mkdtemp(prefix="vitrine-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder for one run of one job."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{checkpoint_root(spark)}/vitrine/{purpose}-{uuid.uuid4().hex[:12]}")
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(folder)
    return files.makeQualified(folder).toString()


def materialize(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the work folder and read from there: later steps neither repeat nor lose its work."""
    path = new_work_dir(spark, purpose) + "/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
