"""Storage locations for intermediate data and job outputs.

Intermediate results, which must survive executor loss but are not needed after the job, are written to the cluster's
`spark.checkpoint.dir`. Reports, models and experiment tracking data are written to `spark.tablewright.output.dir`.
"""

import tempfile
import time
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"
OUTPUT_DIR_CONF_KEY = "spark.tablewright.output.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, registering it as the checkpoint directory.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_DIR_CONF_KEY, None)
    checkpoint_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            checkpoint_dir is None
            or urlparse(configured_dir).path.strip("./") not in checkpoint_dir
        ):
            sc.setCheckpointDir(configured_dir)
        return configured_dir.rstrip("/")
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_DIR_CONF_KEY} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablewright-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def get_output_dir(spark: SparkSession) -> str:
    """Return the directory for outputs that persist across applications, by default under the Spark warehouse.

    On a cluster, a warehouse on the local file system may exist on only one node, so the shared directory is used.
    """
    if configured_dir := spark.conf.get(OUTPUT_DIR_CONF_KEY, None):
        return configured_dir.rstrip("/")
    root = spark.conf.get("spark.sql.warehouse.dir")
    if urlparse(root).scheme == "file" and not spark.sparkContext.master.startswith(
        "local"
    ):
        root = spark.conf.get(SHARED_DIR_CONF_KEY, None)
    if not root:
        raise RuntimeError(
            f"set {OUTPUT_DIR_CONF_KEY} to a folder that every executor can reach"
        )
    return f"{root.rstrip('/')}/tablewright"


def new_report_path(spark: SparkSession, name: str) -> str:
    """Return a unique report path under the output directory if configured, otherwise under the shared directory."""
    root = (
        get_output_dir(spark)
        if spark.conf.get(OUTPUT_DIR_CONF_KEY, None)
        else get_shared_dir(spark)
    )
    return f"{root}/reports/{name}/{generate_run_stamp()}"


def generate_run_stamp() -> str:
    """Return a unique directory name that sorts chronologically."""
    return f"{time.strftime('%Y%m%dT%H%M%SZ', time.gmtime())}-{uuid.uuid4().hex[:8]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df`, fixing its rows, partitioning and row order within each partition."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to a scratch Parquet table and read it back.

    Unlike a checkpoint, the table supports column pruning and has accurate size statistics, which Spark uses to
    decide whether to broadcast it in a join.
    """
    spark = df.sparkSession
    scratch_path = new_scratch_path(spark, prefix)
    df.write.parquet(scratch_path)
    return spark.read.schema(df.schema).parquet(scratch_path)
