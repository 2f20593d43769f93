"""Spark session setup for the CLI. Library functions accept any session and never modify its configuration."""

import math
from collections.abc import Mapping

from pyspark.sql import SparkSession

_STARTUP_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every Column makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # The JVM does not JIT-compile larger methods, so Spark should fall back from whole-stage codegen above this size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}
# Compressed input bytes per shuffle partition. The data is several times larger in memory, and adaptive query
# execution (AQE) coalesces small partitions.
_INPUT_BYTES_PER_PARTITION = 128 * 2**20
_MAX_SHUFFLE_PARTITIONS = 200_000


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, it is determined by `spark-submit`."""
    builder = SparkSession.builder.appName("tablewright").config(
        map={**_STARTUP_CONF, **(conf or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in _SQL_DEFAULTS.items():
        _set_conf_default(spark, key, value)
    return spark


def configure_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Set the shuffle partition count based on input size, unless it is already configured."""
    num_partitions = min(
        math.ceil(input_bytes / _INPUT_BYTES_PER_PARTITION), _MAX_SHUFFLE_PARTITIONS
    )
    _set_conf_default(
        spark,
        "spark.sql.shuffle.partitions",
        str(max(num_partitions, spark.sparkContext.defaultParallelism)),
    )


def _set_conf_default(spark: SparkSession, key: str, value: str) -> None:
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)
