"""Size guards for results collected to the driver and for model memory usage."""

from pyspark.sql import DataFrame, Row, SparkSession

MODEL_MEMORY_CONF_KEY = "spark.tablewright.maxModelMegabytes"
_DEFAULT_MAX_MODEL_MB = 2048


class TooManyRowsError(ValueError):
    """Raised when a result that must be small, such as the distinct class labels, exceeds its row limit."""


class ModelTooLargeError(ValueError):
    """Raised when a model that must be fully loaded on every node would exceed the memory limit."""


def collect_if_small(df: DataFrame, max_rows: int) -> list[Row] | None:
    """Collect `df` to the driver, or return None if it has more than `max_rows` rows."""
    rows = df.limit(max_rows + 1).collect()
    return rows if len(rows) <= max_rows else None


def collect_at_most(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect `df` to the driver. Raise `TooManyRowsError` instead of truncating if it exceeds `max_rows`."""
    rows = collect_if_small(df, max_rows)
    if rows is None:
        raise TooManyRowsError(f"found more than {max_rows:,} {description}")
    return rows


def require_model_fits(spark: SparkSession, model_bytes: int, description: str) -> None:
    """Fail before training if the estimated model size exceeds `spark.tablewright.maxModelMegabytes`."""
    max_mb = float(spark.conf.get(MODEL_MEMORY_CONF_KEY, str(_DEFAULT_MAX_MODEL_MB)))
    if model_bytes > max_mb * 2**20:
        raise ModelTooLargeError(
            f"{description} needs about {model_bytes / 2**20:,.1f} MB on every machine, but only {max_mb:,g} MB are allowed. "
            f"Give Spark more memory and raise {MODEL_MEMORY_CONF_KEY}, or reduce the vocabulary first"
        )
