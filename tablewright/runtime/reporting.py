"""Secondary job outputs, such as class balance, coefficients, cluster centres and cluster assignments.

A job returns its main DataFrame and passes each secondary output to a `Reporter` as a name and a builder function.
The reporter either calls the builder immediately or skips it; the call is never deferred.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from tablewright.functions.names import make_unique_names
from tablewright.runtime.workspace import new_report_path

Reporter = Callable[[str, Callable[[], DataFrame]], None]

_log = logging.getLogger(__name__)


def store_report(name: str, build: Callable[[], DataFrame]) -> None:
    """Write the full report as Parquet to a `new_report_path` and log the location. This is the default reporter."""
    df = build()
    output_path = new_report_path(df.sparkSession, name)
    df.toDF(*make_unique_names(df.columns)).write.parquet(output_path)
    _log.info("stored %s in %s", name, output_path)


def skip_report(name: str, build: Callable[[], DataFrame]) -> None:
    """No-op reporter for callers that only need a job's main output."""
