"""Experiment and run tracking backed by append-only Parquet tables."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, max_by, struct, try_element_at

from tablewright.ml.storage import load_model, save_model
from tablewright.runtime.concurrency import run_concurrently
from tablewright.runtime.workspace import get_output_dir
from tablewright.sources.folders import list_names
from tablewright.sources.tables import create_literal_table

_SCHEMAS = {
    "experiments": "experiment string, recorded_at timestamp",
    "runs": (
        "experiment string, run_id string, name string, status string, tags map<string, string>, params string, "
        "metrics map<string, double>, recorded_at timestamp"
    ),
}


@dataclass
class Run:
    """A single training run. The caller sets `params` (as JSON), `metrics` and the fitted `model`."""

    name: str
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    params: str | None = None
    metrics: dict[str, float] = field(default_factory=dict)
    model: PipelineModel | None = None


class RunStore:
    """A file-based experiment store, located by default in `experiments` under the output directory.

    Each write goes to its own subdirectory, so applications can write concurrently and existing records are never
    modified.
    """

    def __init__(self, spark: SparkSession, root_dir: str | None = None):
        self._spark = spark
        self._folder = root_dir or f"{get_output_dir(spark)}/experiments"

    def experiments(self) -> DataFrame:
        """Return every `experiment` with its creation time."""
        return (
            self._read("experiments")
            .groupBy("experiment")
            .agg(F.min("recorded_at").alias("created_at"))
        )

    def runs(self, experiment: str) -> DataFrame:
        """Return the latest record for each run in `experiment`, matched by exact name."""
        runs_df = self._read("runs").filter(col("experiment") == experiment)
        latest_record = max_by(struct(*runs_df.columns), col("status") != "RUNNING")
        return (
            runs_df.groupBy("run_id")
            .agg(latest_record.alias("latest"))
            .select("latest.*")
        )

    def best_run(self, experiment: str, metric: str) -> Row:
        """Return the finished run with the highest `metric`. Ties are broken by name, then by most recent run."""
        finished_df = self.runs(experiment).filter("status = 'FINISHED'")
        metric_value = try_element_at("metrics", lit(metric))
        best = finished_df.orderBy(
            metric_value.desc(), "name", desc("recorded_at")
        ).first()
        if best is None:
            raise LookupError(f"{self._folder} holds no finished run of {experiment!r}")
        return best

    def model(self, run_id: str) -> PipelineModel:
        """Load the fitted model saved for a run."""
        return load_model(self._spark, f"{self._folder}/models/{run_id}")

    @contextmanager
    def record(
        self, experiment: str, run_names: Sequence[str], tags: Mapping[str, str]
    ) -> Iterator[dict[str, Run]]:
        """Start one run per name, creating the experiment if it does not exist.

        Runs are RUNNING inside the context. On exit, their models are saved and they are marked FINISHED in the
        same record that stores their results, or FAILED if an exception was raised.
        """
        if self._read("experiments").filter(col("experiment") == experiment).isEmpty():
            self._append("experiments", [(experiment,)])
        runs = {name: Run(name) for name in run_names}

        def log_runs(status: str) -> None:
            rows = [
                (
                    experiment,
                    run.run_id,
                    run.name,
                    status,
                    tags,
                    run.params,
                    run.metrics,
                )
                for run in runs.values()
            ]
            self._append("runs", rows)

        def save_run_model(run: Run) -> None:
            save_model(self._spark, run.model, f"{self._folder}/models/{run.run_id}")

        log_runs("RUNNING")
        try:
            yield runs
            run_concurrently(
                self._spark, save_run_model, [run for run in runs.values() if run.model]
            )
        except Exception:
            log_runs("FAILED")
            raise
        log_runs("FINISHED")

    def _append(self, table: str, rows: Sequence[tuple]) -> None:
        now = datetime.now(timezone.utc)
        records_df = create_literal_table(
            self._spark, [(*row, now) for row in rows], _SCHEMAS[table]
        )
        records_df.coalesce(1).write.parquet(
            f"{self._folder}/{table}/{uuid.uuid4().hex}"
        )

    def _read(self, table: str) -> DataFrame:
        if table not in list_names(self._spark, self._folder):
            return create_literal_table(self._spark, [], _SCHEMAS[table])
        return self._spark.read.schema(_SCHEMAS[table]).parquet(
            f"{self._folder}/{table}", recursiveFileLookup=True
        )
