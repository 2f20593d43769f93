"""Tests for experiment and run tracking."""

import pytest

from tablewright.ml.tracking import RunStore
from tests.support import assert_same_rows


def test_run_store_tracks_status_and_preserves_earlier_runs(spark, tmp_path):
    store = RunStore(spark, str(tmp_path))

    def get_run_states(experiment):
        return store.runs(experiment).select(
            "name", "status", "metrics.score", "tags.by"
        )

    with store.record("trial-1", ["a"], {"by": "ann"}) as runs:
        runs["a"].metrics["score"] = 0.5
        assert_same_rows(get_run_states("trial-1"), [("a", "RUNNING", None, "ann")])
    with pytest.raises(KeyError), store.record("trial-1", ["a"], {}) as runs:
        runs["unknown"].metrics["score"] = 1.0
    with store.record("trial-10", ["b"], {}):
        pass

    assert_same_rows(
        get_run_states("trial-1"),
        [("a", "FINISHED", 0.5, "ann"), ("a", "FAILED", None, None)],
    )
    assert_same_rows(
        store.experiments().select("experiment"), [("trial-1",), ("trial-10",)]
    )
