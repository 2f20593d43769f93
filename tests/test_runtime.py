"""Tests for shared storage, bounded collection, concurrency and reporting."""

from types import SimpleNamespace

import pytest

from tablewright.runtime.bounds import TooManyRowsError, collect_at_most
from tablewright.runtime.concurrency import run_concurrently
from tablewright.runtime.reporting import store_report
from tablewright.runtime.session import configure_shuffle_partitions
from tablewright.runtime.workspace import (
    OUTPUT_DIR_CONF_KEY,
    SHARED_DIR_CONF_KEY,
    materialize,
    get_output_dir,
    get_shared_dir,
)


def test_intermediate_tables_use_configured_shared_dir(spark):
    shared_dir = spark.conf.get(SHARED_DIR_CONF_KEY)
    materialized_df = materialize(spark.range(3), "numbers")
    assert materialized_df.count() == 3
    assert all(
        shared_dir in path
        for path in [
            *materialized_df.inputFiles(),
            spark.sparkContext.getCheckpointDir(),
        ]
    )


def test_shared_dir_has_no_local_fallback_on_cluster():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=SHARED_DIR_CONF_KEY):
        get_shared_dir(session)


def test_shuffle_partitions_scale_with_input_size_unless_configured(spark):
    session = spark.newSession()
    conf_key = "spark.sql.shuffle.partitions"
    configure_shuffle_partitions(session, 2**40)
    assert session.conf.get(conf_key) == "8"
    session.conf.unset(conf_key)
    configure_shuffle_partitions(session, 2**40)
    assert session.conf.get(conf_key) == "8192"


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(5), 5, "numbers")) == 5
    with pytest.raises(TooManyRowsError, match="more than 4 numbers"):
        collect_at_most(spark.range(5), 4, "numbers")


def test_threads_preserve_order_inherit_properties_and_propagate_errors(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "test")
    results = run_concurrently(
        spark, lambda n: (n, sc.getLocalProperty("owner")), [1, 2]
    )
    assert results == [(1, "test"), (2, "test")]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda n: 1 / n, [1, 0])


def test_store_report_writes_full_report_to_output_dir(spark, setting, tmp_path):
    setting(OUTPUT_DIR_CONF_KEY, str(tmp_path))
    store_report("numbers", lambda: spark.range(500).selectExpr("id", "id AS ID"))
    (report_dir,) = (tmp_path / "reports" / "numbers").iterdir()
    report_df = spark.read.parquet(str(report_dir))
    assert (report_df.columns, report_df.count()) == (["id", "ID_2"], 500)


def test_output_dir_defaults_to_warehouse_and_rejects_local_warehouse_on_cluster(spark):
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    assert get_output_dir(spark) == f"{warehouse}/tablewright"
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": warehouse},
        sparkContext=SimpleNamespace(master="yarn"),
    )
    with pytest.raises(RuntimeError, match=OUTPUT_DIR_CONF_KEY):
        get_output_dir(session)
