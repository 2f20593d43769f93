"""Round-trip tests for file sources. Malformed records and edge-case strings are synthetic."""

import random
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tablewright.sources import json_lines
from tablewright.sources.folders import DatasetSnapshot, replace
from tablewright.sources.parquet import read_parquet, read_partitions, write_parquet
from tablewright.sources.tables import load_repartitioned
from tests.support import assert_same_rows, get_physical_plan, collect_rows


def test_rerun_replaces_dataset_without_deleting_files(spark, tmp_path):
    (tmp_path / "keep.txt").write_text("someone else's")
    first_version_path = write_parquet(spark.range(3), str(tmp_path))
    write_parquet(read_parquet(spark, str(tmp_path)).filter("id > 1"), str(tmp_path))
    assert collect_rows(read_parquet(spark, str(tmp_path))) == [(2,)]
    assert read_parquet(spark, first_version_path).count() == 3
    assert (tmp_path / "keep.txt").exists()


def test_failed_rerun_keeps_previous_version_current(spark, tmp_path):
    def fail_after_partial_write(output_dir):
        spark.range(9).write.parquet(f"{output_dir}/part")
        raise OSError("lost the cluster")

    write_parquet(spark.range(3), str(tmp_path))
    with pytest.raises(OSError):
        replace(spark, str(tmp_path), fail_after_partial_write)
    assert read_parquet(spark, str(tmp_path)).count() == 3
    write_parquet(spark.range(4), str(tmp_path))
    assert read_parquet(spark, str(tmp_path)).count() == 4


def test_external_readers_see_only_latest_snapshot(spark, tmp_path):
    snapshot = DatasetSnapshot(spark, str(tmp_path))
    for num_rows in (4, 2):
        snapshot.publish(
            spark.range(num_rows)
            .selectExpr("id", "concat('a:', id) AS key")
            .write.partitionBy("key")
        )
        (tmp_path / "_notes").write_text("someone else's")
    assert_same_rows(spark.read.parquet(str(tmp_path)), [(0, "a:0"), (1, "a:1")])
    assert pq.read_table(tmp_path).num_rows == 2 and (tmp_path / "_notes").exists()
    with pytest.raises(FileExistsError):
        DatasetSnapshot(spark, str(tmp_path))


def test_reads_versioned_and_plain_datasets_by_glob_or_path_list(spark, tmp_path):
    for num_rows in (5, 1):
        write_parquet(spark.range(num_rows), f"{tmp_path}/batch_1")
    spark.range(10).write.parquet(f"{tmp_path}/batch_2")
    spark.range(100).write.parquet(f"{tmp_path}/other")
    assert read_parquet(spark, f"{tmp_path}/batch_*").count() == 11
    assert (
        read_parquet(spark, f"{tmp_path}/batch_1", f"file://{tmp_path}/other").count()
        == 101
    )


def test_prunes_partitions_and_preserves_partition_values(spark, table, tmp_path):
    rooms_df = table(
        "seats int, facility string", [(1, "0469"), (2, "469"), (3, None), (4, "a/b=c")]
    )
    write_parquet(rooms_df, str(tmp_path), partition_by=["facility"])
    assert_same_rows(
        read_parquet(spark, str(tmp_path), schema=rooms_df.schema), rooms_df
    )
    pruned_df = read_partitions(
        spark, str(tmp_path), "facility", ["0469"], schema=rooms_df.schema
    )
    assert collect_rows(pruned_df) == [(1, "0469")]
    assert "PartitionFilters: [isnotnull(facility" in get_physical_plan(pruned_df)


@pytest.mark.parametrize(
    ("rows", "files", "is_spread"),
    [(100, 1, False), (200_000, 1, True), (200_000, 64, False)],
)
def test_repartitions_only_large_tables_with_too_few_partitions(
    spark, tmp_path, rows, files, is_spread
):
    spark.range(0, rows, numPartitions=files).selectExpr(
        "xxhash64(id) AS x"
    ).write.parquet(f"{tmp_path}/t.parquet")
    has_shuffle = "Exchange" in get_physical_plan(
        load_repartitioned(spark, str(tmp_path), "t")
    )
    assert has_shuffle == (is_spread and spark.sparkContext.defaultParallelism > 2)


def test_parse_records_requires_one_complete_json_object_per_line(table):
    malformed = [
        '{"a": "x", "b": [1',
        '{"a": 1} tail',
        '{"a": 1}{}',
        '{"a": 1},{}',
        "{'a': 1}",
        '[{"a": 1}]',
        "null",
        "7",
    ]
    malformed.append('{"a": 1},{"end of line":"reached"}')
    records_df = json_lines.parse_records(
        table("json_text string", [*malformed, "", " \t"]), "a string, b array<string>"
    )
    assert collect_rows(records_df) == [(False, None, None)] * len(malformed)


def test_invalid_value_does_not_affect_other_fields(table):
    cases = {
        '{"day": "2020-02-30", "list": {"a": 1}, "a": "\\u00e9"}': ("é", None, None),
        ' {"a": {"n": 1}, "day": "2020-02-29", "list": [1, null]} ': (
            '{"n":1}',
            date(2020, 2, 29),
            ["1", None],
        ),
        '{"A": "other case", "list": "[1]", "day": 20200229}': (None, None, None),
        '{"a": "first", "a": "last"}': ("last", None, None),
    }
    records_df = json_lines.parse_records(
        table("json_text string", list(cases)), "a string, day date, list array<string>"
    )
    assert collect_rows(records_df) == [(True, *fields) for fields in cases.values()]


def test_discover_fields_is_case_sensitive_and_infers_types_from_literals(table):
    lines = [
        '{"whole": 1, "real": 1, "mixed": 1, "quoted": "1", "list": [], "never": null, "twice": 1, "twice": null}',
        '{"whole": 1234567890123456789012345, "real": 2.0, "mixed": true, "Whole": {}, "flag": false, "power": 1e2}',
        "{}",
        "{}",
        '{"torn": 1',
    ]
    actual = {
        name: stats
        for name, *stats in collect_rows(
            json_lines.discover_fields(table("json_text string", lines))
        )
    }
    two_missing = [2, 50.0]
    three_missing = [3, 75.0]
    all_missing = [4, 100.0]
    assert actual == {
        "whole": ["integer", *two_missing],
        "real": ["number", *two_missing],
        "mixed": ["text", *two_missing],
        "quoted": ["text", *three_missing],
        "list": ["list", *three_missing],
        "Whole": ["object", *three_missing],
        "flag": ["boolean", *three_missing],
        "power": ["number", *three_missing],
        "never": ["text", *all_missing],
        "twice": ["text", *all_missing],
    }


def test_read_json_infers_schema(spark, tmp_path):
    (tmp_path / "a.json").write_text(
        '{"n": 1, "odd name": ["x"]}\n<html>\n{"n": 2.5}\n'
    )
    records_df = json_lines.read_json(spark, str(tmp_path))
    assert records_df.dtypes == [
        ("parsed", "boolean"),
        ("n", "double"),
        ("odd name", "array<string>"),
    ]
    assert collect_rows(records_df) == [
        (True, 1.0, ["x"]),
        (False, None, None),
        (True, 2.5, None),
    ]


def test_colliding_names_large_integers_and_nested_values_load_without_loss(table):
    lines_df = table(
        "json_text string",
        [
            '{"Name": "a", "parsed": 1, "big": 123456789012345678901234, "deep": [{"k": [1], "K": "2"}, null]}',
            f'{{"name": "b", "e": {{}}, "huge": {10**40}, "deep": [{{"k": [2.5, null]}}], "mix": [1, "x", [2]]}}',
        ],
    )
    records_df = json_lines.parse_records(lines_df, json_lines.infer_schema(lines_df))
    assert records_df.columns == [
        "parsed",
        "Name",
        "big",
        "deep",
        "e",
        "huge",
        "mix",
        "name_2",
        "parsed_2",
    ]
    assert (
        dict(records_df.dtypes)["deep"] == "array<struct<K:string,k_2:array<double>>>"
    )
    assert list(map(tuple, records_df.collect())) == [
        (
            True,
            "a",
            Decimal(123456789012345678901234),
            [("2", [1.0]), None],
            None,
            None,
            None,
            None,
            1,
        ),
        (
            True,
            None,
            None,
            [(None, [2.5, None])],
            {},
            str(10**40),
            ["1", "x", "[2]"],
            "b",
            None,
        ),
    ]
