"""Tests for file ingestion jobs, using synthetic input files."""

from tablewright.plans.ingest import files
from tablewright.sources.parquet import read_parquet
from tests.support import assert_same_rows


def test_large_csv_is_split_across_tasks(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", "4096")
    (tmp_path / "in.csv").write_text(
        "id\n" + "".join(f"{number}\n" for number in range(3_000))
    )
    checks_df = files.validate_csv(
        spark, f"{tmp_path}/in.csv", f"{tmp_path}/out", multiline=False
    )
    assert (
        checks_df.first().row_count == 3_000
        and len(list((tmp_path / "out").rglob("part-*"))) > 2
    )


def test_nested_json_is_profiled_at_every_depth(spark, tmp_path):
    lines = [
        '{"room": {"code": "04"}, "grid": [[1, 1], [], null]}',
        '{"room": {}, "grid": [[7]], "never": null}',
    ]
    (tmp_path / "in.json").write_text("\n".join(lines))
    assert_same_rows(
        files.profile_nested_json(spark, f"{tmp_path}/in.json", f"{tmp_path}/out"),
        [
            ("room", "object", 2, None, None),
            ("room.code", "text", 1, 1, None),
            ("grid", "list", 2, None, None),
            ("grid[]", "list", 3, None, None),
            ("grid[][]", "integer", 3, 2, 7),
        ],
    )


def test_stores_all_seasons_and_summarizes_subset(spark, tmp_path, reports):
    input_path = tmp_path / "in.csv"
    input_path.write_text(
        "channel_title,season,views\na,2010,4\na,2010,12.0\nb,2010,+8\nc,2015,1\nd,soon,2\n"
    )
    for _ in range(2):
        summary_df = files.store_by_season(
            spark, str(input_path), f"{tmp_path}/out", report=reports
        )
    assert_same_rows(summary_df, [(2010, 3, 2, 6.0, 8**0.5, 4, 8)])
    assert (
        read_parquet(spark, f"{tmp_path}/out/plain").count()
        == reports["stored_seasons"].row_count.sum()
        == 5
    )


def test_consolidates_selected_batches(spark, table, tmp_path):
    for name, rows in {
        "b1": [("01", 1), ("", 2)],
        "b2": [("1", None), (None, 8)],
        "b3": [("01", 16)],
    }.items():
        table("gender string, income int", rows).write.parquet(f"{tmp_path}/in/{name}")
    totals_df = files.consolidate_batches(
        spark, f"{tmp_path}/in", f"{tmp_path}/out", chosen=["b1", "b2"]
    )
    common_rows = [
        (selection, *row)
        for selection in ("all", "listed")
        for row in (("1", 1, None), (None, 2, 10))
    ]
    assert_same_rows(
        totals_df, [("all", "01", 2, 17), ("listed", "01", 1, 1), *common_rows]
    )


def test_catalog_tables_are_queryable_by_name(spark, tmp_path):
    (tmp_path / "lecture_halls.csv").write_text('code,name\n1,"Hall,\nnorth"\n')
    assert_same_rows(
        files.load_catalog(spark, str(tmp_path)), [("lecture_halls", 1, 2)]
    )
    assert spark.sql("SELECT name FROM lecture_halls").first().name == "Hall,\nnorth"


def test_json_conversion_flags_malformed_lines(spark, tmp_path):
    (tmp_path / "in.json").write_text(
        '{"day": "2020-01-31"}\n{"day": "never"}\n{"day": "20\n'
    )
    profile_df = files.convert_json(
        spark, f"{tmp_path}/in.json", f"{tmp_path}/out", schema="day date"
    )
    assert_same_rows(profile_df, [("day", 1, 50.0, 1, 50.0)])
    assert read_parquet(spark, f"{tmp_path}/out").filter("NOT parsed").count() == 1
