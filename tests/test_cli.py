"""Tests for the command-line interface."""

import pytest

from tablewright.cli import main
from tablewright.jobs import discover_jobs
from tablewright.sources.parquet import read_parquet
from tests.support import data_dir


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())


def test_passes_options_to_job_and_saves_reports(spark, tmp_path):
    main(
        [
            "subject_facility_pivot",
            data_dir("sf0.01"),
            "--facilities",
            "0469",
            "0140",
            "--save-to",
            str(tmp_path),
        ]
    )
    pivot_df = read_parquet(spark, f"{tmp_path}/cross_table")
    assert pivot_df.columns == ["subject_name", "0140", "0469"]
    assert read_parquet(spark, f"{tmp_path}/result").count() == 2 * pivot_df.count()


def test_table_option_accepts_csv_file(spark, tmp_path, capsys):
    header = "mix_id,cement,slag,flyash,water,superplasticizer,coarseaggregate,fineaggregate,age"
    (tmp_path / "mixes.csv").write_text(f"{header}\n0,300,0,0,170,2.5,1000,700,28\n")
    main(
        [
            "concrete_estimates",
            data_dir("sf0.001"),
            "--entered",
            f"{tmp_path}/mixes.csv",
            "--preview",
            "200",
        ]
    )
    assert "entered|" in capsys.readouterr().out
