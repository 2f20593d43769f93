"""Tests that streaming output matches batch output regardless of file arrival order or job restarts."""

import shutil

import pytest
from pyspark.errors import StreamingQueryException

from tablewright.ml.storage import load_model, save_model
from tablewright.ml.text import hashed_counts
from tablewright.plans.postings.fraud import fraud_model_release, fraud_review_queue
from tablewright.plans.videos.cleaning import video_clean
from tablewright.sources.tables import load_table
from tablewright.streaming.postings import flag_postings, score_postings
from tablewright.streaming.videos import ingest_videos
from tests import brute_force
from tests.support import assert_same_rows, data_dir


def write_parquet_files(df, output_dir, num_files):
    df.repartition(num_files).write.parquet(str(output_dir))
    return sorted(output_dir.glob("*.parquet"))


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "in").mkdir()
    return tmp_path / "in"


def test_videos_are_ingested_exactly_once_after_crash(spark, tmp_path, inbox):
    def run_ingestion():
        return ingest_videos(spark, str(inbox), f"{tmp_path}/out", files_per_batch=2)

    source_dir = data_dir("sf0.001")
    *initial_files, late_file, file_to_corrupt = write_parquet_files(
        load_table(spark, source_dir, "trending_videos"), tmp_path / "all", 5
    )
    assert run_ingestion().isEmpty()
    for file in initial_files:
        shutil.copy(file, inbox)
    run_ingestion()

    shutil.copy(late_file, inbox)
    # Write a deliberately corrupt file to fail the query partway through a micro-batch.
    (inbox / file_to_corrupt.name).write_bytes(b"not Parquet")
    with pytest.raises(StreamingQueryException):
        run_ingestion()
    shutil.copy(file_to_corrupt, inbox)

    expected_df = (
        video_clean(spark, source_dir)
        .groupBy("trending_day")
        .agg({"*": "count", "views": "sum"})
    )
    for _ in range(2):
        assert_same_rows(
            run_ingestion(),
            expected_df.select("trending_day", "count(1)", "sum(views)"),
        )
    assert (tmp_path / "out/table/year=2015").is_dir()


def test_postings_are_scored_with_initial_model_across_restarts(spark, tmp_path, inbox):
    source_dir = data_dir("sf0.01")
    model_dir = f"{tmp_path}/model"
    postings_df = load_table(spark, source_dir, "job_postings")
    assert fraud_model_release(spark, source_dir, model_dir=model_dir).first().f1 > 0
    batch_output_df = score_postings(postings_df, load_model(spark, model_dir))

    for file in write_parquet_files(postings_df, tmp_path / "all", 2):
        shutil.copy(file, inbox)
        stream_output_df = flag_postings(
            spark, str(inbox), f"{tmp_path}/out", model_dir
        )
        save_model(spark, hashed_counts().pipeline(), model_dir)

    assert_same_rows(stream_output_df, batch_output_df)
    queue_df = fraud_review_queue(spark, source_dir)
    assert_same_rows(
        stream_output_df.where("scored").drop("scored"),
        queue_df.select("job_id", "p_fraud", "flagged"),
    )
    scores = stream_output_df.join(postings_df, "job_id").toPandas()
    assert scores.scored.equals(scores.description.notna()) and scores.scored.equals(
        scores.p_fraud.notna()
    )
    labelled = scores[scores.scored & scores.fraudulent.isin(["0", "1"])]
    assert brute_force.auc(labelled.fraudulent == "1", labelled.p_fraud) >= 0.7
