"""Tests that jobs avoid redundant word vector lookups."""

import pytest

from tablewright.ml.word_vectors import MeanWordVector
from tablewright.plans.documents.language import text_outcome_predictions
from tablewright.plans.postings.fraud import fraud_model_grid
from tablewright.runtime.reporting import skip_report
from tests.support import get_physical_plan

# Synthetic texts on two topics with disjoint vocabularies.
TEXTS = ["oven flour sugar butter cake", "goal match team score league"] * 100


@pytest.fixture
def lookups(monkeypatch):
    """Record the input row count of each MeanWordVector.transform call."""
    counts, transform = [], MeanWordVector.transform
    monkeypatch.setattr(
        MeanWordVector,
        "transform",
        lambda self, df: counts.append(df.count()) or transform(self, df),
    )
    return counts


def test_documents_are_embedded_once_for_scaling_training_and_scoring(
    spark, table, tmp_path, lookups
):
    documents = [
        (doc_id, text, "fr" if doc_id % 2 else "en")
        for doc_id, text in enumerate(TEXTS)
    ]
    table("doc_id long, text string, lang string", documents).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result = text_outcome_predictions(spark, str(tmp_path))
    assert lookups == [len(TEXTS)] and "Broadcast" not in get_physical_plan(result)
    assert result.where("predicted = actual").count() == len(TEXTS)


def test_only_postings_used_for_training_or_scoring_are_embedded(
    spark, table, tmp_path, lookups
):
    postings = table("job_id long, description string", list(enumerate(TEXTS)))
    postings.selectExpr("*", "string(job_id % 2) AS fraudulent").write.parquet(
        f"{tmp_path}/job_postings.parquet"
    )
    result = fraud_model_grid(
        spark, str(tmp_path), models=["decision_tree"], report=skip_report
    ).toPandas()
    train_count, test_count = lookups
    assert set(result.tp + result.tn) == {
        test_count
    } and train_count + test_count < len(TEXTS)
    assert set(result.used_rows) == {len(TEXTS)}
