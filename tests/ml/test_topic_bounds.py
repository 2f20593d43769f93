"""Tests comparing LDA log-likelihood bounds with Spark's implementation on synthetic documents."""

import random

import pytest
from pyspark.ml.clustering import LDA, LDAModel

from tablewright.ml import topic_bounds
from tablewright.ml.topics import corpus_of

_rng = random.Random(5)
TEXTS = [
    [f"w{_rng.randrange(20) + 15 * (doc_id % 3)}" for _ in range(doc_id % 40)]
    for doc_id in range(120)
]


@pytest.mark.parametrize(
    "texts", [TEXTS, [["oven", "cake", "oven"]]], ids=["many", "one"]
)
def test_bounds_match_spark_without_calling_log_likelihood(table, monkeypatch, texts):
    monkeypatch.setattr(topic_bounds, "_WEIGHTS_PER_PASS", 1_000)
    monkeypatch.setattr(topic_bounds, "_PAIRS_AT_ONCE", 2_000)
    with corpus_of(
        table("id int, words array<string>", list(enumerate(texts))), "id"
    ) as corpus:
        fitted_models = [corpus.fit(k, iterations=5) for k in (2, 5, 9)]
        expected = pytest.approx(
            [fitted.model.logLikelihood(corpus.rows) for fitted in fitted_models],
            rel=1e-8,
        )
        monkeypatch.setattr(
            LDA, "fit", lambda *_: pytest.fail("fitted one number of topics alone")
        )
        monkeypatch.setattr(
            LDAModel,
            "logLikelihood",
            lambda *_: pytest.fail("weighed all words for every text"),
        )
        for bounds_df in (
            corpus.sweep([2, 5, 9], iterations=5),
            corpus.bounds(*fitted_models),
        ):
            assert [row.log_likelihood for row in bounds_df.collect()] == expected
