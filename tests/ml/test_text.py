"""Tests for term weights, word vectors and topic models on a synthetic corpus of two topics with disjoint vocabularies."""

import math
import random
from collections import Counter

import pytest

from tablewright.functions.words import UNICODE_LETTERS
from tablewright.ml import topics, word_vectors
from tablewright.ml.categories import Classes
from tablewright.ml.storage import load_model, save_model
from tablewright.ml.terms import Vocabulary, term_counts
from tablewright.ml.text import (
    fit_scaled_word_vectors,
    build_text_encoder,
    build_word_tokenizer,
)
from tablewright.runtime.bounds import MODEL_MEMORY_CONF_KEY, ModelTooLargeError
from tests import brute_force
from tests.support import assert_same_rows, get_physical_plan

TOPIC_WORDS = (
    ["oven", "flour", "sugar", "butter", "cake"],
    ["goal", "match", "team", "score", "league"],
)
SCHEMA = "id int, words array<string>"

_rng = random.Random(8)
TEXTS = [
    [*_rng.choices(TOPIC_WORDS[doc_id % 2], k=30), f"once{doc_id}"]
    for doc_id in range(300)
]


@pytest.fixture
def texts(table):
    return table(SCHEMA, list(enumerate(TEXTS)))


def test_saved_encoder_tokenizes_text_and_indexes_labels(spark, table, tmp_path):
    encoder = build_text_encoder(
        build_word_tokenizer("text", UNICODE_LETTERS, ["le"]),
        Classes("lang", ("en", "fr")),
    )
    reloaded = load_model(spark, save_model(spark, encoder, str(tmp_path)))
    encoded_df = reloaded.transform(
        table("text string, lang string", [("Le café, 2 thés", "fr"), (None, "de")])
    )
    assert_same_rows(
        encoded_df.select("words", "label"), [(["café", "thés"], 1.0), ([], 2.0)]
    )


def test_terms_are_counted_without_a_shuffle(texts):
    counts_df = term_counts(texts, "id")
    assert_same_rows(
        counts_df,
        [
            (key, *pair)
            for key, words in enumerate(TEXTS)
            for pair in Counter(words).items()
        ],
    )
    assert "Exchange" not in get_physical_plan(counts_df)


def test_fitted_vocabulary_computes_tf_idf_for_new_documents(table):
    train_df = table(SCHEMA, [(1, ["a", "a", "b"]), (2, ["a"]), (3, [])])
    vocabulary = Vocabulary.fit(term_counts(train_df, "id"), texts=3)
    weights_df = vocabulary.weigh(
        term_counts(table(SCHEMA, [(9, ["a", "new", "a"])]), "id")
    )
    assert_same_rows(
        weights_df, [(9, "a", 2, 2, 2 * math.log(4 / 3)), (9, "new", 1, 0, math.log(4))]
    )


def test_word_vectors_include_rare_words(texts):
    model = word_vectors.fit_word_vectors(texts, "id", size=2)[-1]
    assert {row.word for row in model.getVectors().collect()} == {
        word for text in TEXTS for word in text
    }


def test_raises_when_vocabulary_exceeds_memory_limit(texts, setting):
    setting(MODEL_MEMORY_CONF_KEY, "0.1")
    with pytest.raises(ModelTooLargeError, match="310 distinct words"):
        word_vectors.fit_word_vectors(texts, "id", size=2)
    with topics.corpus_of(texts, "id") as corpus, pytest.raises(
        ModelTooLargeError, match=MODEL_MEMORY_CONF_KEY
    ):
        corpus.fit(50)


def test_word_vectors_separate_topics(spark, table, texts, tmp_path):
    preparation = fit_scaled_word_vectors(texts, "id", size=3)
    vectors = preparation.as_columns(texts, keep=["id"]).toPandas().set_index("id")
    assert vectors.min().tolist() == [
        0
    ] * 3 and vectors.max().tolist() == pytest.approx([1] * 3)
    within_dist, between_dist = brute_force.within_and_between_means(
        brute_force.squared_distances(vectors, vectors), vectors.index % 2
    )
    assert within_dist < between_dist / 4

    reloaded = load_model(
        spark, save_model(spark, preparation.pipeline(), str(tmp_path))
    )
    test_df = table(
        SCHEMA, [(0, TEXTS[0][::-1]), (1, []), (2, ["unknown"]), (3, ["once7"])]
    )
    actual = {
        row.id: row.features.toArray().tolist()
        for row in reloaded.transform(test_df).collect()
    }
    assert actual[0] == vectors.loc[0].tolist()
    assert actual[1] == actual[2] != actual[3]


def test_empty_documents_scale_to_midpoint(table):
    docs_df = table(SCHEMA, [(1, []), (2, [])])
    assert_same_rows(
        fit_scaled_word_vectors(docs_df, "id", size=2).as_columns(docs_df),
        [(0.5, 0.5)] * 2,
    )


def test_lda_recovers_synthetic_topics(spark, texts):
    with topics.corpus_of(texts, "id") as corpus:
        assert (corpus.texts, corpus.tokens, corpus.vocabulary) == (300, 9_300, 310)
        assert (
            sum(row.features.norm(1) for row in corpus.rows.collect()) == corpus.tokens
        )
        assert set(corpus.terms) == {word for text in TEXTS for word in text}
        fitted = corpus.fit(2)
        bounds = corpus.bounds(fitted).first()
        assert bounds.log_perplexity == pytest.approx(
            fitted.model.logPerplexity(corpus.rows)
        )
    terms = fitted.top_terms(spark, 5).toPandas()
    assert set(terms.groupby("topic").term.agg(frozenset)) == set(
        map(frozenset, TOPIC_WORDS)
    )
    assert fitted.assign(texts).selectExpr("id % 2 = topic").distinct().count() == 1


def test_sharded_training_supports_vocabulary_above_memory_limit(
    table, setting, monkeypatch
):
    monkeypatch.setattr(word_vectors, "TOKENS_PER_SHARD", 6_000)
    monkeypatch.setattr(word_vectors, "COMMON_BYTES", 4_000)
    setting(MODEL_MEMORY_CONF_KEY, "0.6")
    rows = [
        (n, [*words, f"first{n}", f"second{n}", f"third{n}"])
        for n, words in enumerate(TEXTS * 4)
    ]
    docs_df = table(SCHEMA, rows)
    preparation = fit_scaled_word_vectors(docs_df, "id", size=3)
    embeddings = {
        row.word: row.vector for row in preparation.stages[0].getVectors().collect()
    }
    assert set(embeddings) == {word for _, words in rows for word in words}
    vectors = preparation.as_columns(docs_df, keep=["id"]).toPandas().set_index("id")
    within_dist, between_dist = brute_force.within_and_between_means(
        brute_force.squared_distances(vectors, vectors), vectors.index % 2
    )
    assert within_dist < between_dist / 4

    (refitted_model,) = word_vectors.fit_word_vectors(
        docs_df.repartition(5), "id", size=3
    )
    assert {
        row.word: row.vector for row in refitted_model.getVectors().collect()
    } == embeddings
    test_df = table(SCHEMA, [(None, ["oven", "first7", "unknown", "oven"])] * 2)
    expected = (2 * embeddings["oven"] + embeddings["first7"]) / 4
    assert [row.mean_vector for row in refitted_model.transform(test_df).collect()] == [
        expected
    ] * 2


def test_sharded_training_supports_disjoint_vocabularies(table, monkeypatch):
    monkeypatch.setattr(word_vectors, "TOKENS_PER_SHARD", 4)
    for num_docs, doc_length in ((20, 1), (1, 40)):
        rows = [
            (n, [f"word{n}-{position}" for position in range(doc_length)])
            for n in range(num_docs)
        ]
        (model,) = word_vectors.fit_word_vectors(table(SCHEMA, rows), "id", size=2)
        assert model.getVectors().count() == num_docs * doc_length
