"""Tests for the text processing jobs on documents, job postings and recipes."""

import json
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import HashingTF

from tablewright.functions.words import english_stop_words
from tablewright.plans.documents import language, vectors
from tablewright.plans.postings import fraud, text
from tablewright.plans.recipes import topics
from tests import brute_force
from tests.support import assert_same_rows, read_pandas


def words_of(prose):
    return [
        word
        for word in map(str.lower, re.findall("[A-Za-z]+", prose))
        if word not in english_stop_words()
    ]


@pytest.fixture(scope="module")
def recipes(spark, data):
    words_by_line = {}
    for line_no, line in read_pandas(data, "recipe_lines").to_numpy():
        try:
            words_by_line[line_no] = words_of(json.loads(line).get("Description") or "")
        except json.JSONDecodeError:
            continue
    return {line_no: words for line_no, words in words_by_line.items() if words}


def test_document_vectors_cluster_by_language(spark, data):
    result = (
        vectors.document_word_vectors(spark, data)
        .toPandas()
        .merge(read_pandas(data, "documents"), how="right")
    )
    embeddings = result[["v0", "v1", "v2"]]
    np.testing.assert_allclose(
        embeddings.agg(["min", "max", "count"]).T, [[0, 1, len(result)]] * 3
    )
    within, between = brute_force.within_and_between_means(
        brute_force.squared_distances(embeddings, embeddings) ** 0.5, result.lang
    )
    assert within < between


def test_detects_english_in_held_out_documents(spark, data):
    result = (
        language.text_outcome_predictions(spark, data)
        .toPandas()
        .merge(read_pandas(data, "documents"))
    )
    assert (result.predicted == result.actual)[result.held_out].mean() > 0.9
    assert result.confirmed.equals(
        result.held_out & result.predicted & (result.lang == "en")
    )
    assert result.groupby("text").predicted.nunique().max() == 1


@pytest.mark.slow
def test_text_representations_are_evaluated_on_same_split(spark, data, reports):
    result = language.text_model_grid(spark, data, report=reports).toPandas()
    assert (
        len(result) == result.accuracy.count() == 24 and result.test_rows.nunique() == 1
    )
    baseline = 100 * reports["labels"].row_count.max() / result.used_rows[0]
    # Naive Bayes expects count features, so allow lower accuracy on the scaled 3-dimensional embeddings.
    is_nb_embedding = (result.model == "naive_bayes") & (
        result.representation == "word_vectors"
    )
    assert (
        result.accuracy[~is_nb_embedding].min() > baseline
        and result.accuracy[is_nb_embedding].min() > baseline - 10
    )


@pytest.mark.slow
def test_detects_fraud_and_undersamples_only_training_rows(spark, data, reports):
    result = fraud.fraud_model_grid(
        spark, data, models=["logistic", "naive_bayes"], report=reports
    ).toPandas()
    np.testing.assert_allclose(
        result.f1, 2 * result.tp / (2 * result.tp + result.fp + result.fn)
    )
    assert len(result) == 6 and result.f1.max() >= 0.3
    valid, sampled = (
        reports[name].set_index("fraudulent").row_count
        for name in ("labels_valid", "labels_undersampled")
    )
    assert set(result.tp + result.fn) == {valid["1"] - sampled["1"]}
    assert sampled["0"] == pytest.approx(
        0.4 * (valid["0"] - result.fp[0] - result.tn[0]), rel=0.15
    )


def test_review_queue_is_ranked_by_fraud_probability(spark, data, reports):
    queue = fraud.fraud_review_queue(spark, data, report=reports).toPandas()
    description_count = read_pandas(data, "job_postings").description.count()
    ranked = queue.sort_values(["p_fraud", "job_id"], ascending=[False, True])
    assert ranked.review_rank.tolist() == list(range(1, description_count + 1))
    unlabelled = queue[queue.actual.isna()]
    held_out = queue[queue.held_out].dropna()
    assert unlabelled.held_out.all() and reports[
        "invalid_labels"
    ].row_count.sum() == len(unlabelled)
    assert brute_force.auc(held_out.actual, held_out.p_fraud) >= 0.7
    tp = (held_out.flagged * held_out.actual).sum()
    assert reports["held_out_f1"].f1[0] == pytest.approx(
        2 * tp / (held_out.flagged.sum() + held_out.actual.sum())
    )


def test_undersampling_keeps_all_fraudulent_rows(spark, data, reports):
    after = (
        fraud.posting_undersample(spark, data, report=reports)
        .toPandas()
        .fraudulent.value_counts()
        .to_dict()
    )
    before = reports["labels_before"].set_index("fraudulent").row_count
    assert after == {
        "1": before["1"],
        "0": pytest.approx(0.4 * before["0"], abs=2 * before["0"] ** 0.5),
    }


def test_hashed_term_vectors_match_reference_tf_idf(spark, rough):
    descriptions = (
        read_pandas(rough, "job_postings")
        .set_index("job_id")
        .description.dropna()
        .map(words_of)
    )
    hasher = HashingTF(numFeatures=20, inputCol="words", outputCol="vector")
    vocabulary_df = spark.createDataFrame(
        [([word],) for word in set(descriptions.sum())], "words array<string>"
    )
    bucket_by_word = {
        row.words[0]: int(row.vector.indices[0])
        for row in hasher.transform(vocabulary_df).collect()
    }
    counts = {
        job_id: Counter(map(bucket_by_word.get, words))
        for job_id, words in descriptions.items()
    }
    idf = [
        float(np.log((len(counts) + 1) / (sum(b in tf for tf in counts.values()) + 1)))
        for b in range(20)
    ]
    expected = [
        (job_id, b, tf.total(), tf[b], tf[b] * idf[b])
        for job_id, tf in counts.items()
        for b in range(20)
    ]
    assert_same_rows(text.hashed_term_vectors(spark, rough), expected)


def test_top_topic_terms_are_mostly_frequent_words(spark, data, recipes, reports):
    word_counts = Counter(word for words in recipes.values() for word in words)
    terms = topics.recipe_topic_terms(spark, data, report=reports).toPandas()
    assert (len(terms), set(terms.recipes), set(terms.vocabulary)) == (
        20,
        {len(recipes)},
        {len(word_counts)},
    )
    assert (
        terms.term.nunique() >= 7
        and terms.term.isin(dict(word_counts.most_common(100))).sum() >= 15
    )
    assert terms.groupby("topic").weight.is_monotonic_decreasing.all()


def test_topic_sweep_metrics_match_final_model(spark, data, tmp_path, reports):
    lines = pd.concat([read_pandas(data, "recipe_lines")] * 3)
    lines.assign(line_no=range(len(lines))).to_parquet(
        tmp_path / "recipe_lines.parquet"
    )
    assert (
        topics.recipe_topic_terms(spark, str(tmp_path), report=reports).first().recipes
        > 1_500
    )
    sweep = topics.recipe_topic_sweep(spark, str(tmp_path), max_topics=4).toPandas()
    assert sweep.topics.tolist() == [2, 3, 4]
    np.testing.assert_allclose(sweep.tail(1), reports["bounds"])


def test_upload_tagging_uses_only_training_vocabulary(
    spark, data, recipes, table, tmp_path, reports
):
    lines = (
        read_pandas(data, "recipe_lines").set_index("line_no").json_text[list(recipes)]
    )
    dates = pd.to_datetime(
        lines.map(lambda line: json.loads(line).get("Published")),
        format="%Y-%m-%d",
        errors="coerce",
    )
    uploads = {
        line_no: recipes[line_no] for line_no in dates.index[dates.dt.year >= 2017]
    }
    vocabulary = {
        word
        for line_no, words in recipes.items()
        if line_no not in uploads
        for word in words
    }
    tags = topics.recipe_upload_tagging(
        spark, data, model_dir=str(tmp_path), report=reports
    ).toPandas()
    expected = [
        (line_no, len(words), sum(word in vocabulary for word in words))
        for line_no, words in uploads.items()
    ]
    assert_same_rows(
        tags[["line_no", "word_count", "known_count"]].to_numpy().tolist(), expected
    )
    tags = tags[tags.known_count > 0]
    np.testing.assert_allclose(tags[["p0", "p1", "p2", "p3"]].sum(axis=1), 1)
    doc_terms = (
        pd.DataFrame([dict.fromkeys(uploads[line_no], 1) for line_no in tags.line_no])
        .fillna(0)
        .to_numpy()
    )
    within, between = brute_force.within_and_between_means(
        doc_terms @ doc_terms.T, tags.topic
    )
    assert within > between and len(reports["top_terms"]) == 20

    oov_tags = topics.tag_recipes(
        table("line_no long, Description string", [(1, "zzzq"), (2, None)]),
        str(tmp_path),
    )
    assert_same_rows(oov_tags, [(1, 1, 0, *[None] * 5)])


def test_recipes_with_same_topic_share_more_words(spark, data, recipes, reports):
    tags = (
        topics.recipe_topic_tags(spark, data, report=reports)
        .toPandas()
        .set_index("line_no")
        .loc[list(recipes)]
    )
    probs = tags[["p0", "p1", "p2", "p3"]].to_numpy()
    np.testing.assert_allclose(probs.sum(axis=1), 1)
    assert (
        tags.topic == probs.argmax(axis=1)
    ).all() and tags.word_count.tolist() == list(map(len, recipes.values()))
    doc_terms = (
        pd.DataFrame([dict.fromkeys(words, 1) for words in recipes.values()])
        .fillna(0)
        .to_numpy()
    )
    within, between = brute_force.within_and_between_means(
        doc_terms @ doc_terms.T, tags.topic
    )
    assert within > between
    assert (
        reports["dropped"].total_rows - reports["dropped"].dropped_rows
    ).min() == len(recipes)
