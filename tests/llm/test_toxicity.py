import random
import zlib

import pytest
from pyspark.sql.functions import lit

from tablewright.llm.jobs import train_toxicity_model, toxicity_scores
from tablewright.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, prose
from tests.support import data_dir, read_pandas

DOCS = "doc_id long, text string"
LABELS = "doc_id long, toxic int"
# Made-up words used in place of real insults.
INSULTS = ["grobnik", "zarf", "quixle", "vumpy"]


def insulting(seed, words):
    rng = random.Random(seed)
    clean_words = prose(seed, words).split()
    return " ".join(
        rng.choice(INSULTS) if i % 25 == 7 else word
        for i, word in enumerate(clean_words)
    )


@pytest.mark.parametrize("scale, least_f1", [("sf0.01", 0.8), ("sf0.1", 0.95)])
def test_held_out_f1_and_auc_meet_threshold(spark, scale, least_f1):
    scores_pdf = toxicity_scores(spark, data_dir(scale)).toPandas()
    assert len(scores_pdf) == len(read_pandas(data_dir(scale), "documents"))
    assert scores_pdf.held_out.tolist() == [
        zlib.crc32(str(id_).encode()) % 5 == 0 for id_ in scores_pdf.doc_id
    ]
    assert (
        scores_pdf.score.between(0, 1).all()
        and (scores_pdf.predicted == (scores_pdf.score >= 0.5)).all()
    )
    eval_pdf = scores_pdf[scores_pdf.held_out].merge(
        read_pandas(data_dir(scale), "labels")
    )
    assert (
        2
        * (eval_pdf.predicted & eval_pdf.toxic).sum()
        / (eval_pdf.predicted.sum() + eval_pdf.toxic.sum())
        >= least_f1
    )
    assert brute_force.auc(eval_pdf.toxic == 1, eval_pdf.score) >= least_f1


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    labels_pdf = read_pandas(data_dir("sf0.01"), "labels")
    held_out = [zlib.crc32(str(id_).encode()) % 5 == 0 for id_ in labels_pdf.doc_id]
    labels_pdf.assign(
        toxic=labels_pdf.toxic.mask(held_out, 1 - labels_pdf.toxic)
    ).to_parquet(tmp_path / "labels.parquet")
    read_pandas(data_dir("sf0.01"), "documents")[::-1].to_parquet(
        tmp_path / "documents.parquet"
    )
    assert train_toxicity_model(spark, str(tmp_path)) == train_toxicity_model(
        spark, data_dir("sf0.01")
    )


def test_handles_edge_case_rows_and_detects_insults_at_end_of_long_text(table):
    train_rows = [
        (seed, (insulting if seed % 4 == 0 else prose)(seed, 100 + seed))
        for seed in range(200)
    ]
    labels = [(seed, int(seed % 4 == 0)) for seed in range(200)] + [
        (None, 1),
        (1, None),
        (2, 7),
        (4, 0),
        (900, 1),
    ]
    model = fit_toxicity(
        table(DOCS, [*train_rows, *train_rows[:9], (900, None), (None, "x")]),
        table(LABELS, labels),
    )
    toxic_texts = [
        insulting(1000, 150).upper(),
        prose(1001, 20_000) + " zarf, vumpy!" * 600,
    ]
    clean_texts = [
        *EDGE_CASE_TEXTS,
        prose(1002, 150),
        prose(1002, 150),
        prose(1003, 20_000),
    ]
    docs_df = table("text string", toxic_texts + clean_texts).withColumn(
        "score", lit("old")
    )
    scored_rows = score_toxicity(docs_df, model).collect()
    assert [row.predicted for row in scored_rows] == [1] * len(toxic_texts) + [0] * len(
        clean_texts
    )
    assert {row.score for row in scored_rows if not row.text} == {0.0}
    assert [tuple(row) for row in drop_toxic(docs_df, model).collect()] == [
        (text, "old") for text in clean_texts
    ]


def test_stemming_detects_unseen_inflections_of_insults(table):
    def make_inflected_text(seed):
        return " ".join(
            f"{word}ish{seed}" if word in INSULTS else word
            for word in insulting(seed, 200).split()
        )

    train_rows = [
        (seed, prose(seed, 200) if seed % 4 else make_inflected_text(seed))
        for seed in range(120)
    ]
    model = fit_toxicity(
        table(DOCS, train_rows),
        table(LABELS, [(seed, int(seed % 4 == 0)) for seed in range(120)]),
    )
    docs_df = table(
        "text string", [make_inflected_text(1000), prose(1000, 200), *EDGE_CASE_TEXTS]
    )
    assert model.stem_letters
    assert [row.predicted for row in score_toxicity(docs_df, model).collect()] == [
        1,
        0,
    ] + [0] * len(EDGE_CASE_TEXTS)


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 0)]])
def test_score_is_zero_when_training_labels_lack_a_class(table, labels):
    docs_df = table(DOCS, [(1, insulting(1, 100))])
    model = fit_toxicity(docs_df, table(LABELS, labels))
    assert score_toxicity(docs_df, model).first().score == 0
    assert score_toxicity(table(DOCS, []), model).collect() == []
