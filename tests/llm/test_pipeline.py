import shutil

import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from tablewright.llm.jobs import WORD_TOKENIZER
from tablewright.llm.tokens import read_tokenizer
from tablewright.runtime.workspace import materialize
from tablewright.sources.tables import load_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    reference_duplicate_groups,
    reference_span_dedup,
    prose,
)
from tests.support import data_dir, read_pandas

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run_stages(spark, docs_df):
    """Yield each stage's output. Uses sf0.1 labels, as smaller scales have too few toxic texts in most languages."""
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, data_dir("sf0.1")), name)
        yield docs_df


def test_each_stage_processes_previous_stage_output(spark):
    docs_df = load_table(spark, data_dir("sf0.01"), "documents")
    *stage_dfs, chunks_df = run_stages(spark, docs_df)
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    filtered, deduplicated, trimmed = (
        dict(df.select("doc_id", "text").collect()) for df in stage_dfs
    )

    labels_pdf = read_pandas(data_dir("sf0.01"), "labels")
    retention_rates = labels_pdf.doc_id.isin(filtered).groupby(labels_pdf.toxic).mean()
    assert retention_rates[0] > 0.98 and retention_rates[1] < 0.15
    assert deduplicated == {
        id_: filtered[id_] for id_ in reference_duplicate_groups(filtered).values()
    }
    for id_, (spans, retained_bytes) in reference_span_dedup(deduplicated, 100).items():
        assert (
            0
            <= len(trimmed.get(id_, "").encode()) - len(retained_bytes)
            <= 6 * len(spans)
        )
        assert spans or trimmed[id_] == deduplicated[id_]
    assert stage_dfs[-1].where("n_chars != length(text)").isEmpty()

    tokenizer = Tokenizer.from_str(read_tokenizer(WORD_TOKENIZER))
    packed_ids = (
        chunks_df.toPandas().sort_values("start").groupby("doc_id").ids.agg(b"".join)
    )
    assert {
        id_: np.frombuffer(ids, "<u4").tolist() for id_, ids in packed_ids.items()
    } == {
        id_: [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for id_, text in trimmed.items()
    }


def test_stages_handle_edge_case_rows_and_extra_columns(spark, table):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *enumerate(EDGE_CASE_TEXTS),
        (None, "without an id"),
        (50, prose(0, 30_000)),
    ]
    docs_df = table(DOCS_SCHEMA, [(*row, None, None, None) for row in rows])
    docs_df = docs_df.withColumns(
        {name: lit(name) for name in ("score", "fingerprint", "kept", "length", "row")}
    )
    *stage_dfs, chunks_df = run_stages(spark, docs_df)
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    assert [df.count() for df in stage_dfs] == [
        len(rows),
        len(EDGE_CASE_TEXTS) - 1,
        len(EDGE_CASE_TEXTS) - 1,
    ]
    assert chunks_df.where("start = 0").count() == len(EDGE_CASE_TEXTS) - 1


@pytest.mark.parametrize("rows", [[], [(1, "one text", "en", "web", 8)]])
def test_end_to_end_on_empty_and_single_row_input(spark, table, tmp_path, rows):
    table(DOCS_SCHEMA, rows).write.parquet(str(tmp_path / "documents.parquet"))
    shutil.copy(f"{data_dir('sf0.001')}/labels.parquet", tmp_path)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(rows)
