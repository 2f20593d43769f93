import hashlib
import random
from dataclasses import astuple

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tablewright.llm.jobs import repeated_passages
from tablewright.llm.ragged import Ragged
from tablewright.llm.repeats import find_repeats, remove_repeats
from tablewright.llm.suffixes import mark_first_occurrences, segment_by_anchor
from tablewright.sources.tables import load_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    load_document_texts,
    reference_span_dedup,
    prose,
)
from tests.support import assert_same_rows, data_dir, get_physical_plan

DOCS_SCHEMA = "doc_id long, text string"


def collect_results(repeats_df):
    return {
        row.doc_id: (list(map(tuple, row.spans)), bytes(row.kept or b""))
        for row in repeats_df.collect()
    }


@settings(database=None, deadline=None)
@given(st.text("aab", max_size=150), st.integers(1, 20))
def test_radix_sort_marks_first_occurrences(text, width):
    starts = np.arange(max(0, len(text) - width + 1))
    is_first = mark_first_occurrences(
        np.frombuffer(text.encode(), np.uint8), starts, np.zeros(len(starts)), width
    )
    assert is_first.tolist() == [
        text.find(text[pos : pos + width]) == pos for pos in starts
    ]


@settings(database=None, deadline=None)
@given(st.lists(st.text("ab", max_size=120), max_size=5), st.integers(1, 60))
def test_segments_cover_each_window_once_and_equal_windows_share_an_anchor(
    texts, width
):
    texts = [*texts, *(text[:7] * 9 for text in texts)]
    positions = []
    anchors = {}
    segments = segment_by_anchor(Ragged.from_binary(pa.array(texts)), width)
    for row, start, count, anchor, may_repeat in zip(*astuple(segments), strict=True):
        positions += [(row, pos) for pos in range(start, start + count)]
        windows = {texts[row][pos : pos + width] for pos in range(start, start + count)}
        assert all(anchors.setdefault(window, anchor) == anchor for window in windows)
        assert may_repeat or len(windows) == count
    assert positions == [
        (row, pos)
        for row, text in enumerate(texts)
        for pos in range(len(text) - width + 1)
    ]


def test_repeated_passages_match_reference(spark):
    texts = load_document_texts("sf0.01")
    expected = [
        (
            id_,
            size := len(texts[id_].encode()),
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for id_, (spans, retained) in reference_span_dedup(texts, 100).items()
    ]
    assert_same_rows(repeated_passages(spark, data_dir("sf0.01")), expected)


@pytest.mark.parametrize(
    "width, max_group_windows", [(100, 2**20), (100, 150), (9, 30)]
)
def test_find_repeats_handles_overlaps_frequent_passages_and_edge_cases(
    table, width, max_group_windows
):
    rng, passage = random.Random(3), prose(0, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        prose(1, 30_000) + passage + prose(1, 500),
        passage * 4,
        "z" * 101,
    ]
    texts += [
        prose(n, 9) + passage[rng.randrange(99) :][: rng.randrange(250)] + prose(-n, 9)
        for n in range(90)
    ]
    texts_by_id = dict(zip(rng.sample(range(-50, 500), len(texts)), texts, strict=True))
    repeats_df = find_repeats(
        table(DOCS_SCHEMA, texts_by_id.items()).repartition(3),
        width=width,
        max_group_windows=max_group_windows,
    )
    assert collect_results(repeats_df) == reference_span_dedup(texts_by_id, width)


def test_matches_include_exact_width_and_never_cross_documents(table):
    repeats_df = find_repeats(
        table(
            DOCS_SCHEMA,
            [(1, "abc"), (2, "defg"), (3, "abcdef"), (4, "xdefgx"), (5, "def")],
        ),
        width=4,
    )
    assert {id_: spans for id_, (spans, _) in collect_results(repeats_df).items()} == {
        1: [],
        2: [],
        3: [],
        4: [(1, 5)],
        5: [],
    }


def test_remove_repeats_respects_utf8_boundaries_and_handles_edge_case_rows(table):
    rows = [
        (1, "éabcdé"),
        (1, "éabcdé"),
        (2, "©abcdè"),
        (2, "wxyz"),
        (None, "1wxyz2"),
        (3, "wxyz"),
        (4, None),
        (5, ""),
    ]
    docs_df = table(DOCS_SCHEMA, rows).withColumns(
        {name: lit(name) for name in ("doc", "row", "bytes", "kept", "a.b")}
    )
    deduplicated_df = remove_repeats(docs_df, width=4)
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        (1, "éabcdé"),
        (1, "éabcdé"),
        (2, "©è"),
        (2, "wxyz"),
        (None, "12"),
        (4, None),
        (5, ""),
    ]
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "kept"),
        [(*row, "kept") for row in expected],
    )


def test_find_repeats_handles_empty_input(table):
    assert find_repeats(table(DOCS_SCHEMA, [])).collect() == []


def test_text_column_is_shuffled_once(spark, no_broadcast):
    deduplicated_df = remove_repeats(
        load_table(spark, data_dir("sf0.001"), "documents")
    ).drop("n_chars")
    deduplicated_df.collect()
    final_plan = get_physical_plan(deduplicated_df).split("Initial Plan")[0]
    assert (
        sum("FileScan" in line and "text#" in line for line in final_plan.splitlines())
        == 1
    )
