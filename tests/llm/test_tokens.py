import hashlib
import json
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tablewright.llm import bpe
from tablewright.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER, bpe_round_trip
from tablewright.llm.memo import CachedWordEncoder
from tablewright.llm.ragged import Ragged
from tablewright.llm.tokens import build_encoder, read_tokenizer, token_ids
from tests.llm.corpus import EDGE_CASE_TEXTS, load_document_texts, prose
from tests.support import assert_same_rows, data_dir

FRAGMENTS = [
    *" \n\t'.,!1aA",
    "  ",
    "s",
    "re",
    "ll",
    "the",
    "é",
    "\N{NO-BREAK SPACE}",
    "漢",
    "<|endoftext|>",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=25).map(
        "".join
    ),
    max_size=6,
)


@pytest.fixture(scope="module")
def codec():
    return bpe.BytePairCodec(read_tokenizer(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(read_tokenizer(BYTE_TOKENIZER))


@pytest.fixture(
    scope="module", params=[BYTE_TOKENIZER, WORD_TOKENIZER, "with a prefix space"]
)
def encoders(request):
    """Return our encoder and the Hugging Face reference tokenizer, built from the same definition."""
    if request.param == "with a prefix space":
        config = json.loads(read_tokenizer(BYTE_TOKENIZER))
        config["pre_tokenizer"]["add_prefix_space"] = True
        tokenizer_json = json.dumps(config)
    else:
        tokenizer_json = read_tokenizer(request.param)
    return build_encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def to_ragged(texts):
    return Ragged.from_binary(pa.array(texts, pa.string()))


def ragged_to_lists(ragged):
    return [
        ragged.values[start:end].tolist()
        for start, end in zip(ragged.offsets, ragged.offsets[1:], strict=False)
    ]


def encode_with_reference_tokenizer(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(database=None, deadline=None, max_examples=200)
@given(TEXTS_STRATEGY)
def test_encoder_matches_reference_on_arbitrary_texts(encoders, texts):
    assert ragged_to_lists(
        encoders[0](to_ragged(texts))
    ) == encode_with_reference_tokenizer(encoders[1], texts)


def test_encoder_matches_reference_on_edge_case_long_and_corpus_texts(encoders):
    rng = random.Random(0)
    long_word = "".join(rng.choices("abcdeé", k=20_000))
    random_unicode = "".join(
        map(chr, rng.choices([*range(0xD800), *range(0xE000, 0x33000)], k=9000))
    )
    latin = " ".join(
        f"{chr(code_point)} a{chr(code_point)}b" for code_point in range(0x180)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        long_word,
        random_unicode,
        latin,
        *("=" * n for n in range(300)),
        *load_document_texts().values(),
    ]
    assert ragged_to_lists(
        encoders[0](to_ragged(texts))
    ) == encode_with_reference_tokenizer(encoders[1], texts)


def test_verification_accepts_exactly_the_correct_speculative_encodings(codec, library):
    words = sorted(
        {f" {word}" for word in prose(1, 3000).split()}
        | {"a" * n for n in range(1, 40)}
    )
    candidates, accepted = codec.speculate(to_ragged(words))
    is_correct = [
        actual == expected
        for actual, expected in zip(
            ragged_to_lists(candidates),
            encode_with_reference_tokenizer(library, words),
            strict=True,
        )
    ]
    assert accepted.tolist() == is_correct and 0 < accepted.mean() < 1


def test_decode_matches_reference_on_arbitrary_ids(codec, library):
    ids = (
        np.random.default_rng(0)
        .choice([*range(300), 50256, 50257, 2**32 - 1], 5000)
        .astype("<u4")
    )
    sequences = Ragged(ids, np.arange(0, 5001, 10))
    assert codec.decode(sequences).to_pylist() == library.decode_batch(
        ragged_to_lists(sequences), skip_special_tokens=False
    )


def test_cache_eviction_does_not_change_results():
    encoder = CachedWordEncoder(Ragged.from_binary, capacity=20)
    for seed in range(5):
        texts = to_ragged([prose(seed, 50), "", prose(0, 50)])
        is_word_start = texts.values == ord(" ")
        is_word_start[texts.offsets[:-1]] = True
        assert ragged_to_lists(encoder.encode(texts, is_word_start)) == ragged_to_lists(
            texts
        )


def test_column_encoding_and_decoding_match_reference(table, library):
    tokenizer_json = read_tokenizer(BYTE_TOKENIZER)
    invalid_utf8_df = table("raw binary", [b"a\xffb"]).select(col("raw").cast("string"))
    docs_df = (
        table("ids string", EDGE_CASE_TEXTS * 2).union(invalid_utf8_df).coalesce(1)
    )
    encoded_col = bpe.encode("ids", tokenizer_json)
    result_df = docs_df.select(
        encoded_col,
        token_ids("ids", tokenizer_json),
        bpe.decode(encoded_col, tokenizer_json),
    )
    texts = [text or "" for text in EDGE_CASE_TEXTS * 2] + [
        "a\N{REPLACEMENT CHARACTER}b"
    ]
    expected_ids = [
        np.array(ids, "<u4").tobytes()
        for ids in encode_with_reference_tokenizer(library, texts)
    ]
    assert_same_rows(result_df, zip(expected_ids, expected_ids, texts, strict=True))
    assert (
        table("text string", [])
        .select(bpe.encode_and_decode("text", tokenizer_json))
        .collect()
        == []
    )


def test_bpe_round_trip_matches_reference(spark, library):
    texts = load_document_texts()
    expected = [
        (
            id_,
            len(ids),
            hashlib.sha256(np.array(ids, "<u4")).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for (id_, text), ids in zip(
            texts.items(),
            encode_with_reference_tokenizer(library, texts.values()),
            strict=True,
        )
    ]
    assert_same_rows(bpe_round_trip(spark, data_dir("sf0.001")), expected)


def test_bpe_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode("text", read_tokenizer(WORD_TOKENIZER))
