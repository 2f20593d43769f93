"""Toxicity classification based on compression distance.

One Zstandard dictionary is trained on toxic text and another on non-toxic (`ordinary`) text. Each document is split
into windows, and each window is compressed with both dictionaries. The signal is the savings: how many fewer bytes
the toxic dictionary needs. A document is scored by its most toxic passage of about 500 words, so surrounding clean
text does not dilute the score.

Two steps reduce noise. Words are encoded as fixed-length hashes, so a match always covers a whole word rather than a
substring that an insult shares with harmless words. Each dictionary is also trained only on the discriminative words
of its class, since most of a toxic document is non-toxic text.

A small labelled sample covers only some inflections of an insult. If it improves cross-validated F1, each word is
followed by its stems, which count as words, so that the model generalizes to unseen inflections.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64
from xxhash import xxh3_64_digest

from tablewright.functions.names import ColumnOrName, column
from tablewright.llm.columns import map_bytes, to_valid_utf8
from tablewright.llm.ragged import Ragged, concat_ranges

# East Asian scripts have no spaces, so each of their characters counts as a word.
_WORD_PATTERN = re.compile(r"[^\W\u2e80-\ud7ff]+|\w")
# Stems are word prefixes of these lengths, which keeps stemming language-independent.
_STEM_LENGTHS = (4, 6, 8)
# Stemming doubles the cost of scoring, so it must improve F1 by this margin.
_MIN_STEMMING_F1_GAIN = 0.01
_CODE_DTYPE = "<u8"
_CODE_BYTES = 8
_WINDOW_WORDS = 32
_PASSAGE_WINDOWS = 16
# Zstandard stores a block raw unless compression saves several bytes, and skips matching near the end of a block or
# dictionary. Padding both with repeated bytes lets a single matching word affect the compressed size.
_LEAD = b"\x00" * 32
_TAIL = b"\x01" * 16
_FILLER = b"\xff" * 16
_DICTIONARY_WORDS = 2**12
# A discriminative word must exceed this frequency ratio between classes and reach a minimum log-likelihood ratio,
# which is selected from the candidates below.
_MIN_FREQUENCY_RATIO = 8
_SIGNIFICANCE_THRESHOLDS = (4.0, 10.0)
_WINDOW_THRESHOLDS = (2, 3, 4, 6, 8)
_NUM_FOLDS = 3
# Smoothing term that prevents a single word from inflating the saving rate of a very short text.
_PRIOR_WORDS = 50


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries and decision thresholds for toxicity scoring.

    `window_threshold` is the minimum number of bytes a window must save to contribute to the score.
    `text_threshold` is the saving per word at which a text is classified as toxic.
    `stem_letters` holds the stem lengths that the dictionaries were trained with, if any.
    """

    ordinary: bytes = b""
    toxic: bytes = b""
    window_threshold: int = 3
    text_threshold: float = 0.03
    stem_letters: tuple[int, ...] = ()

    def score(self, text: ColumnOrName) -> Column:
        """Return a score from 0 to 1, where 0.5 or higher is toxic. Null text and text without words score 0."""
        return map_bytes(
            to_valid_utf8(text), partial(_build_scorer, **asdict(self)), "double"
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    sample_per_class: int = 4000,
    max_sample_bytes: int = 16_000,
) -> ToxicityModel:
    """Train the dictionaries, selecting stemming and thresholds by cross-validated F1.

    Training uses a bounded sample: the `sample_per_class` labelled IDs with the lowest hashes in each class, excluding
    texts longer than `max_sample_bytes`. Near-duplicates count once. Null IDs and labels other than 0 and 1 are
    ignored, and an ID with conflicting labels is treated as toxic. If either class is missing from the sample, the
    model classifies every text as non-toxic.
    """
    labels_df = labels.select(
        column(id_column).alias("id"), column(label).cast("int").alias("toxic")
    )
    labels_df = (
        labels_df.where("id is not null and toxic in (0, 1)")
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
    )
    class_sizes = dict(labels_df.groupBy("toxic").count().collect())
    class_dfs = (
        labels_df.where(col("toxic") == value)
        .orderBy(xxhash64("id"))
        .limit(sample_per_class)
        for value in (0, 1)
    )
    texts_df = docs.select(
        column(id_column).alias("id"), to_valid_utf8(text).alias("text")
    )
    labelled_df = texts_df.join(
        broadcast(reduce(DataFrame.union, class_dfs)), "id"
    ).where(F.length("text") <= max_sample_bytes)
    sample = (
        labelled_df.groupBy("id", "toxic")
        .agg(F.min("text").alias("text"))
        .toArrow()
        .sort_by("id")
    )

    texts = Ragged.from_binary(sample["text"].combine_chunks())
    toxic = sample["toxic"].to_numpy() == 1
    return _fit_sample(texts, toxic, class_sizes)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text: str = "text"
) -> DataFrame:
    """Add a toxicity `score` for the full text and a `predicted` label: 1 if the score is at least 0.5, else 0.

    The score depends only on the text, so identical texts get identical scores. Existing columns with these names are
    replaced, and all rows are preserved.
    """
    scored_df = docs.withColumn("score", model.score(text))
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, *, text: str = "text"
) -> DataFrame:
    """Filter out the rows that `score_toxicity` classifies as toxic, leaving the rest unchanged."""
    return docs.where(model.score(text) < 0.5)


class _CompressionComparator:
    """Compares the compressed size of each window under the two dictionaries."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        # Literals are not entropy-coded and the dictionaries' entropy tables are unused, so the two compressed sizes
        # differ only because of matches.
        params = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_FAST,
            target_length=1,
            min_match=5,
            window_log=18,
            hash_log=18,
            write_dict_id=0,
        )
        self._compressors = []
        for content in (ordinary, toxic):
            dictionary = zstandard.ZstdCompressionDict(
                content + _FILLER, zstandard.DICT_TYPE_RAWCONTENT
            )
            dictionary.precompute_compress(compression_params=params)
            self._compressors.append(
                zstandard.ZstdCompressor(
                    dict_data=dictionary, compression_params=params
                )
            )

    def savings(self, encoded: Ragged) -> Ragged:
        """Return the bytes saved by the toxic dictionary relative to the non-toxic one, per text and window."""
        window_counts = -(-encoded.lengths // _WINDOW_WORDS)
        offsets = np.append(
            concat_ranges(encoded.offsets[:-1], window_counts, _WINDOW_WORDS),
            len(encoded.values),
        )
        padded = [
            _LEAD + window + _TAIL
            for window in Ragged(encoded.values, offsets).to_binary().to_pylist()
        ]
        ordinary_sizes, toxic_sizes = (
            np.fromiter(map(len, map(compressor.compress, padded)), np.int64)
            for compressor in self._compressors
        )
        return Ragged.of_lengths(ordinary_sizes - toxic_sizes, window_counts)


class _TrainingSample:
    """Labelled texts that support training dictionaries on any subset."""

    def __init__(self, encoded: Ragged, toxic: np.ndarray):
        self.coded, self.toxic = encoded, toxic
        word_ids, self._codes = pd.factorize(encoded.values)
        self._text, self._word = np.divmod(
            pd.unique(encoded.owners << 32 | word_ids), 2**32
        )

    def dictionaries(
        self, train_mask: np.ndarray, significance: float
    ) -> tuple[bytes, bytes]:
        class_masks = [
            train_mask[self._text] & (self.toxic[self._text] == label)
            for label in (False, True)
        ]
        counts = [
            np.bincount(self._word[mask], minlength=len(self._codes))
            for mask in class_masks
        ]
        class_words = _select_discriminative_words(
            *counts, significance
        ), _select_discriminative_words(*reversed(counts), significance)
        return tuple(
            self._train(mask, word_ids)
            for mask, word_ids in zip(class_masks, class_words, strict=True)
        )

    def _train(self, mask: np.ndarray, word_ids: np.ndarray) -> bytes:
        mask = mask & np.isin(self._word, word_ids, kind="table")
        texts = np.split(
            self._codes[self._word[mask]], np.flatnonzero(np.diff(self._text[mask])) + 1
        )
        size = 1024 + 2 * _CODE_BYTES * len(word_ids)
        try:
            dictionary = zstandard.train_dictionary(
                size, [text.tobytes() for text in texts], k=32, d=8, split_point=1.0
            )
            content = dictionary.as_bytes()
        except zstandard.ZstdError:
            # Not enough training data. Fall back to concatenating the raw word hashes.
            content = b""
        return content + b"".join(
            code
            for code in map(np.uint64.tobytes, self._codes[word_ids])
            if code not in content
        )


def _build_scorer(
    ordinary: bytes,
    toxic: bytes,
    window_threshold: int,
    text_threshold: float,
    stem_letters: tuple[int, ...],
) -> Callable:
    comparator = _CompressionComparator(ordinary, toxic)

    def score(texts: Ragged) -> pa.Array:
        encoded = _encode_words(texts, stem_letters)
        rates = _compute_saving_rates(
            comparator.savings(encoded), encoded, window_threshold
        )
        return pa.array(rates / (rates + text_threshold))

    return score


def _fit_sample(
    texts: Ragged, toxic: np.ndarray, class_sizes: dict[int, int]
) -> ToxicityModel:
    encoded = _encode_words(texts)
    unique_indices = _deduplicate_by_minhash(encoded)
    toxic = toxic[unique_indices]
    if toxic.all() or not toxic.any():
        return ToxicityModel()
    weights = np.where(
        toxic, class_sizes[1] / toxic.sum(), class_sizes[0] / (~toxic).sum()
    )
    f1, model = _calibrate_model(
        _TrainingSample(encoded.take(unique_indices), toxic), weights
    )
    if f1 + _MIN_STEMMING_F1_GAIN >= 1:
        return model
    stemmed_f1, stemmed_model = _calibrate_model(
        _TrainingSample(
            _encode_words(texts, _STEM_LENGTHS).take(unique_indices), toxic
        ),
        weights,
    )
    return (
        replace(stemmed_model, stem_letters=_STEM_LENGTHS)
        if stemmed_f1 > f1 + _MIN_STEMMING_F1_GAIN
        else model
    )


def _calibrate_model(
    sample: _TrainingSample, weights: np.ndarray
) -> tuple[float, ToxicityModel]:
    """Tune thresholds on out-of-fold scores. Return the best F1 and its model, refitted on the full sample."""
    fold_ids = np.arange(len(weights)) % _NUM_FOLDS
    results = []
    for significance in _SIGNIFICANCE_THRESHOLDS:
        rate_grid = np.zeros((len(_WINDOW_THRESHOLDS), len(weights)))
        for fold in range(_NUM_FOLDS):
            held_out = sample.coded.take(np.flatnonzero(fold_ids == fold))
            savings = _CompressionComparator(
                *sample.dictionaries(fold_ids != fold, significance)
            ).savings(held_out)
            rate_grid[:, fold_ids == fold] = [
                _compute_saving_rates(savings, held_out, threshold)
                for threshold in _WINDOW_THRESHOLDS
            ]
        for window_threshold, rates in zip(_WINDOW_THRESHOLDS, rate_grid, strict=True):
            results.append(
                (
                    *_find_best_threshold(rates, sample.toxic, weights),
                    significance,
                    window_threshold,
                )
            )
    f1, text_threshold, significance, window_threshold = max(
        results, key=lambda result: (result[0], result[2])
    )
    model = ToxicityModel(
        *sample.dictionaries(np.ones(len(weights), bool), significance)
    )
    return f1, (
        replace(model, window_threshold=window_threshold, text_threshold=text_threshold)
        if text_threshold
        else model
    )


def _find_best_threshold(
    rates: np.ndarray, toxic: np.ndarray, weights: np.ndarray
) -> tuple[float, float | None]:
    """Return the best F1 and its decision threshold, the midpoint between two adjacent observed rates."""
    unique_rates, rate_indices = np.unique(np.append(rates, 0.0), return_inverse=True)
    histograms = (
        np.bincount(rate_indices[:-1], w, len(unique_rates))
        for w in (weights * toxic, weights)
    )
    true_positives, predicted_positives = (
        np.cumsum(histogram[::-1])[::-1] for histogram in histograms
    )
    f1 = (2 * true_positives / (predicted_positives + true_positives[0]))[1:]
    if not f1.any():
        return 0.0, None
    best_index = int(f1.argmax())
    return float(f1[best_index]), float(
        unique_rates[best_index : best_index + 2].mean()
    )


def _select_discriminative_words(
    class_freq: np.ndarray, other_freq: np.ndarray, significance: float
) -> np.ndarray:
    """Return the IDs of a class's most discriminative words, given their document frequencies in both classes."""
    prior = (class_freq.sum() + 1) / (class_freq.sum() + other_freq.sum() + 2)
    word_ids = np.flatnonzero(
        (class_freq >= 2)
        & (class_freq * (1 - prior) > _MIN_FREQUENCY_RATIO * other_freq * prior)
    )
    class_freq = class_freq[word_ids]
    other_freq = other_freq[word_ids]
    total = class_freq + other_freq
    llr = class_freq * np.log(class_freq / total / prior) + other_freq * np.log(
        np.maximum(other_freq, 1) / total / (1 - prior)
    )
    top_indices = np.argsort(-llr, kind="stable")[:_DICTIONARY_WORDS]
    return word_ids[top_indices[llr[top_indices] >= significance]]


def _compute_saving_rates(
    savings: Ragged, encoded: Ragged, window_threshold: int
) -> np.ndarray:
    """Return the bytes saved per word in each text's most toxic passage, ignoring windows below the threshold."""
    prefix_sums = np.append(
        0, np.cumsum(np.where(savings.values >= window_threshold, savings.values, 0))
    )
    text_ids = savings.owners
    starts = np.arange(len(savings.values))
    max_savings = np.zeros(len(savings), np.int64)
    np.maximum.at(
        max_savings,
        text_ids,
        prefix_sums[
            np.minimum(starts + _PASSAGE_WINDOWS, savings.offsets[text_ids + 1])
        ]
        - prefix_sums[starts],
    )
    return max_savings / (
        np.minimum(encoded.lengths, _PASSAGE_WINDOWS * _WINDOW_WORDS) + _PRIOR_WORDS
    )


def _encode_words(texts: Ragged, stem_letters: tuple[int, ...] = ()) -> Ragged:
    tokenized = (
        _WORD_PATTERN.findall(text.decode().lower())
        for text in texts.to_binary().to_pylist()
    )
    if stem_letters:
        tokenized = (_add_stems(words, stem_letters) for words in tokenized)
    word_hashes = [
        b"".join(map(xxh3_64_digest, map(str.encode, words))) for words in tokenized
    ]
    return Ragged.from_binary(pa.array(word_hashes, pa.binary()), _CODE_DTYPE)


def _add_stems(words: list[str], stem_letters: tuple[int, ...]) -> Iterator[str]:
    for word in words:
        yield word
        for length in stem_letters:
            if length < len(word):
                yield word[:length]


def _deduplicate_by_minhash(encoded: Ragged) -> np.ndarray:
    """Return the index of the first text for each MinHash of word 5-grams. Near-duplicates usually share a MinHash."""
    index_by_minhash = {}
    for index, word_hashes in enumerate(
        np.split(encoded.values, encoded.offsets[1:-1])[: len(encoded)]
    ):
        if len(word_hashes):
            index_by_minhash.setdefault(
                np.convolve(
                    word_hashes, np.array([3, 5, 7, 11, 13], _CODE_DTYPE), "valid"
                ).min(),
                index,
            )
    return np.array(list(index_by_minhash.values()), np.int64)
