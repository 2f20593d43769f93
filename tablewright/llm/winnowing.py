"""Document fingerprinting by winnowing, implemented as column expressions that run in the JVM.

A rolling hash is computed for each n-gram of `gram` tokens. The minimum hash in each sliding window of `window` hashes
is kept with its position, and ties go to the rightmost. Two texts that share `gram + window - 1` consecutive tokens
share a hash from that span, while spans shorter than `gram` never match (Schleimer et al., "Winnowing", 2003).
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    concat,
    element_at,
    flatten,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tablewright.functions.names import ColumnOrName, column

# Whitespace-delimited words. East Asian scripts have no spaces, so each of their characters is a token.
WORD_PATTERN = r"[^\s\u2e80-\ud7ff]+|\S"
CHARACTER_PATTERN = r"\S"
# Restart the rolling hash after this many n-grams, because appending to an array copies it.
_ROLLING_BLOCK_SIZE = 16


def winnow(
    text: ColumnOrName, *, gram: int = 4, window: int = 8, tokens: str = WORD_PATTERN
) -> Column:
    """Return the fingerprint of the full text as an array of (position, hash), sorted by zero-based token position.

    The text is lowercased and tokenized with the `tokens` regex. A text shorter than one window keeps its minimum hash,
    and one shorter than `gram` is a single n-gram. Null text and text without tokens produce an empty fingerprint.
    """
    if not 1 <= gram < 64 or window < 1:
        raise ValueError("gram must be from 1 to 63, and window positive")
    matches = regexp_extract_all(lower(coalesce(column(text), lit(""))), lit(tokens), 0)
    gram_hashes = _let(
        transform(matches, lambda token: xxhash64(token)),
        lambda hashes: _rolling_hashes(hashes, gram),
    )
    return _let(gram_hashes, lambda hashes: _window_minima(hashes, window))


def add_fingerprints(
    docs: DataFrame, *, text: str = "text", name: str = "fingerprint", **options
) -> DataFrame:
    """Add each text's `winnow` fingerprint as the column `name`, replacing any existing column with that name."""
    return docs.withColumn(name, winnow(text, **options))


def jaccard_similarity(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Return the Jaccard similarity of two fingerprints' hash sets, from 0 to 1. Two empty fingerprints score 1."""
    a = column(first)["hash"]
    b = column(second)["hash"]
    return coalesce(
        try_divide(size(array_intersect(a, b)), size(array_union(a, b))), lit(1.0)
    )


def shared_positions(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Return, in order, the positions in the first fingerprint whose hashes also appear in the second."""
    return _let(
        array_intersect(column(first)["hash"], column(second)["hash"]),
        lambda shared: F.filter(
            column(first), lambda entry: array_contains(shared, entry["hash"])
        )["position"],
    )


def format_fingerprint(fingerprint: ColumnOrName) -> Column:
    """Format a fingerprint as space-separated 'position:hash' pairs with hexadecimal hashes."""
    pairs = transform(
        column(fingerprint),
        lambda entry: concat(entry["position"], lit(":"), F.hex(entry["hash"])),
    )
    return array_join(pairs, " ")


def _rolling_hashes(token_hashes: Column, gram: int) -> Column:
    """Compute cyclic polynomial hashes: rotate the previous hash and XOR the outgoing and incoming token hashes."""

    def hash_block(start: Column) -> Column:
        def append_hash(hashes: Column, incoming: Column) -> Column:
            outgoing = _rotate_left(token_hashes[start + size(hashes) - 1], gram)
            return array_append(
                hashes,
                _update_hash(element_at(hashes, -1), incoming.bitwiseXOR(outgoing)),
            )

        initial_hash = aggregate(
            F.slice(token_hashes, start + 1, gram), lit(0).cast("bigint"), _update_hash
        )
        return aggregate(
            F.slice(token_hashes, start + gram + 1, _ROLLING_BLOCK_SIZE - 1),
            array(initial_hash),
            append_hash,
        )

    block_starts = sequence(
        lit(0), greatest(size(token_hashes) - gram, lit(0)), lit(_ROLLING_BLOCK_SIZE)
    )
    return when(size(token_hashes) == 0, token_hashes).otherwise(
        flatten(transform(block_starts, hash_block))
    )


def _window_minima(hashes: Column, window: int) -> Column:
    """Return the distinct sliding-window minima as (position, hash) structs.

    Each step doubles the span, up to `window`, by taking the minimum of its two halves. Ties go to the right half.
    """

    def merge_spans(min_indices: Column, step: Column) -> Column:
        shifted_indices = F.slice(min_indices, step + 1, size(min_indices))
        return zip_with(
            min_indices,
            shifted_indices,
            lambda a, b: when(hashes[b] <= hashes[a], b).otherwise(a),
        )

    steps = [
        min(2**power, window - 2**power) for power in range((window - 1).bit_length())
    ]
    min_indices = aggregate(
        lit(steps).cast("array<int>"), transform(hashes, lambda _, i: i), merge_spans
    )
    positions = array_distinct(
        F.slice(min_indices, 1, greatest(size(hashes) - window + 1, lit(1)))
    )
    return transform(
        positions, lambda i: struct(i.alias("position"), hashes[i].alias("hash"))
    )


def _update_hash(state: Column, code: Column) -> Column:
    return _rotate_left(state, 1).bitwiseXOR(code)


def _rotate_left(value: Column, bits: int) -> Column:
    return shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, 64 - bits))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would otherwise recompute it on each use inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]
