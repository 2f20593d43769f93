"""Normalize and tokenize free text into lowercase words."""

from collections.abc import Sequence
from functools import cache

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    trim,
)

from tablewright.functions.arrays import pieces
from tablewright.functions.names import ColumnOrName, column

# Alphabets, written as regex character classes without the enclosing brackets.
ASCII_LETTERS = "A-Za-z"
ASCII_LETTERS_AND_DIGITS = "A-Za-z0-9"
UNICODE_LETTERS = r"\p{L}"


@cache
def english_stop_words() -> tuple[str, ...]:
    """Return Spark's default English stop words."""
    return tuple(StopWordsRemover.loadDefaultStopWords("english"))


def normalize(text: ColumnOrName, alphabet: str = ASCII_LETTERS) -> Column:
    """Extract runs of `alphabet` characters from `text`, join them with single spaces and lowercase the result.

    Lowercasing is done last because it maps some non-ASCII characters (such as the Kelvin sign) to ASCII letters.
    """
    return lower(
        array_join(regexp_extract_all(column(text), lit(f"[{alphabet}]+"), 0), " ")
    )


def remove_stop_words(
    tokens: ColumnOrName, stop_words: Sequence[str] | None = None
) -> Column:
    """Remove stop words (English by default) from `tokens`, preserving order and duplicates."""
    stop_list = list(english_stop_words() if stop_words is None else stop_words)
    return F.filter(column(tokens), lambda token: ~token.isin(stop_list))


def words(
    text: ColumnOrName,
    alphabet: str = ASCII_LETTERS,
    stop_words: Sequence[str] | None = None,
) -> Column:
    """Normalize all of `text`, split it into words and remove stop words."""
    return remove_stop_words(pieces(normalize(text, alphabet), " "), stop_words)


def strip_punctuation(text: ColumnOrName) -> Column:
    """Keep only ASCII letters, digits and whitespace, then lowercase and trim surrounding spaces."""
    return trim(
        lower(regexp_replace(column(text), rf"[^{ASCII_LETTERS_AND_DIGITS}\s]+", ""))
    )


def has_word(text: ColumnOrName, word: str) -> Column:
    """Check whether any space-delimited token in `text` exactly matches `word`."""
    return array_contains(split(column(text), " "), word)
