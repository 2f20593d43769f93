"""Expressions for URLs, mentions and hashtags in social media text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    when,
)

from tablewright.functions.names import ColumnOrName, column

# Patterns for URLs, mentions and hashtags. The URL host uses a possessive quantifier (++), which matches
# the same text but avoids a stack overflow in Java's regex engine on hosts with thousands of dots.
URL_PATTERN = r"(https?|ftp)://[\w-]+([.][\w-]+)++([\w.,@?^=%&:/~+#-]*[\w@?^=%&/~+#-])?"
MENTION_PATTERN = r"@(?<!\w@)\w+"
HASHTAG_PATTERN = r"#\w+"


def strip_urls(text: ColumnOrName) -> Column:
    """Remove http, https and ftp URLs from `text`."""
    text = column(text)
    return when(text.contains("://"), regexp_replace(text, URL_PATTERN, "")).otherwise(
        text
    )


def first_mention(text: ColumnOrName) -> Column:
    """Extract the first @mention that is not part of an email address, or an empty string if there is none."""
    return regexp_extract(column(text), MENTION_PATTERN, 0)


def hashtags(text: ColumnOrName) -> Column:
    """Extract all hashtags, preserving order, case and duplicates."""
    return regexp_extract_all(column(text), lit(HASHTAG_PATTERN), 0)
