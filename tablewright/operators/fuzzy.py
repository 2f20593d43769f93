"""An exact edit-distance join that avoids a cross join between input strings and dictionary entries.

Each entry is split into k + 1 segments. A string within k edits must contain one of them unchanged, near its original
position (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011). An equi-join on segments therefore finds every match,
and the edit distance is only computed for the candidate pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, levenshtein

from tablewright.functions.names import column
from tablewright.operators.joins import skew_join, lookup_join
from tablewright.runtime.workspace import materialize


def fuzzy_join(
    df: DataFrame,
    text_col: str,
    dictionary_df: DataFrame,
    entry_col: str,
    max_edits: int = 4,
) -> DataFrame:
    """Join each row to every distinct `entry_col` value within `max_edits` of `text_col`, with the distance as `edits`.

    Unmatched rows are kept, with nulls in both added columns. Input strings are deduplicated first, so each is
    matched only once.
    """
    strings_df = materialize(
        df.select(column(text_col).alias("spelling")).dropna().distinct(), "spellings"
    )
    entries_df = materialize(
        dictionary_df.select(column(entry_col).alias("entry")).dropna().distinct(),
        "dictionary",
    )
    edit_distance = levenshtein("spelling", "entry", max_edits)
    matches_df = (
        skew_join(
            _build_probes(strings_df, max_edits),
            _build_segments(entries_df, max_edits),
            ["length", "number", "segment"],
        )
        .select("spelling", "entry")
        .distinct()
        .select(
            col("spelling").alias(text_col),
            col("entry").alias(entry_col),
            edit_distance.alias("edits"),
        )
        .filter(col("edits") >= 0)
    )
    return lookup_join(df, materialize(matches_df, "matches"), [text_col]).select(
        *map(column, [*df.columns, entry_col, "edits"])
    )


def _explode_segment_bounds(df: DataFrame, max_edits: int) -> DataFrame:
    """Explode each entry `length` into one row per segment, with its `number`, 0-based `start` and `size`."""
    num_segments = max_edits + 1
    return df.selectExpr(
        "*", f"explode(sequence(0, {max_edits})) AS number"
    ).selectExpr(
        "*",
        f"CAST(number * length DIV {num_segments} AS INT) AS start",
        f"CAST((number + 1) * length DIV {num_segments} - number * length DIV {num_segments} AS INT) AS size",
    )


def _build_segments(entries_df: DataFrame, max_edits: int) -> DataFrame:
    bounds_df = _explode_segment_bounds(
        entries_df.withColumn("length", length("entry")), max_edits
    )
    return bounds_df.selectExpr(
        "entry", "length", "number", "substring(entry, start + 1, size) AS segment"
    )


def _build_probes(strings_df: DataFrame, max_edits: int) -> DataFrame:
    """Generate every input substring that could be the unchanged segment of a matching entry.

    Some segment i is unchanged with at most i edits before it and at most k - i after it, which bounds its shift
    from both ends.
    """
    lengths_df = strings_df.selectExpr(
        "spelling", f"explode(sequence({-max_edits}, {max_edits})) AS excess"
    )
    bounds_df = _explode_segment_bounds(
        lengths_df.selectExpr("*", "length(spelling) - excess AS length").filter(
            "length >= 0"
        ),
        max_edits,
    )
    return (
        bounds_df.selectExpr("*", "explode(sequence(-number, number)) AS shift")
        .filter(f"abs(excess - shift) <= {max_edits} - number")
        .filter("start + shift >= 0 AND start + shift + size <= length(spelling)")
        .selectExpr(
            "spelling",
            "length",
            "number",
            "substring(spelling, start + shift + 1, size) AS segment",
        )
    )
