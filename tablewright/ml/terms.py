"""Exact term counts and TF-IDF weights. The vocabulary is stored as a table, so its size is not limited."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, expr, ln, sort_array

from tablewright.functions.names import column, quoted
from tablewright.operators.joins import lookup_join
from tablewright.runtime.workspace import materialize


def term_counts(texts: DataFrame, key: str) -> DataFrame:
    """Return one row per document and distinct `term` in its `words`, with the `term_count`.

    Run-length encodes each document's sorted words to avoid a shuffle.
    """
    run_starts_expr = "filter(transform(sorted, (word, at) -> if(word <=> get(sorted, at - 1), -1, at)), at -> at >= 0)"
    run_lengths_expr = """
        transform(starts, (at, n) -> struct(
            sorted[at] AS term, coalesce(get(starts, n + 1), size(sorted)) - at AS term_count
        ))
    """
    return (
        texts.select(column(key), sort_array("words").alias("sorted"))
        .withColumn("starts", expr(run_starts_expr))
        .selectExpr(quoted(key), f"inline({run_lengths_expr})")
    )


def count_term_occurrences(texts: DataFrame) -> DataFrame:
    """Return each `term` in `words` with its total count across the corpus as `uses`."""
    return (
        texts.select(explode("words").alias("term"))
        .groupBy("term")
        .agg(count("*").alias("uses"))
    )


@dataclass(frozen=True)
class Vocabulary:
    """A materialized `table` of each `term` and its document frequency (`doc_count`). `texts` is the corpus size."""

    table: DataFrame
    texts: int

    @classmethod
    def fit(cls, counts_df: DataFrame, texts: int) -> "Vocabulary":
        """Fit on the output of `term_counts`. `texts` is the number of documents, including empty ones."""
        return cls(
            materialize(
                counts_df.groupBy("term").agg(count("*").alias("doc_count")),
                "vocabulary",
            ),
            texts,
        )

    def weigh(self, counts_df: DataFrame) -> DataFrame:
        """Add `doc_count` and `tfidf` to any `term_counts` output. Out-of-vocabulary terms get a `doc_count` of 0."""
        joined_df = lookup_join(counts_df, self.table, ["term"]).fillna(0, "doc_count")
        tfidf = col("term_count") * ln((self.texts + 1) / (col("doc_count") + 1))
        return joined_df.select(
            *map(column, counts_df.columns), "doc_count", tfidf.alias("tfidf")
        )
