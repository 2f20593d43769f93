"""Topic modeling of recipe descriptions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, lit, size, when, year

from tablewright.functions.names import bigint
from tablewright.functions.words import words
from tablewright.ml.storage import load_model, save_model
from tablewright.ml.text import build_word_tokenizer
from tablewright.ml.topics import assign_topics, corpus_of, get_topic_count
from tablewright.operators.missing import compute_drop_impact, profile_missing_values
from tablewright.plans.recipes.records import SCHEMA, TABLE
from tablewright.runtime.reporting import Reporter, store_report
from tablewright.runtime.workspace import materialize
from tablewright.sources.json_lines import parse_records
from tablewright.sources.tables import load_repartitioned


def recipe_topic_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    max_topics: int = 29,
    report: Reporter = store_report,
) -> DataFrame:
    """Compute likelihood and perplexity bounds for 2 to `max_topics` topics, to help choose the topic count."""
    with corpus_of(
        _load_tokenized_recipes(spark, data_dir, report), "line_no"
    ) as corpus:
        return corpus.sweep(range(2, max_topics + 1))


def recipe_topic_terms(
    spark: SparkSession,
    data_dir: str,
    *,
    topics: int = 4,
    terms: int = 5,
    report: Reporter = store_report,
) -> DataFrame:
    """Return the highest-weighted terms for each topic."""
    with corpus_of(
        _load_tokenized_recipes(spark, data_dir, report), "line_no"
    ) as corpus:
        model = corpus.fit(topics)
        report("bounds", lambda: corpus.bounds(model))
    corpus_stats = {
        "recipes": bigint(corpus.texts),
        "vocabulary": bigint(corpus.vocabulary),
    }
    return model.top_terms(spark, terms).withColumns(corpus_stats)


def recipe_topic_tags(
    spark: SparkSession,
    data_dir: str,
    *,
    topics: int = 4,
    report: Reporter = store_report,
) -> DataFrame:
    """Return each recipe's topic distribution (`p0`, ...) and dominant topic."""
    recipes = _load_tokenized_recipes(spark, data_dir, report)
    with corpus_of(recipes, "line_no") as corpus:
        model = corpus.fit(topics)
    topic_probs = [col("shares")[topic].alias(f"p{topic}") for topic in range(topics)]
    return model.assign(recipes).select(
        "line_no", size("words").alias("word_count"), *topic_probs, "topic"
    )


def recipe_upload_tagging(
    spark: SparkSession,
    data_dir: str,
    *,
    topics: int = 4,
    first_upload_year: int = 2017,
    model_dir: str | None = None,
    report: Reporter = store_report,
) -> DataFrame:
    """Fit and save a topic model on recipes that are undated or predate `first_upload_year`, then tag the rest."""
    records = parse_records(load_repartitioned(spark, data_dir, TABLE), SCHEMA).filter(
        "parsed"
    )
    is_upload = coalesce(year("Published") >= first_upload_year, lit(False)).alias(
        "is_upload"
    )
    recipes = materialize(
        records.select("line_no", "Description", is_upload), "recipes"
    )
    tokenizer = build_word_tokenizer("Description")
    train_df = tokenizer.transform(recipes.filter("NOT is_upload")).filter(
        size("words") > 0
    )
    with corpus_of(train_df, "line_no") as corpus:
        model = corpus.fit(topics)
    report("top_terms", lambda: model.top_terms(spark, 5))
    return tag_recipes(
        recipes.filter("is_upload"),
        save_model(spark, model.pipeline(tokenizer), model_dir),
    )


def tag_recipes(recipes: DataFrame, model_dir: str) -> DataFrame:
    """Tag each `Description` that has tokens using a saved model. Topics are null if no token is in its vocabulary."""
    model = load_model(recipes.sparkSession, model_dir)
    has_known_words = col("known_words") > 0
    topic_probs = [
        when(has_known_words, col("shares")[topic]).alias(f"p{topic}")
        for topic in range(get_topic_count(model))
    ]
    tagged = assign_topics(model, recipes.select("line_no", "Description")).filter(
        size("words") > 0
    )
    counts = size("words").alias("word_count"), col("known_words").alias("known_count")
    return tagged.select(
        "line_no",
        *counts,
        *topic_probs,
        when(has_known_words, col("topic")).alias("topic"),
    )


def _load_tokenized_recipes(
    spark: SparkSession, data_dir: str, report: Reporter
) -> DataFrame:
    """Tokenize recipe descriptions into `words`, dropping malformed records and those with no tokens."""
    records = parse_records(load_repartitioned(spark, data_dir, TABLE), SCHEMA)
    tokenized = materialize(
        records.select("line_no", "parsed", words("Description").alias("words")),
        "words",
    )
    has_words = array_size("words") > 0
    report(
        "missing_fields",
        lambda: profile_missing_values(
            records.filter("parsed").drop("line_no", "parsed")
        ),
    )
    report(
        "dropped",
        lambda: compute_drop_impact(
            tokenized, {"broken": col("parsed"), "broken_or_wordless": has_words}
        ),
    )
    return tokenized.filter(has_words)
