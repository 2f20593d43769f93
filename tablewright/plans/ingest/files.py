"""Ingestion, validation and conversion of source files. Rerunning a job overwrites its previous output.

CSV values may contain line breaks, which forces Spark to read each file in a single task. If the data has none,
disable `multiline` so that large files can be split across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit, stddev_samp

from tablewright.functions.names import string_array_literal
from tablewright.operators.columns import stack
from tablewright.operators.joins import append
from tablewright.operators.missing import profile_missing_values
from tablewright.operators.nested import profile_paths
from tablewright.operators.summaries import (
    get_table_shapes,
    validate_columns,
    value_counts,
)
from tablewright.operators.views import register_view
from tablewright.plans.personality.fields import ITEMS, valid_answer
from tablewright.runtime.reporting import Reporter, store_report
from tablewright.sources.delimited import read_csv, read_csv_catalog, write_csv
from tablewright.sources.json_lines import read_json
from tablewright.sources.parquet import read_parquet, read_partitions, write_parquet

_SEASON_VIEWS_SCHEMA = "channel_title string, season int, views bigint"


def validate_csv(
    spark: SparkSession, input_dir: str, output_dir: str, *, multiline: bool = True
) -> DataFrame:
    """Read CSV files with headers and unknown types, write the values out unchanged, and validate each column."""
    df = read_csv(spark, input_dir, multiline=multiline)
    write_csv(df, output_dir)
    return validate_columns(df)


def convert_json(
    spark: SparkSession, input_dir: str, output_dir: str, *, schema: str | None = None
) -> DataFrame:
    """Convert JSON Lines files to Parquet and profile missing values in the successfully parsed records.

    `schema` is a DDL string such as 'Name string, Published date'. If omitted, it is inferred from the data.
    Malformed lines are written as rows with `parsed` set to false.
    """
    records = read_parquet(
        spark, write_parquet(read_json(spark, input_dir, schema), output_dir)
    )
    return profile_missing_values(records.filter("parsed").drop("parsed"))


def profile_nested_json(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Convert JSON Lines files to nested Parquet with an inferred schema, and profile the fields at every depth."""
    records = read_parquet(
        spark, write_parquet(read_json(spark, input_dir), output_dir)
    )
    return profile_paths(records.drop("parsed"))


def load_catalog(
    spark: SparkSession, input_dir: str, *, publish: bool = True, multiline: bool = True
) -> DataFrame:
    """Return the shape of each `NAME.csv` table in a directory, registering it as the view NAME if `publish` is set.

    Use `sources.delimited.read_csv_catalog` to get the same tables by name without modifying the session's views.
    """
    tables = read_csv_catalog(spark, input_dir, multiline=multiline)
    if publish:
        for name, table in tables.items():
            register_view(table, name)
    return get_table_shapes(spark, tables)


def count_answers(
    spark: SparkSession, input_dir: str, *, multiline: bool = True
) -> DataFrame:
    """Count responses by item and answer in a TSV personality survey export. Invalid answers are counted as null."""
    return (
        stack(
            read_csv(spark, input_dir, separator="\t", multiline=multiline),
            ITEMS,
            "string",
        )
        .groupBy("position", valid_answer("value").cast("int").alias("answer"))
        .agg(count("*").alias("responses"))
        .select(
            string_array_literal(ITEMS)[col("position")].alias("item"),
            "answer",
            "responses",
        )
    )


def store_by_season(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    seasons: Sequence[int] = (2010, 2011, 2012),
    multiline: bool = True,
    report: Reporter = store_report,
) -> DataFrame:
    """Convert a CSV of channel views per season to Parquet, and summarize the views for the given `seasons`.

    Writes the `plain` and `by_season` datasets under `output_dir`. The summary reads only the requested partitions.
    """
    source = read_csv(
        spark, input_dir, _SEASON_VIEWS_SCHEMA, multiline=multiline
    ).select("season", "views")
    unpartitioned = read_parquet(
        spark, write_parquet(source, f"{output_dir}/plain"), schema=source.schema
    )
    partitioned_dir = write_parquet(
        unpartitioned, f"{output_dir}/by_season", partition_by=["season"]
    )
    report(
        "stored_seasons",
        lambda: value_counts(
            read_parquet(spark, partitioned_dir, schema=source.schema), "season"
        ),
    )
    return (
        read_partitions(spark, partitioned_dir, "season", seasons, schema=source.schema)
        .groupBy("season")
        .agg(
            count("*").alias("row_count"),
            count("views").alias("views_count"),
            avg("views").alias("views_mean"),
            stddev_samp("views").alias("views_stddev"),
            F.min("views").alias("views_min"),
            F.max("views").alias("views_max"),
        )
    )


def consolidate_batches(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    chosen: Sequence[str],
    pattern: str = "*",
) -> DataFrame:
    """Combine the `chosen` cardholder Parquet batches into one dataset and compare it with all batches by gender.

    `chosen` and `pattern` are relative to `input_dir`. Writes the `plain` and `by_gender` datasets under `output_dir`.
    """
    all_batches = read_parquet(spark, f"{input_dir}/{pattern}")
    selected_batches = read_parquet(
        spark, *(f"{input_dir}/{name}" for name in chosen), schema=all_batches.schema
    )
    write_parquet(selected_batches, f"{output_dir}/plain")
    partitioned_dir = write_parquet(
        selected_batches, f"{output_dir}/by_gender", partition_by=["gender"]
    )

    def aggregate_by_gender(selection: str, cardholders: DataFrame) -> DataFrame:
        # Partition paths do not distinguish empty strings from null, so normalize both datasets to null.
        grouped = cardholders.groupBy(
            lit(selection).alias("selection"), expr("nullif(gender, '') AS gender")
        )
        return grouped.agg(
            count("*").alias("holders"), F.sum("income").alias("total_income")
        )

    consolidated = read_parquet(spark, partitioned_dir, schema=selected_batches.schema)
    return append(
        aggregate_by_gender("all", all_batches),
        aggregate_by_gender("listed", consolidated),
    )
