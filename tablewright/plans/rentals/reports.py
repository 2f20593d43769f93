"""Searches, summaries and pivot tables of the listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    avg,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    lit,
    right,
    stddev_samp,
    try_sum,
)

from tablewright.functions.numbers import rounded_percent_sql
from tablewright.operators.ordering import is_first, add_row_numbers
from tablewright.operators.pivots import pivot
from tablewright.operators.sampling import sample
from tablewright.operators.search import search
from tablewright.operators.summaries import summarize_integers
from tablewright.operators.views import register_view
from tablewright.plans.rentals.fields import MEASURES, typed_listings
from tablewright.sources.tables import load_table

_AREA_SHARES_SQL = f"""
    WITH areas AS (
        SELECT neighbourhood_group, neighbourhood, try_sum(reviews) AS reviews
        FROM {{view}}
        GROUP BY neighbourhood_group, neighbourhood
    )
    SELECT neighbourhood_group, neighbourhood, reviews, {rounded_percent_sql("reviews", "total")} AS share_percent
    FROM (SELECT *, (SELECT sum(CAST(reviews AS DECIMAL(20, 0))) FROM areas) AS total FROM areas)
"""


def listing_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings that match each of five predefined searches, using a single scan."""
    name = col("listing_name")
    price = col("price")
    predicates = {
        "contains": name.like("%Garden%"),
        "prefix_suffix": name.startswith("Cozy") & name.endswith("room"),
        "listed": col("neighbourhood_group").isin("Queens", "Brooklyn"),
        "compare": (col("room_type") != "Shared room") & (price > 50) & (price < 80),
        "unreviewed": "last_review IS NULL",
    }
    return search(_load_listings(spark, data_dir), predicates).select(
        "search_name",
        "listing_id",
        "listing_name",
        name.substr(1, 1).alias("name_start"),
        right(name, lit(4)).alias("name_end"),
    )


def listing_price_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to listings ordered by district, descending price and listing ID."""
    listings = _load_listings(spark, data_dir).select(
        "listing_id", "neighbourhood_group", "price"
    )
    return add_row_numbers(
        listings.orderBy(
            asc_nulls_first("neighbourhood_group"),
            desc_nulls_last("price"),
            "listing_id",
        )
    )


def listing_sample(
    spark: SparkSession, data_dir: str, *, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """Return a reproducible random sample of the listings, without replacement."""
    sampled_df = sample(
        load_table(spark, data_dir, "rental_listings"), "listing_id", fraction, seed
    )
    return sampled_df.select("listing_id", "neighbourhood_group", "room_type", "price")


def area_share_sql_report(
    spark: SparkSession,
    data_dir: str,
    *,
    view: str = "typed_listings",
    shared: bool = False,
) -> DataFrame:
    """Compute each neighbourhood's review count and share of all reviews using SQL on a temporary view.

    The view stays registered for later queries; with `shared`, the application's other sessions can also access it.
    """
    listings = _load_listings(spark, data_dir).withColumnRenamed(
        "number_of_reviews", "reviews"
    )
    return spark.sql(
        _AREA_SHARES_SQL.format(view=register_view(listings, view, shared=shared))
    )


def rental_area_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate listing counts, distinct host counts and price statistics by neighbourhood."""
    return (
        _load_listings(spark, data_dir)
        .groupBy("neighbourhood_group", "neighbourhood")
        .agg(
            count("*").alias("listings"),
            count_distinct("host_id").alias("hosts"),
            F.min("price").alias("min_price"),
            avg("price").alias("mean_price"),
            F.max("price").alias("max_price"),
            stddev_samp("price").alias("stddev_price"),
        )
    )


def rental_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics, including quartiles, for the four integer columns."""
    return summarize_integers(_load_listings(spark, data_dir), MEASURES)


def host_review_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate listing and review counts by host and flag the most reviewed host."""
    host_totals = (
        _load_listings(spark, data_dir)
        .filter(col("host_id").isNotNull())
        .groupBy("host_id")
        .agg(
            count("*").alias("listings"),
            try_sum("number_of_reviews").alias("total_reviews"),
        )
    )
    is_top_host = is_first(host_totals, [desc("total_reviews"), col("host_id")])
    return host_totals.withColumn(
        "is_top", is_top_host & col("total_reviews").isNotNull()
    )


def room_price_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean prices and listing counts of private and shared rooms by selected districts."""
    rooms = _load_listings(spark, data_dir).filter(
        col("room_type").isin("Private room", "Shared room")
    )
    districts = {"Manhattan": "manhattan", "Brooklyn": "brooklyn", "Queens": "queens"}
    metrics = {"mean_price": avg("price"), "listings": count(lit(1))}
    return pivot(
        rooms, ["room_type"], "neighbourhood_group", districts, metrics
    ).select(
        "room_type",
        "manhattan_mean_price",
        "brooklyn_mean_price",
        "queens_listings",
        "brooklyn_listings",
    )


def area_price_range_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each neighbourhood's minimum and maximum price by district, for Queens and Brooklyn."""
    districts = {"Queens": "queens", "Brooklyn": "brooklyn"}
    metrics = {"min_price": F.min("price"), "max_price": F.max("price")}
    return pivot(
        _load_listings(spark, data_dir),
        ["neighbourhood"],
        "neighbourhood_group",
        districts,
        metrics,
    )


def _load_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_listings(load_table(spark, data_dir, "rental_listings"))
