"""Data quality jobs that detect and repair missing or malformed values in the listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, translate

from tablewright.functions.recode import replace_disallowed
from tablewright.operators import missing
from tablewright.operators.columns import cast_string_columns
from tablewright.operators.fuzzy import fuzzy_join
from tablewright.operators.missing import DropPolicy
from tablewright.plans.rentals.fields import MEASURES, typed_listings
from tablewright.runtime.reporting import Reporter, store_report
from tablewright.sources.tables import load_table

ROOM_TYPES = ("Entire home", "Private room", "Shared room")

_NUMBER_FORMAT_CHARS = "$,+"


def missing_profile(
    spark: SparkSession, data_dir: str, *, table: str = "rental_listings"
) -> DataFrame:
    """Return the null count and the null-or-NaN count for each column."""
    return missing.profile_missing_values(load_table(spark, data_dir, table))


def drop_policy_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare policies for dropping incomplete rows by the number of listings each would remove."""
    listings = load_table(spark, data_dir, "rental_listings").drop("listing_id")
    policies = {
        "any": DropPolicy(listings.columns),
        "all": DropPolicy(listings.columns, at_least=1),
        "at_least_8": DropPolicy(listings.columns, at_least=8),
        "at_least_12": DropPolicy(listings.columns, at_least=12),
        "subset": DropPolicy(["price", "latitude"]),
    }
    return missing.compute_drop_impact(listings, policies)


def listing_repair(
    spark: SparkSession, data_dir: str, *, min_present: int = 8
) -> DataFrame:
    """Drop listings with no host or too few values, impute missing values and map unknown room types to 'Other'."""
    listings = load_table(spark, data_dir, "rental_listings").filter(
        col("host_id").isNotNull()
    )
    valid_df = DropPolicy(listings.drop("listing_id").columns, min_present).apply(
        listings
    )
    typed_df = cast_string_columns(
        valid_df, {"price": "bigint", "minimum_nights": "bigint"}
    ).select(
        "listing_id",
        "listing_name",
        "neighbourhood",
        replace_disallowed("room_type", ROOM_TYPES, "Other").alias("room_type"),
        "minimum_nights",
        "price",
        "latitude",
        "longitude",
    )
    filled_df = typed_df.fillna(
        {"listing_name": "No Name", "neighbourhood": "MISSING", "minimum_nights": 999}
    )
    return missing.fill_mean(filled_df, ["price", "latitude", "longitude"])


def listing_typed(
    spark: SparkSession, data_dir: str, *, report: Reporter = store_report
) -> DataFrame:
    """Cast the listings' numeric and date columns from strings, handling formats such as '$1,200' and '12+'.

    The report profiles missing values after casting; compare it with `missing_profile` to find parse failures.
    """
    listings = load_table(spark, data_dir, "rental_listings")
    stripped_df = listings.withColumns(
        {name: translate(name, _NUMBER_FORMAT_CHARS, "") for name in MEASURES}
    )
    extra_casts = {"last_review": "date", "reviews_per_month": "double"}
    typed_df = cast_string_columns(typed_listings(stripped_df), extra_casts).select(
        "listing_id", *MEASURES, *extra_casts
    )
    report("missing_values", lambda: missing.profile_missing_values(typed_df))
    return typed_df


def area_typo_match(
    spark: SparkSession, data_dir: str, *, one_in: int = 1000, max_edits: int = 4
) -> DataFrame:
    """Fuzzy-match each listing's neighbourhood against common spellings to find all candidate typo corrections.

    A spelling is common if it accounts for at least 1/`one_in` of the listings with a non-null neighbourhood.
    """
    listings = load_table(spark, data_dir, "rental_listings").select(
        "listing_id", "neighbourhood"
    )
    name_counts = (
        listings.filter(col("neighbourhood").isNotNull())
        .groupBy("neighbourhood")
        .count()
    )
    common_names = name_counts.filter(
        col("count") * one_in >= name_counts.select(F.sum("count")).scalar()
    )
    lookup_df = common_names.select(col("neighbourhood").alias("matched_name"))
    return fuzzy_join(listings, "neighbourhood", lookup_df, "matched_name", max_edits)
