"""Type casts for the raw string columns."""

from pyspark.sql import DataFrame

from tablewright.operators.columns import cast_string_columns

MEASURES = ("price", "minimum_nights", "number_of_reviews", "availability_365")


def typed_listings(listings: DataFrame) -> DataFrame:
    """Cast the `MEASURES` columns to bigint. Values that are not valid integers become null."""
    return cast_string_columns(listings, dict.fromkeys(MEASURES, "bigint"))
