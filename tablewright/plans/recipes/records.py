"""JSON parsing and schema inference for scraped recipes."""

from pyspark.sql import DataFrame, SparkSession

from tablewright.runtime.reporting import Reporter, store_report
from tablewright.sources.json_lines import discover_fields, infer_schema, parse_records
from tablewright.sources.tables import load_repartitioned

TABLE = "recipe_lines"
SCHEMA = (
    "Name string, url string, Description string, Author string, Published date, "
    "Ingredients array<string>, Method array<string>"
)


def recipe_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each non-blank line with the recipe schema. Malformed lines are kept with `parsed` set to false."""
    return parse_records(load_repartitioned(spark, data_dir, TABLE), SCHEMA).selectExpr(
        "line_no",
        "parsed",
        "Name AS recipe_name",
        "Author AS author",
        "Description AS description",
        "Published AS published",
        "array_size(Ingredients) AS ingredient_count",
        "array_size(Method) AS step_count",
    )


def recipe_schema_discovery(
    spark: SparkSession, data_dir: str, *, report: Reporter = store_report
) -> DataFrame:
    """Infer the fields present in the data, with their types and how often they are missing."""
    lines = load_repartitioned(spark, data_dir, TABLE)
    report("records", lambda: parse_records(lines, infer_schema(lines)))
    return discover_fields(lines)
