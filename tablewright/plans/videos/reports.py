"""Rankings and counts of trending entries."""

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count_distinct,
    desc,
    explode,
    format_number,
    lower,
)

from tablewright.functions.dates import extract_date_parts, parse_utc_time, to_utc_date
from tablewright.functions.numbers import whole_number, whole_number_sql
from tablewright.functions.social import hashtags, strip_urls
from tablewright.operators.columns import stack_date_gaps
from tablewright.operators.ordering import add_row_numbers, top_k
from tablewright.plans.videos.fields import TABLE, trending_day
from tablewright.sources.tables import load_repartitioned, load_table

_CATEGORY_RANKING_SQL = f"""
    SELECT category_id,
           count(*) AS entries,
           try_sum(comments) AS total_comments,
           count_if(comments > 100) AS discussed,
           count_if(title LIKE '%dating%') AS dating_titles
    FROM (SELECT category_id, title, {whole_number_sql("comment_count")} AS comments FROM __THIS__)
    GROUP BY category_id
    ORDER BY total_comments DESC NULLS LAST, category_id ASC NULLS LAST
"""


def build_category_ranking_transformer() -> SQLTransformer:
    """Build the transformer for `category_sql_report`. It accepts any raw entries, standalone or in a pipeline."""
    return SQLTransformer(statement=_CATEGORY_RANKING_SQL)


def category_sql_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by total comments, counting entries with over 100 comments and titles containing 'dating'."""
    ranked_df = add_row_numbers(
        build_category_ranking_transformer().transform(
            load_table(spark, data_dir, TABLE)
        )
    )
    return ranked_df.withColumn("place", col("place").cast("int"))


def top_videos(spark: SparkSession, data_dir: str, *, count: int = 20) -> DataFrame:
    """Return the top `count` trending entries by views, adding a formatted view count."""
    views = whole_number("views").alias("views")
    entries = load_table(spark, data_dir, TABLE).select(
        "video_id", "trending_date", views
    )
    # Null view counts sort last. Filtering them out after the top-k avoids parsing every row twice.
    top_entries = top_k(
        entries, [desc("views"), col("video_id"), col("trending_date")], count
    )
    return top_entries.filter(col("views").isNotNull()).withColumn(
        "views_text", format_number("views", 0)
    )


def video_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries per trending date and extract its date parts."""
    # Pre-aggregate on the raw date string so that parsing runs once per distinct value instead of once per row.
    raw_date_counts = (
        load_table(spark, data_dir, TABLE).groupBy("trending_date").count()
    )
    daily_counts = raw_date_counts.groupBy(trending_day()).agg(
        F.sum("count").alias("entries")
    )
    return daily_counts.select(
        "trending_day", *extract_date_parts("trending_day"), "entries"
    )


def milestone_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days per video from publication to first trending (gap 1) and from first to last trending (gap 2)."""
    milestones = (
        load_table(spark, data_dir, TABLE)
        .select(
            "video_id",
            parse_utc_time("publish_time").alias("published_at"),
            trending_day(),
        )
        .groupBy("video_id")
        .agg(
            to_utc_date(F.min("published_at")).alias("published"),
            F.min("trending_day").alias("first_trended"),
            F.max("trending_day").alias("last_trended"),
        )
    )
    return stack_date_gaps(
        milestones, ["video_id"], ["published", "first_trended", "last_trended"]
    )


def hashtag_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences, distinct videos and distinct channels per hashtag, ignoring case."""
    return (
        load_repartitioned(spark, data_dir, TABLE)
        .filter(col("description").contains("#"))
        .select(
            "video_id",
            "channel_title",
            explode(hashtags(strip_urls("description"))).alias("written"),
        )
        .groupBy(lower("written").alias("hashtag"))
        .agg(
            F.count("*").alias("uses"),
            count_distinct("video_id").alias("videos"),
            count_distinct("channel_title").alias("channels"),
        )
    )


def approx_distinct_videos(
    spark: SparkSession, data_dir: str, *, relative_error: float = 0.04
) -> DataFrame:
    """Estimate distinct video and channel counts per category. Only small HyperLogLog++ sketches are shuffled."""
    return (
        load_table(spark, data_dir, TABLE)
        .groupBy("category_id")
        .agg(
            F.count("*").alias("entries"),
            approx_count_distinct("video_id", relative_error).alias("videos"),
            approx_count_distinct("channel_title", relative_error).alias("channels"),
        )
    )
