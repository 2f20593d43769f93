"""Row-level cleaning of trending entries. None of these transformations requires a shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_position,
    array_remove,
    array_union,
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    lower,
    ltrim,
    rtrim,
    size,
    trim,
)
from pyspark.sql.types import LongType

from tablewright.functions.arrays import pad_array, pieces, sort_and_join
from tablewright.functions.custom import apply_function
from tablewright.functions.dates import parse_utc_time, to_utc_date, years_between
from tablewright.functions.names import string_array_literal
from tablewright.functions.numbers import whole_number
from tablewright.functions.recode import first_match
from tablewright.functions.social import first_mention, hashtags, strip_urls
from tablewright.functions.words import has_word, strip_punctuation
from tablewright.plans.videos.fields import (
    NO_TAGS_PLACEHOLDER,
    TABLE,
    TAG_SEPARATOR,
    parse_tags,
    trending_day,
)
from tablewright.sources.tables import load_repartitioned, load_table


def video_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each entry's dates and counts, normalize its title and derive its favorability and time to trend."""
    typed_df = load_repartitioned(spark, data_dir, TABLE).select(
        "video_id",
        col("channel_title").alias("channel"),
        trending_day(),
        parse_utc_time("publish_time").alias("published_at"),
        *(
            whole_number(col_name).alias(col_name)
            for col_name in ("views", "likes", "dislikes")
        ),
        lower(trim("title")).alias("title"),
        "tags",
    )
    likes = col("likes")
    dislikes = col("dislikes")
    return typed_df.withColumns(
        {
            "favorability": first_match(
                [(likes > dislikes, "Good"), (likes < dislikes, "Bad")], "Undetermined"
            ),
            "full_text": concat_ws(" ", "title", "channel", "tags"),
            "years_to_trend": years_between(
                to_utc_date("published_at"), "trending_day"
            ),
        }
    ).drop("tags")


def post_text_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip URLs from each description and extract its first mention and all hashtags."""
    return (
        load_repartitioned(spark, data_dir, TABLE)
        .filter(col("description").isNotNull())
        .select(
            "video_id",
            "trending_date",
            trim(strip_urls("description")).alias("cleaned"),
        )
        .withColumns(
            {
                "first_mention": first_mention("cleaned"),
                "hashtags": array_join(hashtags("cleaned"), ","),
            }
        )
    )


def keyword_flag(
    spark: SparkSession, data_dir: str, *, word: str = "epic"
) -> DataFrame:
    """Flag titles that contain `word` as a whole word, ignoring case and surrounding punctuation."""
    return (
        load_table(spark, data_dir, TABLE)
        .select("video_id", strip_punctuation("title").alias("cleaned"))
        .withColumn("has_word", has_word("cleaned", word.lower()))
    )


def title_tag_arrays(
    spark: SparkSession, data_dir: str, *, dropped_word: str = "we"
) -> DataFrame:
    """Compare each entry's title words with its tags: intersection, difference and position of the first tag."""
    entries = (
        load_repartitioned(spark, data_dir, TABLE)
        .filter(col("title").isNotNull() & col("tags").isNotNull())
        .select(
            "video_id", pieces("title", " ").alias("words"), parse_tags().alias("tags")
        )
    )
    return entries.select(
        "video_id",
        size("words").alias("word_count"),
        array_join(F.slice("words", 2, 2), TAG_SEPARATOR).alias("next_two"),
        sort_and_join(
            array_remove(array_distinct("words"), dropped_word), TAG_SEPARATOR
        ).alias("kept_words"),
        sort_and_join(array_intersect("words", "tags"), TAG_SEPARATOR).alias("shared"),
        sort_and_join(array_except("words", "tags"), TAG_SEPARATOR).alias("untagged"),
        size(array_union("words", "tags")).alias("all_terms"),
        coalesce(array_position("words", get("tags", 0)), lit(0))
        .cast("int")
        .alias("first_tag_at"),
    )


def video_watch_list_export(
    spark: SparkSession,
    data_dir: str,
    *,
    watch_list: Sequence[str] = ("dating", "marriage"),
    slots: int = 10
) -> DataFrame:
    """Build a review export: flag entries with a tag in `watch_list`, pad tags to length `slots` and trim titles."""
    tags = coalesce(parse_tags(), array()).alias("tags")
    entries = load_table(spark, data_dir, TABLE).select(
        "video_id", "trending_date", "title", tags
    )
    return entries.select(
        "video_id",
        "trending_date",
        arrays_overlap("tags", string_array_literal(watch_list)).alias("watched"),
        array_join(
            pad_array("tags", slots, lit(NO_TAGS_PLACEHOLDER)), TAG_SEPARATOR
        ).alias("tag_slots"),
        ltrim("title").alias("left_trimmed"),
        rtrim("title").alias("right_trimmed"),
    )


def custom_function_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Square each dislike count with a Python UDF, as an example of applying custom logic."""
    return (
        load_table(spark, data_dir, TABLE)
        .select("video_id", whole_number("dislikes").alias("dislikes"))
        .withColumn("squared", apply_function("dislikes", lambda x: x * x, LongType()))
    )
