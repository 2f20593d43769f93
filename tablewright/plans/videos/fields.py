"""Schema and parsing expressions for the raw string columns."""

from pyspark.sql import Column
from pyspark.sql.functions import array_remove, trim

from tablewright.functions.arrays import pieces
from tablewright.functions.dates import parse_date

TABLE = "trending_videos"
SCHEMA = (
    "video_id string, trending_date string, title string, channel_title string, category_id string, "
    "publish_time string, tags string, views string, likes string, dislikes string, comment_count string, "
    "description string"
)
TAG_SEPARATOR = "|"
NO_TAGS_PLACEHOLDER = "[none]"


def trending_day() -> Column:
    """Parse `trending_date` as dd.MM.yy, returning null for invalid dates."""
    return parse_date(trim("trending_date"), "dd.MM.yy").alias("trending_day")


def parse_tags() -> Column:
    """Split `tags` into an array, preserving order and dropping empty strings and the no-tags placeholder."""
    return array_remove(pieces("tags", TAG_SEPARATOR), NO_TAGS_PLACEHOLDER)
