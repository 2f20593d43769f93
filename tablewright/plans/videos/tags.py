"""Association rule mining on video tags."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, explode

from tablewright.operators.patterns import (
    build_baskets_from_pairs,
    mine_minimal_rules,
    recommend,
    mine_recommendation_rules,
)
from tablewright.plans.videos.fields import TABLE, TAG_SEPARATOR, parse_tags
from tablewright.sources.tables import load_table


def tag_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: float = 0.05,
    min_confidence: float = 0.1
) -> DataFrame:
    """Mine tag association rules that have a minimal antecedent and a single-tag consequent."""
    rules = mine_minimal_rules(
        _load_tag_baskets(spark, data_dir, min_support), min_support, min_confidence
    )
    return rules.withColumn("antecedent", array_join("antecedent", TAG_SEPARATOR))


def tag_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: float = 0.05,
    min_confidence: float = 0.1
) -> DataFrame:
    """Recommend additional tags for each tagged video by applying the rules of `tag_rules` to its existing tags."""
    baskets = _load_tag_baskets(spark, data_dir, min_support)
    return recommend(
        baskets,
        "video_id",
        mine_recommendation_rules(baskets, min_support, min_confidence),
    ).select(
        "video_id",
        col("item_count").cast("int").alias("tag_count"),
        array_join("recommended", TAG_SEPARATOR).alias("recommended"),
    )


def _load_tag_baskets(
    spark: SparkSession, data_dir: str, min_support: float
) -> DataFrame:
    video_tags = load_table(spark, data_dir, TABLE).select(
        "video_id", explode(parse_tags()).alias("item")
    )
    return build_baskets_from_pairs(video_tags, "video_id", min_support)
