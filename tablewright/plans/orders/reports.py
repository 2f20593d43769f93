"""Order value reporting by nation and line item segmentation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, when, xxhash64

from tablewright.functions.names import bigint
from tablewright.ml.clustering import profile_clusters
from tablewright.ml.mixtures import fit_mixture
from tablewright.ml.points import impute_mean, points_of
from tablewright.operators.joins import LookupStep, chain_lookups
from tablewright.operators.pivots import pivot
from tablewright.runtime.reporting import Reporter, store_report
from tablewright.sources.tables import create_literal_table, load_table

_PRIORITIES = {
    "1-URGENT": "urgent",
    "2-HIGH": "high",
    "3-MEDIUM": "medium",
    "4-NOT SPECIFIED": "not_specified",
    "5-LOW": "low",
}


def order_value_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean order value per nation, pivoted by order priority.

    Orders are pre-aggregated by customer and priority before joining, so no customer becomes a hot key.
    """
    priority = when(
        col("o_orderpriority").isin(list(_PRIORITIES)), col("o_orderpriority")
    ).alias("priority")
    customer_totals = (
        load_table(spark, data_dir, "orders")
        .groupBy(col("o_custkey").alias("c_custkey"), priority)
        .agg(
            F.sum("o_totalprice").alias("value"), count("o_totalprice").alias("orders")
        )
    )
    customers = load_table(spark, data_dir, "customer").select(
        "c_custkey", "c_nationkey"
    )
    sums = F.sum("value").alias("value"), F.sum("orders").alias("orders")
    nation_totals = chain_lookups(
        customer_totals.join(customers, "c_custkey")
        .groupBy("c_nationkey", "priority")
        .agg(*sums),
        LookupStep(
            load_table(spark, data_dir, "nation"), key="n_nationkey", via="c_nationkey"
        ),
        LookupStep(
            load_table(spark, data_dir, "region"),
            key="r_regionkey",
            via="n_regionkey",
            how="left",
        ),
    ).withColumnsRenamed({"n_name": "nation_name", "r_name": "region_name"})
    mean_value = {"mean": try_divide(F.sum("value"), F.sum("orders"))}
    return pivot(
        nation_totals,
        ["nation_name", "region_name"],
        "priority",
        _PRIORITIES,
        mean_value,
    )


def order_line_mixture(
    spark: SparkSession,
    data_dir: str,
    *,
    components: int = 5,
    report: Reporter = store_report
) -> DataFrame:
    """Fit a Gaussian mixture to line item quantity, amount and unit price; return components with cluster profiles."""
    raw = load_table(spark, data_dir, "lineitem").selectExpr(
        "l_orderkey",
        "l_linenumber",
        "l_quantity AS quantity",
        "l_extendedprice AS amount",
        "try_divide(l_extendedprice, l_quantity) AS unit_price",
    )
    features = ["quantity", "amount", "unit_price"]
    line_items = impute_mean(raw.withColumn("line", xxhash64("*")), features)
    with points_of(line_items, "line", features, clusters=components) as points:
        mixture = fit_mixture(points, components)
        log_likelihood = mixture.log_likelihood()
    report(
        "lines",
        lambda: mixture.assign(line_items.drop("line")).withColumnRenamed(
            "cluster", "component"
        ),
    )
    report("covariances", lambda: mixture.covariance_table(spark))
    report(
        "fit",
        lambda: create_literal_table(
            spark, [(log_likelihood,)], "log_likelihood double"
        ),
    )
    return (
        mixture.components(spark)
        .join(
            profile_clusters(mixture.assign(points.as_columns()), features),
            ["cluster", "feature"],
            "left",
        )
        .fillna(0, "members")
        .withColumnRenamed("cluster", "component")
        .withColumn("overall_mean", points.mean_of(col("feature")))
        .withColumn("total_lines", bigint(points.count))
    )
