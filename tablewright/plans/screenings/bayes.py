"""Naive Bayes classification of the raw questionnaire answers."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, least

from tablewright.ml.categories import MAX_CLASSES, Classes
from tablewright.ml.storage import save_model
from tablewright.operators.missing import filter_complete_rows
from tablewright.plans.screenings.fields import NUMERIC_INPUTS, TABLE, TARGET
from tablewright.runtime.bounds import collect_at_most
from tablewright.sources.tables import create_literal_table, load_table

_SCHEMA = "label string, feature string, label_rows bigint, feature_total bigint, log_prior double, log_weight double"


def naive_bayes_parameters(
    spark: SparkSession,
    data_dir: str,
    *,
    smoothing: float = 0.2,
    model_dir: str | None = None,
) -> DataFrame:
    """Fit a multinomial model and return its log priors and feature weights, with the underlying per-class totals.

    The model is saved to `model_dir`. When scoring new rows, it writes the class label to `predicted`.
    """
    screenings = filter_complete_rows(
        load_table(spark, data_dir, TABLE), [TARGET, *NUMERIC_INPUTS]
    )
    screenings = screenings.filter(least(*NUMERIC_INPUTS) >= 0)
    totals_df = screenings.groupBy(TARGET).agg(
        F.count("*"), array(*map(F.sum, NUMERIC_INPUTS))
    )
    totals = sorted(collect_at_most(totals_df, MAX_CLASSES, f"classes of {TARGET}"))
    if not totals:
        return create_literal_table(spark, [], _SCHEMA)

    labels = [row[TARGET] for row in totals]
    stages = [
        Classes(TARGET, tuple(labels)).indexer(),
        VectorAssembler(inputCols=NUMERIC_INPUTS, outputCol="features"),
        NaiveBayes(smoothing=smoothing),
    ]
    _, assembler, model = Pipeline(stages=stages).fit(screenings).stages
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=labels
    )
    save_model(spark, PipelineModel([assembler, model, label_converter]), model_dir)

    rows = [
        (label, feature, count, total, prior, weight)
        for (label, count, sums), prior, weights in zip(
            totals, model.pi.toArray(), model.theta.toArray(), strict=True
        )
        for feature, total, weight in zip(NUMERIC_INPUTS, sums, weights, strict=True)
    ]
    return create_literal_table(spark, rows, _SCHEMA)
