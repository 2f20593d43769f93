"""Zero-based indexing of categories and class labels by descending frequency, with ties broken by code point."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc, get, lit

from tablewright.functions.names import column, string_array_literal
from tablewright.ml.stages import ListIndexer, TableStage
from tablewright.operators.columns import stack
from tablewright.operators.joins import lookup_join
from tablewright.operators.ordering import add_prefix_sum
from tablewright.operators.summaries import value_counts
from tablewright.runtime.bounds import collect_if_small
from tablewright.runtime.workspace import new_scratch_path

MAX_CLASSES = 1_000
# Maximum number of categories to inline in the query plan. Larger sets are joined from a lookup table.
MAX_LISTED_CATEGORIES = 1_000


@dataclass(frozen=True)
class Classes:
    """The distinct values of the `target` column as strings, ordered by label index."""

    target: str
    names: tuple[str, ...]

    @classmethod
    def of_flag(cls, target: str) -> "Classes":
        """Create the classes for a boolean column, mapping false to label 0 and true to label 1."""
        return cls(target, ("false", "true"))

    @property
    def count(self) -> int:
        """The number of classes a classifier must support, always at least two."""
        return max(2, len(self.names))

    def indexer(self) -> Transformer:
        """Return a transformer that adds `label`. Unseen classes get a label that no model predicts."""
        return ListIndexer(
            inputCol=self.target, outputCol="label", values=list(self.names)
        )

    def name_of(self, label: Column) -> Column:
        """Map a label or prediction to its class name."""
        return get(string_array_literal(self.names), label.cast("int"))

    def balance(self, df: DataFrame) -> DataFrame:
        """Return the class distribution of `df`, with the `row_count` and `label` of each class."""
        return self.indexer().transform(value_counts(df, self.target))


class JoinIndexer(TableStage):
    """High-cardinality alternative to `ListIndexer` that joins against a stored `category_index` table."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        lookup_df = self.read_table(dataset.sparkSession).filter(
            col("column_name") == self.getInputCol()
        )
        joined_df = lookup_join(
            dataset.withColumn("_category", column(self.getInputCol()).cast("string")),
            lookup_df.selectExpr("category AS _category", "category_index AS _index"),
            ["_category"],
        )
        index = coalesce("_index", lit(lookup_df.count())).cast("double")
        return joined_df.withColumn(self.getOutputCol(), index).drop(
            "_category", "_index"
        )


def order_by_frequency(counts: Mapping[str | None, int]) -> list[str]:
    """Return the non-null values in index order: by descending count, then by value."""
    return sorted(
        (value for value in counts if value is not None),
        key=lambda value: (-counts[value], value),
    )


def category_index(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build a lookup table of `row_count` and `category_index` for each `column_name` and non-null `category`."""
    order = [desc("count"), col("value")]
    return add_prefix_sum(
        _count_categories(df, columns), order, lit(1), "index", within=["position"]
    ).select(
        string_array_literal(columns)[col("position")].alias("column_name"),
        col("value").alias("category"),
        col("count").alias("row_count"),
        col("index").cast("int").alias("category_index"),
    )


def fit_category_indexers(df: DataFrame, columns: Sequence[str]) -> list[Transformer]:
    """Fit one indexer per column, each adding a `NAME_index` column. Unseen values get the next unused index."""
    if not columns:
        return []
    rows = collect_if_small(_count_categories(df, columns), MAX_LISTED_CATEGORIES)
    if rows is not None:
        counts = {name: {} for name in columns}
        for position, value, count in rows:
            counts[columns[position]][value] = count
        return [
            ListIndexer(
                inputCol=name,
                outputCol=f"{name}_index",
                values=order_by_frequency(counts[name]),
            )
            for name in columns
        ]
    table_path = new_scratch_path(df.sparkSession, "categories")
    category_index(df, columns).write.parquet(table_path)
    return [
        JoinIndexer(inputCol=name, outputCol=f"{name}_index", table=table_path)
        for name in columns
    ]


def _count_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return stack(df, columns, "string").dropna().groupBy("position", "value").count()
