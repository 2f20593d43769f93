"""Small custom pipeline stages that Spark does not provide. They are saved and loaded as part of a `PipelineModel`."""

from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLWriter,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    coalesce,
    get,
    greatest,
    lit,
    nullif,
    transform,
)

from tablewright.functions.names import column, string_array_literal
from tablewright.functions.words import words


def param(name: str, doc: str) -> Param:
    """Declare a class-level `Param` on a stage."""
    return Param(Params._dummy(), name, doc)


class Stage(
    Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Base transformer that derives `outputCol` from `inputCol`. All state is in params, passed as keyword arguments."""

    def __init__(self, **params):
        super().__init__()
        self._set(**params)

    def derive(self, input_col: Column) -> Column:
        """Return the output column expression. Stages that need a join override `_transform` instead."""
        raise NotImplementedError

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            self.getOutputCol(), self.derive(column(self.getInputCol()))
        )


class TableStage(Stage):
    """A stage whose fitted state is stored in a Parquet table because it is too large for one machine."""

    table = param("table", "the folder of the Parquet table")

    def read_table(self, spark: SparkSession) -> DataFrame:
        """Read the fitted state from Parquet."""
        return spark.read.parquet(self.getOrDefault("table"))

    def write(self) -> MLWriter:
        return _TableStageWriter(self)

    @classmethod
    def load(cls, path: str) -> "TableStage":
        return super().load(path)._set(table=f"{path}/table")


class _TableStageWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.read_table(self.sparkSession).write.parquet(f"{path}/table")


class ListIndexer(Stage):
    """Maps a value to its zero-based index in a short list. Null and unknown values map to `len(values)`."""

    values = param("values", "the known values, as text")

    def derive(self, input_col: Column) -> Column:
        known_values = self.getOrDefault("values")
        position = nullif(
            array_position(
                string_array_literal(known_values), input_col.cast("string")
            ),
            lit(0),
        )
        return coalesce(position - 1, lit(len(known_values))).cast("double")


class ListedValue(Stage):
    """Maps an index back to its value, inverting `ListIndexer`. Out-of-range indices map to null."""

    values = param("values", "the known values, as text")

    def derive(self, input_col: Column) -> Column:
        return get(
            string_array_literal(self.getOrDefault("values")), input_col.cast("int")
        )


class WordTokenizer(Stage):
    """Tokenizes text with `functions.words.words`. Null input produces an empty array."""

    alphabet = param("alphabet", "the characters that make up words")
    stopWords = param("stopWords", "the words to leave out")

    def derive(self, input_col: Column) -> Column:
        return words(
            coalesce(input_col, lit("")),
            self.getOrDefault("alphabet"),
            self.getOrDefault("stopWords"),
        )


class FloorAtZero(Stage):
    """Clips negative vector elements to 0."""

    def derive(self, input_col: Column) -> Column:
        return array_to_vector(
            transform(
                vector_to_array(input_col), lambda value: greatest(value, lit(0.0))
            )
        )


class ConstantVector(Stage):
    """Outputs the same vector for every row. Used as a fallback when a feature stage has no training data."""

    values = param("values", "the elements of the vector")

    def derive(self, input_col: Column) -> Column:
        return array_to_vector(lit(self.getOrDefault("values")))


class UntrainedModel(Stage):
    """Placeholder for a model that could not be fitted, e.g. on an empty training set. Always predicts null."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("prediction", lit(None).cast("double"))
