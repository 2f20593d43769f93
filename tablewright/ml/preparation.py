"""Feature preprocessing: index categorical columns, correct skewness, scale and assemble the feature vector."""

import logging
import math
import sys
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, VectorSlicer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param.shared import HasInputCols
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, exp, log1p, when, zip_with

from tablewright.functions.arrays import to_double_array
from tablewright.functions.names import constant, quoted
from tablewright.ml.categories import fit_category_indexers
from tablewright.ml.stages import Stage, param
from tablewright.operators.columns import numeric_columns
from tablewright.operators.correlation import compute_pearson_correlations
from tablewright.operators.quantiles import exact_quantiles
from tablewright.operators.summaries import profile_skewness
from tablewright.runtime.workspace import materialize

_MAX_EXPONENT = math.log(sys.float_info.max)
_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Preparation:
    """Fitted preprocessing stages that add a `features` vector, and the names of that vector's elements.

    `has_negative` is true if any feature is known to take negative values in the training data.
    """

    stages: tuple[Transformer, ...]
    features: tuple[str, ...]
    has_negative: bool = False

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the `features` column to `df`."""
        return self.pipeline().transform(df)

    def pipeline(self, *extra_stages: Transformer) -> PipelineModel:
        """Combine the stages and `extra_stages` (usually a model) into one `PipelineModel` that can be saved."""
        return PipelineModel([*self.stages, *extra_stages])

    def as_columns(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return the `keep` columns of `df` plus one named column per preprocessed feature."""
        feature_exprs = (
            f"get(_elements, {i}) AS {quoted(name)}"
            for i, name in enumerate(self.features)
        )
        features_df = self.transform(df).withColumn(
            "_elements", vector_to_array(col("features"))
        )
        return features_df.selectExpr(*map(quoted, keep), *feature_exprs)

    def correlations(self, df: DataFrame) -> DataFrame:
        """Compute pairwise Pearson correlations of the preprocessed features to check for collinearity."""
        return compute_pearson_correlations(
            materialize(self.as_columns(df), "features"), self.features
        )

    def keeping(self, features: Sequence[str]) -> "Preparation":
        """Return a copy whose feature vector contains only the given features."""
        indices = [self.features.index(feature) for feature in features]
        stages = (
            SQLTransformer(
                statement="SELECT * EXCEPT (features), features AS all_features FROM __THIS__"
            ),
            VectorSlicer(
                inputCol="all_features", outputCol="features", indices=indices
            ),
            SQLTransformer(statement="SELECT * EXCEPT (all_features) FROM __THIS__"),
        )
        return replace(self, stages=self.stages + stages, features=tuple(features))


@dataclass(frozen=True)
class FeatureSpec:
    """Preprocessing parameters for one input column.

    If `treatment` is 'log' or 'exp', the input is first clipped to [`floor`, `cap`]. `least` and `greatest` are its
    minimum and maximum in the training data after any transformation.
    """

    least: float | None = None
    greatest: float | None = None
    treatment: str = "none"
    floor: float | None = None
    cap: float | None = None


class FeatureAssembler(Stage, HasInputCols):
    """Applies each input column's `FeatureSpec` and assembles the results into a vector.

    A single expression iterates over the specs as data, so the query plan stays small for any number of inputs.
    """

    recipes = param("recipes", "the fields of a `Recipe` for every input")
    scale = param("scale", "the range onto which every feature is mapped, or None")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fields = "least: double, greatest: double, treatment: string, floor: double, cap: double"
        specs = constant(self.getOrDefault("recipes"), f"array<struct<{fields}>>")
        features = zip_with(to_double_array(self.getInputCols()), specs, self._feature)
        return dataset.withColumn(self.getOutputCol(), array_to_vector(features))

    def _feature(self, value: Column, spec: Column) -> Column:
        transformed = (
            when(value <= spec["floor"], spec["least"])
            .when(value >= spec["cap"], spec["greatest"])
            .when(spec["treatment"] == "log", log1p(value))
            .when(spec["treatment"] == "exp", exp(value))
            .otherwise(value)
        )
        if self.getOrDefault("scale") is None:
            return transformed
        low, high = self.getOrDefault("scale")
        data_range = spec["greatest"] - spec["least"]
        return low + (high - low) * when(
            data_range > 0, (transformed - spec["least"]) / data_range
        ).otherwise(0.5)


def passthrough_preparation(input_cols: Sequence[str]) -> Preparation:
    """Return a `Preparation` that assembles numeric columns unchanged and needs no fitting."""
    return Preparation(
        (_build_assembler(dict.fromkeys(input_cols, FeatureSpec()), scale=None),),
        tuple(input_cols),
    )


def fit_preparation(
    df: DataFrame,
    input_cols: Sequence[str],
    *,
    treat_skew: bool = True,
    scale: tuple[float, float] | None = (0.0, 1.0),
) -> Preparation:
    """Fit the preprocessing stages that turn `input_cols` into a feature vector, numeric columns first.

    Other columns are indexed by frequency. With `treat_skew`, a numeric column whose absolute skewness exceeds 1 is
    clipped to its 1st and 99th percentiles, then transformed with ln(x + 1) if right-skewed or exp(x) if left-skewed;
    it is left unchanged if that would produce a non-finite value. With `scale`, every feature is then min-max scaled
    to that range, with constant features mapped to its midpoint.

    Numeric columns must have no missing values in the data to be transformed.
    """
    numeric_cols = [name for name in input_cols if name in numeric_columns(df)]
    categorical_cols = [name for name in input_cols if name not in numeric_cols]
    indexers = fit_category_indexers(df, categorical_cols)
    source_cols = numeric_cols + [indexer.getOutputCol() for indexer in indexers]
    stats = {
        row.feature: row
        for row in profile_skewness(
            PipelineModel(indexers).transform(df), source_cols
        ).collect()
    }

    skewed_cols = [
        name for name in numeric_cols if treat_skew and stats[name].calls_for != "none"
    ]
    percentiles = exact_quantiles(
        df, {name: stats[name].value_count for name in skewed_cols}, [0.01, 0.99]
    )
    negative_cols = [name for name in numeric_cols if stats[name].has_negative]
    if negative_cols:
        _log.warning(
            "negative values in %s: naive Bayes can use them only once scaled",
            ", ".join(negative_cols),
        )

    specs = {
        name: _build_feature_spec(stats[name], percentiles.get(name))
        for name in source_cols
    }
    has_negative = bool(negative_cols) if scale is None else scale[0] < 0
    return Preparation(
        (*indexers, _build_assembler(specs, scale)),
        (*numeric_cols, *categorical_cols),
        has_negative,
    )


def _build_feature_spec(stats: Row, percentiles: Sequence[float] | None) -> FeatureSpec:
    """Build a column's spec. The transforms are monotonic, so the percentiles give min and max without another scan."""
    if percentiles is not None:
        floor, cap = percentiles
        if stats.calls_for == "log" and floor > -1:
            return FeatureSpec(math.log1p(floor), math.log1p(cap), "log", floor, cap)
        if stats.calls_for == "exp" and cap < _MAX_EXPONENT:
            return FeatureSpec(math.exp(floor), math.exp(cap), "exp", floor, cap)
    return FeatureSpec(stats.min_value, stats.max_value)


def _build_assembler(
    specs: Mapping[str, FeatureSpec], scale: tuple[float, float] | None
) -> Transformer:
    spec_dicts = [asdict(spec) for spec in specs.values()]
    return FeatureAssembler(
        inputCols=list(specs), outputCol="features", recipes=spec_dicts, scale=scale
    )
