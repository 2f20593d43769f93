"""One-vs-rest logistic regression for multiclass classification."""

from collections import deque
from collections.abc import Callable, Generator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nanvl

from tablewright.functions.names import column
from tablewright.ml.batches import lists_to_matrix, map_matrix
from tablewright.ml.blocks import Blocks, blocks_of
from tablewright.ml.pinning import choose_task_count
from tablewright.ml.stages import Stage, param
from tablewright.ml.tuning import Learner, Params, fit_semaphore

# Match the defaults of Spark's logistic regression.
_ITERATIONS = 100
_TOLERANCE = 1e-6
_LBFGS_HISTORY_SIZE = 10
# A vectorized pass is this many times faster than a row-by-row one, so it needs fewer tasks.
_MATRIX_SPEEDUP = 16
# Number of scores computed at a time for each row of a block, sized to fit in the CPU cache.
_SCORE_BATCH_SIZE = 24


class LinearOneVsRestModel(Stage):
    """Predicts the class with the highest linear score.

    Equivalent to `OneVsRestModel`, but uses one matrix product instead of several query plan steps per class.
    """

    coefficients = param("coefficients", "per class, the weight of every feature")
    intercepts = param("intercepts", "per class, the constant term")
    regParam = param("regParam", "the L2 penalty under which the weights were fitted")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        coefficients, intercepts = (
            np.array(self.getOrDefault(name)) for name in ("coefficients", "intercepts")
        )

        def predict_batch(rows: np.ndarray) -> np.ndarray:
            # Unlike BLAS, einsum sums every row in the same order, so identical rows get identical scores.
            scores = np.einsum("rf,cf->rc", rows, coefficients) + intercepts
            return np.where(
                np.isnan(scores).all(axis=1),
                np.nan,
                np.fmax(scores, -np.inf).argmax(axis=1),
            )[:, None]

        prediction = map_matrix(
            vector_to_array(column(self.getInputCol())), predict_batch
        )[0]
        return dataset.withColumn(self.getOutputCol(), nanvl(prediction, lit(None)))


class OneVsRestLogistic(Estimator):
    """Fits the same model as Spark's `OneVsRest` with logistic regression, on all features or those at `indices`.

    Spark rereads and caches the data for every class. Here all classes share one copy and every pass over it.
    The loss is the same: the mean log loss, with an L2 penalty on the weights of the standardized features.
    """

    def __init__(self, indices: Sequence[int] | None = None, *, regParam: float):
        super().__init__()
        self.indices, self.penalty = indices, regParam

    def _fit(self, dataset: DataFrame) -> LinearOneVsRestModel:
        (model,) = _fit_jointly(dataset, [self])
        return model


@dataclass(frozen=True)
class OneVsRestLearner(Learner):
    """Fits `OneVsRestLogistic` over a parameter grid, sharing one copy of the data and every pass across the grid."""

    estimator: Callable[..., OneVsRestLogistic] = OneVsRestLogistic

    def fit_each(
        self, rows: DataFrame, chosen: Sequence[Params], at_once: int = 1
    ) -> list[LinearOneVsRestModel]:
        with fit_semaphore:
            return _fit_jointly(rows, [self.estimator(**params) for params in chosen])


def _fit_jointly(
    dataset: DataFrame, estimators: Sequence[OneVsRestLogistic]
) -> list[LinearOneVsRestModel]:
    count_by_label = dict(dataset.groupBy("label").count().collect())
    counts = np.array(
        [count_by_label.get(label, 0) for label in range(int(max(count_by_label)) + 1)]
    )
    (moments,) = dataset.agg(
        Summarizer.metrics("mean", "std").summary(col("features"))
    ).first()
    all_indices = range(moments.std.size)
    feature_masks = np.array(
        [
            np.isin(all_indices, estimator.indices or all_indices)
            for estimator in estimators
        ]
    )
    indices = np.flatnonzero(feature_masks.any(axis=0) & (moments.std.toArray() != 0))
    mean, std = (moment.toArray()[indices] for moment in moments)
    if not np.isfinite(mean).all():
        raise ValueError("features must be finite")

    def standardize(batch: pa.RecordBatch) -> np.ndarray:
        features = (lists_to_matrix(batch[1])[:, indices] - mean) / std
        return np.column_stack([batch[0].to_numpy(), np.ones(len(batch)), features])

    def build_model(scaled_weights: np.ndarray, penalty: float) -> LinearOneVsRestModel:
        coefficients = np.zeros((len(counts), len(all_indices)))
        coefficients[:, indices] = scaled_weights[:, 1:] / std
        intercepts = scaled_weights[:, 0] - coefficients[:, indices] @ mean
        weights = {
            "coefficients": coefficients.tolist(),
            "intercepts": intercepts.tolist(),
        }
        return LinearOneVsRestModel(
            inputCol="features", outputCol="prediction", regParam=penalty, **weights
        )

    width = len(indices) + 2
    penalties = [estimator.penalty for estimator in estimators]
    work = counts.sum() * (width + len(counts)) * len(estimators) // _MATRIX_SPEEDUP
    num_tasks = choose_task_count(
        dataset.sparkSession, int(counts.sum() * width), int(work), fewest=1
    )
    train_df = dataset.select(
        "label", vector_to_array(col("features")).alias("features")
    ).coalesce(num_tasks)
    with blocks_of(train_df, standardize, width) as blocks:
        return list(
            map(
                build_model,
                _fit_classes(blocks, counts, penalties, feature_masks[:, indices]),
                penalties,
            )
        )


def _fit_classes(
    blocks: Blocks, counts: np.ndarray, penalties: Sequence[float], uses: np.ndarray
) -> np.ndarray:
    """Fit the intercept and weights for each model and class. Weights outside a model's `uses` mask stay 0.

    A class that contains all rows or none gets an infinite intercept.
    """
    weights = np.zeros((len(penalties), len(counts), blocks.width - 1))
    with np.errstate(divide="ignore"):
        weights[..., 0] = np.log(counts / (counts.sum() - counts))
    solvers = {
        idx: _minimize_lbfgs(weights[idx].copy())
        for idx in np.ndindex(weights.shape[:2])
        if np.isfinite(weights[idx][0])
    }
    for solver in solvers.values():
        next(solver)
    while solvers:
        models, labels = zip(*solvers, strict=True)
        sums = blocks.total(
            partial(_log_loss_and_gradient, labels, weights[models, labels])
        ).reshape(len(labels), -1)
        for model, label, means in zip(
            models, labels, sums / counts.sum(), strict=True
        ):
            current_weights = weights[model, label]
            l2_grad = penalties[model] * np.r_[0, current_weights[1:]]
            gradient = (means[1:] + l2_grad) * np.r_[True, uses[model]]
            try:
                weights[model, label] = solvers[model, label].send(
                    (means[0] + l2_grad @ current_weights / 2, gradient)
                )
            except StopIteration:
                del solvers[model, label]
    return weights


def _log_loss_and_gradient(
    labels: Sequence[int], weights: np.ndarray, block: np.ndarray
) -> np.ndarray:
    """Sum the log loss and gradient for each class and its weights over `block`, whose first column is the label."""
    inputs, sums = block[:, 1:], []
    for start in range(0, len(labels), _SCORE_BATCH_SIZE):
        batch = slice(start, start + _SCORE_BATCH_SIZE)
        signs = np.where(block[:, :1] == labels[batch], -1.0, 1.0)
        neg_margins = signs * (inputs @ weights[batch].T)
        odds = np.exp(-abs(neg_margins))
        losses = np.maximum(neg_margins, 0) + np.log(1 + odds)
        score_gradients = signs * np.where(neg_margins > 0, 1, odds) / (1 + odds)
        sums.append(np.column_stack([losses.sum(axis=0), score_gradients.T @ inputs]))
    return np.vstack(sums)


def _minimize_lbfgs(
    point: np.ndarray,
) -> Generator[np.ndarray, tuple[float, np.ndarray], None]:
    """Run L-BFGS as a coroutine: yield each point and receive its loss and gradient. The last point is the minimum."""
    loss, gradient = yield point
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_ITERATIONS):
        if abs(gradient).max() < _TOLERANCE:
            return
        step, alphas = -gradient, []
        for point_delta, grad_delta in reversed(history):
            alphas.append(point_delta @ step / (point_delta @ grad_delta))
            step = step - alphas[-1] * grad_delta
        if history:
            point_delta, grad_delta = history[-1]
            step = step * (point_delta @ grad_delta) / (grad_delta @ grad_delta)
        for point_delta, grad_delta in history:
            step = (
                step
                + (alphas.pop() - grad_delta @ step / (point_delta @ grad_delta))
                * point_delta
            )
        while (trial := (yield point + step))[
            0
        ] > loss + 1e-4 * gradient @ step and abs(step).max() > 1e-12:
            step = step / 2
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        point, (loss, gradient) = point + step, trial
