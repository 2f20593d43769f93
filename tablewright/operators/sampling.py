"""Deterministic sampling and splitting based on a hash of each row's key.

Spark's built-in samplers depend on row position, so their results vary with the file layout and can change on
task retry. Hashing always selects the same rows for a given seed and requires no shuffle.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    floor,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tablewright.functions.names import ColumnOrName, column

TEST_FRACTION = 0.3
SPLIT_SEED = 40


def hash_uniform(key: ColumnOrName, seed: int, salt: str) -> Column:
    """Hash the key to a uniform value in [0, 1). Different seeds or salts give independent values."""
    return shiftrightunsigned(xxhash64(lit(f"{salt}:{seed}"), column(key)), 11) / float(
        2**53
    )


def sample(df: DataFrame, key: ColumnOrName, fraction: float, seed: int) -> DataFrame:
    """Sample each row with probability `fraction`, without replacement."""
    return df.filter(hash_uniform(key, seed, "sample") < _validate_fraction(fraction))


def sample_by_label(
    df: DataFrame, key: ColumnOrName, label_col: str, fractions: Mapping, seed: int
) -> DataFrame:
    """Return a stratified sample using per-label `fractions`. Rows with unlisted labels are dropped."""
    row_fraction = coalesce(
        *(
            when(column(label_col) == label, _validate_fraction(fraction))
            for label, fraction in fractions.items()
        )
    )
    return df.filter(
        column(label_col).isin(list(fractions))
        & (hash_uniform(key, seed, "sample") < row_fraction)
    )


def is_test_row(
    key: ColumnOrName, test_fraction: float = TEST_FRACTION, seed: int = SPLIT_SEED
) -> Column:
    """Return a predicate that selects the test set of a train/test split."""
    return hash_uniform(key, seed, "split") < _validate_fraction(test_fraction)


def assign_fold(key: ColumnOrName, num_folds: int, seed: int = SPLIT_SEED) -> Column:
    """Return the row's 0-based cross-validation fold."""
    return floor(hash_uniform(key, seed, "fold") * num_folds).cast("int")


def _validate_fraction(fraction: float) -> float:
    if not 0 <= fraction <= 1:
        raise ValueError(f"a share of rows must lie between 0 and 1, not {fraction}")
    return float(fraction)
