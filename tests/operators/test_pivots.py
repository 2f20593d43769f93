"""Tests for dynamic pivots, which derive their column names from the data."""

from pyspark.sql import functions as F

from tablewright.operators.pivots import dynamic_pivot, unpivot
from tests.support import assert_same_rows


def test_pivot_values_can_differ_only_by_case_or_match_grouping_column(table):
    rows = [
        ("loft", "Queens", 1),
        ("loft", "queens", 2),
        ("loft", "room", 4),
        ("loft", "queens_2", 8),
    ]
    pivoted_df = dynamic_pivot(
        table("room string, area string, n long", rows), ["room"], "area", F.sum("n")
    )
    assert pivoted_df.columns == ["room", "Queens", "queens", "queens_2", "room"]
    assert_same_rows(unpivot(pivoted_df, ["room"], "area", "n", "bigint"), rows)
