"""Tests for missing value handling, type casting, search, views and pivots."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tablewright.operators import columns, missing, pivots
from tablewright.operators.missing import DropPolicy
from tablewright.operators.search import search
from tablewright.operators.views import register_view
from tablewright.runtime.bounds import TooManyRowsError
from tests.support import assert_same_rows, collect_rows

NAN, INF = float("nan"), float("inf")


@pytest.fixture
def holes(table):
    rows = [("", 1.0, 1), ("NaN", NAN, 2), (None, None, None), (None, 4.0, None)]
    return table("text string, `cost (for.two)` double, votes int", rows)


def test_nan_is_missing_but_not_null(holes):
    expected = [
        ("text", 2, 50.0, 2, 50.0),
        ("cost (for.two)", 1, 25.0, 2, 50.0),
        ("votes", 2, 50.0, 2, 50.0),
    ]
    assert_same_rows(missing.profile_missing_values(holes), expected)
    assert_same_rows(
        missing.profile_missing_values(holes.select("votes").limit(0)),
        [("votes", 0, None, 0, None)],
    )


def test_drop_impact_matches_actual_dropped_row_count(holes):
    renamed_df = holes.toDF("text", "cost", "votes")
    policies = {
        "any": (DropPolicy(holes.columns), renamed_df.dropna()),
        "all": (DropPolicy(holes.columns, 1), renamed_df.dropna("all")),
        "two": (DropPolicy(holes.columns, 2), renamed_df.dropna(thresh=2)),
        "subset": (DropPolicy(["votes"]), renamed_df.dropna(subset=["votes"])),
    }
    for name, total, dropped, percent in missing.compute_drop_impact(
        holes, {n: p for n, (p, _) in policies.items()}
    ).collect():
        policy, expected_df = policies[name]
        assert total - dropped == policy.apply(holes).count() == expected_df.count()
        assert percent == 25 * dropped


def test_mean_imputation_widens_integers_and_ignores_nan_in_mean(holes):
    imputed_df = missing.fill_mean(
        holes.withColumn("text", lit(None).cast("double")), holes.columns
    )
    assert_same_rows(
        imputed_df,
        [(None, 1.0, 1.0), (None, 2.5, 2.0), (None, 2.5, 1.5), (None, 4.0, 1.5)],
    )


def test_infinities_are_imputed_only_after_nullifying(table):
    df = table("x double", [1.0, INF, None])
    assert collect_rows(missing.fill_mean(df, ["x"])) == [(1.0,), (INF,), (INF,)]
    assert (
        collect_rows(missing.fill_mean(missing.nullify_infinities(df, ["x"]), ["x"]))
        == [(1.0,)] * 3
    )


def test_complete_rows_exclude_null_and_non_finite_values(table):
    df = table("a double, b string", [(1.0, ""), (INF, "x"), (NAN, "x"), (1.0, None)])
    assert collect_rows(missing.filter_complete_rows(df)) == [(1.0, "")]


def test_cast_string_columns_returns_null_for_invalid_values(table):
    rows = [("0.21", "4.5", "2019-5-1", "true"), ("3000000000", "x", "2019-2-30", "?")]
    raw_df = table("a string, b string, c string, d string", rows)
    typed_df = columns.cast_string_columns(
        raw_df, {"a": "int", "b": "float", "c": "date", "d": "boolean"}
    )
    assert collect_rows(typed_df) == [
        (0, 4.5, date(2019, 5, 1), True),
        (None, None, None, None),
    ]
    assert columns.numeric_columns(typed_df) == ["a", "b"]


def test_date_gaps_can_be_negative_or_null(table):
    visits_df = table(
        "id int, a date, b date, c date",
        [(1, date(2020, 3, 1), date(2020, 2, 28), None)],
    )
    assert collect_rows(
        columns.stack_date_gaps(visits_df, ["id"], ["a", "b", "c"])
    ) == [(1, 1, -2), (1, 2, None)]


def test_row_can_match_multiple_search_predicates(table):
    matches_df = search(
        table("n int", [1, 2, 6, None]), {"even": "n % 2 = 0", "large": col("n") > 5}
    )
    assert_same_rows(matches_df, [("even", 2), ("even", 6), ("large", 6)])


def test_only_shared_views_are_visible_to_other_sessions(spark):
    other_session = spark.newSession()
    assert (
        spark.sql(f"SELECT * FROM {register_view(spark.range(2), 'own view')}").count()
        == 2
    )
    assert not other_session.catalog.tableExists("`own view`")
    assert (
        other_session.sql(
            f"SELECT * FROM {register_view(spark.range(3), 'shared_view', shared=True)}"
        ).count()
        == 3
    )


def test_pivots(table, setting):
    sales_df = table(
        "shop string, item string, n int",
        [("a", "x.1", 1), ("a", "x.1", 3), (None, "y", 5), ("b", None, 7)],
    )
    static_pivot_df = pivots.pivot(
        sales_df,
        ["shop"],
        "item",
        {"x.1": "x"},
        {"low": F.min("n"), "rows": count("n")},
    )
    assert static_pivot_df.columns == ["shop", "x_low", "x_rows"]
    assert_same_rows(
        static_pivot_df, [("a", 1, 2), (None, None, None), ("b", None, None)]
    )

    dynamic_pivot_df = pivots.dynamic_pivot(
        sales_df.filter("n < 7"), ["shop"], "item", F.sum("n")
    )
    expected = [("a", "x.1", 4), ("a", "y", None), (None, "x.1", None), (None, "y", 5)]
    assert_same_rows(
        pivots.unpivot(dynamic_pivot_df, ["shop"], "item", "n", "bigint"), expected
    )
    empty_pivot_df = pivots.dynamic_pivot(
        sales_df.limit(0), ["shop"], "item", F.sum("n")
    )
    assert pivots.unpivot(empty_pivot_df, ["shop"], "item", "n", "bigint").isEmpty()

    setting("spark.sql.pivotMaxValues", "1")
    with pytest.raises(TooManyRowsError):
        pivots.dynamic_pivot(sales_df, ["shop"], "item", F.sum("n"))
