"""Tests for table jobs without reference SQL and for options that the reference SQL does not cover."""

from decimal import ROUND_HALF_UP, Decimal

import pytest

from tablewright.plans.cards.shoppers import shopper_itemsets
from tablewright.plans.courses import reports as courses
from tablewright.plans.personality.patterns import (
    personality_sequences,
    personality_type_predictions,
)
from tablewright.plans.recipes.records import recipe_schema_discovery
from tablewright.plans.rentals import reports as rentals
from tablewright.plans.videos import reports as videos
from tests import brute_force
from tests.support import assert_same_rows, get_physical_plan, read_pandas, collect_rows


def test_answer_sequence_patterns_match_brute_force(spark, rough):
    def build_itemset(row, question_no):
        answers = {"o": row[f"ext{question_no}"], "e": row[f"ext{question_no + 1}"]}
        return [
            tag + answer
            for tag, answer in answers.items()
            if answer in ("1", "2", "3", "4", "5")
        ]

    responses = read_pandas(rough, "survey_responses").to_dict("records")
    sequences = [
        [build_itemset(row, question_no) for question_no in (1, 3, 5, 7, 9)]
        for row in responses
    ]
    expected = [
        (
            ">".join(map(",".join, pattern)),
            count,
            float(
                (Decimal(100 * count) / len(sequences)).quantize(
                    Decimal("0.01"), ROUND_HALF_UP
                )
            ),
            len(pattern),
            2 in map(len, pattern),
        )
        for pattern, count in brute_force.mine_sequence_patterns(
            sequences, least=3 * len(sequences) / 10
        ).items()
    ]
    assert_same_rows(personality_sequences(spark, rough), expected)


def test_approx_distinct_counts_are_within_tolerance(spark, data):
    by_category = (
        read_pandas(data, "trending_videos")
        .fillna({"category_id": "no category"})
        .groupby("category_id")
    )
    rows = videos.approx_distinct_videos(spark, data).collect()
    assert len(rows) == len(by_category)
    for category, row_count, *estimates in rows:
        group = by_category.get_group(category or "no category")
        assert row_count == len(group)
        assert estimates == pytest.approx(
            group[["video_id", "channel_title"]].nunique().tolist(), rel=0.2, abs=2
        )


def test_listing_sample_is_about_ten_percent_and_varies_by_seed(spark, data):
    total = len(read_pandas(data, "rental_listings"))
    sample_a, sample_b = (
        set(collect_rows(rentals.listing_sample(spark, data, seed=seed)))
        for seed in (42, 43)
    )
    assert (
        len(sample_a) == pytest.approx(0.1 * total, abs=1.2 * total**0.5)
        and sample_a != sample_b
    )


def test_category_ranking_transformer_accepts_custom_input(table):
    schema = "category_id string, title string, comment_count string"
    input_df = table(schema, [("a", "updating", "101"), ("b", None, "?")])
    assert collect_rows(
        videos.build_category_ranking_transformer().transform(input_df)
    ) == [("a", 1, 101, 1, 1), ("b", 1, None, 0, 0)]


def test_shared_listings_view_is_visible_across_sessions(spark, rough):
    shares_df = rentals.area_share_sql_report(
        spark, rough, view="everyones_listings", shared=True
    )
    other_session_df = spark.newSession().table("global_temp.everyones_listings")
    assert_same_rows(
        other_session_df.selectExpr("sum(reviews)"),
        shares_df.selectExpr("sum(reviews)"),
    )


@pytest.mark.parametrize(
    ("how", "leftovers"),
    [("inner", None), ("left", "section_only"), ("right", "grade_only")],
)
def test_each_join_type_is_subset_of_full_outer_join(spark, rough, how, leftovers):
    full_join_rows = collect_rows(courses.section_grade_reconcile(spark, rough))
    expected = [row for row in full_join_rows if row[-1] in ("matched", leftovers)]
    assert_same_rows(courses.section_grade_reconcile(spark, rough, how=how), expected)


def test_facility_filter_is_pushed_down(spark, data, setting):
    setting("spark.sql.maxMetadataStringLength", "1000")
    rooms_df = courses.section_rooms(spark, data, facility="0469")
    assert collect_rows(rooms_df.select("facility_code").distinct()) == [("0469",)]
    assert "EqualTo(room.facility_code,0469)" in get_physical_plan(rooms_df)


def test_jobs_emit_supplementary_reports(spark, data, reports):
    cells_pdf = courses.subject_facility_pivot(spark, data, report=reports).toPandas()
    assert reports["cross_table"].columns.tolist() == [
        "subject_name",
        *sorted(set(cells_pdf.facility_code)),
    ]

    singletons_df = (
        shopper_itemsets(spark, data, report=reports)
        .where("item_count = 1")
        .select("itemset", "freq")
    )
    assert set(collect_rows(singletons_df)) < set(
        reports["traits"].itertuples(index=False, name=None)
    )

    personality_type_predictions(spark, data, report=reports)
    assert (
        reports["itemsets"].freq.is_monotonic_decreasing
        and reports["rules"].support.min() >= 0.3
    )

    fields_df = recipe_schema_discovery(spark, data, report=reports)
    records_pdf = reports["records"].query("parsed").drop(columns=["line_no", "parsed"])
    assert records_pdf.isna().sum().to_dict() == dict(
        collect_rows(fields_df.select("field_name", "missing"))
    )
