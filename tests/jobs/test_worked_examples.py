"""Tests for relational jobs on small synthetic tables, with expected results computed by hand rather than by SQL."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tablewright.plans.courses import reports as courses
from tablewright.plans.rentals import quality
from tablewright.plans.rentals import reports as rentals
from tablewright.plans.videos import cleaning
from tablewright.plans.videos import reports as videos
from tests.support import assert_same_rows, data_dir


@pytest.fixture
def store(tmp_path):
    """Provide a writer that saves a table with its full schema (unlisted columns null) and returns the directory."""

    def write_table(name, columns, rows):
        schema = pq.read_schema(f"{data_dir('sf0.001')}/{name}.parquet")
        records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), tmp_path / f"{name}.parquet"
        )
        return str(tmp_path)

    return write_table


@pytest.fixture
def campus(store):
    offerings = [
        ("o1", "algebra", 1, "Algebra"),
        ("o2", "algebra", 2, None),
        ("o3", "botany", None, "Botany"),
    ]
    sections = [
        ("s1", "o1", 1, ("r1", "0469", "12"), [(7, "Ada"), (7, "Ada"), (8, None)]),
        ("s2", "o2", 1, None, [(7, "Ada")]),
        ("s3", "o2", None, (None, "469", "1"), []),
        ("s4", "lost", 1, ("r2", "469", "3"), [(9, "Lin")]),
    ]
    grades = [
        ("o1", 1, 3, 1),
        ("o1", 1, 3, 1),
        ("o2", 1, 2, None),
        ("o2", None, 0, 2),
        ("lost", 1, None, 0),
    ]
    store(
        "course_offerings", "offering_uuid course_uuid term_code course_name", offerings
    )
    store(
        "course_sections",
        "section_uuid offering_uuid section_number room instructors",
        sections,
    )
    return store(
        "grade_distributions", "offering_uuid section_number a_count f_count", grades
    )


@pytest.fixture
def listings(store):
    rows = [
        (1, 5, "Queens", "Astoria", "Private room", "n/a", " 012 "),
        (2, 5, "Brooklyn", "Bushwick", "Private room", "10.75", "$12"),
        (3, 4, "Brooklyn", "Bushwick", "Private room", "15", "13.9"),
        (4, 4, "Brooklyn", "Bushwik", "private room", "99", "-1"),
        (5, None, "Manhattan", None, "Shared room", "40", "12"),
        (6, 6, None, None, None, None, "1,234"),
    ]
    columns = "listing_id host_id neighbourhood_group neighbourhood room_type price number_of_reviews"
    return store("rental_listings", columns, rows)


def test_hardest_courses_counts_duplicate_grades_and_breaks_ties_by_offering_id(
    spark, campus
):
    expected = [(1, "o1", "Algebra", 2), (2, "o2", None, 2), (3, "lost", None, 0)]
    assert_same_rows(courses.hardest_courses(spark, campus), expected)


def test_only_offerings_without_grade_rows_are_ungraded(spark, campus):
    assert_same_rows(
        courses.ungraded_offerings(spark, campus), [("o3", "Botany", None)]
    )


def test_fail_rates_deduplicate_instructors_within_section(spark, campus):
    expected = [(7, 2, 1, 10, 2, 20.0), (8, 1, 1, 8, 2, 25.0), (9, 1, 0, 0, 0, None)]
    assert_same_rows(courses.instructor_fail_rates(spark, campus), expected)


def test_reconciliation_does_not_match_null_join_keys(spark, campus):
    matched = [
        ("o1", 1, "s1", 1),
        ("o1", 1, "s1", 1),
        ("o2", 1, "s2", None),
        ("lost", 1, "s4", 0),
    ]
    unmatched = [
        ("o2", None, "s3", None, "section_only"),
        ("o2", None, None, 2, "grade_only"),
    ]
    assert_same_rows(
        courses.section_grade_reconcile(spark, campus),
        [(*row, "matched") for row in matched] + unmatched,
    )


def test_course_instructors_keeps_duplicates_and_drops_unmatched_sections(
    spark, campus
):
    duplicates = [(7, "Ada", "s1", "o1", "Algebra")] * 2
    expected = [
        *duplicates,
        (8, None, "s1", "o1", "Algebra"),
        (7, "Ada", "s2", "o2", None),
    ]
    assert_same_rows(courses.course_instructors(spark, campus), expected)


def test_section_rooms_keeps_sections_without_matching_offering(spark, campus):
    expected = [
        ("s1", "r1", "0469", "12", 1, 1, "Algebra"),
        ("s4", "r2", "469", "3", 1, None, None),
    ]
    assert_same_rows(courses.section_rooms(spark, campus), expected)


def test_host_review_totals_breaks_ties_by_lowest_host_id(spark, listings):
    expected = [(4, 2, 12, True), (5, 2, 12, False), (6, 1, None, False)]
    assert_same_rows(rentals.host_review_totals(spark, listings), expected)


def test_null_area_forms_separate_group(spark, listings):
    expected = [
        ("Queens", "Astoria", 12, 33.33),
        ("Brooklyn", "Bushwick", 13, 36.11),
        ("Brooklyn", "Bushwik", -1, -2.78),
        ("Manhattan", None, 12, 33.33),
        (None, None, None, None),
    ]
    assert_same_rows(rentals.area_share_sql_report(spark, listings), expected)


def test_empty_pivot_cells_are_null(spark, listings):
    expected = [
        ("Private room", None, 12.5, 1, 2),
        ("Shared room", 40.0, None, None, None),
    ]
    assert_same_rows(rentals.room_price_pivot(spark, listings), expected)


def test_fuzzy_match_returns_all_areas_within_edit_distance(spark, listings):
    expected = [
        (1, "Astoria", "Astoria", 0),
        *((listing_id, "Bushwick", "Bushwick", 0) for listing_id in (2, 3)),
        *((listing_id, "Bushwick", "Bushwik", 1) for listing_id in (2, 3)),
        (4, "Bushwik", "Bushwik", 0),
        (4, "Bushwik", "Bushwick", 1),
        *((listing_id, None, None, None) for listing_id in (5, 6)),
    ]
    assert_same_rows(quality.area_typo_match(spark, listings), expected)


def test_keyword_flag_matches_whole_words_only(spark, store):
    titles = [("a", " (EPIC!) day"), ("b", "epic-new"), ("c", "Épically"), ("d", None)]
    expected = [
        ("a", "epic day", True),
        ("b", "epicnew", False),
        ("c", "pically", False),
        ("d", None, None),
    ]
    assert_same_rows(
        cleaning.keyword_flag(
            spark, store("trending_videos", "video_id title", titles)
        ),
        expected,
    )


def test_hashtag_and_mention_extraction_ignores_urls_and_emails(spark, store):
    posts = [
        ("a", "x", "#Go me@example.org @you #go http://example.org/#top"),
        ("b", None, "#GO"),
        ("c", "x", None),
    ]
    input_dir = store("trending_videos", "video_id channel_title description", posts)
    expected = [
        ("a", None, "#Go me@example.org @you #go", "@you", "#Go,#go"),
        ("b", None, "#GO", "", "#GO"),
    ]
    assert_same_rows(cleaning.post_text_clean(spark, input_dir), expected)
    assert_same_rows(videos.hashtag_usage(spark, input_dir), [("#go", 3, 2, 1)])


def test_invalid_dates_are_null_and_date_diffs_can_be_negative(spark, store):
    leap_day = ("a", "29.02.16", "soon")
    rows = [
        ("a", " 01.01.16", "2016-01-03T23:59:59.000Z"),
        leap_day,
        leap_day,
        ("b", "29.02.15", None),
    ]
    input_dir = store("trending_videos", "video_id trending_date publish_time", rows)
    assert_same_rows(
        videos.milestone_gaps(spark, input_dir),
        [("a", 1, -2), ("a", 2, 59), ("b", 1, None), ("b", 2, None)],
    )
    expected_days = [
        (date(2016, 1, 1), 2016, 1, 1, 1, 6, 53, 1),
        (date(2016, 2, 29), 2016, 2, 29, 60, 2, 9, 2),
    ]
    assert_same_rows(
        videos.video_calendar(spark, input_dir), [*expected_days, (*[None] * 7, 1)]
    )


def test_top_videos_sorts_views_numerically(spark, store):
    views = [("b", "900"), ("a", "900.9"), ("c", "5000000000"), ("d", "9,999")]
    expected = [
        (1, "c", None, 5_000_000_000, "5,000,000,000"),
        (2, "a", None, 900, "900"),
        (3, "b", None, 900, "900"),
    ]
    assert_same_rows(
        videos.top_videos(spark, store("trending_videos", "video_id views", views)),
        expected,
    )


def test_square_returns_null_on_int64_overflow(spark, store):
    input_dir = store(
        "trending_videos",
        "video_id dislikes",
        [("a", "3037000499"), ("b", "3037000500"), ("c", "12+")],
    )
    expected = [
        ("a", 3_037_000_499, 3_037_000_499**2),
        ("b", 3_037_000_500, None),
        ("c", None, None),
    ]
    assert_same_rows(cleaning.custom_function_square(spark, input_dir), expected)
