"""Reports on instructors, rooms and grades, joined through sections and offerings.

Sections and grades can be heavily skewed toward one offering, so grades are pre-aggregated before joining where
possible, and all joins use skew-tolerant strategies.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count_distinct,
    desc,
    explode,
    lit,
)

from tablewright.functions.numbers import percent
from tablewright.functions.recode import first_match
from tablewright.operators.joins import skew_join, lookup_join, anti_join
from tablewright.operators.ordering import top_k
from tablewright.operators.pivots import dynamic_pivot, unpivot
from tablewright.runtime.reporting import Reporter, store_report
from tablewright.sources.tables import load_table

_OFFERING_KEY = ["offering_uuid"]
_SECTION_KEY = ["offering_uuid", "section_number"]
_GRADE_COLUMNS = ("a_count", "b_count", "c_count", "d_count", "f_count")


def course_instructors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the instructors of each section that has a matching offering."""
    sections = load_table(spark, data_dir, "course_sections").select(
        "section_uuid", "offering_uuid", "instructors"
    )
    offerings = load_table(spark, data_dir, "course_offerings").select(
        "offering_uuid", "course_name"
    )
    return (
        lookup_join(sections, offerings, _OFFERING_KEY, "inner")
        .withColumn("teacher", explode("instructors"))
        .filter(col("teacher").isNotNull())
        .select(
            "teacher.instructor_id",
            "teacher.instructor_name",
            "section_uuid",
            "offering_uuid",
            "course_name",
        )
    )


def section_rooms(
    spark: SparkSession, data_dir: str, *, facility: str | None = None
) -> DataFrame:
    """Return the room, course and term of each section that has a room, optionally filtered by `facility`."""
    room_fields = ["room_uuid", "facility_code", "room_code"]
    sections = (
        load_table(spark, data_dir, "course_sections")
        .select(
            "section_uuid", *(f"room.{field}" for field in room_fields), *_SECTION_KEY
        )
        .filter(col("room_uuid").isNotNull())
    )
    if facility is not None:
        sections = sections.filter(col("facility_code") == facility)
    offerings = load_table(spark, data_dir, "course_offerings").select(
        "offering_uuid", "term_code", "course_name"
    )
    return lookup_join(sections, offerings, _OFFERING_KEY).drop("offering_uuid")


def subject_facility_pivot(
    spark: SparkSession,
    data_dir: str,
    *,
    facilities: Sequence[str] = ("0140", "0545", "0469", "0031"),
    report: Reporter = store_report,
) -> DataFrame:
    """Count sections by subject and facility, in long format, for the given `facilities` that appear in the data."""
    section_counts = (
        load_table(spark, data_dir, "course_sections")
        .filter(col("room.facility_code").isin(list(facilities)))
        .groupBy("offering_uuid", "room.facility_code")
        .count()
    )
    offerings = load_table(spark, data_dir, "course_offerings").select(
        "offering_uuid", "subjects"
    )
    subject_counts = (
        section_counts.join(offerings, _OFFERING_KEY)
        .withColumn("subject", explode("subjects"))
        .filter(col("subject").isNotNull())
        .select("subject.subject_name", "facility_code", "count")
    )
    pivoted = dynamic_pivot(
        subject_counts, ["subject_name"], "facility_code", F.sum("count")
    )
    report("cross_table", lambda: pivoted)
    return unpivot(pivoted, ["subject_name"], "facility_code", "sections", "bigint")


def hardest_courses(spark: SparkSession, data_dir: str, *, count: int = 5) -> DataFrame:
    """Return the top `count` offerings by number of failing grades."""
    fail_counts = (
        load_table(spark, data_dir, "grade_distributions")
        .filter(col("f_count").isNotNull())
        .groupBy("offering_uuid")
        .agg(F.sum("f_count").alias("fails"))
    )
    top_offerings = top_k(fail_counts, [desc("fails"), col("offering_uuid")], count)
    # A left join cannot broadcast its small left side, so prefilter the offerings with a semi-join.
    offerings = load_table(spark, data_dir, "course_offerings").join(
        top_offerings, _OFFERING_KEY, "left_semi"
    )
    return top_offerings.join(offerings, _OFFERING_KEY, "left").select(
        "place", "offering_uuid", "course_name", "fails"
    )


def section_grade_reconcile(
    spark: SparkSession, data_dir: str, *, how: str = "full"
) -> DataFrame:
    """Reconcile sections with grade records, flagging unmatched rows on either side.

    `how` is the join type: 'full', 'inner' (matches only), 'left' (all sections) or 'right' (all grade records).
    """
    sections = load_table(spark, data_dir, "course_sections").select(
        *_SECTION_KEY, "section_uuid"
    )
    graded_flag = lit(True).alias("graded")
    grades = load_table(spark, data_dir, "grade_distributions").select(
        *_SECTION_KEY, "f_count", graded_flag
    )
    status_rules = [
        (col("graded").isNull(), "section_only"),
        (col("section_uuid").isNull(), "grade_only"),
    ]
    return skew_join(sections, grades, _SECTION_KEY, how).select(
        *_SECTION_KEY,
        "section_uuid",
        "f_count",
        first_match(status_rules, "matched").alias("status"),
    )


def ungraded_offerings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offerings that have no grade records."""
    offerings = load_table(spark, data_dir, "course_offerings").select(
        "offering_uuid", "course_name", "term_code"
    )
    return anti_join(
        offerings, load_table(spark, data_dir, "grade_distributions"), _OFFERING_KEY
    )


def instructor_fail_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count graded sections, courses and students per instructor, and compute the student failure rate."""
    offerings = load_table(spark, data_dir, "course_offerings").select(
        "offering_uuid", "course_uuid"
    )
    grade_counts = {
        grade: coalesce(col(grade).cast("bigint"), lit(0)) for grade in _GRADE_COLUMNS
    }
    grades = load_table(spark, data_dir, "grade_distributions").select(
        *_SECTION_KEY,
        sum(grade_counts.values()).alias("students"),
        grade_counts["f_count"].alias("fails"),
    )
    sums = [F.sum("students").alias("students"), F.sum("fails").alias("fails")]
    section_totals = (
        lookup_join(grades, offerings, _OFFERING_KEY)
        .groupBy(*_SECTION_KEY, "course_uuid")
        .agg(*sums)
    )
    sections = load_table(spark, data_dir, "course_sections").select(
        *_SECTION_KEY, array_distinct("instructors.instructor_id").alias("teachers")
    )
    return (
        lookup_join(sections, section_totals, _SECTION_KEY, "inner")
        .withColumn("instructor_id", explode("teachers"))
        .filter(col("instructor_id").isNotNull())
        .groupBy("instructor_id")
        .agg(
            F.count("*").alias("graded_sections"),
            count_distinct("course_uuid").alias("courses"),
            *sums,
        )
        .withColumn("fail_percent", percent("fails", "students"))
    )
