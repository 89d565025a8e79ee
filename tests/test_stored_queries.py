"""Stored query texts: same rows as the jobs of their names, and values that stay values."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException

from rollcall.plans import stored_queries, weekly
from tests.conftest import assert_same_rows, rows_of_spark, table_dir

SCALES = [s for s in ("sf0.001", "odd") if os.path.isdir(table_dir(s))]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("run_date, schools", [("2024-02-21", (2, 3, 4, 5, 6, 7, 8, 9)), ("2023-08-01", (16,))])
def test_texts_return_what_the_jobs_do(spark, scale, run_date, schools):
    d = table_dir(scale)
    jobs = {"student_contacts": weekly.student_contacts(spark, d, run_date, schools),
            "absence_counts": weekly.absence_counts(spark, d, run_date, schools),
            "last_school_days": weekly.last_school_days(spark, d, run_date),
            "code_titles": weekly.code_titles(spark, d, schools),
            "attendance_details": weekly.attendance_details(spark, d, run_date, schools)}
    summary = {r.query_name: r for r in stored_queries.parameterized_query(spark, d, run_date).collect()}
    assert set(summary) == set(jobs)
    for name, rows in stored_queries.weekly_queries(spark, d, run_date, schools).items():
        assert rows.columns == jobs[name].columns
        want = rows_of_spark(jobs[name])
        assert_same_rows(rows_of_spark(rows), want, name)
        assert summary[name].rows_returned == sum(want.values())
        assert summary[name].students == (jobs[name].select("id").distinct().count() if "id" in jobs[name].columns else None)


def test_values_never_become_part_of_the_query(spark):
    d = table_dir("sf0.001")
    # Made-up hostile values.
    for value in ("O'Brien", "' OR '1'='1", "{sc}", ":other", "x; DROP VIEW students --", "/* */ \\ \" \n`"):
        row = stored_queries.run_text(spark, d, "SELECT :v AS v, count(*) AS n FROM students WHERE ln = :v", v=value).first()
        assert (row.v, row.n) == (value, 0)
        assert stored_queries.run_text(spark, d, "SELECT :v[1] AS v, '{:v}' AS t", v=["", value]).first() == (value, "{:v}")


def test_a_place_without_a_value_is_an_error(spark):
    with pytest.raises(AnalysisException):
        stored_queries.run_text(spark, table_dir("sf0.001"), "SELECT :v", w=1).collect()


def test_views_of_the_caller_stay(spark):
    spark.range(3).createOrReplaceTempView("students")
    stored_queries.parameterized_query(spark, table_dir("sf0.001")).collect()
    assert spark.table("students").count() == 3
    spark.catalog.dropTempView("students")
