"""Query texts kept apart from the code, run with values bound to their named places.

A text is Spark SQL over the extract's tables, under their own names and with
strings trimmed as everywhere else.  ``:name`` is a place for a value.  Spark
puts a value in as a literal after it has read the text, so whatever a value
holds, it stays a value.  The weekly run's texts are in the folder ``texts``;
``run_text`` takes any other one too.
"""

from __future__ import annotations

import re
from functools import reduce
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.settings import DEFAULT_RUN_DATE, DEFAULT_SETTINGS, as_date
from rollcall.sources.schemas import SCHEMAS
from rollcall.sources.tables import read_table

WEEKLY_TEXTS = ("student_contacts", "absence_counts", "last_school_days", "code_titles", "attendance_details")


def weekly_text(name: str) -> str:
    """One of the weekly run's texts; its places are ``run_date`` and ``schools``."""
    return resources.files("rollcall.plans").joinpath("texts", f"{name}.sql").read_text()


def _session(spark: SparkSession, tables_dir: str, texts: list[str]) -> SparkSession:
    """A session of its own with the tables that the texts name, so that no view of the caller's is replaced."""
    own = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if own.conf.isModifiable(key):
            own.conf.set(key, value)
    named = {word.lower() for text in texts for word in re.findall(r"\w+", text)}
    for table in named & set(SCHEMAS):
        read_table(own, tables_dir, table).createOrReplaceTempView(table)
    return own


def run_text(spark: SparkSession, tables_dir: str, text: str, **values) -> DataFrame:
    """The rows of ``text`` with ``values`` (numbers, strings, dates, None, or lists of them) in its places.

    A place without a value is an error.  Values that the text has no place for are ignored.
    """
    return _session(spark, tables_dir, [text]).sql(text, args=values)


def weekly_queries(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE, schools=None) -> dict[str, DataFrame]:
    """The rows of each weekly text for a run date and its schools, or other ``schools``."""
    day = as_date(run_date)
    values = {"run_date": day, "schools": list(DEFAULT_SETTINGS.route(day)[0] if schools is None else schools)}
    texts = {name: weekly_text(name) for name in WEEKLY_TEXTS}
    session = _session(spark, tables_dir, list(texts.values()))
    return {name: session.sql(text, args=values) for name, text in texts.items()}


def parameterized_query(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """(query_name, rows_returned, students): what the weekly texts return for a run date, summed up.

    ``students`` counts distinct ids; it is null for texts that return none.
    """
    def summary(name: str, rows: DataFrame) -> DataFrame:
        students = F.countDistinct("id") if "id" in rows.columns else F.lit(None).cast("long")
        return rows.agg(F.count(F.lit(1)).alias("rows_returned"), students.alias("students")).select(
            F.lit(name).alias("query_name"), "rows_returned", "students")

    return reduce(DataFrame.unionByName, (summary(*found) for found in weekly_queries(spark, tables_dir, run_date).items()))
