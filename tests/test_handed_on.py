"""The mail queue, lists by language and the research extract, on small made-up rows."""

from __future__ import annotations

import datetime as dt

from rollcall.operators import households, research


def test_siblings_share_a_row_per_language(spark):
    lists = spark.createDataFrame([(1, "a@x.org", [1, 2, 3])], "household_id long, email string, student_ids array<long>")
    choices = spark.createDataFrame([(1, "en"), (2, "es"), (3, "en"), (3, "es")], "id long, template_key string")
    templates = spark.createDataFrame([("en", 0), ("es", 1)], "template_key string, lang int")
    got = {r.template_key: (r.lang, r.student_ids) for r in
           households.recipients_by_language(lists, choices, templates).collect()}
    assert got == {"en": (0, [1, 3]), "es": (1, [2, 3])}


def test_extract_masks_small_groups(spark):
    # Grade 1 has three students, grades 2 and 3 one each at school 1; school 2 has one student.
    students = spark.createDataFrame([(1, n, 100 + n, g) for n, g in enumerate((1, 1, 1, 2, 3))] + [(2, 0, 100, 1)],
                                     "sc int, sn long, id long, gr int")
    monday = dt.date(2024, 1, 8)
    trend = students.selectExpr("sc", "sn", f"date'{monday}' as week_start", "5L as days", "1L as absent_days")
    got = lambda secret: research.masked_extract(trend, students, secret, smallest=2).collect()
    assert sorted((r.sc, r.gr or 0) for r in got("made up")) == [(1, 0), (1, 0), (1, 1), (1, 1), (1, 1)]
    keys = {r.student_key for r in got("made up")}
    assert len(keys) == 5 and keys == {r.student_key for r in got("made up")}
    assert not keys & {r.student_key for r in got("other")}
