"""Skipping groups, counselors' lists and masked copies, against plain versions."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from rollcall.operators import masking, skipping
from rollcall.plans import analysis, weekly
from rollcall.sources.tables import Tables
from tests.conftest import table_dir

SMALL, MID = table_dir("sf0.001"), table_dir("sf0.01")


def _tail(mean, count):
    return math.fsum(math.exp(-mean + i * math.log(mean) - math.lgamma(i + 1)) for i in range(count, count + 300))


def _plain_groups(rows):
    """All pairs of a school compared one by one."""
    out = {}
    for sc in {r[0] for r in rows}:
        own, slots = defaultdict(set), Counter()
        for s, sn, slot in rows:
            if s == sc:
                own[sn].add(slot)
                slots[slot] += 1
        chance = sum(m * m for m in slots.values()) / sum(slots.values()) ** 2
        every = len(own) * (len(own) - 1) / 2
        group = {sn: sn for sn in own}
        found = {}
        for a, b in itertools.combinations(sorted(own), 2):
            together, mean = len(own[a] & own[b]), len(own[a]) * len(own[b]) * chance
            if together >= 2 and (p := _tail(mean, together)) <= 0.001:
                found[a, b] = together, mean, p, p * every <= 0.05
                if found[a, b][3]:
                    old, new = sorted((group[a], group[b]), reverse=True)
                    group = {sn: new if g == old else g for sn, g in group.items()}
        out |= {(sc, a, b): (*v[:3], group[a] if v[3] else None) for (a, b), v in found.items()}
    return out


def _same_groups(found, want):
    got = {(r.sc, r.sn_a, r.sn_b): r for r in found}
    assert set(got) == set(want)
    for key, (together, mean, p, group) in want.items():
        r = got[key]
        assert (r.together, r.group_id) == (together, group)
        assert r.expected == pytest.approx(mean) and r.p_value == pytest.approx(p)


def test_friends_who_skip_together_are_found(spark):
    """Made-up skips: two groups of friends, many who skip alone, and a day on which a school leaves early."""
    rng = random.Random(3)
    rows = {(1, sn, (rng.randrange(100), rng.randrange(1, 63))) for sn in range(150) for _ in range(rng.randrange(1, 9))}
    for friends in ((3, 40, 77), (5, 9)):
        rows |= {(1, sn, (day, 32)) for sn in friends for day in range(friends[0], 60, 6)}
    rows |= {(sc, sn, (101, 31)) for sc, n in ((1, 30), (2, 150)) for sn in range(n)}
    found = skipping.skipping_groups(spark.createDataFrame(list(rows), "sc int, sn long, slot struct<dy: int, periods: int>")).collect()
    _same_groups(found, _plain_groups(rows))
    groups = defaultdict(set)
    for r in found:
        if r.group_id is not None:
            groups[r.group_id] |= {r.sn_a, r.sn_b}
    assert groups == {3: {3, 40, 77}, 5: {5, 9}} and all(r.sc == 1 for r in found)
    assert skipping.skipping_groups(spark.createDataFrame([], "sc int, sn long, slot struct<dy: int, periods: int>")).count() == 0


def test_students_who_share_one_slot_do_not_meet(spark):
    """A thousand students of a slot make no pairs unless they share another one."""
    rows = [(1, sn, [sn, 2000], 2, 2) for sn in range(1000)] + [(1, sn, [1500, 1600, 2000], 3, 2) for sn in (1000, 1001)]
    met = skipping.rare_twos(spark.createDataFrame(rows, "sc int, sn long, slots array<int>, size int, fewest int"))
    shared = met.groupBy("sc", "first", "second").agg(F.collect_set("sn").alias("sn")).where(F.size("sn") > 1).collect()
    assert {(r.first, r.second) for r in shared} == {(1500, 1600), (1500, 2000), (1600, 2000)}
    assert all(set(r.sn) == {1000, 1001} for r in shared)


def test_skips_of_a_whole_table(spark):
    t = Tables(spark, MID)
    codes = {(r.sc, r.cd) for r in t.absence_codes.where("del = 0 and ad = 0").collect()}
    rows = set()
    for r in analysis._current(t).where("dt <= '2024-02-20'").collect():
        missed = [p for p in range(1, 7) if r[f"a{p}"] not in ("E", "M") and (r.sc, r[f"a{p}"]) in codes]
        if 1 <= len(missed) <= 5 and not (r.al != "N" and (r.sc, r.al) in codes):
            rows.add((r.sc, r.sn, (r.dy, tuple(missed))))
    _same_groups(analysis.skipping_groups(spark, MID).collect(), _plain_groups(rows))


def test_every_followed_student_is_on_the_lists(spark):
    rows = analysis.counselor_worklist(spark, MID).collect()
    bands = {r.id: r for r in weekly.absence_comparison(spark, MID).collect() if r.abs_graph_bg in ("yellowbar", "redbar")}
    counselors = defaultdict(set)
    for r in weekly.student_roster(spark, MID).collect():
        counselors[r.sc, r.id].add(r.counselor or None)
    legend = {r.id: r.codes_used for r in weekly.codes_legend(spark, MID).collect()}
    streaks = {(r.sc, r.sn): r.streak_days for r in analysis.current_absence_streak(spark, MID, min_days=1).collect()}
    assert {(r.id, r.counselor) for r in rows} == {(i, c) for i, b in bands.items() for c in counselors[b.sc, i]}
    lists = defaultdict(list)
    for r in rows:
        lists[r.sc, r.counselor].append(r)
        assert (r.num_all_day_abs, r.abs_graph_bg) == (bands[r.id].num_all_day_abs, bands[r.id].abs_graph_bg)
        assert r.codes_used == legend[r.id] and r.streak_days == streaks.get((r.sc, r.sn), 0)
    assert len(lists) > 1
    for own in lists.values():
        own.sort(key=lambda r: (-r.num_all_day_abs, -r.streak_days, r.id, r.sn))
        assert [r.place for r in own] == list(range(1, len(own) + 1))


def test_numbers_are_permuted(spark):
    values = [None, 0, 1, 2, 2 ** 31, 2 ** 62 - 1, 2 ** 63 - 1, -1, *range(1000, 3000)]
    rows = spark.createDataFrame([(v,) for v in values], "v long")
    one, again, other, school = rows.select(
        F.array(*[F.array_agg(F.coalesce(m, F.lit(-5))) for m in (
            masking.masked_number(F.col("v"), "one"), masking.masked_number(F.col("v"), "one"),
            masking.masked_number(F.col("v"), "other"), masking.masked_number(F.col("v"), "one", F.lit(3)))])).first()[0]
    assert one == again and len(set(one)) == len(values) and one.count(-5) == 1
    assert not set(one[1:]) & set(values) and not set(one[1:]) & set(other[1:]) and not set(one[1:]) & set(school[1:])
    assert all((a < 0) == (b is None or b < 0) for a, b in zip(one, values))


def test_reports_run_on_the_masked_copy(spark, tmp_path):
    copied = analysis.masked_extract(spark, SMALL, "made-up secret", str(tmp_path))
    old = Tables(spark, SMALL).raw("students")
    assert copied.columns == old.columns and copied.count() == old.count()
    kept = [c for c in weekly.absence_counts(spark, SMALL).columns if c not in ("id", "sn", "ln", "fn")]
    for job, columns in ((weekly.absence_counts, kept), (weekly.contact_coverage, ["*"]),
                         (analysis.household_groups, ["household_size"])):
        before, after = (Counter(map(str, job(spark, d).select(*columns).collect())) for d in (SMALL, str(tmp_path)))
        assert before == after and before
    for c in ("ln", "fn", "pg", "ad", "zc", "tl", "pem", "sem"):
        values = lambda df: {r[0] for r in df.select(F.trim(c)).distinct().collect()} - {None, ""}
        assert values(old) and not values(old) & values(copied)
    assert {(r[0].month, r[0].day, r[0].hour) for r in copied.select("bd").distinct().collect()} == {(1, 1, 0)}
