"""The weekly report: comparison with the cohort median and the five-day grid.

The report has one row per counted students row: eleven leading columns
(sc, id, ln, fn, cl, num_all_day_abs, num_days_avg_miss, stumiss_width,
avgmiss_width, abs_graph_bg, codes_used) and fifteen grid columns for each of
the five recent school days, oldest first: d{n}_date, d{n}_aL, d{n}_aL_bg,
then d{n}_p{p} and d{n}_p{p}_bg for periods 1..6.  An empty cell is ''.

Medians are exact and computed from a histogram of absence counts, so no
task ever holds a whole cohort or school: the values are small whole
numbers and their histogram is bounded by the number of school days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.comparison import absence_band, median_bar_width, student_bar_width
from rollcall.functions.marks import PERIOD_COLUMNS, code_label, is_mark, mark_color
from rollcall.settings import RECENT_DAY_COUNT

LEADING_COLUMNS = ("sc", "id", "ln", "fn", "cl", "num_all_day_abs", "num_days_avg_miss",
                   "stumiss_width", "avgmiss_width", "abs_graph_bg", "codes_used")

SLOTS = tuple(range(1, RECENT_DAY_COUNT + 1))
PERIODS = (1, 2, 3, 4, 5, 6)


def grid_columns(slots=SLOTS) -> list[str]:
    cols = []
    for n in slots:
        cols += [f"d{n}_date", f"d{n}_aL", f"d{n}_aL_bg"]
        for p in PERIODS:
            cols += [f"d{n}_p{p}", f"d{n}_p{p}_bg"]
    return cols


REPORT_COLUMNS = LEADING_COLUMNS + tuple(grid_columns())


def exact_median(values: DataFrame, value_col: str, keys=(), out_col: str = "median") -> DataFrame:
    """Exact median of ``value_col`` per ``keys`` (mean of the two middle values
    for an even count), rounded half to even, with the row count ``n_rows``.

    Values are first counted per distinct value; the cumulative window then
    runs over distinct values only.  Groups without rows give no row.
    """
    keys = list(keys)
    hist = values.groupBy(*keys, value_col).agg(F.count(F.lit(1)).alias("_c"))
    order = Window.partitionBy(*keys).orderBy(value_col) if keys else Window.orderBy(value_col)
    whole = Window.partitionBy(*keys) if keys else Window.partitionBy()
    cum = (hist.withColumn("_cum", F.sum("_c").over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .withColumn("_n", F.sum("_c").over(whole)))
    lo = F.floor((F.col("_n") - 1) / 2)
    hi = F.floor(F.col("_n") / 2)
    agg = (cum.groupBy(*keys)
           .agg(F.min(F.when(F.col("_cum") > lo, F.col(value_col))).alias("_lo"),
                F.min(F.when(F.col("_cum") > hi, F.col(value_col))).alias("_hi"),
                F.max("_n").alias("n_rows")))
    return (agg.where(F.col("n_rows").isNotNull())
            .select(*keys,
                    F.bround((F.col("_lo") + F.col("_hi")) / F.lit(2.0), 0).cast("long").alias(out_col),
                    F.col("n_rows").cast("long")))


def cohort_median(counts: DataFrame) -> DataFrame:
    """One row: the cohort's median all-day absences and its number of rows."""
    return exact_median(counts, "num_all_day_abs", (), "num_days_avg_miss")


def absence_comparison(counts: DataFrame) -> DataFrame:
    """Bar widths and colour band of each counts row against the cohort median.

    The median enters as a scalar subquery, computed once for the cohort.
    """
    m = cohort_median(counts).select("num_days_avg_miss").scalar()
    a = F.col("num_all_day_abs")
    return counts.select(
        "sc", "id", "ln", "fn",
        F.col("cl").try_cast("long").alias("cl"),
        a.alias("num_all_day_abs"),
        m.alias("num_days_avg_miss"),
        student_bar_width(a, m).alias("stumiss_width"),
        median_bar_width(a, m).alias("avgmiss_width"),
        absence_band(a, m).alias("abs_graph_bg"),
        # carried for the report order, dropped by the report
        "num_class_abs", "sn",
    )


def student_day_marks(details: DataFrame) -> DataFrame:
    """One detail row per (id, dt): the first by sc, al, a1..a6 (NULLs last)."""
    order = Window.partitionBy("id", "dt").orderBy(
        *[F.col(c).asc_nulls_last() for c in ("sc", "al") + PERIOD_COLUMNS])
    return (details.withColumn("_rn", F.row_number().over(order))
            .where(F.col("_rn") == 1)
            .select("id", "dt", "sc", "al", *PERIOD_COLUMNS))


def code_map_load(code_map: DataFrame) -> DataFrame:
    """One definition per code: the row with the lowest (ti, ad, ty)."""
    best = F.min(F.struct("ti", "ad", "ty")).alias("_best")
    return (code_map.groupBy("cd").agg(best)
            .select("cd", "_best.ti", "_best.ad", "_best.ty"))


def code_label_colors(attendance: DataFrame, code_map: DataFrame) -> DataFrame:
    """Label and cell colour of every code recorded anywhere in attendance."""
    codes = (attendance.select(F.explode(F.array(*[F.col(c) for c in
                                                   ("al", "a0") + PERIOD_COLUMNS])).alias("code"))
             .where(is_mark("code")).distinct())
    defs = code_map_load(code_map)
    return (codes.join(defs, codes["code"] == defs["cd"], "left")
            .select("code", code_label("code", "ti").alias("label"),
                    mark_color("code", "ad", "ty").alias("color")))


def grid_cells(day_marks: DataFrame, slots: DataFrame, code_map: DataFrame) -> DataFrame:
    """Recorded marks of the recent days as (id, slot, k, code, label, color).

    ``k`` is 0 for the all-day mark and 1..6 for periods; a repeated date
    fills each of its slots.
    """
    placed = day_marks.join(F.broadcast(slots.select("slot", "dt")), "dt")
    cells = placed.select("id", "slot", F.inline(F.array(*[
        F.struct(F.lit(k).alias("k"), F.col(c).alias("code"))
        for k, c in enumerate(("al",) + PERIOD_COLUMNS)])))
    defs = code_map_load(code_map)
    marked = cells.where(is_mark("code"))
    return (marked.join(defs, marked["code"] == defs["cd"], "left")
            .select("id", "slot", "k", "code",
                    code_label("code", "ti").alias("label"),
                    mark_color("code", "ad", "ty").alias("color")))


def legend_expr(cells_slot="slot", cells_k="k", label="label"):
    """Distinct labels joined by ', ' in first-seen order (slot, then all-day, periods)."""
    ordered = F.array_sort(F.collect_list(F.struct(
        (F.col(cells_slot) * 10 + F.col(cells_k)).alias("pos"), F.col(label).alias("label"))))
    return F.array_join(F.array_distinct(F.transform(ordered, lambda s: s["label"])), ", ")


def codes_legend(ids: DataFrame, cells: DataFrame) -> DataFrame:
    """Per distinct id, the labels used in its grid in first-seen order; '' if none."""
    per_id = cells.groupBy("id").agg(legend_expr().alias("codes_used"))
    return (ids.select("id").distinct().join(per_id, "id", "left")
            .select("id", F.coalesce("codes_used", F.lit("")).alias("codes_used")))


def grid_row(cells: DataFrame, slots=SLOTS) -> DataFrame:
    """Pivot the cells into one row per id: labels, bare period codes, colours, legend.

    The cell aggregates are written as SQL expressions, which Spark parses
    once, instead of being assembled call by call.
    """
    aggs = []
    for n in slots:
        at = f"slot = {n} AND k = "
        aggs.append(F.expr(f"max(CASE WHEN {at}0 THEN label END)").alias(f"d{n}_aL"))
        aggs.append(F.expr(f"max(CASE WHEN {at}0 THEN color END)").alias(f"d{n}_aL_bg"))
        for p in PERIODS:
            aggs.append(F.expr(f"max(CASE WHEN {at}{p} THEN code END)").alias(f"d{n}_p{p}"))
            aggs.append(F.expr(f"max(CASE WHEN {at}{p} THEN color END)").alias(f"d{n}_p{p}_bg"))
    aggs.append(legend_expr().alias("codes_used"))
    return cells.groupBy("id").agg(*aggs)


def report_rows(comparison: DataFrame, cells: DataFrame, slots: DataFrame,
                days: int = RECENT_DAY_COUNT) -> DataFrame:
    """Each comparison row with its student's grid of ``days`` days, and the columns that order the report.

    Day labels enter as one scalar subquery over the slots.
    """
    numbers = range(1, days + 1)
    labels = slots.agg(F.struct(*[
        F.max(F.when(F.col("slot") == n, F.col("label"))).alias(f"d{n}") for n in numbers
    ])).scalar()
    grid = grid_row(cells, numbers)
    joined = comparison.join(grid, "id", "left")
    out = [F.col(c) for c in LEADING_COLUMNS if c != "codes_used"]
    for c in ["codes_used", *grid_columns(numbers)]:
        value = labels[c.removesuffix("_date")] if c.endswith("_date") else F.col(c)
        out.append(F.coalesce(value, F.lit("")).alias(c))
    return joined.select(*out, "num_class_abs", "sn")


def in_report_order(rows: DataFrame) -> DataFrame:
    """The report: rows by class absences, then id, school and student number."""
    return rows.orderBy("num_class_abs", "id", "sc", "sn").drop("num_class_abs", "sn")


def percentile_rank(counts: DataFrame) -> DataFrame:
    """Each row's share of its school's rows with fewer all-day absences.

    The rank is read from a per-school histogram of absence counts (bounded
    by the number of distinct counts), broadcast back to the rows after its
    size is checked, so a large school is never gathered in one task.
    """
    v = "num_all_day_abs"
    hist = counts.groupBy("sc", v).agg(F.count(F.lit(1)).alias("_c"))
    below = F.sum("_c").over(Window.partitionBy("sc").orderBy(v)
                             .rowsBetween(Window.unboundedPreceding, -1))
    total = F.sum("_c").over(Window.partitionBy("sc"))
    ranks = (hist.withColumn("_below", F.coalesce(below, F.lit(0)))
             .withColumn("_n", total)
             .select("sc", v, F.when(F.col("_n") <= 1, F.lit(0.0))
                     .otherwise(F.col("_below") / (F.col("_n") - 1)).alias("pct_rank")))
    return counts.join(ranks, ["sc", v]).select("sc", "sn", "id", v, "pct_rank")


def absence_rate(counts: DataFrame) -> Column:
    return F.col("num_all_day_abs") / F.col("num_days_enr")


def threshold_crossings(before: DataFrame, after: DataFrame, share: float) -> DataFrame:
    """Students at the later date whose rate rose from below ``share`` to at least it.

    A student without a row at the earlier date had a rate of 0.
    """
    earlier = (before.groupBy("sc", "sn").agg(F.max(absence_rate(before)).alias("rate_before")))
    later = after.select("sc", "sn", "id", absence_rate(after).alias("rate_after")).distinct()
    return (later.join(earlier, ["sc", "sn"], "left")
            .select("sc", "sn", "id", F.coalesce("rate_before", F.lit(0.0)).alias("rate_before"),
                    "rate_after")
            .where((F.col("rate_before") < share) & (F.col("rate_after") >= share)))


def band_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """(sc, id) whose colour band differs between two comparisons, one row per pair."""
    b = before.select("sc", "id", F.col("abs_graph_bg").alias("band_before")).distinct()
    a = after.select("sc", "id", F.col("abs_graph_bg").alias("band_after")).distinct()
    return (b.join(a, ["sc", "id"])
            .where(F.col("band_before") != F.col("band_after"))
            .select("sc", "id", "band_before", "band_after"))
