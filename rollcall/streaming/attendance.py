"""Streaming jobs over attendance writes.

Attendance rows arrive as files (any order, any batching).  Each job reads
them with Structured Streaming, keeps its progress in a checkpoint folder, and
writes each micro-batch to a folder of its own, so a stopped and restarted job
neither loses nor repeats rows.

* ``attendance_change_stream`` keeps the current student-day table (latest
  write wins, deletions remove the day).
* ``daily_absence_stream`` counts the absent students of each school and date
  in that table.
* ``absence_counts_stream`` keeps the live marks.  Calendar, codes, enrolment
  and run date are applied on reading, so one store serves every week and
  corrections of these tables hold for earlier marks too.
* ``absence_alert_stream`` keeps the written versions and, once the available
  files are in, records for thresholds 3, 5 and 10 the first write time at
  which a student's absent days reached the threshold.  An alert is emitted
  once; a correction that moves it or takes the student below the threshold
  replaces or withdraws it.

A batch takes every file that is there and is only copied to its folder, so its
size costs no memory, and versions are compared once, on reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.operators import absences as abs_ops
from rollcall.operators import current as cur_ops
from rollcall.operators import enrollment as enr_ops
from rollcall.operators import trends as tr_ops
from rollcall.operators.roster import active_students, mailable_students
from rollcall.settings import DEFAULT_SETTINGS, ReportSettings
from rollcall.sources.schemas import ATTENDANCE
from rollcall.sources.tables import trimmed

ALERT_THRESHOLDS = (3, 5, 10)


def attendance_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Attendance rows as a stream of trimmed rows from the files under ``source``.

    ``source`` is a folder of Parquet files or a glob pattern.  A batch takes all
    new files, or ``max_files_per_trigger`` of them.
    """
    reader = spark.readStream.schema(ATTENDANCE)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return trimmed(reader.parquet(source), ATTENDANCE)


def stream_source(tables_dir: str, name: str = "attendance") -> str:
    """Stream path of a table stored as ``<name>.parquet`` (a file or a folder)."""
    # A pattern that matches only this name, since a stream reads a folder or a pattern, not a file.
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def _run(query_builder, checkpoint: str) -> None:
    q = (query_builder.option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def attendance_change_stream(spark: SparkSession, source: str, table_path: str,
                             checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The live rows of the current student-day table, once every available file is processed."""
    order = cur_ops.attendance_version_order()

    def keep(batch: DataFrame, batch_id: int) -> None:
        cur_ops.write_batch(batch, table_path, batch_id)

    stream = attendance_stream(spark, source, max_files_per_trigger)
    _run(stream.writeStream.foreachBatch(keep), checkpoint)
    stored = cur_ops.read_batches(spark, table_path, ATTENDANCE)
    chosen = cur_ops.latest_versions(stored, cur_ops.ATTENDANCE_KEY, order)
    return cur_ops.current_view(chosen, cur_ops.ATTENDANCE_CURRENT_COLUMNS)


def daily_absence_stream(spark: SparkSession, source: str, absence_codes: DataFrame,
                         current_path: str, checkpoint: str, max_files_per_trigger: int | None = None,
                         settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per (sc, dt), the number of students whose current row that day is absent."""
    live = attendance_change_stream(spark, source, current_path, checkpoint, max_files_per_trigger)
    return (tr_ops.absent_days(live, absence_codes, settings)
            .groupBy("sc", "dt").agg(F.countDistinct("sn").alias("absent_students")))


def absence_counts_stream(spark: SparkSession, source: str, students: DataFrame,
                          enrollments: DataFrame, calendar: DataFrame, absence_codes: DataFrame,
                          run_date, schools, marks_path: str, checkpoint: str,
                          max_files_per_trigger: int | None = None,
                          settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Year-to-date absence counts kept up to date from streamed attendance rows.

    Each batch's live rows are kept.  What their marks count for is decided on reading, so a later
    correction of the calendar or of a code's definition holds for earlier marks too.
    """
    def keep(batch: DataFrame, batch_id: int) -> None:
        cur_ops.write_batch(batch.where(F.col("del") == 0), marks_path, batch_id)

    _run(attendance_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(keep), checkpoint)
    spells = enr_ops.enrollment_spells(enrollments, run_date).where(F.col("sc").isin(*schools))
    marks = abs_ops.weighted_days(cur_ops.read_batches(spark, marks_path, ATTENDANCE), calendar, absence_codes,
                                  schools, settings)
    totals = (abs_ops.covered_marks(spells, marks).groupBy("sc", "sn")
              .agg(F.sum("w_all").alias("_all"), F.sum("w_class").alias("_class")))
    days = enr_ops.membership_day_counts(spells, calendar)
    copies = (mailable_students(students, settings).where(F.col("sc").isin(*schools))
              .groupBy("sc", "sn").agg(F.count(F.lit(1)).alias("_copies")))
    counts = (days.join(copies, ["sc", "sn"]).join(totals, ["sc", "sn"], "left")
              .select("sc", "sn",
                      (F.coalesce("_all", F.lit(0)) * F.col("_copies")).alias("num_all_day_abs"),
                      (F.coalesce("_class", F.lit(0)) * F.col("_copies")).alias("num_class_abs"),
                      F.col("num_days_enr").cast("long")))
    act = active_students(students, run_date, settings).where(F.col("sc").isin(*schools))
    cl = F.when(F.col("cl").isNotNull() & (F.col("cl") != F.lit("")), F.col("cl")).otherwise(F.col("hl"))
    return act.join(counts, ["sc", "sn"]).withColumn("cl", cl).select(*abs_ops.COUNT_COLUMNS)


ALERTS = T.StructType([T.StructField("sc", T.IntegerType()), T.StructField("sn", T.LongType()),
                       T.StructField("threshold", T.IntegerType()), T.StructField("reached_at", T.TimestampNTZType())])


def first_reached(versions: DataFrame, absence_codes: DataFrame, thresholds=ALERT_THRESHOLDS,
                  settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """(sc, sn, threshold, reached_at): the first write time at which a student's absent days reached each threshold.

    At each time the chosen version of a day is the best of the latest written, as in the current table.
    """
    defs = tr_ops.absent_code_definitions(absence_codes, settings).withColumn("_absent", F.lit(True))
    # All versions of a student are sent to one place once; every later step works there.
    flagged = (versions.join(F.broadcast(defs), ["sc", "al"], "left").repartition("sc", "sn"))
    best = cur_ops.latest_versions(flagged, ("sc", "sn", "dy", "dts"), cur_ops.attendance_version_order())
    away = best.select("sc", "sn", "dy", "dts", ((F.col("del") == 0) & F.col("_absent").isNotNull()).cast("int").alias("away"))
    before = F.lag("away", 1, 0).over(Window.partitionBy("sc", "sn", "dy").orderBy("dts"))
    changes = (away.withColumn("change", F.col("away") - before).where("change <> 0")
               .groupBy("sc", "sn", "dts").agg(F.sum("change").alias("change")))
    count = F.sum("change").over(Window.partitionBy("sc", "sn").orderBy("dts"))
    reached = F.array(*(F.struct(F.lit(k).alias("threshold"), F.col(f"_{k}").alias("reached_at")) for k in thresholds))
    return (changes.withColumn("count", count).groupBy("sc", "sn")
            .agg(*(F.min(F.when(F.col("count") >= k, F.col("dts"))).alias(f"_{k}") for k in thresholds))
            .select("sc", "sn", F.inline(reached)).where("reached_at IS NOT NULL"))


def absence_alert_stream(spark: SparkSession, source: str, absence_codes: DataFrame,
                         alerts_path: str, checkpoint: str, max_files_per_trigger: int | None = None,
                         settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """(sc, sn, threshold, reached_at) for each threshold a student's absent days reached.

    Under ``alerts_path`` the folder ``versions`` keeps the written rows and ``alerts`` what each run emitted:
    alerts that are new or have moved, and with a missing time those withdrawn.
    """
    versions, alerts = f"{alerts_path}/versions", f"{alerts_path}/alerts"

    def keep(batch: DataFrame, batch_id: int) -> None:
        cur_ops.write_batch(batch, versions, batch_id)

    _run(attendance_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(keep), checkpoint)
    key = ["sc", "sn", "threshold"]

    def emitted() -> DataFrame:
        stored = cur_ops.read_batches(spark, alerts, ALERTS)
        return (cur_ops.latest_versions(stored, key, [F.col("batch").desc()])
                .where(F.col("reached_at").isNotNull()).select(*key, "reached_at"))

    found = first_reached(cur_ops.read_batches(spark, versions, ATTENDANCE), absence_codes, settings=settings)
    changed = (found.join(emitted().withColumnRenamed("reached_at", "_emitted"), key, "full")
               .where(~F.col("reached_at").eqNullSafe(F.col("_emitted"))).select(*key, "reached_at").checkpoint())
    if not changed.isEmpty():
        last = cur_ops.read_batches(spark, alerts, ALERTS).agg(F.max("batch")).first()[0]
        cur_ops.write_batch(changed, alerts, 0 if last is None else last + 1)
    return emitted()
