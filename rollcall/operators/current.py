"""Current state from versioned extracts: the latest write per key wins.

The source system writes a new row for every change of a student-day or a
contact; a deletion is a row with ``del = 1``.  The current table keeps, per
key, the row with the latest ``dts`` (ties broken by the lowest ``del`` and
then the values, so the choice never depends on arrival order), and leaves
out keys whose chosen row is a deletion.

A kept table is a folder with one subfolder per batch of incoming rows.  A batch
only ever writes its own subfolder, so a stop in mid-write or a repeated batch
harms no other, and readers choose the latest version among all batches.
Deletions are kept like other versions: an older row that arrives later can
never bring a deleted key back.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.functions.marks import MARK_COLUMNS
from rollcall.sources.tables import shared_dir

ATTENDANCE_KEY = ("sc", "sn", "dy")
CONTACT_KEY = ("pid", "sq")

ATTENDANCE_CURRENT_COLUMNS = ("sc", "sn", "dy", "dt") + MARK_COLUMNS + ("dts",)
CONTACTS_CURRENT_COLUMNS = ("pid", "sq", "nm", "rl", "em", "an", "pc", "lw", "np", "dts")


def attendance_version_order() -> list[Column]:
    """Latest write first; then live before deleted; then marks ascending, NULLs last."""
    return ([F.col("dts").desc(), F.col("del").asc()]
            + [F.col(c).asc_nulls_last() for c in MARK_COLUMNS]
            + [F.col("dt").asc_nulls_last()])


def contact_version_order() -> list[Column]:
    """Latest change first; then live before deleted; then e-mail and name, NULLs last."""
    return [F.col("dts").desc(), F.col("del").asc(), F.col("em").asc_nulls_last(),
            F.col("nm").asc_nulls_last(), F.col("rl").asc_nulls_last(),
            F.col("an").asc_nulls_last(), F.col("pc").asc_nulls_last(),
            F.col("lw").asc_nulls_last(), F.col("np").asc_nulls_last()]


def latest_versions(versions: DataFrame, keys, order: list[Column]) -> DataFrame:
    """The first row of each key under ``order``, deletions included.

    Spark plans this as a window limited to one row per key, which it also
    applies before the shuffle, so repeated rows are dropped early.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (versions.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def attendance_current(attendance: DataFrame) -> DataFrame:
    """One current row per student-day; deleted student-days are left out."""
    chosen = latest_versions(attendance, ATTENDANCE_KEY, attendance_version_order())
    return chosen.where(F.col("del") == 0).select(*ATTENDANCE_CURRENT_COLUMNS)


def contacts_current(contacts: DataFrame) -> DataFrame:
    """One current row per student contact; deleted contacts are left out."""
    chosen = latest_versions(contacts, CONTACT_KEY, contact_version_order())
    return chosen.where(F.col("del") == 0).select(*CONTACTS_CURRENT_COLUMNS)


def write_batch(rows: DataFrame, table_path: str, batch: int) -> None:
    """Write one batch of a kept table, replacing an earlier attempt at the same batch."""
    rows.write.mode("overwrite").parquet(f"{table_path}/batch={batch}")


def read_batches(spark: SparkSession, table_path: str, schema: T.StructType) -> DataFrame:
    """All rows of a kept table with their ``batch`` number; none if nothing was written yet."""
    every = T.StructType(schema.fields + [T.StructField("batch", T.LongType())])
    try:
        return spark.read.schema(every).parquet(table_path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], every)


def upsert_latest(spark: SparkSession, incoming: DataFrame, table_path: str, keys,
                  order: list[Column]) -> DataFrame:
    """Add ``incoming`` versions to a kept table and return its latest version of each key.

    Only versions that the table lacks are written, as a batch of their own, so merging the
    same rows again writes nothing.
    """
    shared_dir(spark)
    stored = read_batches(spark, table_path, incoming.schema).select(*incoming.columns)
    new = latest_versions(incoming, keys, order).subtract(stored).checkpoint()
    if not new.isEmpty():
        write_batch(new, table_path, uuid.uuid4().int >> 65)
    return latest_versions(read_batches(spark, table_path, incoming.schema), keys, order).drop("batch")


def upsert_attendance(spark: SparkSession, attendance: DataFrame, table_path: str) -> DataFrame:
    """Merge attendance writes into the kept student-day table."""
    return upsert_latest(spark, attendance, table_path, ATTENDANCE_KEY, attendance_version_order())


def upsert_contacts(spark: SparkSession, contacts: DataFrame, table_path: str) -> DataFrame:
    """Merge contact changes into the kept contacts table."""
    return upsert_latest(spark, contacts, table_path, CONTACT_KEY, contact_version_order())


def current_view(stored: DataFrame, columns) -> DataFrame:
    """The live rows of a stored table of chosen versions."""
    return stored.where(F.col("del") == 0).select(*columns)
