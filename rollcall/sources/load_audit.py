"""Loading an extract: declared schemas, trimmed strings, quarantined rows.

Each table is read with its declared schema (a missing or mistyped column
stops the load), strings are right-trimmed and NULLs kept.  A row without a
key value, or an enrolment that ends before it starts, is quarantined with
the name of the rule it broke.  Loaded and quarantined rows are written as
Parquet under ``out_dir``; the returned counts are read back from what was
written, so they describe the stored result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.sources.schemas import KEY_COLUMNS, SCHEMAS
from rollcall.sources.tables import read_table


def broken_rule(table: str) -> Column:
    """The first rule a row of ``table`` breaks, or NULL for a good row."""
    rule = F.lit(None).cast("string")
    checks = [(F.col(c).isNull(), f"missing_{c}") for c in KEY_COLUMNS[table]]
    if table == "enrollments":
        checks.append((F.col("ld") < F.col("ed"), "leave_before_entry"))
    for cond, name in reversed(checks):
        rule = F.when(cond, F.lit(name)).otherwise(rule)
    return rule


def load_table(spark: SparkSession, tables_dir: str, table: str, out_dir: str) -> DataFrame:
    """Load one table; returns its one-row counts (table_name, rows_read, rows_loaded,
    rows_quarantined)."""
    df = read_table(spark, tables_dir, table).withColumn("_rule", broken_rule(table))
    loaded_path = f"{out_dir}/loaded/{table}"
    quarantine_path = f"{out_dir}/quarantine/{table}"
    (df.where(F.col("_rule").isNull()).drop("_rule")
     .write.mode("overwrite").parquet(loaded_path))
    (df.where(F.col("_rule").isNotNull()).withColumnRenamed("_rule", "rule")
     .write.mode("overwrite").parquet(quarantine_path))
    written = (spark.read.parquet(loaded_path).select(F.lit(False).alias("_held"))
               .unionByName(spark.read.parquet(quarantine_path).select(F.lit(True).alias("_held"))))
    return written.agg(
        F.lit(table).alias("table_name"),
        F.count(F.lit(1)).alias("rows_read"),
        F.count(F.when(~F.col("_held"), 1)).alias("rows_loaded"),
        F.count(F.when(F.col("_held"), 1)).alias("rows_quarantined"))


def sis_load_audit(spark: SparkSession, tables_dir: str, out_dir: str, tables=None) -> DataFrame:
    """Load every table of the extract and report rows read, loaded and quarantined."""
    names = list(tables or SCHEMAS)
    parts = [load_table(spark, tables_dir, t, out_dir) for t in names]
    return reduce(DataFrame.unionByName, parts)
