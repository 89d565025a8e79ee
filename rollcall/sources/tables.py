"""Reading the student-information tables.

Tables are Parquet folders or files named ``<table>.parquet`` under one
directory.  Each is read with its declared schema: the file's columns are
checked by name and type (a missing or mistyped column raises
``SchemaMismatch``), only the declared columns are kept, and strings are
right-trimmed because the source system pads fixed-width fields with spaces
and compares strings without trailing spaces.  NULLs are kept as they are.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.sources.schemas import SCHEMAS

_TIMESTAMPS = (T.TimestampType, T.TimestampNTZType)


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it with another type."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def check_schema(name: str, actual: T.StructType, declared: T.StructType) -> None:
    """Raise ``SchemaMismatch`` unless ``actual`` holds every declared column."""
    found = {f.name.lower(): f.dataType for f in actual.fields}
    problems = []
    for fld in declared.fields:
        got = found.get(fld.name)
        if got is None:
            problems.append(f"missing column {fld.name}")
        elif isinstance(fld.dataType, _TIMESTAMPS) and isinstance(got, _TIMESTAMPS):
            continue
        elif got != fld.dataType:
            problems.append(f"{fld.name} is {got.simpleString()}, "
                            f"declared {fld.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def trimmed(df: DataFrame, schema: T.StructType | None = None) -> DataFrame:
    """Right-trim every string column (spaces only), keeping NULLs."""
    schema = schema or df.schema
    return df.select([
        F.rtrim(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType)
        else F.col(f.name)
        for f in schema.fields
    ])


def read_table(spark: SparkSession, tables_dir: str, name: str, *, trim: bool = True,
               schema: T.StructType | None = None) -> DataFrame:
    """Read one table with its declared schema; strings right-trimmed unless ``trim=False``.

    The stored schema is checked on every load.
    """
    declared = schema or SCHEMAS[name]
    raw = spark.read.parquet(table_path(tables_dir, name))
    check_schema(name, raw.schema, declared)
    return trimmed(raw, declared) if trim else raw.select(*declared.names)


class Tables:
    """Lazy access to the tables of one extract folder.

    ``tables.students`` returns the trimmed DataFrame; the scan is planned,
    not run.  ``tables.raw(name)`` keeps strings exactly as stored.
    """

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._cache: dict[tuple[str, bool], DataFrame] = {}

    def get(self, name: str, trim: bool = True) -> DataFrame:
        key = (name, trim)
        if key not in self._cache:
            self._cache[key] = read_table(self.spark, self.tables_dir, name, trim=trim)
        return self._cache[key]

    def raw(self, name: str) -> DataFrame:
        return self.get(name, trim=False)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.get(name)
        raise AttributeError(name)


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint directory.

    The directory is the session's ``spark.checkpoint.dir``, or else the one
    set with ``setCheckpointDir``.  Only a local session without either gets a
    scratch folder of its own, made once per application.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not base and (not sc.master.startswith("local") or sc.master.startswith("local-cluster")):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        sc.setCheckpointDir(base or tempfile.mkdtemp(prefix="rollcall-"))
    return os.path.join(base or sc.getCheckpointDir(), *parts)


def col_or_lit(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)
