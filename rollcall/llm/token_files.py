"""Token counts of the documents in flat token files.

A token file is nothing but ids, end to end, with a separator after each
document; there is no index.  Files are read in blocks, each by its own task,
which searches the whole block for separators at once.  A document that runs
over block borders is put together from the last separator before it, found by
a prefix scan over one small row per block, so a single huge file is read by as
many tasks as many small ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from rollcall.sources.tables import shared_dir

# Tokens read at a time.
BLOCK = 1 << 22


def document_lengths(spark: SparkSession, path: str, separator: int, dtype: str = "<u4",
                     block: int = BLOCK) -> DataFrame:
    """(file, nth, start, n_tokens, closed): one row per document of the token files under ``path``.

    ``nth`` counts a file's documents and ``start`` its tokens from 0; the separator is not counted
    in ``n_tokens``.  Two separators in a row enclose a document of no tokens.  Tokens after a file's
    last separator are a document with ``closed`` false.  An empty file has no documents; bytes
    after the last whole token are an error.
    """
    shared_dir(spark)
    width = np.dtype(dtype).itemsize

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, nth, length in zip(*(batch[c].to_pylist() for c in ("file", "block", "length"))):
                if length % width:
                    raise ValueError(f"{file} does not hold whole tokens of {width} bytes")
                source, name = fs.FileSystem.from_uri(file)
                with source.open_input_file(name) as stream:
                    begin = nth * block * width
                    tokens = np.frombuffer(stream.read_at(min(block * width, length - begin), begin), dtype)
                yield pa.RecordBatch.from_pydict({
                    "file": [file], "block": [nth], "stop": [nth * block + len(tokens)],
                    "ends": [np.flatnonzero(tokens == separator) + nth * block]})

    # Only names and lengths are read here, not contents.
    files = (spark.read.format("binaryFile").load(path).where("length > 0")
             .select(F.regexp_replace("path", "^file:/+", "file:///").alias("file"), "length"))
    blocks = files.select("file", "length", F.explode(F.sequence(
        F.lit(0), F.floor((F.col("length") - 1) / (block * width)))).alias("block"))
    found = (blocks.repartition("file", "block")
             .mapInArrow(ends, "file string, block long, stop long, ends array<long>").checkpoint())

    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("file").orderBy(F.desc("block"))
    before = found.select(
        "file", "block", F.size("ends").alias("n"), F.array_max("ends").alias("last")).select(
        "file", "block", F.coalesce(F.max("last").over(earlier), F.lit(-1)).alias("previous"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("documents"),
        (F.row_number().over(later) == 1).alias("final"))
    # The tokens after the last separator end where the file does.
    closing = F.when(F.col("final") & (F.coalesce(F.array_max("ends"), F.col("previous")) < F.col("stop") - 1),
                     F.array(F.col("stop"))).otherwise(F.array().cast("array<long>"))
    rows = found.join(before, ["file", "block"]).withColumn("all", F.concat("ends", closing))
    return rows.select(
        "file", F.posexplode("all").alias("at", "end"), "documents", "previous", "all", "stop").select(
        "file", (F.col("documents") + F.col("at")).alias("nth"), "end", "stop",
        (F.when(F.col("at") == 0, F.col("previous")).otherwise(F.get("all", F.col("at") - 1)) + 1).alias("start")).select(
        "file", "nth", "start", (F.col("end") - F.col("start")).alias("n_tokens"),
        (F.col("end") < F.col("stop")).alias("closed"))
