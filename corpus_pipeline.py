"""From raw documents to token ids for training, in five stages.

Toxic documents go, repeated lines are cut, one document of each group of near
duplicates stays, sources are mixed by weight in order of training, and the
texts are encoded.  Spark reads files by size, so the mix gives each row its
``position`` in training, and the encoded texts keep it.  Each stage's result is
written before the next one reads it, so a run that loses executors repeats a
part of one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm import jobs, lines, mixing, near_duplicates, tokens, toxicity
from rollcall.sources.tables import shared_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents whose text is likelier clean than toxic, as the labels in ``sf_dir`` tell them apart."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = toxicity.fit(toxicity.labelled_sample(docs, labels))
    found = docs.withColumn("_found", toxicity.passages(F.col("text"), model))
    return found.where(toxicity.toxicity(F.col("_found"), model) < 0.5).select(*docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without lines that match an earlier one; a text of nothing else goes."""
    cut = lines.drop_lines(docs, lines.repeated_lines(docs))
    left = (F.col("_dropped") == 0) | (mixing.word_count(F.col("text")) > 0)
    return cut.where(left).withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.unique_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, once for each pass that does, in order of their ``position`` in training.

    A column ``position`` of ``docs`` is replaced; all others stay, whatever their names.
    """
    sized = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("_size"), F.struct("*").alias("_row"))
    targets = mixing.source_targets(sized, jobs.SOURCE_WEIGHTS, size="_size")
    return (mixing.mix(sized, targets, jobs.SCHEDULES, size="_size")
            .select(*(F.col(f"_row.`{c}`") for c in docs.columns if c.lower() != "position"),
                    F.explode("positions").alias("position"))
            .orderBy("position", "doc_id"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(position, doc_id, source, n_tokens, ids, exact) in order of training.

    ``ids`` are the text's token ids, and ``exact`` tells whether they decode to the text's own bytes.
    """
    ranks = jobs.rank_file()
    # Sorted first, as a sort reads its input twice and texts should be encoded once.
    ordered = docs.orderBy("position", "doc_id")
    encoded = ordered.select("position", "doc_id", "source", "text", tokens.encode(F.col("text"), ranks).alias("ids"))
    text = F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select("position", "doc_id", "source", tokens.token_count(F.col("ids")).alias("n_tokens"), "ids",
                          (tokens.decode(F.col("ids"), ranks) == text).alias("exact"))


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", remove_near_duplicates),
    ("source mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The encoded documents of ``sf_dir`` in order of training; each stage's result is in the shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = shared_dir(spark, f"corpus-{uuid.uuid4().hex}")
    for nth, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{nth}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs.orderBy("position", "doc_id")
