"""Jobs over a folder of training-data tables, each a function of a session and that folder.

Tables are Parquet files or folders: ``documents`` (doc_id, text, lang, source), ``labels``
(doc_id, toxic) and ``embeddings`` (vec_id, embedding).  Labels and languages are learned from
four in five documents, told apart by a checksum of their id; ``held_out`` marks the others, on
which a job's accuracy can be measured.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm import (fingerprints, language, licenses, lines, middle, mixing, near_duplicates, search, tokens,
                          toxicity)

# Weights of sources in turn, and when in training each kind is wanted: early, evenly or late.
SOURCE_WEIGHTS = (5, 2, 1)
SCHEDULES = ((1.5, 0.5), (1.0, 1.0), (0.5, 1.5))
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def held_out() -> Column:
    """Whether a document's labels are kept from learning; a null id is."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0, F.lit(True))


def rank_file(folder: str | None = None) -> bytes:
    """The rank file in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        return f.read()


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, held_out, lang_pred, score): the language of every document."""
    docs = _documents(spark, tables_dir)
    passages = language.labelled_passages(docs.where(~held_out()))
    return (docs.select("doc_id", held_out().alias("held_out"),
                        language.identify(F.col("text"), passages).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(query_id, rank, vec_id, score): the 20 best inner products of every twentieth embedding."""
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")))
    return search.top_products(rows.where(finite).select("vec_id", whole.alias("vector")), "vec_id % 20 = 0")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of its text with an ending from the next document.

    (doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next): how
    far a fingerprint survives an edit, and how alike unrelated neighbours look.
    """
    docs = (_documents(spark, tables_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .withColumn("chosen", fingerprints.winnow(F.col("text"))))
    edited = (fingerprints.with_next(docs, "doc_id", ["text", "chosen"])
              .withColumn("edited", fingerprints.replaced_ending(F.col("text"), F.col("next.text")))
              .withColumn("edited_chosen", fingerprints.winnow(F.col("edited"))))
    return edited.select(
        "doc_id", F.char_length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprints.fingerprint(F.col("chosen")).alias("fingerprint"),
        fingerprints.fingerprint(F.col("edited_chosen")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("chosen"), F.col("edited_chosen")).alias("near_edited"),
        fingerprints.likeness(F.col("chosen"), F.col("next.chosen")).alias("near_next"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score) of every document.

    The base columns count the three fixed phrases; ``labels`` adds those of the signature rules, and
    ``score`` is the priority of the strongest notice as a share of the highest.
    """
    found = _documents(spark, tables_dir).select("doc_id", licenses.scan(F.col("text")).alias("s")).select("doc_id", "s.*")
    base = F.transform("phrases", lambda p: p["label"])
    starts = F.transform("phrases", lambda p: p["first"])
    named = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    most = max(priority for _, priority, _, _ in licenses.signatures())
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        named(base).alias("base_labels"),
        named(F.concat(base, F.transform("detections", lambda d: d["label"]))).alias("labels"),
        (F.coalesce(F.array_max(F.transform("detections", lambda d: d["priority"])), F.lit(0)) / most).alias("score"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, size, source_size, target, taken, positions): the mix of all documents by training position."""
    docs = _documents(spark, tables_dir).select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    targets = mixing.source_targets(docs, SOURCE_WEIGHTS)
    return (mixing.mix(docs, targets, SCHEDULES)
            .select("doc_id", "size", "source_size", "target", "taken", "positions")
            .orderBy(F.element_at(F.concat("positions", F.array(F.lit(2.0))), 1), "doc_id"))


def line_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, n_lines, n_dropped, text): every document without the lines that match an earlier one."""
    docs = _documents(spark, tables_dir).select("doc_id", "text")
    kept = lines.drop_lines(docs.withColumn("n_lines", F.size(F.split("text", "\n"))), lines.repeated_lines(docs))
    return kept.select("doc_id", "n_lines", F.col("_dropped").alias("n_dropped"), "text")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, held_out, score, predicted, passages): how likely each document is toxic, and where."""
    docs = _documents(spark, tables_dir)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = toxicity.fit(toxicity.labelled_sample(docs, labels.where(~held_out())))
    return (docs.select("doc_id", held_out().alias("held_out"), toxicity.passages(F.col("text"), model).alias("found"))
            .withColumn("score", toxicity.toxicity(F.col("found"), model))
            .select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
                    F.col("found.passages").alias("passages")))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, class_id, n_links): the class of near duplicates that each document is in."""
    return near_duplicates.near_duplicates(_documents(spark, tables_dir))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): digests of each text's ids and of what they decode to."""
    ranks = rank_file()
    encoded = _documents(spark, tables_dir).select("doc_id", tokens.encode(F.col("text"), ranks).alias("ids"))
    return encoded.select(
        "doc_id", tokens.token_count(F.col("ids")).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(tokens.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"))


def middle_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output_sha256, restored_sha256): documents for filling in middles.

    Nine in ten documents are rearranged, a fifth of these with the suffix first.  A hash of the id chooses
    form and cuts, so reruns agree.
    """
    digest = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    number = lambda nth: F.conv(F.substring("digest", 8 * nth + 1, 8), 16, 10).cast("long")
    form = F.when(number(2) % 100 >= 90, "plain").when(number(3) % 100 < 20, "spm").otherwise("psm")
    docs = (_documents(spark, tables_dir).select("doc_id", "text", digest.alias("digest"))
            .select("doc_id", middle.fill_in_middle(F.col("text"), number(0), number(1), form).alias("made")))
    sha256 = lambda text: F.sha2(text.cast("binary"), 256)
    return docs.select("doc_id", "made.n", "made.form", "made.prefix_chars", "made.middle_chars",
                       sha256(F.col("made.output")).alias("output_sha256"),
                       sha256(middle.restored(F.col("made.output"), F.col("made.form"))).alias("restored_sha256"))
