"""Operators on training text against plain Python versions, on small tables with odd rows."""

from __future__ import annotations

import itertools
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rollcall.llm import (fingerprints, jobs, language, licenses, lines, mixing, near_duplicates, search, token_files,
                          tokens, toxicity)

DOCS = "doc_id long, text string, lang string, source string"


def _words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def _made_up(rng, n, vocabulary=400):
    """Text of invented words, made for these tests."""
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Invented texts: near and exact copies, repeated lines, empty, null, very long and wordless ones."""
    rng = random.Random(5)
    out = [None, "", " \n\t ", "...", "é", "one two", "one two", _made_up(rng, 30_000), "x" * 70_000]
    for _ in range(25):
        own = [_made_up(rng, rng.randrange(1, 120)) for _ in range(rng.randrange(1, 6))]
        out.append("\n".join(own))
        for _ in range(rng.randrange(4)):
            words = "\n".join(own).split(" ")
            words[rng.randrange(len(words))] = "changed"
            out.append(" ".join(words))
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [(None, texts[9], None, None), rows[12]], DOCS).repartition(3).cache()


def test_token_round_trip_matches_the_library(spark, docs):
    ranks = jobs.rank_file()
    own = tokens.encoding(ranks)
    ids = tokens.encode(F.col("text"), ranks)
    for r in docs.select("text", ids.alias("ids")).withColumn("back", tokens.decode(F.col("ids"), ranks)).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == own.encode_ordinary(r.text or "")
        assert bytes(r.back) == (r.text or "").encode()


def test_texts_are_cut_only_between_matches():
    own = tokens.encoding(jobs.rank_file())
    for text in ("，_a。b、 c！\n？\u3000；x：'s", "\x1c a \x1f b", "it's 12 o'clock,  and   so\n\n on. 'd 's  end ", "a b" * 50, " " * 40 + "x", "日本語 のテキスト 12 ab"):
        parts = list(tokens.pieces(text, 5))
        assert "".join(parts) == text
        assert sum((own.encode_ordinary(p) for p in parts), []) == own.encode_ordinary(text)


@pytest.mark.parametrize("blank", [" ", "\n", "\u3000", " \n\t"])
def test_long_white_space_is_encoded_as_the_library_does(blank):
    ranks = jobs.rank_file()
    own = tokens.encoding(ranks)
    ids = lambda text: sum(tokens.token_ids(text, ranks), [])
    for text in (blank * 70_000, f"a{blank * 70_000}b", f"'s {blank * 66_000}'s{blank * 66_000}\n", f"{blank * 70_000} 12"):
        assert ids(text) == own.encode_ordinary(text)
    # The library itself can't encode these.
    text = f"a{blank * 2_000_000}b "
    assert own.decode_bytes(ids(text)) == text.encode()


def test_near_duplicates_match_all_pairs(docs):
    rows = docs.select("doc_id", "text").collect()
    grams = []
    for r in rows:
        w = _words(r.text)
        grams.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group, links = list(range(len(rows))), [0] * len(rows)
    for i, j in itertools.combinations(range(len(rows)), 2):
        if grams[i] and len(grams[i] & grams[j]) >= 0.8 * len(grams[i] | grams[j]):
            links[i] += 1
            links[j] += 1
            a, b = group[i], group[j]
            group = [a if g == b else g for g in group]
    least = {g: min((r.doc_id for r, h in zip(rows, group) if h == g and r.doc_id is not None), default=None)
             for g in set(group)}
    want = sorted((str(r.doc_id), str(least[g]), n) for r, g, n in zip(rows, group, links))
    found = near_duplicates.near_duplicates(docs)
    assert sorted((str(r.doc_id), str(r.class_id), r.n_links) for r in found.collect()) == want
    kept = near_duplicates.unique_documents(docs)
    assert kept.columns == docs.columns
    assert kept.where(F.size(F.split("text", "w")) > 1).count() == len(
        {g for r, g in zip(rows, group) if r.text and "w" in r.text})


def test_links_in_a_class_of_many_texts(spark, monkeypatch):
    """Made-up copies of one text with a few words changed, some of them twice, counted in several blocks."""
    monkeypatch.setattr(near_duplicates, "COUNTED", 16)
    monkeypatch.setattr(near_duplicates, "GRAMS", 50)
    rng = random.Random(8)
    base = [f"w{i}" for i in range(120)]
    rows = []
    for _ in range(90):
        words = list(base)
        for at in rng.sample(range(120), rng.randrange(1, 3)):
            words[at] = f"x{rng.randrange(1000)}"
        rows += [" ".join(words)] * rng.randrange(1, 3)
    sets = [{tuple(t.split()[i:i + 5]) for i in range(116)} for t in rows]
    want = [sum(len(x & y) >= 0.8 * len(x | y) for y in sets) - 1 for x in sets]
    assert 2 < min(want) < max(want)
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"))
    assert [r.n_links for r in found.orderBy("doc_id").collect()] == want


def test_bands_reach_the_recall():
    bands, rows = near_duplicates.bands_and_rows(0.8, 0.999)
    assert 1 - (1 - 0.8 ** rows) ** bands >= 0.999


def test_variants_of_one_line_match_all_pairs(spark):
    """Made-up lines that differ from one another in a few words, so that many just miss the first one."""
    rng = np.random.default_rng(5)
    base = [f"w{i}" for i in range(40)]
    rows = [[w if rng.random() > 0.09 else f"x{rng.integers(60)}" for w in base[:rng.integers(32, 41)]]
            for _ in range(300)]
    sets = [set(r) for r in rows]
    want = {i for i, x in enumerate(sets) if any(len(x & y) >= 0.8 * len(x | y) for y in sets[:i])}
    docs = spark.createDataFrame([(i, " ".join(r)) for i, r in enumerate(rows)], "doc_id long, text string")
    assert 0 < len(want) < len(rows) - 1
    assert {r.id for r in lines.repeated_lines(docs).collect()} == want


def test_repeated_lines_match_all_pairs(docs):
    own = docs.where("doc_id is not null").distinct()
    seen, want = [], set()
    for r in sorted(own.select("doc_id", "text").collect()):
        for i, line in enumerate((r.text or "").split("\n")):
            if words := set(_words(line)):
                if any(len(words & s) >= 0.8 * len(words | s) - 1e-9 for s in seen):
                    want.add((r.doc_id, i))
                seen.append(words)
    found = lines.repeated_lines(own)
    assert {(r.id, r.line) for r in found.collect()} == want
    cut = {r.doc_id: r for r in lines.drop_lines(own, found).collect()}
    for r in own.collect():
        left = [x for i, x in enumerate((r.text or "").split("\n")) if (r.doc_id, i) not in want]
        assert (cut[r.doc_id].text or "") == "\n".join(left)


def test_lines_are_dropped_without_python_workers(spark, capsys):
    """A filter on the shortened text must not send texts to Python, where each use of the result took a worker."""
    texts = ["\n".join(f"line {i}" for i in range(100_000)), "a\n\nb\n", "only", "", None, "kept\n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    gone = {0: set(range(0, 100_000, 2)), 1: {0, 3}, 2: {0}}
    found = (spark.createDataFrame([(k, i) for k, own in gone.items() for i in own], "id long, line int")
             .join(docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("version")), "id"))
    cut = lines.drop_lines(docs, found)
    cut.where((F.col("_dropped") == 0) | (F.length("text") > 0)).explain()
    assert "EvalPython" not in capsys.readouterr().out
    got = {r.doc_id: (r.text, r["_dropped"]) for r in cut.collect()}
    for k, text in enumerate(texts):
        own = gone.get(k, set())
        left = None if text is None else "\n".join(x for i, x in enumerate(text.split("\n")) if i not in own)
        assert got[k] == (left, len(own))


def test_languages_are_told_apart(spark):
    rng = random.Random(1)
    # Two invented languages with syllables of their own.
    say = lambda parts, n: " ".join("".join(rng.choices(parts, k=3)) for _ in range(n))
    rows = [(i, say(("ka", "to", "mi"), 40) if i % 2 else say(("ble", "rou", "stä"), 40), "ab"[i % 2], None)
            for i in range(40)]
    found = language.labelled_passages(spark.createDataFrame(rows[:20], DOCS))
    assert set(found) == {"a", "b"}
    odd = [(100, None, None, None), (101, "12 !", None, None), (102, "", None, None)]
    got = {r.doc_id: r.f for r in spark.createDataFrame(rows[20:] + odd, DOCS)
           .select("doc_id", language.identify(F.col("text"), found).alias("f")).collect()}
    assert all(got[i].lang == lang and 0 < got[i].score <= 1 for i, _, lang, _ in rows[20:])
    assert all(got[i].lang == "und" and got[i].score == 0 for i in (100, 101, 102))


def test_automaton_knows_exactly_the_substrings():
    text = [1, 2, 1, 2, 2, 1, 3]
    moves = language._suffix_automaton(text, 4)
    inside = {tuple(text[i:j]) for i in range(8) for j in range(i, 8)}
    for n in range(5):
        for word in itertools.product((1, 2, 3), repeat=n):
            state = 0
            for c in word:
                state = moves[state][c] if state >= 0 else -1
            assert (state >= 0) == (word in inside)


def test_toxicity_held_out_accuracy(spark):
    found = jobs.toxic_documents(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
    labels = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "labels.parquet"))
    right, n = (found.where("held_out").join(labels, "doc_id")
                .agg(F.sum((F.col("predicted") == F.col("toxic")).cast("int")), F.count("*")).first())
    assert right >= 0.97 * n


def test_toxicity_without_labels_is_low(spark, docs):
    nobody = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.fit(toxicity.labelled_sample(docs, nobody))
    found = docs.withColumn("p", toxicity.passages(F.col("text"), model))
    assert found.where(toxicity.toxicity(F.col("p"), model) < 0.5).count() == docs.count()


def test_segments_are_the_maximal_ones():
    rng = random.Random(2)

    def maximal(scores, at=0):
        best = max(((sum(scores[i:j]), -i, i - j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)),
                   default=(0, 0, 0))
        if best[0] <= 0:
            return []
        i, j = -best[1], -best[1] - best[2]
        return maximal(scores[:i], at) + [(at + i, at + j - 1, best[0])] + maximal(scores[j:], at + j)

    for _ in range(60):
        scores = [rng.uniform(0.1, 1) if rng.random() < 0.3 else toxicity.OTHER for _ in range(14)]
        at = [i for i, s in enumerate(scores) if s > 0]
        got = toxicity._segments(at, [scores[i] for i in at])
        assert [(a, b) for a, b, _ in got] == [(a, b) for a, b, _ in maximal(scores)]


def test_search_matches_all_products(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.integers(-9, 9, 8).tolist()) for i in range(300)] + [(i, [1, 1]) for i in range(300, 330)]
    odd = [(None, [1] * 8), (900, None), (901, [1, None])]
    got = search.top_products(spark.createDataFrame(rows + odd, "vec_id long, vector array<long>"), "vec_id % 7 = 0", k=5)
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in got.collect()}
    pad = {i: np.array(v + [0] * (8 - len(v))) for i, v in rows}
    for q in (i for i in pad if i % 7 == 0):
        best = sorted(((-int(pad[q] @ v), i) for i, v in pad.items() if i != q))[:5]
        assert [found[q, k + 1] for k in range(5)] == [(i, -s) for s, i in best]


def test_winnowing_matches_its_definition(docs):
    chosen = fingerprints.winnow(F.col("text"))
    for r in docs.select("text", fingerprints.places(chosen).alias("at"), fingerprints.hashes(chosen).alias("h"),
                         fingerprints.hashes(fingerprints.winnow(F.col("text"), window=1)).alias("all")).collect():
        window = fingerprints.WINDOW
        want = []
        for i in range(max(len(r["all"]) - window + 1, min(len(r["all"]), 1))):
            part = r["all"][i:i + window]
            want.append(i + max(j for j, h in enumerate(part) if h == min(part)))
        assert r["at"] == sorted(set(want)) and r["h"] == [r["all"][i] for i in r["at"]]


def test_next_rows_go_round(spark):
    rows = spark.createDataFrame([(i * 37 % 101, str(i * 37 % 101)) for i in range(101)], "k long, t string")
    assert {r.k: int(r.next.t) for r in fingerprints.with_next(rows, "k", ["t"]).collect()} == {
        i: (i + 1) % 101 for i in range(101)}
    assert fingerprints.with_next(rows.where("k < 0"), "k", ["t"]).count() == 0


def test_license_notices(spark):
    rows = ["CC  BY, cc-by!", "GNU General Public\nLicense, version 3. All rights reserved", None, "acc by", "Apache License, v2.0"]
    got = [r.s for r in spark.createDataFrame(list(enumerate(rows)), "i int, text string").coalesce(1)
           .select("i", licenses.scan(F.col("text")).alias("s")).orderBy("i").collect()]
    assert [s.n_words for s in got] == [4, 9, 0, 2, 4]
    assert [(p.label, p.first) for p in got[0].phrases] == [("cc-by", 0), ("cc-by", 2)]
    assert [(p.label, p.first) for p in got[1].phrases] == [("gpl", 1), ("reserved", 6)]
    assert [d.label for d in got[1].detections] == ["gpl-3.0", "reserved"]
    assert not got[2].detections and not got[3].phrases


def _example(pattern):
    """The shortest text of a rule's pattern: optional parts left out, the first of several choices taken."""
    for part, text in ((r"\[a-z0-9 \]\{1,80\}", "x "), (r"\[0-9\]\{2\}", "99"), (r"\[(.)[^]]*\]", r"\1"), (r"v\?2", "2"),
                       (r" \?(?=alike)", " "), (r"\.", "u")):
        pattern = re.sub(part, text, pattern)
    while "(" in pattern:
        pattern = re.sub(r"\([^()]*\)(\?|\{0,\d\})|\(([^()|]*)[^()]*\)\+?", lambda m: m[2] or "", pattern)
    return pattern


def test_every_license_rule_is_reached(spark):
    rules = licenses.signatures()
    rows = [(label, _example(pattern)) for label, _, _, pattern in rules]
    assert all(re.fullmatch(rule[3], text) for rule, (_, text) in zip(rules, rows))
    written = ["Released under GPL v3", "LGPL 2.1", "BSD 3-Clause", "CC0 1.0", "CeCILL v2", "Attribution-ShareAlike",
               "Unauthorized copying of this file"]
    rows += zip(("gpl-3.0", "lgpl-2.1", "bsd-3-clause", "cc0-1.0", "cecill", "cc-by-sa", "proprietary"), written)
    found = (spark.createDataFrame(rows, "label string, text string").coalesce(1)
             .select("label", "text", licenses.scan(F.col("text")).alias("s")).collect())
    assert [(r.label, r.text) for r in found if r.label not in [d.label for d in r.s.detections]] == []
    phrase = spark.createDataFrame([("see CC_BY",)], "text string").select(licenses.scan(F.col("text")).alias("s")).first().s
    assert [(p.label, p.first) for p in phrase.phrases] == [("cc-by", 1)]


def test_mix_meets_its_targets(spark, docs):
    sized = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    for r, text in zip(sized.collect(), docs.select("text").collect()):
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", text.text or ""))
    targets = mixing.source_targets(sized, (5, 2, 1))
    plan = {r.source: r for r in targets.collect()}
    total = sum(r.source_size for r in plan.values())
    assert abs(sum(r.target for r in plan.values()) - total) < 1e-6 * total
    mixed = mixing.mix(sized, targets, ((2.0, 0.0), (1.0, 1.0), (0.0, 1.0, 2.0))).collect()
    for source, r in plan.items():
        own = [m for m in mixed if m.source == source]
        assert abs(sum(m.taken for m in own) - r.target) <= 1 and r.target <= 3 * r.source_size
        assert all(m.taken <= 3 * m["size"] and all(0 <= p <= 1 for p in m.positions) for m in own)


def test_training_order_reaches_the_tokens(spark, docs, tmp_path):
    mixed = corpus_pipeline.mix_sources(spark, docs.where("doc_id is not null"), "").cache()
    mixed.repartition(5).write.parquet(str(tmp_path / "mix"))
    found = corpus_pipeline.encode(spark, spark.read.parquet(str(tmp_path / "mix")), "").collect()
    assert [r.doc_id for r in found] == [r.doc_id for r in mixed.collect()] != sorted(r.doc_id for r in found)
    assert [r.position for r in found] == sorted(r.position for r in found)


def test_token_files_across_blocks(spark, tmp_path):
    files = {"a": [5, 5, 0, 0, 7, 7, 7, 7, 7, 7, 7, 0], "b": [1, 2], "c": [0], "d": []}
    for name, ids in files.items():
        np.array(ids, "<u4").tofile(tmp_path / f"{name}.bin")
    got = sorted((r.file[-5], r.nth, r.start, r.n_tokens, r.closed)
                 for r in token_files.document_lengths(spark, str(tmp_path), 0, block=3).collect())
    assert got == [("a", 0, 0, 2, True), ("a", 1, 3, 0, True), ("a", 2, 4, 7, True), ("b", 0, 0, 2, False),
                   ("c", 0, 0, 0, True)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert near_duplicates.near_duplicates(none).count() == 0
    assert lines.repeated_lines(none).count() == 0
    assert language.labelled_passages(none) == {}
    sized = none.withColumn("size", F.lit(0))
    assert mixing.mix(sized, mixing.source_targets(sized, (1,))).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert search.top_products(vectors, "true").count() == 0


def test_near_copies_are_not_all_compared(spark, monkeypatch):
    """Lines of invented words, each with one word of its own; all pairs of them are given."""
    lines.shared_dir(spark)
    rows = [(n, " ".join(f"w{i}" if i != n % 40 else f"own{n}" for i in range(40))) for n in range(60)]
    texts = spark.createDataFrame(rows, "id long, text string").withColumn("version", F.xxhash64("text"))
    sets = texts.select(F.col("id").alias("nth"), F.struct("id", "version", F.lit(0).alias("line")).alias("spot"))
    pairs = spark.createDataFrame([(a, b, 1) for a in range(60) for b in range(a)], "a long, b long, met int")
    compared, jaccard = spark.sparkContext.accumulator(0), lines.jaccard

    @F.udf("boolean")
    def seen(_):
        compared.add(1)
        return True

    monkeypatch.setattr(lines, "jaccard", lambda x, y: F.when(seen(F.size(x)), jaccard(x, y)))
    matched = lines._matching(texts, sets, pairs, lines.word_frequencies(texts), 0.8)
    assert sorted(r.nth for r in matched.collect()) == list(range(1, 60))
    assert compared.value == 59
