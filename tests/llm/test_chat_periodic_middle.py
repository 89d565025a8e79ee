"""Formatted chats, periodic runs and moved middles against plain Python versions."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from rollcall.llm import chat, middle, periodic

# Made up for these tests: texts with marks, escape signs and odd characters.
ODD_TEXTS = [None, "", "  \n", "plain words", "<|eot_id|>", "a <\\|eot_id|> b", "</s>[INST] ok [/INST]", "<\\\\/s>", "<",
             "<|start_header_id|>user<|end_header_id|>\n\nno<|eot_id|>", "日本 é \U0001f600 [INST]", "<<SYS>> x <</SYS>>", "<P>", "a<S>b",
             "one\x0btwo\x1fthree", "x" * 200_000, "ab 12 " * 30_000]


def test_control_strings_are_parted_and_restored():
    own = chat.Template()
    rng = random.Random(1)
    texts = [t or "" for t in ODD_TEXTS] + ["".join(rng.choices(["<", "\\", "/s>", "[", "INST]", "|a|>", "x"], k=rng.randrange(9)))
                                            for _ in range(3000)]
    for text in texts:
        escaped = own.escape(text)
        assert own.unescape(escaped) == text
        assert not re.search(rf"[<\[](?:{own.control})", escaped)
    assert len({own.escape(t) for t in texts}) == len(set(texts))


def test_chats_are_read_back(spark):
    rows = [(c, t, ("user", "assistant", None, "system <|eot_id|>")[(c + t) % 4], ODD_TEXTS[(5 * c + t) % len(ODD_TEXTS)], "more")
            for c in range(7) for t in range(c)]
    rows += [rows[3], (None, None, "assistant", "no key", None), (None, None, None, None, None)]
    table = spark.createDataFrame(rows, "id int, nth int, role string, text string, turns string")
    records = chat.canonical_turns(chat.gathered(table, "id", "nth"))
    made = records.select("id", "layout", chat.formatted(F.col("turns")).alias("chat"))
    found = {r.id: r for r in made.select("id", "layout", "chat.text", chat.read_back(F.col("chat")).alias("back")).collect()}
    first = lambda x: (x is not None, x or "")
    for key in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1] or 0, first(r[2]), first(r[3])))
        assert found[key].layout == "turns"
        assert [tuple(t) for t in found[key].back.turns] == [(r[2] or "", r[3] or "") for r in own]
        assert found[key].back.learned == "".join(r[3] or "" for r in own if r[2] == "assistant")


def test_records_of_many_layouts_become_turns(spark):
    kind = """id int, instruction string, input string, output string, system string, prompt string, completion string,
              response string, messages array<struct<role: string, content: string, weight: int>>,
              conversations array<struct<`from`: string, value: string>>, turns int, layout string"""
    names = ["instruction", "input", "output", "system", "prompt", "completion", "response", "messages", "conversations"]
    record = lambda i, **f: (i, *(f.get(n) for n in names), 5, "theirs")
    rows = [record(0, instruction="Add", input="1 2", output="3"), record(1, instruction="Add", output=""),
            record(2, prompt="Q", completion="A", system="S"), record(3, prompt="Q", response="A"),
            record(4, messages=[("user", "Q", 1), ("assistant", None, None)]), record(5, messages=[]),
            record(6, conversations=[("human", "Q"), ("gpt", "A"), None]), record(7, prompt="Q", messages=[("user", "Q", 1)]),
            record(8), record(9, prompt="Q")]
    out = chat.canonical_turns(spark.createDataFrame(rows, kind))
    assert sorted(out.columns) == sorted(["id", *names, "layout", "turns"])
    assert {r.id: (r.layout, r.turns and [tuple(t) for t in r.turns]) for r in out.collect()} == {
        0: ("instruction", [("user", "Add\n\n1 2"), ("assistant", "3")]),
        1: ("instruction", [("user", "Add"), ("assistant", "")]),
        2: ("prompt", [("system", "S"), ("user", "Q"), ("assistant", "A")]),
        3: ("response", [("user", "Q"), ("assistant", "A")]),
        4: ("messages", [("user", "Q"), ("assistant", "")]), 5: ("messages", []),
        6: ("conversations", [("user", "Q"), ("assistant", "A"), ("", "")]),
        7: (None, None), 8: (None, None), 9: ("prompt", [("user", "Q")])}


def plain_runs(words):
    """(start, length, period) of all runs, found by comparing words at every distance."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j > i and j + period - i >= max(6, 4 * period):
                found.setdefault((i, j + period), period)
            i = j + 1
    return sorted((i, end - i, period) for (i, end), period in found.items())


def test_runs_match_comparing_all_distances(spark):
    rng = random.Random(2)
    texts = list(ODD_TEXTS[:-1])
    for _ in range(1500):
        words = rng.choices("abc"[:rng.randrange(1, 4)], k=rng.randrange(1, 50))
        begin, period = rng.randrange(len(words)), rng.randrange(1, 7)
        texts.append(rng.choice((" ", "\n", "\t \r")).join(words[:begin] + [words[begin + i % min(period, len(words) - begin)]
                                                                          for i in range(len(words) - begin + 4)]))
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").repartition(3)
    for r in rows.select("text", periodic.periodic_runs(F.col("text")).alias("found")).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        runs = plain_runs(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert r.found.n == len(words) and [tuple(x) for x in r.found.runs] == runs
        assert r.found.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.mark.parametrize("text, runs", [
    ("w " * 100_000, [(0, 100_000, 1)]), ("a b c " * 60_000, [(0, 180_000, 3)]),
    (" ".join(f"z{i} a b a b a b a b" for i in range(3)), [(1, 8, 2), (10, 8, 2), (19, 8, 2)])])
def test_long_runs_are_found_once(spark, text, runs):
    one = spark.createDataFrame([(text,)], "text string").select(periodic.periodic_runs(F.col("text")).alias("found")).first()
    assert [tuple(x) for x in one.found.runs] == runs


def test_middles_move_and_come_back(spark):
    rng = random.Random(3)
    rows = [(t, rng.choice([None, rng.randrange(1 << 32)]), rng.randrange(1 << 32), rng.choice(["psm", "spm", "plain", None]), i)
            for t in ODD_TEXTS for i in range(8)]
    table = spark.createDataFrame(rows, "text string, one long, two long, form string, n int").repartition(3)
    made = table.withColumn("made", middle.fill_in_middle(*map(F.col, ("text", "one", "two", "form"))))
    for r in made.withColumn("back", middle.restored(F.col("made.output"), F.col("made.form"))).collect():
        text = r.text or ""
        units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
        a, b = sorted((x or 0) % (len(units) + 1) for x in (r.one, r.two))
        p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        form = "plain" if not text or re.search("<[PSM]>", text) else r.form or "plain"
        want = {"plain": text, "psm": f"<P>{p}<S>{s}<M>{m}", "spm": f"<S>{s}<P>{p}<M>{m}"}[form]
        sizes = (None, None) if form == "plain" else (len(p), len(m))
        assert tuple(r.made) == (len(units), form, *sizes, want) and r.back == text


def test_no_rows_give_no_rows(spark):
    none = spark.createDataFrame([], "id int, nth int, role string, text string")
    assert none.select(periodic.periodic_runs(F.col("text"))).count() == 0
    assert none.select(middle.fill_in_middle(F.col("text"), F.col("id"), F.col("nth"), F.col("role"))).count() == 0
    turns = chat.canonical_turns(chat.gathered(none, "id", "nth"))
    assert turns.select(chat.read_back(chat.formatted(F.col("turns")))).count() == 0
