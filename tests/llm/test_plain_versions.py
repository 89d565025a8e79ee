"""Languages, license notices and source mixes against plain versions of the same rules."""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rollcall.llm import language, licenses, mixing
from tests.llm.test_operators import _example

# Sentences as they stand in headers and read-me files, written for this test.
NOTICES = """
apsl-2.0 | This file contains Original Code as defined in the Apple Public Source License, Version 2.0.
blueoak-1.0.0 | Licensed under the Blue Oak Model License 1.0.0.
cdla-permissive | Data is available under the Community Data License Agreement - Permissive - Version 2.0.
cern-ohl | This source describes open hardware under the CERN Open Hardware Licence v1.2.
cpal-1.0 | The contents are subject to the Common Public Attribution License Version 1.0 (the "License")
ecl-2.0 | Licensed under the Educational Community License, Version 2.0; you may not use it otherwise.
ftl | Portions of this software are copyright; see the FreeType Project License.
free-art-1.3 | Cette œuvre est libre selon la Licence Art Libre 1.3
lppl | This work may be distributed under the conditions of the LaTeX Project Public License, version 1.3c
liliq | Distribué sous la Licence Libre du Québec
mulan-psl | You can use this software according to the terms of the Mulan Permissive Software License v2.
npl | subject to the Netscape Public License Version 1.1
oldap | as authorized by the OpenLDAP Public License, version 2.8
polyform-noncommercial | PolyForm Noncommercial License 1.0.0
qpl-1.0 | may be distributed under the terms of the Q Public License, version 1.0
upl-1.0 | Licensed under the Universal Permissive License v 1.0 as shown on our site
zpl | subject to the provisions of the Zope Public License, Version 2.1 (ZPL).
commons-clause | Apache 2.0 modified with Commons Clause License Condition
openrail | The model is under a CreativeML OpenRAIL-M license.
llama | Use is governed by the LLAMA 3.1 Community License.
dl-de-zero-2.0 | Datenlizenz Deutschland – Zero 2.0
gnu-notice | This program is free software: you can redistribute it and/or modify it under the terms of these rules
mit | The above copyright notice and this permission notice shall be included in all copies or portions.
apache | you may not use this file except in compliance with the License.
copyright | Dieses Werk ist urheberrechtlich geschützt.
copyright | Texto protegido por derechos de autor
with-permission | Photograph reprinted with permission.
non-commercial | Free for non-commercial use only!
"""


def _plain_scan(text, rules):
    """(label, priority, first, last) of every rule's matches that no other one covers."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    joined = " ".join(words) + " "
    found = []
    for k, (label, priority, keyword, pattern) in enumerate(rules):
        if keyword in joined:
            for m in re.finditer(rf"(?<![^ ])(?:{pattern})(?= )", joined):
                first = joined[:m.start()].count(" ")
                found.append((first, first + m[0].count(" "), priority, k, label))
    covers = lambda e, d: (e[0] <= d[0] and e[1] >= d[1] and e[2] >= d[2]
                           and (e[:2] != d[:2] or e[2] > d[2] or e[3] < d[3]))
    return sorted((d[4], d[2], d[0], d[1]) for d in found if not any(covers(e, d) for e in found))


def test_notices_are_those_of_a_plain_scan(spark):
    rng, rules = random.Random(8), licenses.signatures()
    assert len(licenses.RULES.strip().splitlines()) >= 200
    examples = [_example(r[3]) for r in rules]
    rows = [tuple(x.strip() for x in line.split(" | ")) for line in NOTICES.strip().splitlines()]
    texts = [text for _, text in rows] + ["", "a license", *(
        " ".join(rng.choice(examples) if rng.random() < 0.6 else rng.choice(("the", "2.0,", "and", "License"))
                 for _ in range(rng.randrange(1, 25))) for _ in range(60))]
    got = (spark.createDataFrame(list(enumerate(texts)), "i int, text string").repartition(4)
           .select("i", licenses.scan(F.col("text")).alias("s")).collect())
    for r in got:
        assert sorted((d.label, d.priority, d.first, d.last) for d in r.s.detections) == _plain_scan(texts[r.i], rules), texts[r.i]
        if r.i < len(rows):
            assert rows[r.i][0] in [d.label for d in r.s.detections]


def test_languages_are_those_of_a_plain_parse(spark):
    """Two made-up languages that share syllables, so that some texts are hard to tell apart."""
    rng = random.Random(2)
    say = lambda parts, n: " ".join("".join(rng.choices(parts, k=3)) for _ in range(n))
    passages = {"a": say(("ka", "to", "mi", "le"), 200), "b": say(("ka", "to", "rou", "stä"), 200), "c": say(("le", "rou", "xi"), 150)}
    texts = [say(rng.sample(("ka", "to", "mi", "le", "rou", "stä", "xi", "Q", "7"), 4), rng.randrange(1, 40)) for _ in range(80)]
    known = tuple(sorted(passages.items()))
    classes = language._model(known)[0]
    codes = lambda text: language._codes(text, classes).tobytes()
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    seen = set()
    for r in rows.select("i", language.identify(F.col("text"), passages).alias("f")).collect():
        costs = []
        for lang, own in known:
            own, phrase, count = codes(own), b"", 1
            for c in codes(texts[r.i]):
                if phrase + bytes([c]) in own:
                    phrase += bytes([c])
                else:
                    phrase, count = bytes([c]) if bytes([c]) in own else b"", count + 1
            costs.append((count * math.log2(len(own) + 2), lang))
        costs.sort()
        seen.add(costs[0][1])
        assert r.f.lang == costs[0][1] and r.f.score == pytest.approx(1 - costs[0][0] / costs[1][0])
    assert seen == {"a", "b", "c"}


def _reached(share, schedule):
    """The moment at which a schedule has asked for a share of its whole, by halving."""
    parts = len(schedule) - 1
    def asked(t):
        whole = min(int(t * parts), parts - 1)
        x = t * parts - whole
        full = sum((schedule[i] + schedule[i + 1]) / 2 for i in range(whole))
        return full + schedule[whole] * x + (schedule[whole + 1] - schedule[whole]) * x * x / 2
    low, high = 0.0, 1.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if asked(middle) < share * asked(1.0) else (low, middle)
    return high


def test_mix_is_that_of_a_plain_refill(spark):
    """Made-up sizes; one source is small for its weight, and ``target`` is a column of the documents already."""
    rng = random.Random(6)
    rows = [(i, ("a", "b", "c", None)[min(i % 11, 3)], rng.randrange(0, 30), "old") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, target string")
    weights, schedules = (5, 2, 1), ((2.0, 1.0), (1.0, 1.0), (0.5, 1.0, 2.0))
    sizes = defaultdict(int)
    for _, source, size, _ in rows:
        sizes[source] += size
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    full, left = {}, sum(sizes.values())
    while over := [s for s in order if s not in full and left * weight[s] / sum(weight[o] for o in order if o not in full) > 3 * sizes[s]]:
        full |= {s: 3 * sizes[s] for s in over}
        left = sum(sizes.values()) - sum(full.values())
    open_ = sum(weight[s] for s in order if s not in full)
    want = {s: full.get(s) or left * weight[s] / open_ for s in order}
    assert full
    mixed = mixing.mix(docs, mixing.source_targets(docs, weights), schedules).collect()
    for nth, source in enumerate(order):
        own = sorted((r for r in mixed if r.source == source and r.positions), key=lambda r: r.positions[0])
        before = 0
        for r in own:
            assert r.target == pytest.approx(want[source]) and r.source_size == sizes[source]
            for k, position in enumerate(r.positions):
                share = (before + k * sizes[source]) / want[source]
                assert position == pytest.approx(_reached(share, schedules[nth % 3]), abs=1e-6)
            before += r["size"]
        assert abs(sum(r.taken for r in own) - want[source]) <= 1


def test_mixed_documents_keep_their_columns(spark):
    docs = spark.createDataFrame([(i, "one two", "s", i, -1.0, i) for i in range(5)],
                                 "doc_id long, text string, source string, target int, position double, _order int")
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == ["doc_id", "text", "source", "target", "_order", "position"]
    assert all(r.target == r._order == r.doc_id and r.position >= 0 for r in mixed.collect()) and mixed.count() == 5
