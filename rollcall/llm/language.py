"""Language identification by cross-parsing entropy.

For each language a suffix automaton of labelled text recognises every
substring of it.  A text is parsed against each automaton into the longest
phrases found there; in its own language the phrases are long and few.  A
phrase costs the logarithm of the labelled text's length, and the language
with the lowest cost per character wins.

The automata are turned into one transition table, in which a phrase's end is
a flag on a transition.  Tasks cut texts into blocks and walk all blocks of a
batch side by side, one character a step, so a text's length costs no memory.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

# The labelled text of a language: this many passages of this many characters.
PASSAGES = 160
PASSAGE = 256
# Characters walked as one block; a phrase also ends where its block does.
BLOCK = 512
# Characters after which the texts gathered so far are walked.
BATCH = 1 << 21
UNKNOWN = "und"
# Letters told apart: the commonest ones alone, all others in a few shared classes.
_LETTERS, _SHARED = 240, 8


def labelled_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                      passages: int = PASSAGES, length: int = PASSAGE) -> dict[str, str]:
    """Text of each language to learn from: at most ``passages`` passages of ``length`` characters.

    The documents are chosen by a hash of their key and text length, and a passage starts at
    a place chosen by that hash.  Rows without text or language teach nothing.
    """
    # The choice needs only keys, so whole texts are read for the chosen documents alone.
    order = F.xxhash64(F.col(key), F.lit("passage"))
    ranked = Window.partitionBy(lang).orderBy("_order", key)
    chosen = (docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull() & F.col(key).isNotNull())
              .select(key, lang, order.alias("_order"))
              .withColumn("_rank", F.row_number().over(ranked))
              .where(F.col("_rank") <= passages).select(key, lang).distinct())
    room = F.greatest(F.char_length(text) - length, F.lit(0)) + 1
    start = (F.pmod(F.xxhash64(key), room) + 1).cast("int")
    rows = (docs.where(F.col(text).isNotNull()).join(F.broadcast(chosen), [key, lang])
            .select(F.col(lang).alias("lang"), F.substring(F.col(text), start, F.lit(length)).alias("passage"))
            .groupBy("lang").agg(F.array_sort(F.collect_set("passage")).alias("passages")).collect())
    return {r.lang: "\n".join(r.passages) for r in rows}


def _suffix_automaton(codes: list[int], width: int) -> np.ndarray:
    """Transitions [state, code] of the automaton of all substrings of ``codes``; -1 where none."""
    moves, link, length, last = [[-1] * width], [-1], [0], 0
    for c in codes:
        new = len(moves)
        moves.append([-1] * width)
        link.append(0)
        length.append(length[last] + 1)
        p, last = last, new
        while p >= 0 and moves[p][c] < 0:
            moves[p][c] = new
            p = link[p]
        if p < 0:
            continue
        q = moves[p][c]
        if length[q] != length[p] + 1:
            twin = len(moves)
            moves.append(moves[q][:])
            link.append(link[q])
            length.append(length[p] + 1)
            link[q] = twin
            while p >= 0 and moves[p][c] == q:
                moves[p][c] = twin
                p = link[p]
            q = twin
        link[new] = q
    return np.array(moves)


@lru_cache(maxsize=2)
def _model(passages: tuple[tuple[str, str], ...]):
    """(class of each code point, transition table, first state of each language, phrase costs)."""
    letters = {c: chr(c).lower()[0] for c in range(0x110000) if chr(c).isalpha()}
    text = "".join(t for _, t in passages).lower()
    common = sorted({c for c in text if c.isalpha()}, key=lambda c: (-text.count(c), c))[:_LETTERS]
    code = {c: i for i, c in enumerate(common, 1)}
    classes = np.zeros(0x110000, np.uint8)
    for c, low in letters.items():
        classes[c] = code.get(low) or len(common) + 1 + ord(low) % _SHARED
    width = len(common) + _SHARED + 2  # the last class fills up blocks
    tables, roots, costs, base = [], [], [], 0
    for _, own in passages:
        codes = _codes(own, classes)
        moves = _suffix_automaton(codes.tolist(), width)
        anew = np.maximum(moves[0], 0)  # a character that goes on with no phrase begins the next
        table = np.where(moves >= 0, moves * 2, anew * 2 + 1)
        table[:, -1] = np.arange(len(moves)) * 2
        tables.append((table // 2 + base) * width * 2 + table % 2)
        roots.append(base * width)
        costs.append(np.log2(len(codes) + 2))
        base += len(moves)
    small = base * width * 2 < 2**31
    return (classes, np.concatenate(tables).ravel().astype(np.int32 if small else np.int64),
            np.array(roots), np.array(costs))


def _codes(text: str, classes: np.ndarray) -> np.ndarray:
    """Classes of a text's letters, with one 0 for everything between words."""
    codes = classes[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
    keep = codes > 0
    keep[1:] |= codes[:-1] > 0
    return codes[keep]


def _phrases(codes: np.ndarray, bounds: np.ndarray, model) -> np.ndarray:
    """Phrases [language, text] of texts that ``bounds`` cuts out of ``codes``."""
    _, table, roots, _ = model
    sizes = np.diff(bounds)
    blocks = -(-sizes // BLOCK)
    text = np.repeat(np.arange(len(sizes)), blocks)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    start = bounds[text] + nth * BLOCK
    length = np.minimum(BLOCK, bounds[text + 1] - start)
    order = np.argsort(-length, kind="stable")
    text, start, length = text[order], start[order], length[order]
    state = np.repeat(roots[:, None].astype(table.dtype), len(text), 1)
    count = np.ones(state.shape, np.int32)
    live = np.searchsorted(-length, -np.arange(BLOCK), "left")
    for step in range(int(length[0]) if len(length) else 0):
        n = live[step]
        if n < len(text):
            state = state[:, :n] if state.shape[1] != n else state
        to = table[state + codes[start[:n] + step]]
        count[:, :n] += to & 1
        state = to >> 1
    return np.stack([np.bincount(text, weights=c, minlength=len(sizes)) for c in count])


def identify(text: Column, passages: dict[str, str]) -> Column:
    """struct(lang, score): the language of each whole text, and how clearly it leads (0 to 1).

    The score is the share by which the winner's cost lies below the runner-up's; with a
    single language it is 1.  Equal costs go to the first language in code-point order.  A null
    text, one without a letter, or any text when nothing was learned is ``und`` with score 0.
    """
    known = tuple(sorted(passages.items()))

    @F.arrow_udf("lang string, score double")
    def found(texts: pa.Array) -> pa.Array:
        if not known:
            return pa.StructArray.from_arrays(
                [pa.array([UNKNOWN] * len(texts)), pa.array(np.zeros(len(texts)))], ["lang", "score"])
        model = _model(known)
        codes, sizes, costs, waiting = [], [], [], 0

        def flush() -> None:
            bounds = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
            flat = np.concatenate(codes) if codes else np.zeros(0, np.uint8)
            costs.append(_phrases(flat, bounds, model) * model[3][:, None])
            codes.clear()
            sizes.clear()

        for t in texts:
            own = _codes(t.as_py() or "", model[0])
            if not own.any():
                own = own[:0]
            codes.append(own)
            sizes.append(len(own))
            waiting += len(own)
            if waiting > BATCH:
                flush()
                waiting = 0
        flush()
        cost = np.concatenate(costs, 1)
        best = cost.argmin(0)
        ordered = np.sort(cost, 0)
        empty = ordered[0] == 0
        score = 1 - ordered[0] / np.maximum(ordered[1], 1e-9) if len(known) > 1 else np.ones(len(best))
        names = pa.array([lang for lang, _ in known] + [UNKNOWN])
        return pa.StructArray.from_arrays(
            [pc.take(names, pa.array(np.where(empty, len(known), best))),
             pa.array(np.where(empty, 0.0, score))], ["lang", "score"])

    return found(text)
