"""Fill-in-the-middle training texts: the middle of a document moves to its end.

A text is cut into units, a run of letters or one other character each, and at
two places between units into prefix, middle and suffix.  Each part of an Arrow
batch is rearranged at once with ``pyarrow.compute``: texts become lists of
units, the lists are flattened beside the number of the text that each unit is
from, a unit's place in its text gives its role, and the units of a role are put
together again as one string per text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from rollcall.llm.words import slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# A unit in UTF-8: letters, another ASCII character, or the bytes of one character beyond ASCII.
_UNIT = rb"([A-Za-z]+|[\x00-@\[-`{-\x7f]|[\xc0-\xff][\x80-\xbf]*)"
_END = b"\xff"  # in no UTF-8 text


def _units(texts: pa.Array) -> pa.Array:
    """A list of units for each text; together they are the text."""
    marked = pc.replace_substring_regex(texts.cast(pa.large_binary()), _UNIT, rb"\1" + _END)
    parts = pc.split_pattern(marked, _END)
    # Every text ends with a mark, after which the split leaves an empty unit.
    sizes = pc.list_value_length(parts).to_numpy() - 1
    whole = np.ones(int(sizes.sum()) + len(sizes), bool)
    whole[np.cumsum(sizes + 1) - 1] = False
    return pa.LargeListArray.from_arrays(np.append(0, np.cumsum(sizes)), parts.flatten().filter(pa.array(whole)))


def _pieces(texts: pa.Array, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
    """The number of units of each text, and its prefix, middle and suffix.

    ``first`` and ``second`` are numbers that cut a text of n units after as many as they leave when divided by n + 1.
    """
    units = _units(texts)
    n = pc.list_value_length(units).to_numpy()
    one, two = first % (n + 1), second % (n + 1)
    parent = pc.list_parent_indices(units).to_numpy()
    ordinal = np.arange(len(parent)) - units.offsets.to_numpy()[:-1][parent]
    role = (ordinal >= np.minimum(one, two)[parent]).astype(np.int8) + (ordinal >= np.maximum(one, two)[parent])
    flat, out = units.flatten(), []
    for wanted in range(3):
        chosen = role == wanted
        counts = np.bincount(parent[chosen], minlength=len(texts))
        lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32), flat.filter(pa.array(chosen)).cast(pa.binary()))
        out.append(pc.binary_join(lists, b"").cast(pa.string()))
    return n, out


def fill_in_middle(text: Column, first: Column, second: Column, form: Column) -> Column:
    """Each text rearranged: (n, form, prefix_chars, middle_chars, output).

    ``n`` is the number of units.  The non-negative integers ``first`` and ``second`` choose the two cuts:
    after as many units as they leave when divided by n + 1.  ``form`` asks for ``psm`` (prefix, suffix,
    middle), ``spm`` (suffix, prefix, middle) or ``plain``.  A text that is empty, null (taken as empty) or
    holds one of the three marks stays plain whatever is asked; plain texts have null ``prefix_chars`` and
    ``middle_chars``, which otherwise count code points.  Null numbers count as 0 and a null form as plain.
    A task holds about 40 bytes for each unit of the longest text, beside the text itself.
    """
    kind = pa.struct([("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
                      ("middle_chars", pa.int64()), ("output", pa.string())])

    @F.arrow_udf("struct<n: long, form: string, prefix_chars: long, middle_chars: long, output: string>")
    def rearranged(texts: pa.Array, first: pa.Array, second: pa.Array, form: pa.Array) -> pa.Array:
        done, row = [pa.array([], kind)], 0
        for part in slices(texts):
            here = slice(row, row + len(part))
            row += len(part)
            n, (prefix, middle, suffix) = _pieces(part, first[here].to_numpy(), second[here].to_numpy())
            marked = pc.match_substring_regex(part, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
            own = pc.if_else(pc.or_(marked, pc.equal(pc.binary_length(part), 0)), "plain", form[here])
            plain = pc.equal(own, "plain")
            psm = pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, "")
            spm = pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, "")
            count = lambda piece: pc.if_else(plain, None, pc.utf8_length(piece).cast(pa.int64()))
            done.append(pa.StructArray.from_arrays(
                [pa.array(n.astype(np.int64)), own, count(prefix), count(middle),
                 pc.if_else(plain, part, pc.if_else(pc.equal(own, "psm"), psm, spm))], fields=list(kind)))
        return pa.concat_arrays(done)

    number = lambda c: F.coalesce(c.cast("long"), F.lit(0))
    return rearranged(F.coalesce(text, F.lit("")), number(first), number(second), F.coalesce(form, F.lit("plain")))


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` of, in the form that it returned."""
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(form == "psm", F.concat(part[1], part[3], part[2]))
            .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output))
