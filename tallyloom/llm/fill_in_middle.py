"""Reordering texts so that a model learns to fill gaps.

A text is cut into prefix, middle and suffix, and the middle moves to the end,
each part after a marker.  The cuts fall between units, such as characters, words
or lines.  An indexable skip list finds them: its links know how many units and
how many code points they span, so a search that adds up widths on the way
down ends at the exact place.
"""

from __future__ import annotations

import re
from hashlib import sha256

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.common import flat_map_rows

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKERS = re.compile("|".join((PREFIX, SUFFIX, MIDDLE)))
MOVED_SHARE, SUFFIX_FIRST_SHARE = 90, 20  # per cent; the second of the moved ones
SEED = 1
# One link in so many starts an express link on the lane above.
LANE_STEP = 8
SCATTER = 0x9E3779B1


class SkipList:
    """Finds how many code points come before a unit.

    ``widths`` gives the code points of each unit.  Which links the lanes above
    keep follows from scattered positions, as if drawn at random.
    """

    def __init__(self, widths: np.ndarray):
        units = np.ones(len(widths), np.int64)
        self.lanes = [(None, units, widths)]
        while len(units) > 2 * LANE_STEP:
            scattered = np.arange(len(units), dtype=np.uint32) * np.uint32(SCATTER) >> np.uint32(16)
            kept = scattered % np.uint32(LANE_STEP) == 0
            kept[0] = True
            starts = np.flatnonzero(kept)
            units, widths = np.add.reduceat(units, starts), np.add.reduceat(widths, starts)
            self.lanes.append((starts, units, widths))

    def code_points_before(self, rank: int) -> int:
        at = found = 0
        for starts, units, widths in reversed(self.lanes):
            while rank and at < len(units) and units[at] <= rank:
                rank -= int(units[at])
                found += int(widths[at])
                at += 1
            if not rank:
                break
            at = int(starts[at]) if starts is not None else at
        return found


def unit_widths(text: str, unit: str | None) -> np.ndarray:
    """Code points of each unit; what lies between two matches of ``unit`` belongs to the second."""
    if unit is None:
        return np.ones(len(text), np.int64)
    ends = [match.end() for match in re.finditer(unit, text) if match.end()]
    if text:
        ends = [*ends[:-1], len(text)]
    return np.diff(np.array([0, *ends], np.int64))


def draws(doc_id) -> list[int]:
    """Four numbers below 2**32 that depend on the id alone."""
    digest = sha256(f"{SEED}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def reordered(doc_id, text: str, unit: str | None = None) -> tuple:
    """``n, form, prefix_chars, middle_chars, output`` of one text."""
    first, second, moved, order = draws(doc_id)
    widths = unit_widths(text, unit)
    n = len(widths)
    if not text or moved % 100 >= MOVED_SHARE or MARKERS.search(text):
        return n, "plain", None, None, text
    units = SkipList(widths)
    start, end = sorted(units.code_points_before(draw % (n + 1)) for draw in (first, second))
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if order % 100 < SUFFIX_FIRST_SHARE:
        form, output = "spm", f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    else:
        form, output = "psm", f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
    return n, form, len(prefix), len(middle), output


def restored(output: Column, form: Column) -> Column:
    """The text that became ``output``."""
    parts = F.split(output, MARKERS.pattern, -1)
    prefix_first = F.concat(F.get(parts, 1), F.get(parts, 3), F.get(parts, 2))
    suffix_first = F.concat(F.get(parts, 2), F.get(parts, 3), F.get(parts, 1))
    return F.when(form == "psm", prefix_first).when(form == "spm", suffix_first).otherwise(output)


def fill_in_middle(docs: DataFrame, unit: str | None = None) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for every row of ``docs``.

    ``n`` counts the units of the text: code points, or matches of the pattern
    ``unit``.  ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first)
    or ``plain``: one text in ten stays as it is, and so does any that is empty
    or holds a marker.  Null counts as empty.  Form and cuts depend on ``doc_id``
    and ``n`` alone, so repeated rows come out alike; rows without ``doc_id`` share
    their draws.  Further columns are left out.
    """

    def make():
        def row(doc_id, text):
            yield doc_id, *reordered(doc_id, text, unit)

        return row

    kind = docs.schema["doc_id"].dataType.simpleString()
    return flat_map_rows(
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")),
        make,
        f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string",
    )
