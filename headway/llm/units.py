"""Cutting texts into units that byte-pair vocabularies encode on their own.

A unit is a word with the white space before it: texts are cut before every
space or line end that follows another character. No piece of the usual split
patterns, and no token, crosses such a place, so the tokens of a text are those
of its units one after another, and each distinct unit is encoded only once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Characters of the texts that are cut together; longer texts are cut into
# stretches of about this length first.
GROUP_CHARACTERS = 1_000_000
_CUT = re.compile(r"(?<=\S)(?=[ \n])")
# White space beyond ASCII, which the patterns of Arrow don't count as such.
_SPACE = r"\s\x{b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
_MARK = "\x00"


def stretches(text: str) -> Iterator[str]:
    """The text in parts of about ``GROUP_CHARACTERS``, cut between units."""
    begin = 0
    while len(text) - begin > GROUP_CHARACTERS:
        gap = _CUT.search(text, begin + GROUP_CHARACTERS)
        if gap is None:
            break
        yield text[begin : gap.start()]
        begin = gap.start()
    yield text[begin:]


def cut_units(texts: list[str]) -> pa.Array:
    """The list of units of every text; joined, they are the text."""
    stored = pa.array(texts, pa.large_string())
    if pc.any(pc.match_substring(stored, _MARK)).as_py():
        return pa.array([_CUT.split(text) for text in texts], pa.list_(pa.large_string()))
    marked = pc.replace_substring(pc.replace_substring(stored, " ", _MARK + " "), "\n", _MARK + "\n")
    gaps = pc.match_substring_regex(stored, f"[{_SPACE}][{_SPACE}]")
    if pc.any(gaps).as_py():
        exact = pc.replace_substring_regex(stored.filter(gaps), f"([^{_SPACE}])([ \n])", rf"\1{_MARK}\2")
        marked = pc.replace_with_mask(marked, gaps, exact)
    return pc.split_pattern(pc.utf8_ltrim(marked, _MARK), _MARK)


def unit_groups(texts: pa.Array, prefix: str = "") -> Iterator[tuple[list[int], np.ndarray, list[str], np.ndarray]]:
    """The units of all texts, some texts or a stretch of a long one at a time:
    the row of each part, where its units begin and end, the distinct units,
    and for each unit its place among them. NULL and empty texts have no part;
    ``prefix`` is put before all others."""
    rows: list[int] = []
    parts: list[str] = []
    held = 0

    def cut() -> tuple[list[int], np.ndarray, list[str], np.ndarray]:
        lists = cut_units(parts)
        units = lists.flatten().dictionary_encode()
        bounds = np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy())))
        return rows, bounds, units.dictionary.to_numpy(zero_copy_only=False).tolist(), units.indices.to_numpy()

    for row, text in enumerate(texts):
        if text := text.as_py():
            for part in stretches(prefix + text):
                rows.append(row)
                parts.append(part)
                held += len(part)
                if held >= GROUP_CHARACTERS:
                    yield cut()
                    rows, parts, held = [], [], 0
    if parts:
        yield cut()
