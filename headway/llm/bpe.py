"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

The greedy merges of byte-pair encoding have a useful property: every prefix
of a piece of text has exactly one last token, whatever follows. It can be
found from left to right: of the vocabulary's tokens that end at a position,
the last token is the one that merging would leave next to the last token of
the prefix before it. An automaton lists the tokens ending at each position,
a test on pairs of tokens replays the merges at their seam, and the chain of
last tokens, followed from the end, is the encoding.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# The split pattern of byte-level vocabularies: contractions, words, numbers
# and signs with a leading space, and white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# White space next to a space: only there may a space belong to the word before it.
_GAP = re.compile(r"\s \s| \s|\s |^ | $")
_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")
# Words of one generation, and token pairs, whose result a worker remembers.
REMEMBERED = 120_000


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in vocabulary files:
    printable Latin-1 bytes stand for themselves, others for 256 and up."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    letters = {byte: chr(byte) for byte in printable} | {byte: chr(256 + k) for k, byte in enumerate(others)}
    return [letters[byte] for byte in range(256)]


@lru_cache(maxsize=2)
def token_bytes(path: str) -> dict[int, bytes]:
    """The bytes of every token of a byte-level vocabulary file, special tokens
    included."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}
    found = {number: bytes(map(byte_of.__getitem__, token)) for token, number in stored["model"]["vocab"].items()}
    return found | {token["id"]: token["content"].encode() for token in stored["added_tokens"]}


@lru_cache(maxsize=2)
def token_table(path: str) -> pa.Array:
    """The bytes of every token at the place of its id; ids outside the
    vocabulary have none, nor has the last place."""
    bytes_of = token_bytes(path)
    return pa.array([bytes_of.get(number, b"") for number in range(max(bytes_of) + 2)], pa.large_binary())


def decode(ids: pa.ListArray, table: pa.Array) -> list[str]:
    """The texts of lists of token ids, special tokens included; bytes that are
    not UTF-8 become replacement characters, ids outside the vocabulary nothing.
    NULL lists and NULL ids give nothing either."""
    flat = ids.flatten().fill_null(-1).to_numpy()
    bounds = np.concatenate(([0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy())))
    known = np.where((flat >= 0) & (flat < len(table)), flat, len(table) - 1)
    _, places, data = table.take(pa.array(known)).buffers()
    ends = np.frombuffer(places, dtype=np.int64)[bounds].tolist() if len(flat) else [0] * len(bounds)
    return [
        str(data[start:stop], "utf-8", "replace") if stop > start else "" for start, stop in zip(ends[:-1], ends[1:])
    ]


class SuffixMatches:
    """An automaton over bytes that knows, after each byte, which tokens end
    there. State 0 is the start."""

    def __init__(self, tokens: dict[bytes, int]):
        self.steps: list[dict[int, int]] = [{}]
        self.ending: list[tuple[tuple[int, int], ...]] = [()]
        for token, number in tokens.items():
            state = 0
            for byte in token:
                following = self.steps[state].get(byte)
                if following is None:
                    following = self.steps[state][byte] = len(self.steps)
                    self.steps.append({})
                    self.ending.append(())
                state = following
            self.ending[state] = ((len(token), number),)
        # The state of the longest proper suffix, in order of length.
        self.shorter = [0] * len(self.steps)
        waiting = list(self.steps[0].values())
        for state in waiting:
            self.ending[state] += self.ending[self.shorter[state]]
            for byte, following in list(self.steps[state].items()):
                self.shorter[following] = self.step(self.shorter[state], byte)
                waiting.append(following)

    def step(self, state: int, byte: int) -> int:
        """The state after one more byte."""
        while (following := self.steps[state].get(byte)) is None and state:
            state = self.shorter[state]
        return following or 0


class BytePairVocabulary:
    """A byte-level vocabulary file of the tokenizers library, for encoding."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        ids = stored["model"]["vocab"]
        self.special = {token["content"]: token["id"] for token in stored["added_tokens"]}
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(stored["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair = ids[left], ids[right]
            self.rank[pair] = rank
            self.parts.setdefault(ids[left + right], (rank, *pair))
        usable = {token: number for number, token in token_bytes(path).items() if len(token) == 1 or number in self.parts}
        self.matches = SuffixMatches(usable)
        self.split = regex.compile(SPLIT_PATTERN)
        names = sorted(self.special, key=len, reverse=True)
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, names)) + ")") if names else None
        self.adjacent: dict[tuple[int, int], bool] = {}
        self.newest: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The parts of a token at its left (1) or right (2) edge from a single
        byte up to the whole, each with the rank of the merge that ends it."""
        steps, rank = [], float("inf")
        while True:
            steps.append((token, rank))
            if token not in self.parts:
                return steps[::-1]
            rank, token = self.parts[token][0], self.parts[token][side]

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging leaves these two tokens next to each other: at no
        time do the parts at their seam merge before either part's own merge.
        Of equal merges the one further left goes first."""
        before, after = self._edge(left, 2), self._edge(right, 1)
        i = j = 0
        apart = True
        while apart:
            (one, one_ends), (other, other_ends) = before[i], after[j]
            across = self.rank.get((one, other))
            if across is not None and across < one_ends and across <= other_ends:
                apart = False
            elif one_ends == other_ends == float("inf"):
                break
            elif one_ends <= other_ends:
                i += 1
            else:
                j += 1
        if len(self.adjacent) >= 2 * REMEMBERED:
            self.adjacent.clear()
        self.adjacent[left, right] = apart
        return apart

    def _encode_piece(self, piece: str) -> bytes:
        steps, ending, adjacent = self.matches.steps, self.matches.ending, self.adjacent
        last, begins, state = [], [], 0
        for end, byte in enumerate(piece.encode()):
            following = steps[state].get(byte)
            if following is None:  # remembered from now on
                following = steps[state][byte] = self.matches.step(state, byte)
            state = following
            for length, token in ending[state]:
                start = end + 1 - length
                if start:
                    before = last[start - 1]
                    apart = adjacent.get((before, token))
                    if apart is None:
                        apart = self.stay_apart(before, token)
                    if not apart:
                        continue
                last.append(token)
                begins.append(start)
                break
        found, end = [], len(last) - 1
        while end >= 0:
            found.append(last[end])
            end = begins[end] - 1
        found.reverse()
        return array("i", found).tobytes()

    def _recall(self, word: str) -> bytes:
        """Ids of a word or piece that is not among the newest ones: from the
        older generation, or encoded now."""
        ids = self.older.get(word)
        if ids is None:
            pieces = self.split.findall(word)
            if len(pieces) == 1:
                ids = self._encode_piece(word)
            else:
                ids = b"".join([self.newest.get(piece) or self._recall(piece) for piece in pieces])
        if len(word) < 64:
            if len(self.newest) >= REMEMBERED:
                self.older, self.newest = self.newest, {}
            self.newest[word] = ids
        return ids

    def _encode_plain(self, text: str) -> list[bytes]:
        """A space between two other characters always begins a new piece, so
        the text is cut there and each distinct word is split only once."""
        words = _LONE_SPACE.split(text) if _GAP.search(text) else text.split(" ")
        words[1:] = [" " + word for word in words[1:]]
        newest, recall = self.newest, self._recall
        return [newest.get(word) or recall(word) for word in words if word]

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text; strings of special tokens give their id."""
        if not text:
            return np.zeros(0, dtype=np.int32)
        parts = self.special_pattern.split(text) if self.special_pattern else [text]
        found = []
        for place, part in enumerate(parts):
            if place % 2:
                found.append(np.int32(self.special[part]).tobytes())
            elif part:
                found += self._encode_plain(part)
        return np.frombuffer(b"".join(found), dtype=np.int32)


@lru_cache(maxsize=2)
def vocabulary(path: str) -> BytePairVocabulary:
    return BytePairVocabulary(path)


def _with_column(df: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    kept = [field for field in df.schema.fields if field.name != name]
    return T.StructType([*kept, T.StructField(name, kind)])


def _replaced(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    names = [one for one in batch.schema.names if one != name]
    return pa.record_batch([*(batch.column(one) for one in names), values], names=[*names, name])


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that less output is held at once."""
    for batch in batches:
        for begin in range(0, len(batch), rows):
            yield batch.slice(begin, rows)


def encode_texts(docs: DataFrame, vocabulary_path: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``docs`` with the token ids of each whole text in ``ids_col``
    (``array<int>``; a column of that name is replaced). A NULL or empty text
    has no ids. Every worker reads the vocabulary file at ``vocabulary_path``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(vocabulary_path)
        for batch in small_batches(batches):
            found = [words.encode(text.as_py() or "") for text in batch.column(text_col)]
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            flat = np.concatenate(found) if found else np.zeros(0, dtype=np.int32)
            yield _replaced(batch, ids_col, pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)))

    return docs.mapInArrow(run, _with_column(docs, ids_col, T.ArrayType(T.IntegerType())))


def decode_ids(docs: DataFrame, vocabulary_path: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """``docs`` with the text of each row's token ids in ``text_col`` (a column
    of that name is replaced). NULL and empty lists give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_table(vocabulary_path)
        for batch in small_batches(batches):
            yield _replaced(batch, text_col, pa.array(decode(batch.column(ids_col), table), pa.string()))

    return docs.mapInArrow(run, _with_column(docs, text_col, T.StringType()))
