"""Byte-level byte-pair encoding with a rank file, by the tokenizers library.

A rank file lists the bytes of every token with its rank, which is also its
id. The library works on characters, so every byte is mapped to a character of
its own, and decoding reverses that table. Tokens can end inside a character;
its bytes come together again when the tokens are joined.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from headway.llm.bpe import SPLIT_PATTERN, byte_letters, small_batches
from headway.llm.units import unit_groups

# Units whose encoding a worker remembers.
REMEMBERED = 500_000


@lru_cache(maxsize=2)
def read_ranks(path: str) -> dict[bytes, int]:
    """The rank of every token's bytes."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def merges_of(ranks: dict[bytes, int]) -> list[tuple[bytes, bytes]]:
    """Every pair of tokens that together make a token, in the order of its
    rank. Rank files merge whichever neighbours make the token of lowest rank,
    so all ways to cut a token in two are merges."""
    found = []
    for token in sorted(ranks, key=ranks.__getitem__):
        cuts = [(token[:k], token[k:]) for k in range(1, len(token))]
        known = [cut for cut in cuts if cut[0] in ranks and cut[1] in ranks]
        found += sorted(known, key=lambda cut: (ranks[cut[0]], ranks[cut[1]]))
    return found


@lru_cache(maxsize=2)
def rank_tokenizer(path: str, pattern: str):
    """A tokenizer of the tokenizers library for a rank file, once per worker,
    on one thread: tasks already use all cores."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    letters = byte_letters()

    def name(token: bytes) -> str:
        return "".join(map(letters.__getitem__, token))

    ranks = read_ranks(path)
    merges = [(name(left), name(right)) for left, right in merges_of(ranks)]
    built = Tokenizer(models.BPE({name(token): rank for token, rank in ranks.items()}, merges))
    pieces = pre_tokenizers.Split(Regex(pattern), "isolated")
    built.pre_tokenizer = pre_tokenizers.Sequence(
        [pieces, pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
    )
    return built


class UnitTokens:
    """The token ids of units, and the character at which each token begins."""

    def __init__(self, path: str, pattern: str, begins: bool):
        self.tokenizer, self.begins = rank_tokenizer(path, pattern), begins
        self.known: dict[str, tuple[bytes, bytes]] = {}

    def look_up(self, units: list[str]) -> list[tuple[bytes, bytes]]:
        fresh = [unit for unit in units if unit not in self.known]
        if len(self.known) + len(fresh) > REMEMBERED:
            self.known, fresh = {}, units
        encode = self.tokenizer.encode_batch if self.begins else self.tokenizer.encode_batch_fast
        for unit, encoded in zip(fresh, encode(fresh, add_special_tokens=False)):
            begins = [begin for begin, _ in encoded.offsets] if self.begins else []
            self.known[unit] = np.array(encoded.ids, "<u4").tobytes(), np.array(begins, "<u4").tobytes()
        return [self.known[unit] for unit in units]


@lru_cache(maxsize=2)
def unit_tokens(path: str, pattern: str, begins: bool) -> UnitTokens:
    """A worker's memory for one vocabulary, kept from task to task."""
    return UnitTokens(path, pattern, begins)


def encode(texts: pa.Array, memory: UnitTokens) -> tuple[list[bytes], list[bytes]]:
    """Per text its token ids, and the characters at which they begin if the
    memory has them, both as little-endian unsigned 32-bit integers."""
    ids: list[list[bytes]] = [[] for _ in range(len(texts))]
    begins: list[list[bytes]] = [[] for _ in range(len(texts))]
    passed = [0] * len(texts)
    for rows, bounds, units, places in unit_groups(texts):
        found = memory.look_up(units)
        flat = pa.array([one for one, _ in found], pa.large_binary()).take(pa.array(places))
        _, ends, data = flat.buffers()
        ends = np.frombuffer(ends, np.int64)[: len(places) + 1]
        cuts = ends[bounds].tolist()
        for row, start, stop in zip(rows, cuts, cuts[1:]):
            ids[row].append(data[start:stop] if stop > start else b"")
        if memory.begins:
            within = np.frombuffer(b"".join(found[place][1] for place in places), "<u4")
            lengths = np.array([len(unit) for unit in units])[places]
            unit_begins = np.cumsum(lengths) - lengths
            all_begins = within + np.repeat(unit_begins, np.diff(ends) // 4)
            for row, first, last, start, stop in zip(rows, bounds, bounds[1:], cuts, cuts[1:]):
                moved = all_begins[start // 4 : stop // 4] - unit_begins[first] + passed[row]
                begins[row].append(moved.astype("<u4").tobytes())
                passed[row] += int(lengths[first:last].sum())
    return [b"".join(one) for one in ids], [b"".join(one) for one in begins]


def encode_bytes(
    docs: DataFrame,
    ranks_path: str,
    pattern: str = SPLIT_PATTERN,
    id_col: str = "doc_id",
    text_col: str = "text",
    begins: bool = False,
) -> DataFrame:
    """Per row its id and ``ids``, the token ids of the whole text as
    little-endian unsigned 32-bit integers; with ``begins`` also a column of
    that name, the character of the text at which each token begins, alike.
    Tokens that begin inside a character have that character's place.

    Each match of ``pattern`` is encoded separately, by the ranks in the file at
    ``ranks_path``, which every worker reads. Strings of special tokens are
    plain text. NULL and empty texts have no tokens, repeated rows repeat, other
    columns are left out. ``pattern`` must not match across the place between a
    character and a space or line end after it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = unit_tokens(ranks_path, pattern, begins)
        for batch in small_batches(batches):
            found = [pa.array(values, pa.binary()) for values in encode(batch.column(1), memory)[: 1 + begins]]
            yield pa.record_batch([batch.column(0), *found], names=schema.names)

    more = [T.StructField(name, T.BinaryType()) for name in ["ids", "begins"][: 1 + begins]]
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), *more])
    return docs.select(id_col, text_col).mapInArrow(run, schema)


@lru_cache(maxsize=2)
def bytes_by_id(path: str) -> pa.Array:
    """The bytes of every token at the place of its id; free ids have none."""
    ranks = read_ranks(path)
    stored = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        stored[rank] = token
    return pa.array(stored, pa.large_binary())


def decode_bytes(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded`` (see ``encode_bytes``) with ``decoded``, the joined bytes of
    every row's ``ids``. Ids that begin or end inside a character, as a window of
    a longer list may, give that character's bytes on their side only. NULL and
    empty lists give no bytes; an id outside the rank file is an error."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = bytes_by_id(ranks_path)
        for batch in small_batches(batches):
            lists = batch.column("ids").fill_null(b"").to_pylist()
            flat = table.take(pa.array(np.frombuffer(b"".join(lists), "<u4")))
            _, places, data = flat.buffers()
            bounds = np.cumsum([0, *(len(one) // 4 for one in lists)])
            ends = np.frombuffer(places, np.int64)[bounds].tolist() if len(flat) else [0] * len(bounds)
            decoded = [data[start:stop].to_pybytes() if stop > start else b"" for start, stop in zip(ends, ends[1:])]
            yield pa.record_batch([*batch.columns, pa.array(decoded, pa.binary())], names=schema.names)

    schema = T.StructType([*encoded.schema.fields, T.StructField("decoded", T.BinaryType())])
    return encoded.mapInArrow(run, schema)
