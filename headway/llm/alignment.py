"""Aligning the tokens of two tokenizers and counting which ones go together.

Both tokenizers cut the same bytes. A token of one and a token of the other are
linked where their byte ranges overlap. In how many documents two ids are
linked says how well they translate into each other.

The first pass over the texts counts linked id pairs. Distinct pairs get a slot
each by minimal perfect hashing, so that counts are dense vectors, which are
summed along a tree. The second pass aligns the texts again and looks up the
count of every link; the key kept in each slot tells known pairs from others.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.llm.bpe import SPLIT_PATTERN, byte_letters, small_batches
from headway.llm.perfect_hash import PerfectHash
from headway.llm.steps import settle
from headway.llm.units import unit_groups

# Units whose alignment a worker remembers.
REMEMBERED = 400_000
# Pairs whose counts are broadcast at once; more take further passes.
PAIRS_AT_ONCE = 4_000_000
# Pairs that a counting task holds before it passes their counts on.
PAIRS_HELD = 2_000_000
# Vectors that are summed in one step.
SUMMED_AT_ONCE = 8
# The part of a pair's key that the second id takes.
SECOND_IDS = 1 << 24


class ByteLevelTokens:
    """A byte-level vocabulary file of the tokenizers library whose ids follow
    the order of its merges; strings of special tokens are plain text."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}
        special = {token["content"] for token in stored["added_tokens"]}
        ranks = {
            bytes(map(byte_of.__getitem__, token)): number
            for token, number in stored["model"]["vocab"].items()
            if token not in special
        }
        self.encoding = tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        by_id = [b""] * (max(ranks.values()) + 1)
        for token, number in ranks.items():
            by_id[number] = token
        self.bytes = pa.array(by_id, pa.large_binary())

    def encode(self, units: list[str]) -> list[list[int]]:
        return list(map(self.encoding.encode_ordinary, units))


class PieceTokens:
    """A model of the sentencepiece library that leaves texts as they are, puts
    a space before them and has no piece across a space or line end."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.skipped = len(self.model.encode("."))
        self.bytes = pa.array(map(self._piece_bytes, range(self.model.get_piece_size())), pa.large_binary())

    def _piece_bytes(self, number: int) -> bytes:
        piece = self.model.id_to_piece(number)
        return bytes([int(piece[3:5], 16)]) if self.model.is_byte(number) else piece.replace("▁", " ").encode()

    def encode(self, units: list[str]) -> list[list[int]]:
        """The ids of units that begin with a space or line end. They follow a
        full stop, which takes the space that the model puts first."""
        found = self.model.encode(["." + unit for unit in units], num_threads=1)
        return [ids[self.skipped :] for ids in found]


@lru_cache(maxsize=1)
def tokenizers_at(first_path: str, second_path: str) -> tuple[ByteLevelTokens, PieceTokens]:
    return ByteLevelTokens(first_path), PieceTokens(second_path)


def _joined(parts: pa.Array, bounds: np.ndarray, separator: str) -> pa.Array:
    """The texts between each two bounds, joined."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), parts), separator)


class _Flat:
    """The tokens of some units one after another, and where each ends."""

    def __init__(self, table: pa.Array, lists: list[list[int]]):
        self.ids = np.fromiter((one for ids in lists for one in ids), np.int64)
        self.bounds = np.cumsum([0, *map(len, lists)])
        _, places, self.data = table.take(pa.array(self.ids)).buffers()
        self.ends = np.frombuffer(places, np.int64)[1 : len(self.ids) + 1] if len(self.ids) else self.ids
        self.unit_ends = np.concatenate(([0], self.ends))[self.bounds]

    def text(self, unit: int) -> bytes:
        start, stop = self.unit_ends[unit], self.unit_ends[unit + 1]
        return self.data[start:stop].to_pybytes() if stop > start else b""

    def joined(self) -> bytes:
        return self.data[: self.unit_ends[-1]].to_pybytes() if len(self.ids) else b""


class Aligned:
    """The alignment of some units: their tokens, links and groups, each unit's
    own between two bounds. A unit that either tokenizer changes is not
    ``exact`` and has nothing."""

    def __init__(self, units: list[str], first_path: str, second_path: str):
        first, second = tokenizers_at(first_path, second_path)
        stored = [unit.encode() for unit in units]
        a, b = first.encode(units), second.encode(units)
        one, other = _Flat(first.bytes, a), _Flat(second.bytes, b)
        self.exact = np.ones(len(units), dtype=bool)
        if not (one.joined() == b"".join(stored) == other.joined() and (one.unit_ends == other.unit_ends).all()):
            self.exact[:] = [one.text(k) == text == other.text(k) for k, text in enumerate(stored)]
            a = [ids if exact else [] for ids, exact in zip(a, self.exact)]
            b = [ids if exact else [] for ids, exact in zip(b, self.exact)]
            one, other = _Flat(first.bytes, a), _Flat(second.bytes, b)
        self.one, self.other = one, other
        # Between two neighbouring ends lies one token of each side: one link.
        ends = np.union1d(one.ends, other.ends)
        self.first = one.ids[np.searchsorted(one.ends, ends)]
        self.second = other.ids[np.searchsorted(other.ends, ends)]
        self.link_bounds = np.searchsorted(ends, one.unit_ends, "right")
        self.group_ends = np.intersect1d(one.ends, other.ends, assume_unique=True)
        self.group_bounds = np.searchsorted(self.group_ends, one.unit_ends, "right")

    def pairs(self) -> np.ndarray:
        return self.first * SECOND_IDS + self.second

    def groups(self) -> pa.Array:
        """Every unit's groups as text: ``a1,a2|b1;a3|b2,b3``."""
        sides = []
        for side in (self.one, self.other):
            bounds = np.concatenate(([0], np.searchsorted(side.ends, self.group_ends, "right")))
            names = pa.array(side.ids).cast(pa.string())
            sides.append(_joined(names, bounds, ","))
        joined = pc.binary_join_element_wise(*sides, "|")
        return _joined(joined, self.group_bounds, ";")


class UnitLinks:
    """The linked pairs of units seen lately; 0 stands for a unit that is not
    exact, and keys are moved up by one."""

    def __init__(self, *paths: str):
        self.paths = paths
        self.clear()

    def clear(self) -> None:
        self.known: dict[str, int] = {}
        self.keys, self.bounds = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def look_up(self, units: list[str]) -> np.ndarray:
        """The number of every unit; its keys are those between two bounds."""
        fresh = [unit for unit in units if unit not in self.known]
        if len(self.known) + len(fresh) > REMEMBERED:
            self.clear()
            fresh = units
        if fresh:
            aligned = Aligned(fresh, *self.paths)
            lengths = np.diff(aligned.link_bounds)
            keys = np.insert(aligned.pairs() + 1, aligned.link_bounds[:-1][~aligned.exact], 0)
            lengths[~aligned.exact] = 1
            self.known.update(zip(fresh, range(len(self.known), len(self.known) + len(fresh))))
            self.keys = np.concatenate((self.keys, keys))
            self.bounds = np.concatenate((self.bounds, self.bounds[-1] + np.cumsum(lengths)))
        return np.fromiter(map(self.known.__getitem__, units), np.int64, len(units))


@lru_cache(maxsize=1)
def unit_links(first_path: str, second_path: str) -> UnitLinks:
    """A worker's memory, kept from task to task."""
    return UnitLinks(first_path, second_path)


def document_pairs(texts: pa.Array, memory: UnitLinks) -> np.ndarray:
    """The distinct linked pairs of each text, those of all texts together.
    Texts that a tokenizer changes have none."""
    found = [np.zeros((0, 2), np.int64)]
    for rows, bounds, units, places in unit_groups(texts, prefix=" "):
        numbers = memory.look_up(units)
        owner = np.repeat(np.array(rows), np.diff(bounds))
        held = np.unique(owner * len(units) + places)
        owner, unit = held // len(units), numbers[held % len(units)]
        starts, lengths = memory.bounds[unit], memory.bounds[unit + 1] - memory.bounds[unit]
        passed = np.cumsum(lengths) - lengths
        keys = memory.keys[np.arange(lengths.sum()) + np.repeat(starts - passed, lengths)]
        found.append(np.stack((np.repeat(owner, lengths), keys), axis=1))
    owner, keys = np.concatenate(found).T
    order = np.lexsort((keys, owner))
    owner, keys = owner[order], keys[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (keys[1:] != keys[:-1])
    changed = np.unique(owner[keys == 0])
    return keys[new & ~np.isin(owner, changed)] - 1


def _summed(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, places = np.unique(np.concatenate([one for one, _ in held]), return_inverse=True)
    totals = np.zeros(len(keys), np.int64)
    np.add.at(totals, places, np.concatenate([one for _, one in held]))
    return keys, totals


def partial_pair_counts(docs: DataFrame, first_path: str, second_path: str, text_col: str = "text") -> DataFrame:
    """``pair, docs``: in how many documents each id pair is linked. A pair has
    a row for each task that met it, or more where a task meets very many."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = unit_links(first_path, second_path)
        held = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for batch in small_batches(batches):
            held.append(np.unique(document_pairs(batch.column(0), memory), return_counts=True))
            if sum(len(keys) for keys, _ in held) > PAIRS_HELD:
                held = [_summed(held)]
                if len(held[0][0]) > PAIRS_HELD / 2:
                    yield pa.record_batch(list(map(pa.array, held.pop())), names=["pair", "docs"])
        if held:
            yield pa.record_batch(list(map(pa.array, _summed(held))), names=["pair", "docs"])

    return docs.select(text_col).mapInArrow(run, "pair long, docs long")


class PairCounts:
    """The counts of some pairs by slot, and the highest count of each first id."""

    def __init__(self, keys: np.ndarray):
        self.hash = PerfectHash(keys)
        self.keys = np.zeros(len(keys), np.int64)
        self.keys[self.hash.slots(keys)] = keys
        self.counts = self.best = np.zeros(0, np.int64)

    def fill(self, counts: np.ndarray) -> None:
        self.counts = counts
        first = self.keys // SECOND_IDS
        self.best = np.zeros(first.max(initial=0) + 1, np.int64)
        np.maximum.at(self.best, first, counts)

    def look_up(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every pair's count, and whether it is the highest of its first id.
        Pairs without a slot have neither."""
        if not len(self.keys):
            return np.zeros(len(pairs), np.int64), np.zeros(len(pairs), bool)
        slots = self.hash.slots(pairs)
        known = (slots >= 0) & (self.keys[slots] == pairs)
        counts = np.where(known, self.counts[slots], 0)
        return counts, known & (counts == self.best[np.where(known, pairs // SECOND_IDS, 0)])


def _dense_sum(partial: DataFrame, pairs: PairCounts, vectors: int) -> np.ndarray:
    """The summed counts by slot: ``vectors`` dense vectors, each filled by one
    task, are added along a tree."""
    shared = partial.sparkSession.sparkContext.broadcast(pairs)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        total = np.zeros(len(table.keys), np.int64)
        for batch in batches:
            np.add.at(total, table.hash.slots(batch.column(0).to_numpy()), batch.column(1).to_numpy())
        yield pa.record_batch([pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([total.tobytes()])], names=["branch", "counts"])

    def add(branch: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(one.as_buffer(), np.int64) for one in branch["counts"])
        return pa.table({"branch": branch["branch"].slice(0, 1), "counts": pa.array([total.tobytes()])})

    schema = "branch int, counts binary"
    summed = partial.coalesce(vectors).mapInArrow(fill, schema)
    while vectors > 1:
        vectors = -(-vectors // SUMMED_AT_ONCE)
        branch = (F.col("branch") / SUMMED_AT_ONCE).cast("int")
        summed = summed.select(branch.alias("branch"), "counts").groupBy("branch").applyInArrow(add, schema)
    return np.frombuffer(summed.first()["counts"], np.int64)


def pair_counts(partial: DataFrame) -> Iterator[PairCounts]:
    """Tables with the total counts of all pairs, ``PAIRS_AT_ONCE`` at most in
    each; a first id has all its pairs in one table. No pairs give one empty
    table. Counts take about as many vectors as tasks met a pair on average, so
    that vectors are no larger than the rows they sum."""
    spark = partial.sparkSession
    partial = settle(partial, "pair-counts")
    distinct = settle(partial.select("pair").distinct(), "distinct-pairs")
    total = distinct.count()
    tables = -(-total // PAIRS_AT_ONCE) or 1
    table = F.pmod(F.xxhash64((F.col("pair") / SECOND_IDS).cast("long")), F.lit(tables))
    vectors = max(1, round(partial.count() / max(total, 1)))
    for number in range(tables):
        keys = distinct.where(table == number).toArrow()["pair"].to_numpy()
        counted = PairCounts(keys)
        counted.fill(_dense_sum(partial.where(table == number), counted, vectors) if len(keys) else keys)
        yield counted


class UnitMeasures:
    """What units seen lately add to their document: numbers and groups."""

    def __init__(self, first_path: str, second_path: str, table: PairCounts):
        self.paths, self.table = (first_path, second_path), table
        self.known: dict[str, int] = {}

    def look_up(self, units: list[str]) -> np.ndarray:
        fresh = [unit for unit in units if unit not in self.known]
        if not self.known or len(self.known) + len(fresh) > REMEMBERED:
            self.known, self.numbers, self.groups = {}, np.zeros((0, len(MEASURES) + 1), np.int64), []
            fresh = units
        if fresh:
            aligned = Aligned(fresh, *self.paths)
            counts, best = self.table.look_up(aligned.pairs())
            each = [np.diff(aligned.one.bounds), np.diff(aligned.other.bounds), np.diff(aligned.group_bounds)]
            each.append(np.diff(aligned.link_bounds))
            each += [np.diff(np.concatenate(([0], np.cumsum(one)))[aligned.link_bounds]) for one in (best, counts)]
            self.known.update(zip(fresh, range(len(self.known), len(self.known) + len(fresh))))
            self.numbers = np.concatenate((self.numbers, np.stack([*each, ~aligned.exact], axis=1)))
            self.groups.append(aligned.groups())
            self.groups = [pa.concat_arrays(self.groups)]
        return np.fromiter(map(self.known.__getitem__, units), np.int64, len(units))


MEASURES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


@lru_cache(maxsize=1)
def unit_measures(first_path: str, second_path: str, shared) -> UnitMeasures:
    """A worker's memory for one broadcast table, kept from task to task."""
    return UnitMeasures(first_path, second_path, shared.value)


def measure(texts: pa.Array, memory: UnitMeasures) -> tuple[np.ndarray, list[str]]:
    """The numbers and the groups of every text."""
    totals = np.zeros((len(texts), len(MEASURES) + 1), np.int64)
    groups: list[list[str]] = [[] for _ in range(len(texts))]
    for rows, bounds, units, places in unit_groups(texts, prefix=" "):
        numbers = memory.look_up(units)[places]
        sums = np.concatenate((np.zeros((1, totals.shape[1]), np.int64), np.cumsum(memory.numbers[numbers], axis=0)))
        np.add.at(totals, rows, np.diff(sums[bounds], axis=0))
        for row, one in zip(rows, _joined(memory.groups[0].take(pa.array(numbers)), bounds, ";").to_pylist()):
            groups[row].append(one)
    changed = totals[:, -1] > 0
    totals[changed] = 0
    return totals[:, :-1], ["" if other else ";".join(one) for one, other in zip(groups, changed)]


def align_tokens(
    docs: DataFrame, first_path: str, second_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """How the tokens of two tokenizers match in every whole text.

    ``first_path`` is a byte-level vocabulary file of the tokenizers library,
    ``second_path`` a sentencepiece model; every worker reads both. The first
    encodes a space and the text, the second, which puts a space first itself,
    the text. Per row: id; ``n_a`` and ``n_b``, the tokens of either; ``n_groups``,
    the stretches between places where both have a token's end; ``n_links``, the
    token pairs that share bytes; ``n_best``, the links whose id pair is linked in
    as many documents as any other pair of its first id; ``count_sum``, the
    documents of all links' pairs added up; and ``groups``, all ids in order, as
    ``a1,a2|b1;a3|b2,b3``.

    NULL and empty texts, and texts that a tokenizer changes, have no tokens:
    zeros and no groups. Repeated rows count as documents of their own. Other
    columns are left out."""
    kept = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    names = [*MEASURES, "groups"]
    sums = {name: F.lit(0).cast("long") for name in MEASURES} | {"groups": F.lit("")}
    aligned = kept.withColumns(sums)
    schema = T.StructType([T.StructField(field.name, field.dataType) for field in aligned.schema])
    added = [MEASURES.index("n_best"), MEASURES.index("count_sum")]
    spark = docs.sparkSession
    for number, table in enumerate(pair_counts(partial_pair_counts(docs, first_path, second_path, text_col))):
        shared = spark.sparkContext.broadcast(table)
        if number:
            aligned = settle(aligned, "aligned-tokens")

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            memory = unit_measures(first_path, second_path, shared)
            for batch in small_batches(batches):
                numbers, groups = measure(batch.column(1), memory)
                for place in added:  # what other tables gave
                    numbers[:, place] += batch.column(2 + place).to_numpy()
                columns = [pa.array(column) for column in numbers.T]
                yield pa.record_batch([batch.column(0), batch.column(1), *columns, pa.array(groups, pa.string())], names=schema.names)

        aligned = aligned.mapInArrow(run, schema)
    return aligned.select(F.col("id").alias(id_col), *names)
