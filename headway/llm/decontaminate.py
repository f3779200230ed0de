"""Finding benchmark items inside documents, with a few edits allowed.

If an item occurs with at most ``k`` edits and is cut into ``k + 1`` pieces,
one piece at least is unharmed. So all pieces are searched exactly, in one
pass over each text, and only the surroundings of a hit are compared with the
item, by Myers' bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Characters of benchmark text that one pass over the documents searches.
# Larger benchmarks take several passes.
PASS_CHARACTERS = 16_000_000


def plain(text: str | None) -> str:
    """Lower case, with one space for each run of white space."""
    return " ".join((text or "").lower().split())


def cuts_word(text: str, place: int) -> bool:
    """Whether a word or number goes on across ``place``. Scripts without case may
    write words without spaces, so their letters don't count."""
    around = text[max(place - 1, 0) : place + 1]
    return 0 < place < len(text) and all(letter.islower() or letter.isdigit() for letter in around)


class Item:
    """One benchmark text, ready for comparison."""

    def __init__(self, number: int, text: str, percent: int):
        self.number, self.text = number, text
        self.budget = len(text) * percent // 100
        self.masks: dict[str, int] = {}
        for place, letter in enumerate(text):
            self.masks[letter] = self.masks.get(letter, 0) | 1 << place

    def pieces(self) -> Iterator[tuple[int, str]]:
        """``budget + 1`` pieces of near equal length, with their places."""
        count = self.budget + 1
        bounds = [k * len(self.text) // count for k in range(count + 1)]
        for begin, end in zip(bounds[:-1], bounds[1:]):
            yield begin, self.text[begin:end]

    def closest(self, text: str) -> tuple[int, int]:
        """The fewest edits that turn the item into some part of ``text``, and
        where the first such part ends."""
        size = len(self.text)
        full, top = (1 << size) - 1, 1 << (size - 1)
        rises, falls, edits = full, 0, size
        best, best_end = size, 0
        for end, letter in enumerate(text, 1):
            equal = self.masks.get(letter, 0)
            down = equal | falls
            along = (((equal & rises) + rises) ^ rises) | equal
            more = falls | ~(along | rises)
            less = rises & along
            if more & top:
                edits += 1
            elif less & top:
                edits -= 1
            more <<= 1
            less <<= 1
            rises = (less | ~(down | more)) & full
            falls = more & down & full
            if edits < best:
                best, best_end = edits, end
        return best, best_end


class ItemSearch:
    """All items of one pass."""

    def __init__(self, items: list[tuple[int, str]], percent: int):
        self.items = [Item(number, text, percent) for number, text in items]
        places: dict[str, list[tuple[int, int]]] = {}
        for k, item in enumerate(self.items):
            for begin, piece in item.pieces():
                places.setdefault(piece, []).append((k, begin))
        self.automaton = ahocorasick.Automaton()
        for piece, found in places.items():
            self.automaton.add_word(piece, (len(piece), found))
        if places:
            self.automaton.make_automaton()

    def find(self, text: str | None) -> dict[int, tuple[int, int]]:
        """``{item: (edits, end)}`` of every item within its budget; ``end`` is
        a place in the plain form of the text."""
        found: dict[int, tuple[int, int]] = {}
        body = plain(text)
        if not self.items or not body:
            return found
        compared: set[tuple[int, int]] = set()
        for end, (length, places) in self.automaton.iter(body):
            for k, begin in places:
                item = self.items[k]
                start = end + 1 - length - begin
                known = found.get(item.number)
                if (k, start) in compared or known and known[0] == 0:
                    continue
                if not item.budget and (cuts_word(body, start) or cuts_word(body, end + 1)):
                    continue
                compared.add((k, start))
                low = max(0, start - item.budget)
                edits, stop = item.closest(body[low : start + len(item.text) + item.budget])
                if edits <= item.budget and (known is None or edits < known[0]):
                    found[item.number] = edits, low + stop
        return found


def _passes(items: DataFrame, item_col: str, text_col: str, percent: int) -> Iterator[tuple[list, int]]:
    """The items, at most about ``PASS_CHARACTERS`` at a time."""
    named = items.where(F.col(item_col).isNotNull() & F.col(text_col).isNotNull()).select(item_col, text_col)
    total = named.agg(F.sum(F.length(text_col))).first()[0] or 0
    count = total // PASS_CHARACTERS + 1
    for part in range(count):
        rows = named.where(F.pmod(F.xxhash64(item_col, text_col), F.lit(count)) == part).collect()
        yield sorted({(number, plain(text)) for number, text in rows if plain(text)})


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    percent: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Benchmark items that documents hold: rows ``(id, item, edits, end)``.

    An item is found where some part of the document differs from it by at most
    ``percent`` of its characters in edits, ignoring case and the kind and
    amount of white space. Items too short for any edit must stand as whole words.
    The closest place is told, one row per document row and item. Documents without a hit have no row, nor do NULL or empty texts;
    items that are NULL or empty match nothing. Item ids are integers.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    spark, found = docs.sparkSession, None
    for part in _passes(items, item_col, item_text_col, percent):
        shared = spark.sparkContext.broadcast(part)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            search = ItemSearch(shared.value, percent)
            for batch in batches:
                rows = [
                    (place, number, edits, end)
                    for place, text in enumerate(batch.column(1))
                    for number, (edits, end) in sorted(search.find(text.as_py()).items())
                ]
                places, numbers, edits, ends = zip(*rows) if rows else ((), (), (), ())
                yield pa.record_batch(
                    [batch.column(0).take(pa.array(places, pa.int64()))]
                    + [pa.array(one, pa.int64()) for one in (numbers, edits, ends)],
                    names=["id", "item", "edits", "end"],
                )

        leaks = texts.mapInArrow(run, f"id {kind}, item long, edits long, end long")
        found = leaks if found is None else found.unionAll(leaks)
    return found.select(F.col("id").alias(id_col), F.col("item").alias("item_id"), "edits", "end")


def without_leaks(
    docs: DataFrame,
    items: DataFrame,
    percent: int = 5,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item, found as in
    ``find_leaks``. Columns are unchanged; NULL and empty texts stay."""
    kept = docs
    for part in _passes(items, item_col, item_text_col, percent):
        shared = docs.sparkSession.sparkContext.broadcast(part)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            search = ItemSearch(shared.value, percent)
            for batch in batches:
                clean = [not search.find(text.as_py()) for text in batch.column(text_col)]
                yield batch.filter(pa.array(clean, pa.bool_()))

        kept = kept.mapInArrow(run, docs.schema)
    return kept
