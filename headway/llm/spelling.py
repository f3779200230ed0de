"""Grouping the spelling variants of a corpus by composed automata.

Two words are near if one edit of a letter turns one into the other. Nearby
words are found by composing the acceptor of the vocabulary with a one-edit
transducer and with the acceptor again: both sides read the same letters up to
the edit and from there on, so one walk over the acceptor finds all pairs.

One edit leaves either the first or the second half of a word as it is. The
vocabulary is therefore cut into partitions of words that begin alike, and of
words that end alike, read backwards. Behind its initial state, every partition
has a small acceptor of its own, and no task needs the whole vocabulary.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.steps import settle
from headway.llm.units import unit_groups

# Runs of the letters A to Z and those of Latin-1, with its two signs.
LETTERS = r"[A-Za-zÀ-ÿ]+"
# Distinct words that a counting task holds before it passes their counts on.
WORDS_HELD = 1_000_000


def word_counts(docs: DataFrame, text_col: str = "text", min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``word, n``: the runs of letters of all whole texts with A to Z in lower
    case, those with enough letters and occurrences. NULL texts have none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, totals = re.compile(LETTERS), Counter()

        def counted() -> pa.RecordBatch:
            words = [(word, n) for word, n in totals.items() if len(word) >= min_length]
            return pa.record_batch([pa.array(column) for column in zip(*words)] or [pa.array([], pa.string()), pa.array([], pa.int64())], names=["word", "n"])

        for batch in batches:
            for _, _, units, places in unit_groups(pc.ascii_lower(batch.column(0))):
                for unit, times in zip(units, np.bincount(places).tolist()):
                    for word in letters.findall(unit):
                        totals[word] += times
            if len(totals) > WORDS_HELD:
                yield counted()
                totals.clear()
        yield counted()

    found = docs.select(text_col).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


class Acceptor:
    """The smallest automaton that accepts the given words, which must be
    distinct and in order. States are numbered; equal ends share their states."""

    def __init__(self, words: list[str]):
        self.steps: list[dict[str, int]] = []
        self.final: list[bool] = []
        known: dict[tuple, int] = {}
        path: list[tuple[dict[str, int], list[bool]]] = [({}, [False])]

        def close(depth: int, word: str) -> None:
            """Number the states of ``word`` beyond ``depth``, the last first."""
            while len(path) > depth + 1:
                steps, final = path.pop()
                key = (final[0], *steps.items())
                state = known.get(key)
                if state is None:
                    state = known[key] = len(self.steps)
                    self.steps.append(steps)
                    self.final.append(final[0])
                path[-1][0][word[len(path) - 1]] = state

        before = ""
        for word in words:
            same = 0
            while same < len(before) and word[same] == before[same]:
                same += 1
            close(same, before)
            path += [({}, [False]) for _ in word[same:]]
            path[-1][1][0] = True
            before = word
        close(0, before)
        self.start = len(self.steps)
        self.steps.append(path[0][0])
        self.final.append(path[0][1][0])

    def meet(self, one: int, other: int) -> bool:
        """Whether both states accept at once or can read the same letter."""
        return not self.steps[one].keys().isdisjoint(self.steps[other]) or (self.final[one] and self.final[other])

    def shared(self, one: int, other: int) -> Iterator[str]:
        """The words that lead to acceptance from both states."""
        waiting = [(one, other, "")]
        while waiting:
            one, other, read = waiting.pop()
            if self.final[one] and self.final[other]:
                yield read
            steps = self.steps[other]
            waiting += [(state, steps[letter], read + letter) for letter, state in self.steps[one].items() if letter in steps]

    def edits(self, state: int) -> list[tuple[str, str]]:
        """What follows this state in two words whose only difference is the
        letter read next: another one, or one more in the second word. A letter
        added to a run of itself counts at the run's end."""
        steps = list(self.steps[state].items())
        found = []
        for place, (letter, one) in enumerate(steps):
            for changed, other in steps[:place]:
                if self.meet(one, other):
                    found += [(letter + rest, changed + rest) for rest in self.shared(one, other)]
            if self.meet(state, one):
                found += [(rest, letter + rest) for rest in self.shared(state, one) if rest[:1] != letter]
        return found

    def near_pairs(self) -> Iterator[tuple[str, str]]:
        """Every pair of accepted words that are one edit apart, once."""
        edits: dict[int, list[tuple[str, str]]] = {}
        waiting = [(self.start, "")]
        while waiting:
            state, read = waiting.pop()
            if state not in edits:
                edits[state] = self.edits(state)
            for one, other in edits[state]:
                yield read + one, read + other
            waiting += [(following, read + letter) for letter, following in self.steps[state].items()]


def partition_pairs(words: list[str], backwards: bool, length: int) -> Iterator[tuple[str, str]]:
    """Pairs of near words of one partition, the shorter of which has ``length``
    letters. Backwards, pairs whose first halves agree are left out: another
    partition has them."""
    half = length // 2
    kept = length - half if backwards else half
    turned = [word[::-1] for word in words] if backwards else words
    start = turned[0][:kept]
    for one, other in Acceptor(sorted(word[kept:] for word in turned)).near_pairs():
        if min(len(one), len(other)) + kept == length:
            one, other = start + one, start + other
            if not backwards:
                yield one, other
            elif half and one[-half:] != other[-half:]:
                yield one[::-1], other[::-1]


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per word of each partition: its near words there, and the best of them.
    Rows come in the order of partitions."""
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_numpy(zero_copy_only=False).tolist() for column in batch.columns))
    )
    found: list[tuple[str, int, int, str]] = []

    def told() -> pa.RecordBatch:
        columns = zip(*found) if found else ([], [], [], [])
        kinds = (pa.string(), pa.int64(), pa.int64(), pa.string())
        return pa.record_batch(list(map(pa.array, columns, kinds)), names=["word", "n_near", "near_n", "near"])

    for (backwards, length, _), group in groupby(rows, itemgetter(0, 1, 2)):
        counts = {word: n for *_, word, n in group}
        if len(counts) > 1:
            best: dict[str, tuple[int, str]] = {}
            times: Counter = Counter()
            for pair in partition_pairs(list(counts), backwards, length):
                for word, near in (pair, pair[::-1]):
                    times[word] += 1
                    best[word] = min(best.get(word, (0, "")), (-counts[near], near))
            found += [(word, times[word], -n, near) for word, (n, near) in best.items()]
            if len(found) > 20_000:
                yield told()
                found.clear()
    yield told()


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, near, near_n`` for each row of ``words`` (``word, n``;
    distinct words) with a word one edit away: how many there are, and the most
    frequent one, the first in code-point order of several.

    Every word goes to at most four partitions, and each partition passes on one
    row a word, so very many near words of one word never meet in a row."""
    length = F.char_length("word")
    keys = []
    for shorter in (length, length - 1):
        half = F.floor(shorter / 2).cast("int")
        keys.append(F.struct(F.lit(False).alias("backwards"), shorter.alias("length"), F.substring("word", F.lit(1), half).alias("part")))
        ending = F.substring("word", length - (shorter - half) + 1, shorter - half)
        keys.append(F.struct(F.lit(True).alias("backwards"), shorter.alias("length"), ending.alias("part")))
    cut = words.select(F.explode(F.array(*keys)).alias("key"), "word", "n").where("key.length > 0")
    rows = cut.select("key.*", "word", "n").repartition("backwards", "length", "part")
    found = rows.sortWithinPartitions("backwards", "length", "part").mapInArrow(
        _near_words, "word string, n_near long, near_n long, near string"
    )
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", F.col("best.word").alias("near"), (-F.col("best.n")).alias("near_n")
    )


def spelling_forms(words: DataFrame, times: int = 2) -> DataFrame:
    """The usual form of every word of ``words`` (``word, n``; distinct words).

    ``form`` is the most frequent near word (see ``near_words``) if it occurs at
    least ``times`` times as often, else NULL; ``root`` is the last word that
    forms lead to, the word itself without one. Further columns: ``n``,
    ``n_near`` and ``form_n``, the form's count. A form is always more frequent
    than its word, so forms never lead in a circle. No words give no rows.

    Every round doubles how far roots have followed the forms, so few rounds
    reach the end of any chain."""
    usual = F.col("near_n") >= times * F.col("n")
    found = settle(
        words.join(near_words(words), "word", "left").select(
            "word",
            F.when(usual, F.col("near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(usual, F.col("near_n")).alias("form_n"),
        ),
        "spelling-forms",
    )
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    moved = True
    while moved:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = settle(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        moved = bool(roots.where("moved").limit(1).count())
        roots = roots.select("word", "root")
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
