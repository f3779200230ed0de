"""Token counts with a vocabulary of the tokenizers library.

Texts are cut at spaces and line ends, where no token of such a vocabulary
crosses, and each distinct word is encoded once and remembered. Work goes in
groups of texts of about equal size in bytes, so that memory does not depend
on how long the texts of an Arrow batch are.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Characters of the texts that are cut into words together. A longer text is
# cut into stretches of this length, at a safe boundary each.
GROUP_CHARACTERS = 1_000_000
# Words of one generation that a worker remembers.
REMEMBERED = 400_000
# Signs that may follow a word; an apostrophe can begin a contraction.
SIGNS = "!\"#$%&()*+,-./:;=>?@[\\]^_`{|}~"


@lru_cache(maxsize=2)
def tokenizer(path: str):
    """The tokenizer stored at ``path``, once per worker, on one thread: tasks
    already use all cores. Truncation and padding are off."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    loaded = Tokenizer.from_file(path)
    loaded.no_truncation()
    loaded.no_padding()
    return loaded


def stretches(text: str) -> Iterator[str]:
    """The text in parts of about ``GROUP_CHARACTERS``, cut after a space or
    line end; a longer run without one stays whole."""
    begin = 0
    while len(text) - begin > GROUP_CHARACTERS:
        ends = [text.find(gap, begin + GROUP_CHARACTERS) for gap in " \n"]
        end = min((end for end in ends if end >= 0), default=-1) + 1
        if not end:
            break
        yield text[begin:end]
        begin = end
    yield text[begin:]


def parts_signs(path: str) -> bool:
    """Whether the vocabulary always cuts between a letter and a sign."""
    cut = tokenizer(path).pre_tokenizer
    return cut is not None and all(cut.pre_tokenize_str(f"ab{sign}{sign}")[0][1] == (0, 2) for sign in SIGNS)


def lowers(path: str) -> bool:
    """Whether the vocabulary puts letters into lower case itself."""
    normalizer = tokenizer(path).normalizer
    return normalizer is not None and normalizer.normalize_str("Ab") == "ab"


class WordMemory:
    """What ``told`` says of each word's encoding, for words seen lately."""

    def __init__(self, path: str, told: Callable):
        self.path, self.told = path, told
        self.parts_signs, self.lowers = parts_signs(path), lowers(path)
        self.special = [token.content for token in tokenizer(path).get_added_tokens_decoder().values()]
        self.newest: dict = {"": told(None)}
        self.older: dict = {}

    def cut(self, texts: list[str]) -> pa.Array:
        """Lists of the words of each text. Signs after a word are cut off and A
        to Z put into lower case, so that fewer distinct words are left, where the
        vocabulary does so too and no special string can be harmed."""
        stored = pc.replace_substring(pa.array(texts, pa.large_string()), "\n", " ")
        if self.parts_signs:
            apart = pc.replace_substring_regex(stored, f"([A-Za-z])([{re.escape(SIGNS)}])", r"\1 \2")
            apart = pc.ascii_lower(apart) if self.lowers else apart
            for special in self.special:
                apart = pc.if_else(pc.match_substring(stored, special, ignore_case=True), stored, apart)
            stored = apart
        return pc.split_pattern(stored, " ")

    def look_up(self, words: list[str]) -> list:
        """The values of distinct words."""
        missing = set(words).difference(self.newest)
        if len(self.newest) + len(missing) > REMEMBERED:
            self.older, self.newest = self.newest, {"": self.told(None)}
            missing = set(words).difference(self.newest)
        known = missing.intersection(self.older)
        self.newest.update((word, self.older[word]) for word in known)
        fresh = list(missing - known)
        encoded = tokenizer(self.path).encode_batch_fast(fresh, add_special_tokens=False)
        self.newest.update(zip(fresh, map(self.told, encoded)))
        return list(map(self.newest.__getitem__, words))


@lru_cache(maxsize=2)
def word_memory(path: str, told: Callable) -> WordMemory:
    """A worker's memory for one vocabulary, kept from task to task."""
    return WordMemory(path, told)


def token_count(encoded) -> int:
    return len(encoded) if encoded is not None else 0


def word_groups(texts: pa.Array, memory: WordMemory) -> Iterator[tuple[list[int], np.ndarray, pa.DictionaryArray]]:
    """The words of all texts, some texts or a stretch of a long one at a time:
    the row of each part, where its words begin and end, and the words, each
    distinct one stored once. NULL counts as empty."""
    rows: list[int] = []
    parts: list[str] = []
    held = 0

    def cut() -> tuple[list[int], np.ndarray, pa.DictionaryArray]:
        words = memory.cut(parts)
        return rows, words.offsets.to_numpy(), words.values.dictionary_encode()

    for row, text in enumerate(texts):
        for part in stretches(text.as_py() or ""):
            rows.append(row)
            parts.append(part)
            held += len(part)
            if held >= GROUP_CHARACTERS:
                yield cut()
                rows, parts, held = [], [], 0
    if parts:
        yield cut()


def text_counts(texts: pa.Array, memory: WordMemory) -> np.ndarray:
    """The number of tokens of every text."""
    totals = np.zeros(len(texts), dtype=np.int64)
    for rows, bounds, words in word_groups(texts, memory):
        counts = np.array(memory.look_up(words.dictionary.to_numpy(zero_copy_only=False).tolist()), dtype=np.int64)
        before = np.concatenate(([0], np.cumsum(counts[words.indices.to_numpy()])))
        np.add.at(totals, rows, np.diff(before[bounds]))
    return totals


def count_tokens(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", limit: int = 2048
) -> DataFrame:
    """Per row: id, ``n_bytes`` of UTF-8, ``n_tokens`` of the whole text, and
    ``over_limit`` (more than ``limit`` tokens).

    Counts equal those of the tokenizers library without added special tokens,
    truncation or padding; strings of special tokens inside a text count as the
    library counts them. NULL and empty texts have no bytes and no tokens.
    ``tokenizer_path`` is a file that every worker can read, whose vocabulary
    drops or splits at white space."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = word_memory(tokenizer_path, token_count)
        for batch in batches:
            counts = pa.array(text_counts(batch.column(2), memory))
            yield pa.record_batch([batch.column(0), batch.column(1), counts], names=["id", "n_bytes", "n_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    return (
        docs.select(F.col(id_col).alias("id"), size.alias("n_bytes"), F.col(text_col).alias("text"))
        .mapInArrow(run, f"id {kind}, n_bytes long, n_tokens long")
        .select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
    )
