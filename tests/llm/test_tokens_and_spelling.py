"""Encoding by rank files, token alignment and spelling variants against their
libraries and brute-force versions, over small rows made up for the tests."""

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from headway.llm import alignment
from headway.llm.alignment import align_tokens
from headway.llm.bpe import SPLIT_PATTERN, byte_letters
from headway.llm.byte_pairs import decode_bytes, encode_bytes, rank_tokenizer, read_ranks
from headway.llm.perfect_hash import PerfectHash
from headway.llm.spelling import Acceptor, spelling_forms, word_counts
from headway.llm.units import GROUP_CHARACTERS, cut_units, unit_groups

COLUMNS = "doc_id long, text string, ids string, id long, groups long, word string"


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def texts():
    rng = random.Random(5)
    found = [None, "", "a", " ", "  ", "\n", " \n\n a  b ", "x\x00 y z", "trail ", "trail\n", "\n\nfoo\n bar \n"]
    found += ["é ß 日本 🙂🙂 \x1c\x85 tabs\tand\r\nlines\n\n\nnew  line ", "don't they're 123 4.5 !!", "a\xa0 b　 c\xa0  d"]
    found += ["<|endoftext|> </s> <s> <unk> <0x0A>", "a ▁ sign", "foo▁bar", "z" * 3000, "ana" * 40 + " " + "..." * 30]
    words = ["river", "stone's", "Brücke,", "señor.", "(quiet)", "towns\n", "12", "ツ", "…", "ríos"]
    return found + [" ".join(rng.choices(words, k=size)) for size in (3, 40, 40, 900)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, "x", 1, 2, "y") for k, text in enumerate(texts())]
    return spark.createDataFrame([*rows, rows[-1]], COLUMNS).repartition(4)


def test_units_join_to_their_text():
    long = "".join(f"word{k}{' ' if k % 9 else chr(10)}" for k in range(GROUP_CHARACTERS // 5))
    for text in [*texts()[2:], long]:
        assert "".join(cut_units([text]).to_pylist()[0]) == text
    parts = list(unit_groups(pa.array([None, long, "", "end"]), prefix=" "))
    assert len(parts) > 1 and {row for rows, *_ in parts for row in rows} == {1, 3}
    assert "".join(units[place] for _, _, units, places in parts for place in places) == f" {long} end"


def test_rank_encoding_equals_the_library_and_decodes_to_the_text(docs):
    path = vocabulary("byte_bpe_multi_50k.tiktoken")
    plain = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
    encoded = encode_bytes(docs, path, begins=True)
    assert encoded.columns == ["doc_id", "ids", "begins"]
    rows = decode_bytes(encoded, path).collect()
    assert len(rows) == docs.count()
    for row in rows:
        text = texts()[row["doc_id"]] or ""
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert ids == plain.encode_ordinary(text)
        assert row["decoded"] == text.encode()
        assert np.frombuffer(row["begins"], "<u4").tolist() == (plain.decode_with_offsets(ids)[1] if ids else [])
    assert encode_bytes(docs.where("false"), path).collect() == []


def test_ranks_merge_repeated_letters_like_the_library():
    path = vocabulary("byte_bpe_multi_50k.tiktoken")
    plain = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
    rng = random.Random(2)
    runs = ["".join(rng.choices("aeilnost-.=", k=rng.randrange(1, 5))) * rng.randrange(2, 15) for _ in range(5000)]
    for run, encoded in zip(runs, rank_tokenizer(path, SPLIT_PATTERN).encode_batch(runs)):
        assert encoded.ids == plain.encode_ordinary(run)


def test_tokens_cut_inside_a_character_decode_to_their_bytes(spark):
    path = vocabulary("byte_bpe_multi_50k.tiktoken")
    ranks = read_ranks(path)
    halves = [np.array([ranks[bytes([byte])]], "<u4").tobytes() for byte in "é".encode()]
    rows = decode_bytes(spark.createDataFrame([(1, halves[0]), (2, b"".join(halves)), (3, None)], "id long, ids binary"), path)
    assert {row["id"]: bytes(row["decoded"]) for row in rows.collect()} == {1: b"\xc3", 2: "é".encode(), 3: b""}


def aligned_by_hand(rows):
    """Per text the numbers and groups, by walking over both lists of tokens."""
    first = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}

    def piece(number):
        name = second.id_to_piece(number)
        return bytes([int(name[3:5], 16)]) if second.is_byte(number) else name.replace("▁", " ").encode()

    found, documents = [], Counter()
    for text in rows:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        sizes = [[bytes(map(byte_of.__getitem__, first.id_to_token(one))) for one in a], [piece(one) for one in b]]
        links, groups = [], []
        if text and b"".join(sizes[0]) == b"".join(sizes[1]) == (" " + text).encode():
            ends = [np.cumsum(list(map(len, side))).tolist() for side in sizes]
            i = j = 0
            group = [[a[0]], [b[0]]]
            while True:
                links.append((a[i], b[j]))
                ahead = ends[0][i] - ends[1][j]
                i, j = i + (ahead <= 0), j + (ahead >= 0)
                if ahead == 0:
                    groups.append("|".join(",".join(map(str, side)) for side in group))
                    if i == len(a):
                        break
                    group = [[a[i]], [b[j]]]
                elif ahead < 0:
                    group[0].append(a[i])
                else:
                    group[1].append(b[j])
        documents.update(set(links))
        found.append((len(a) if links else 0, len(b) if links else 0, len(groups), links, ";".join(groups)))
    best = {}
    for (one, _), count in documents.items():
        best[one] = max(best.get(one, 0), count)
    return [
        (*row[:3], len(row[3]), sum(documents[x] == best[x[0]] for x in row[3]), sum(documents[x] for x in row[3]), row[4])
        for row in found
    ]


@pytest.mark.parametrize("pairs_at_once", [alignment.PAIRS_AT_ONCE, 60])
def test_alignment_equals_a_walk_over_both_token_lists(docs, monkeypatch, pairs_at_once):
    monkeypatch.setattr(alignment, "PAIRS_AT_ONCE", pairs_at_once)
    paths = vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model")
    rows = [*texts(), texts()[-1]]  # the repeated row is a document of its own
    found = sorted(map(tuple, align_tokens(docs, *paths).collect()))
    assert found == sorted((min(k, len(rows) - 2), *row) for k, row in enumerate(aligned_by_hand(rows)))
    assert align_tokens(docs.where("false"), *paths).collect() == []


def test_perfect_hash_is_minimal():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**50, 50_000))
    table = PerfectHash(keys)
    assert sorted(table.slots(keys)) == list(range(len(keys)))
    assert table.slots(keys + 2**51).max() < len(keys)
    assert PerfectHash(keys[:0]).slots(keys[:3]).tolist() == [-1] * 3


def one_edit(one, other):
    short, long = sorted((one, other), key=len)
    same = next((k for k, (a, b) in enumerate(zip(short, long)) if a != b), len(short))
    if len(short) == len(long):
        return one != other and short[same + 1 :] == long[same + 1 :]
    return len(long) == len(short) + 1 and short[same:] == long[same + 1 :]


def test_forms_equal_comparing_all_pairs(spark):
    rng = random.Random(4)
    words = {"".join(rng.choices("abñ", k=rng.randrange(1, 7))): rng.randrange(1, 300) for _ in range(400)}
    words |= {"q" * 2000: 9, "q" * 2001: 20, "lonely": 1}
    near = {word: [other for other in words if one_edit(word, other)] for word in words}
    assert len(list(Acceptor(sorted(words)).near_pairs())) * 2 == sum(map(len, near.values()))
    best = {word: min(others, key=lambda x: (-words[x], x), default=None) for word, others in near.items()}
    form = {word: other if other and words[other] >= 2 * words[word] else None for word, other in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    found = spelling_forms(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    assert {tuple(row) for row in found} == {
        (word, form[word], root(word), n, len(near[word]), words.get(form[word])) for word, n in words.items()
    }
    assert len(found) == len(words)
    assert spelling_forms(spark.createDataFrame([], "word string, n long")).collect() == []


def test_words_are_counted_over_whole_texts(docs):
    found = {row["word"]: row["n"] for row in word_counts(docs, min_length=3, min_count=2).collect()}
    counts = Counter()
    for text in [*texts(), texts()[-1]]:
        counts.update(re.sub("[A-Z]", lambda one: one[0].lower(), run) for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    assert found == {word: n for word, n in counts.items() if len(word) >= 3 and n >= 2}
    assert word_counts(docs.where("false")).collect() == []
