"""Corpus operators against brute-force versions, libraries and exact round
trips, over small rows made up for the tests."""

import os
import random
import re
import zlib
from array import array
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from headway.llm.bpe import decode, decode_ids, encode_texts, token_table
from headway.llm.components import connected_components
from headway.llm.decontaminate import find_leaks, without_leaks
from headway.llm.hilbert import hilbert_index, shard_documents
from headway.llm.jaccard_join import jaccard_components, link_region, slice_signatures, without_near_duplicates
from headway.llm.languages import identify_languages, learn_languages, page_evidence
from headway.llm.licences import TEMPLATES, scan_licences
from headway.llm.main_text import extract_main_text, main_text
from headway.llm.near_vectors import near_vectors
from headway.llm.token_files import pack, read_token_files, text_ids, token_ids, unpack, write_token_files
from headway.llm.tokens import WordMemory, count_tokens, text_counts, token_count

WORDS = "the river of stone runs under old bridges and quiet towns while many lamps burn low in winter rain".split()
COLUMNS = "doc_id long, text string, lang string, source string, node long, id long, size long, ids string"


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sentence(rng, count):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(count))


def texts():
    rng = random.Random(7)
    found = [None, "", " \n\t ", "one", "One", "two words", "two  WORDS", "a b c", "<|endoftext|> a", "x" * 5000]
    found += ["é ß 日本 🙂́ \x1c\x85 tabs\tand\r\nlines", "  leading", "trailing  ", "don't they're 123 4.5 !!"]
    for size in (8, 30, 120, 400, 6000):
        base = sentence(rng, size).split()
        for edits in (0, 0, 1, 2, 3, 8):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(size)] = "changed" + str(rng.randrange(9))
            found.append(" ".join(copy))
    return found


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with repeated rows and a repeated id, and columns named like inner ones."""
    rows = [(k, text, ["en", "de", None][k % 3], f"src{k % 2}", 1, 2, 3, "x") for k, text in enumerate(texts())]
    rows += [rows[14], rows[14], (15, "another text under a used id", None, None, 1, 2, 3, "x")]
    return spark.createDataFrame(rows, COLUMNS).repartition(5)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def shingles(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda one: one[0].lower(), text or ""))
    return frozenset(tuple(found[k : k + words]) for k in range(max(1, len(found) - words + 1))) if found else frozenset()


def groups(sets, percent):
    """Lowest position reachable over links, by comparing all pairs."""
    root = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if one == high else one for one in root]
    return root


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
def test_jaccard_groups_equal_brute_force(docs, nothing, words, percent):
    rows = [tuple(row) for row in docs.select("doc_id", "text").collect()]
    sets = [shingles(text, words) for _, text in rows]
    root = groups(sets, percent)
    lowest = {one: min(rows[k][0] for k in range(len(rows)) if root[k] == one) for one in set(root)}
    expected = Counter((rows[k][0], len(sets[k]), lowest[root[k]]) for k in range(len(rows)))
    found = jaccard_components(docs, words, percent).select("doc_id", "n_shingles", "component_id")
    assert Counter(map(tuple, found.collect())) == expected
    assert jaccard_components(nothing, words, percent).count() == 0


def test_regions_of_many_near_copies_join_exactly():
    rng = np.random.default_rng(5)
    base = np.arange(1, 201, dtype=np.uint64)
    sets = []
    for k in range(150):
        edits = rng.integers(0, 30)
        fresh = np.uint64(1000 * (k + 1)) + np.arange(edits, dtype=np.uint64)
        sets.append(np.sort(np.concatenate((rng.permutation(base)[edits:], fresh))))
    assert link_region(sets, 85) == groups([set(one.tolist()) for one in sets], 85)


def test_one_of_each_near_duplicate_stays(docs):
    kept = without_near_duplicates(docs)
    lowest = jaccard_components(docs).where("node is not null and doc_id = component_id").select("doc_id").distinct()
    wordless = [row["doc_id"] for row in docs.collect() if not shingles(row["text"], 5)]
    assert kept.columns == docs.columns
    assert sorted(row["doc_id"] for row in kept.collect()) == sorted([row[0] for row in lowest.collect()] + wordless)


def test_components_of_a_long_chain(spark):
    links = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(links, "a", "b").collect()
    assert {row["node"]: row["root"] for row in found} == {k: 0 for k in range(1, 61)} | ({0: 0} if len(found) > 60 else {})


def test_byte_pairs_equal_the_library(docs, nothing):
    path = vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    encoded = encode_texts(docs, path)
    for row in decode_ids(encoded, path, text_col="again").select("text", "ids", "again").collect():
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["ids"] == ids
        assert row["again"] == library.decode(ids, skip_special_tokens=False) == (row["text"] or "")
    assert decode_ids(encode_texts(nothing, path), path).count() == 0


def test_token_counts_and_files_equal_the_library(spark, docs, nothing, scratch):
    path = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = [(row["doc_id"], library.encode(row["text"] or "", add_special_tokens=False).ids, row["text"] or "") for row in docs.collect()]
    counted = Counter(map(tuple, count_tokens(docs, path).collect()))
    assert counted == Counter((k, len(text.encode()), len(ids), len(ids) > 2048) for k, ids, text in rows)
    assert count_tokens(nothing, path).count() == 0
    write_token_files(docs, f"{scratch}/files", path, end_id=1)
    found = sorted(read_token_files(spark, f"{scratch}/files").collect(), key=lambda row: row["start"])
    assert [row["id"] for row in found] == sorted(k for k, _, _ in rows)
    assert [row["start"] for row in found] == np.cumsum([0] + [row["n_tokens"] for row in found])[:-1].tolist()
    expected = Counter((k, zlib.crc32(array("I", [*ids, 1]).tobytes())) for k, ids, _ in rows)
    assert Counter((row["id"], zlib.crc32(row["ids"])) for row in found) == expected
    write_token_files(nothing, f"{scratch}/none", path, end_id=1)
    assert read_token_files(spark, f"{scratch}/none").count() == 0


def test_words_signs_and_special_strings_equal_the_library():
    path = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    parts = ["word", "Été", "İ", "it's", "'s", "s'", ",", "!'", "$$", "<|endoftext|>", "<|ENDOFTEXT|>", "<|", "|>"]
    parts += ["7", "e\u0301", "\u0338", "=", " ", "  ", "\n", "\t", "\u00a0", "猫", "🙂", "_", "."]
    picks = random.Random(5)
    texts = [None, "", *("".join(picks.choices(parts, k=picks.randrange(1, 12))) for _ in range(5000))]
    expected = [library.encode(text or "", add_special_tokens=False).ids for text in texts]
    stored = pa.array(texts, pa.string())
    assert text_counts(stored, WordMemory(path, token_count)).tolist() == list(map(len, expected))
    found = text_ids(stored, WordMemory(path, token_ids), b"")
    assert [np.frombuffer(ids, dtype=np.uint32).tolist() for ids in found] == expected


def test_decoding_odd_ids():
    path = vocabulary("byte_bpe_50k.json")
    lists = pa.array([None, [], [0, None, 1], [-5, 10**6], [50256]], pa.list_(pa.int32()))
    assert decode(lists, token_table(path)) == ["", "", '!"', "", "<|endoftext|>"]


def test_packed_ranks_round_trip():
    ranks = np.array([0, 255, 256, 65535, 65536, 1 << 24, (1 << 32) - 1], dtype=np.uint32)
    for count in range(len(ranks) + 1):
        assert (unpack(*pack(ranks[:count]), count) == ranks[:count]).all()


def test_leaks_within_the_edit_budget(spark, docs, nothing):
    item = "what does the river carry past the old stone bridge in winter, and who lights the lamps for it?"
    edited = item.replace("river", "rivr").replace("WINTER", "winter").replace("lamps", "lambs").upper()
    far = item.replace("river", "road").replace("carry", "take").replace("winter", "summer")
    held = [(1, f"before it {item} after"), (2, f"so:\n{edited}"), (3, far), (4, None), (5, ""), (6, item[:60])]
    rows = spark.createDataFrame(held, "doc_id long, text string")
    items = spark.createDataFrame([(9, item), (10, None), (11, "")], "item_id long, text string")
    assert sorted(map(tuple, find_leaks(rows, items).select("doc_id", "item_id", "edits").collect())) == [(1, 9, 0), (2, 9, 2)]
    assert sorted(row["doc_id"] for row in without_leaks(rows, items).collect()) == [3, 4, 5, 6]
    assert find_leaks(nothing, items).count() == 0
    assert without_leaks(docs, items.where("false")).count() == docs.count()


def test_licences(spark, docs, nothing):
    notice = "Permission is hereby granted, free of charge, to any person obtaining a copy"
    held = [
        (1, "A text.\nreleased under the mit license\nmore"),
        (2, "Licensed under CC BY-NC 4.0."),
        (3, f"Some words\n\n{notice} of this software\nand associated documentation files"),
        (4, "The license of this text is unknown."),
        (5, None),
        (5, "Released under the MIT License.\nReleased under the MIT License."),
    ]
    found = scan_licences(spark.createDataFrame(held, "doc_id long, text string")).collect()
    assert {(row["doc_id"], row["licence"], row["statements"]) for row in found} == {(1, "MIT", 1), (2, "CC-BY-NC-4.0", 1), (5, "MIT", 2)}
    assert scan_licences(docs).count() == scan_licences(nothing).count() == 0


def test_licences_in_comments_and_running_text(spark):
    gpl, mit = (next(text for name, text in TEMPLATES if name == one and len(text) > 200) for one in ("GPL-3.0", "MIT"))
    comment = "#\n# " + gpl.replace(": ", ":\n# ").replace(" GNU", "\n# GNU") + "\n#\nimport os"
    header = "# Copyright of someone\n#\n# " + mit.replace(", ", ",\n# ") + "\n#\n# The rest of the header\n" + "more = words\n" * 40
    prose = "We wrote it last year. It is released under the MIT License. and everyone may read it at home."
    held = [(1, comment), (2, header), (3, prose), (4, f"{mit} {mit}")]
    found = scan_licences(spark.createDataFrame(held, "doc_id long, text string")).collect()
    assert {(row["doc_id"], row["licence"], row["statements"]) for row in found} == {(1, "GPL-3.0", 1), (2, "MIT", 1), (3, "MIT", 1), (4, "MIT", 2)}


def test_main_text(spark):
    page = (
        "<html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav><div class='ad'>Buy</div>"
        "<article><h1>Head &amp; line</h1><p>First <b>bo</b>ld.<br>Next<script>x='</p>'</script><aside>Side</aside><p>Be.</article>"
        "<div class=comments><p>Reader says</p></div><footer>End</footer></body></html>"
    )
    assert main_text(page) == "Head & line First bold. Next Be."
    plain = "<div><a href=x>Menu</a></div>" * 5 + "<div>A long paragraph of the story.</div><div>Its end.</div>"
    assert main_text(plain) == "A long paragraph of the story. Its end."
    rows = spark.createDataFrame([(1, "u", None), (2, None, ""), (3, "v", "<p>1 < 2")], "page_id long, url string, html string")
    assert sorted(map(tuple, extract_main_text(rows).select("page_id", "text").collect())) == [(1, ""), (2, ""), (3, "1 < 2")]
    assert extract_main_text(rows.where("false")).count() == 0


def test_main_text_of_a_page_without_end_of_head():
    assert main_text("<html><head class=nav><meta charset=utf-8><title>T</title><style>p{}</style><body><p>Text.</p>") == "Text."
    assert main_text("<head><title>T</title><link href=x><p>Text.<p>More.") == "Text. More."


def test_main_text_keeps_a_short_end_after_adverts():
    page = f"<p>{'A long story. ' * 20}</p>" + "<div class=ad>Buy</div><div><a href=x>Menu</a></div>" * 3 + "<p>The end.</p>"
    assert main_text(page) == "A long story. " * 20 + "The end."


def gnu_notice(kind, version):
    return (
        f"This library is free software; you can redistribute it and/or modify it under the terms of the GNU {kind}General Public "
        f"License as published by the Free Software Foundation; either version {version} of the License, or (at your option) any "
        "later version."
    )


def test_related_licences_are_told_apart(spark):
    commons = "This work is licensed under a Creative Commons Attribution{} License."
    isc, two, three = (next(text for name, text in TEMPLATES if name == one) for one in ("ISC", "BSD-2-Clause", "BSD-3-Clause"))
    wanted = [
        (gnu_notice("", "2"), "GPL-2.0"),
        (gnu_notice("", "3.0"), "GPL-3.0"),
        (gnu_notice("Lesser ", "2.1"), "LGPL-2.1"),
        (gnu_notice("Lesser ", "3"), "LGPL-3.0"),
        (gnu_notice("Affero ", "3"), "AGPL-3.0"),
        (gnu_notice("Affero ", "1"), None),
        (commons.format("-NonCommercial 4.0 International"), "CC-BY-NC-4.0"),
        (commons.format("-NonCommercial-NoDerivatives 4.0 International"), "CC-BY-NC-ND-4.0"),
        (commons.format("-ShareAlike 4.0 International"), "CC-BY-SA-4.0"),
        (commons.format(" 3.0 Unported"), "CC-BY-3.0"),
        (commons.format(" 1.0 Generic"), None),
        (isc, "ISC"),
        (two, "BSD-2-Clause"),
        (three, "BSD-3-Clause"),
        ("This project is not licensed under the terms of the MIT license.", None),
        ("It was never released under the MIT License.", None),
    ]
    found = scan_licences(spark.createDataFrame([(k, text) for k, (text, _) in enumerate(wanted)], "doc_id long, text string"))
    assert {(row["doc_id"], row["licence"]) for row in found.collect()} == {(k, name) for k, (_, name) in enumerate(wanted) if name}


def test_every_statement_of_a_long_text_counts(spark):
    held = [(1, "Released under the MIT License. " * 4000 + "Licensed under CC BY 4.0.")]
    found = scan_licences(spark.createDataFrame(held, "doc_id long, text string")).collect()
    assert {(row["licence"], row["statements"]) for row in found} == {("MIT", 4000), ("CC-BY-4.0", 1)}


STORY = " ".join(["The long story goes on for a while and tells what happened in town."] * 5)


@pytest.mark.parametrize(
    "html, text",
    [
        (f"<form action=x><nav><a href=a>Home</a></nav><h1>Head</h1><p>{STORY}</p><p>End.</p><footer>Foot</footer></form>", f"Head {STORY} End."),
        (f"<div class=search-page><h1>Head</h1><p>{STORY}</p></div>", f"Head {STORY}"),
        (f"<h1>Head</h1><p>{STORY}</p><p>{STORY}</p><article><p>A teaser.</p></article>", f"Head {STORY} {STORY} A teaser."),
        (f"<article><header><h1>Head</h1></header><p>{STORY}</p></article>", f"Head {STORY}"),
        (f"<article><p>{STORY}</p><div class=share-price>The price rose.</div></article>", f"{STORY} The price rose."),
        (f"<p>{STORY}</p><p>Read <a href=x>the whole report of the committee</a>.</p>", f"{STORY} Read the whole report of the committee."),
        (f"<article><p>Short.</p></article><section class=comments><p>{STORY}</p></section>", "Short."),
        (f"<p>{STORY}</p><ol class=comment-list><li><article class=comment>I disagree.</article></ol>", STORY),
        (f"<article><p>{STORY}</p><p class=ad>Buy<br>now</p><p>End.</p></article>", f"{STORY} End."),
        (f"<div class=widget><p>{STORY}</p></div><footer>Foot</footer>", STORY),
        ("<nav><a href=a>Home</a></nav><article></article><footer>All rights are reserved.</footer>", ""),
    ],
)
def test_tags_and_names_do_not_speak_against_the_text(html, text):
    assert main_text(html) == text


def test_text_surges_and_dives_around_an_unmarked_article():
    menu, end = ("".join(f"<div>{word}</div>" for word in words.split()) for words in ("Home News Shop Jobs", "Terms Imprint Help Jobs"))
    page = f"{menu}<h1>Head</h1><div>Monday</div><div>{STORY}</div><div>More.</div><div>{STORY}</div><div>It ended.</div><div>Well.</div>{end}"
    assert main_text(page) == f"Head Monday {STORY} More. {STORY} It ended. Well."
    assert main_text(page.replace("h1", "h2")) == f"Head Monday {STORY} More. {STORY} It ended. Well."


def test_a_very_long_page_keeps_its_whole_text():
    paragraphs = [f"Paragraph {k} of a very long page." for k in range(50_000)]
    assert main_text("<div>" + "".join(f"<p>{one}" for one in paragraphs)) == " ".join(paragraphs)


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = []
    for group in range(40):
        centre = rng.standard_normal(32)
        for _ in range(6):
            rows.append((len(rows), (centre + rng.standard_normal(32) * 0.1).astype("f4").tolist(), group % 3))
    rows += [(900, rows[0][1], 0), (901, rows[0][1], 1), (902, None, 1), (903, [0.0] * 32, 1), (904, rows[0][1], None)]
    rows += [(905, [float("nan")] * 32, 0), (906, [1.0], 0), (907, [None] * 32, 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    usable = [row for row in rows if row[0] < 902]
    links = Counter()
    for k, (one, left, label) in enumerate(usable):
        for other, right, its in usable[:k]:
            if label == its and np.dot(left, right) / np.linalg.norm(left) / np.linalg.norm(right) >= 0.98:
                links.update((one, other))
    found = {row["vec_id"]: row for row in near_vectors(frame).collect()}
    assert len(found) == len(rows)
    assert all(found[row[0]]["n_links"] <= links[row[0]] for row in rows)
    assert sum(row["n_links"] for row in found.values()) >= 0.95 * links.total()
    assert found[900]["component_id"] == 0 and not found[900]["kept"] and found[901]["kept"]
    assert near_vectors(frame.where("false")).count() == 0


def test_vectors_at_the_limit_find_each_other(spark):
    rng = np.random.default_rng(4)
    one, aside = rng.standard_normal((2, 6000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    aside -= (aside * one).sum(axis=1, keepdims=True) * one
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    cosine = rng.uniform(0.9801, 0.985, (6000, 1))
    both = np.concatenate((one, cosine * one + np.sqrt(1 - cosine**2) * aside))
    frame = spark.createDataFrame([(k, row.tolist(), 1) for k, row in enumerate(both)], "vec_id long, embedding array<double>, label int")
    found = near_vectors(frame).collect()
    assert all(row["n_links"] <= 1 and row["component_id"] in (row["vec_id"], row["vec_id"] - 6000) for row in found)
    assert sum(row["n_links"] for row in found) >= 0.999 * 12000


def test_vectors_of_each_length_link_among_themselves(spark):
    rows = [(k, [1.0, float(k)], 1) for k in range(0, 90, 30)] + [(5, [0.0, 0.0, 2.0], 1), (6, [0.0, 0.0, 3.0], 1)]
    rows += [(7, [0.0, 0.0, 2.0], 2), (8, [4.0], 1), (9, [4.0], 1)]
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {row["vec_id"]: row["component_id"] for row in found} == {0: 0, 30: 30, 60: 30, 5: 5, 6: 5, 7: 7, 8: 8, 9: 8}


def test_languages(spark, nothing):
    rng = random.Random(2)
    words = {"en": ["the", "of", "and", "which", "thing"], "de": ["der", "und", "nicht", "schon", "ein"]}
    text = lambda lang, count: " ".join(rng.choices(words[lang], k=count))
    labelled = spark.createDataFrame([(text(lang, 30), lang) for lang in words for _ in range(40)], "text string, lang string")
    model = learn_languages(labelled)
    rows = [(k, f"https://a.example.{lang}/{k}", f"<html lang='{lang}'><p>{text(lang, 20)}") for k, lang in enumerate(["en", "de"] * 20)]
    rows += [(90, "https://a.example.de/x", "<html lang=de><p>xq"), (91, None, None), (92, "bad", "<p>123 !!")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {row["page_id"]: row for row in identify_languages(pages, model, *page_evidence(F.col("html"), F.col("url"))).collect()}
    assert [found[k]["language"] for k in range(40)] == ["en", "de"] * 20
    assert found[90]["language"] == "de"
    assert [(found[k]["language"], found[k]["accepted"]) for k in (91, 92)] == [(None, False)] * 2
    empty = identify_languages(nothing, learn_languages(nothing), F.col("text"), F.col("lang"), F.col("source"))
    assert empty.count() == 0


def test_rare_languages_are_learned_from_all_their_texts(spark):
    rows = [(f"the river and thing {k}", "en") for k in range(400)] + [("der Fluss und nicht", "de"), ("la maison et", "fr")]
    labelled = spark.createDataFrame(rows, "text string, lang string")
    assert learn_languages(labelled, documents=20).languages == ("de", "en", "fr")


def test_texts_in_no_known_language_are_undecided(spark):
    rng = random.Random(8)
    words = {"en": "the of and which thing river under quiet winter lamps".split(), "de": "der und nicht schon ein über Brücke ruhig Winter Stadt".split()}
    rows = [(k, " ".join(rng.choices(words[lang], k=30)), lang) for k, lang in enumerate(["en", "de"] * 100)]
    # Russian, Polish and Japanese sentences and random letters, made up for the test and recorded as English.
    others = ["Вчера вечером мы долго гуляли по берегу реки", "Wczoraj wieczorem długo spacerowaliśmy brzegiem rzeki"]
    others += ["昨日の夜、私たちは川のほとりを長い間歩きました", "".join(rng.choices("bcdfghjklmnpqrstvwxz ", k=200))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    both = docs.union(spark.createDataFrame([(900 + k, text, "en") for k, text in enumerate(others)], docs.schema))
    found = identify_languages(both, learn_languages(docs), F.col("text"), F.col("lang"), F.lit("web")).collect()
    assert {row["doc_id"]: row["language"] for row in found} == {k: lang for k, _, lang in rows} | dict.fromkeys(range(900, 904))


def test_hilbert_neighbours_are_adjacent(spark):
    grid = spark.range(8).select(F.col("id").alias("x")).crossJoin(spark.range(8).select(F.col("id").alias("y")))
    rows = grid.select("x", "y", hilbert_index([F.col("x"), F.col("y")], bits=3).alias("place")).orderBy("place").collect()
    assert [row["place"] for row in rows] == list(range(64))
    assert all(abs(a["x"] - b["x"]) + abs(a["y"] - b["y"]) == 1 for a, b in zip(rows, rows[1:]))


def test_shards(docs, nothing):
    rows = shard_documents(docs, shards=3).collect()
    sizes = Counter()
    for shard in range(3):
        own = [row for row in rows if row["shard"] == shard]
        assert sorted(row["slot"] for row in own) == list(range(len(own)))
        sizes[shard] = sum(row["size"] for row in own)
    assert len(rows) == docs.count() and sum(sizes.values()) == sum(len((row["text"] or "").encode()) + 1 for row in docs.collect())
    assert shard_documents(nothing).count() == 0


@pytest.mark.parametrize("percent", [80, 90])
def test_sets_at_the_limit_share_a_slice(percent):
    rng = np.random.default_rng(percent)
    sizes = [*range(1, 60), *rng.integers(60, 3000, 150).tolist()]
    for size in sizes:
        for lost in {0, size * (100 - percent) // 200, size * (100 - percent) // 100}:
            one = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2))
            kept = rng.permutation(one)[lost:]
            # As many new shingles as the limit still allows.
            added = max(0, len(kept) * 100 // percent - len(one))
            other = np.unique(np.concatenate([kept, rng.integers(0, 1 << 63, added, dtype=np.uint64)]))
            common = len(np.intersect1d(one, other))
            assert 100 * common >= percent * (len(one) + len(other) - common)
            assert len(np.intersect1d(slice_signatures(one, percent), slice_signatures(other, percent)))
