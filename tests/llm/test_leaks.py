"""Benchmark items in documents against a plain edit distance, on texts made up for the tests."""

import random

from headway.llm.decontaminate import find_leaks, plain, without_leaks

WORDS = "river stone bridge town lamp winter rain market letter garden".split()


def fewest_edits(item, text):
    """Edits that turn the item into the closest part of the text, cell by cell."""
    row = [0] * (len(text) + 1)
    for k, letter in enumerate(item, 1):
        before, row = row, [k]
        for place, other in enumerate(text, 1):
            row.append(min(before[place] + 1, row[-1] + 1, before[place - 1] + (letter != other)))
    return min(row)


def edited(rng, text, count):
    for _ in range(count):
        place = rng.randrange(len(text))
        text = text[:place] + rng.choice(["", "q", text[place] + "z"]) + text[place + 1 :]
    return text


def test_leaks_equal_brute_force(spark):
    rng = random.Random(5)
    items = [(k, " ".join(rng.choices(WORDS, k=rng.randrange(6, 22)))) for k in range(12)]
    docs = []
    for number in range(80):
        held = edited(rng, rng.choice(items)[1], rng.randrange(9)) if number % 4 else ""
        docs.append((number, " ".join([*rng.choices(WORDS, k=15), held, *rng.choices(WORDS, k=15)])))
    wanted = set()
    for number, text in docs:
        for k, item in items:
            edits = fewest_edits(item, plain(text))
            if edits <= len(item) * 5 // 100:
                wanted.add((number, k, edits))
    frames = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert {(row["doc_id"], row["item_id"], row["edits"]) for row in find_leaks(*frames).collect()} == wanted
    assert 20 < len(wanted) < 80
    kept = {row["doc_id"] for row in without_leaks(*frames).collect()}
    assert kept == {number for number, _ in docs} - {number for number, _, _ in wanted}


def test_short_items_are_whole_words(spark):
    items = spark.createDataFrame([(1, "yes"), (2, "42"), (3, "\u6771\u4eac")], "item_id long, text string")
    texts = ["Her eyes.", "In 1942 and 421.", "Oh, YES!", "yes", "eyes say yes", "It is 42.", "\u79c1\u306f\u6771\u4eac\u306b", None, ""]
    found = find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), items)
    assert {(row["doc_id"], row["item_id"]) for row in found.collect()} == {(2, 1), (3, 1), (4, 1), (5, 2), (6, 3)}


def test_a_leak_at_the_end_of_a_very_long_text(spark):
    item = "the lamp on the old bridge burns through the whole winter night"
    docs = spark.createDataFrame([(1, "stone " * 300_000 + item), (2, "stone " * 300_000)], "doc_id long, text string")
    found = find_leaks(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert [(row["doc_id"], row["item_id"], row["edits"]) for row in found] == [(1, 7, 0)]
