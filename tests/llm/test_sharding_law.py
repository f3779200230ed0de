"""Shards hold near equal bytes and keep copies together, over made-up rows."""

import random
import zlib
from collections import Counter, defaultdict

from headway.llm.hilbert import shard_documents


def test_shards_have_near_equal_bytes_and_keep_copies_together(spark):
    rng = random.Random(11)
    texts = ["word é " * rng.randrange(1, 60) + str(k) for k in range(1500)]
    texts += ["copied text " * 20] * 150 + ["large " * 700 + str(k) for k in range(12)] + [None, ""]
    # A third of all rows share one source, and one document has no metadata.
    rows = [(k, text, rng.choice(["en", "de", "fr"]), "hot" if k % 3 else f"site{k % 40}") for k, text in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (len(rows), "alone", None, None)], "doc_id long, text string, lang string, source string")
    found = shard_documents(docs.repartition(6), shards=8).collect()

    assert sorted(row["doc_id"] for row in found) == list(range(len(rows) + 1))
    stored = {row["doc_id"]: (row["text"] or "").encode() for row in docs.collect()}
    sizes, shards_of, slots = Counter(), defaultdict(set), defaultdict(list)
    for row in found:
        text = stored[row["doc_id"]]
        assert (row["size"], row["text_crc32"]) == (len(text) + 1, zlib.crc32(text))
        sizes[row["shard"]] += row["size"]
        shards_of[text].add(row["shard"])
        slots[row["shard"]].append(row["slot"])
    assert all(len(shards) == 1 for shards in shards_of.values())
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert sorted(sizes) == list(range(8))
    assert max(sizes.values()) - min(sizes.values()) < 0.05 * sum(sizes.values()) / 8
