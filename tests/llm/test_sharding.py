"""Balance, numbering and locality of shards."""

import zlib
from collections import defaultdict

from starmart.llm.queries import shards_by_bytes
from starmart.llm.sharding import assign_shards


def by_shard(rows):
    shards = defaultdict(list)
    for r in rows:
        shards[r.shard].append(r)
    return shards


def test_documents_fill_shards_evenly(spark, medium):
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{medium}/documents.parquet").collect()}
    found = shards_by_bytes(spark, medium).collect()
    assert sorted(r.doc_id for r in found) == sorted(texts)
    assert all(r.size == len(texts[r.doc_id]) + 8 and r.text_crc32 == zlib.crc32(texts[r.doc_id]) for r in found)
    shards = by_shard(found)
    assert sorted(shards) == list(range(24))
    sizes = [sum(r.size for r in rows) for rows in shards.values()]
    assert max(sizes) - min(sizes) < 0.15 * sum(sizes) / 24
    assert all(sorted(r.slot for r in rows) == list(range(len(rows))) for rows in shards.values())
    places = defaultdict(set)
    for r in found:
        places[texts[r.doc_id]].add(r.shard)
    assert all(len(p) == 1 for p in places.values())


def test_one_text_may_outweigh_shards(spark):
    rows = [(i, "the same words " * 20, 1) for i in range(2000)] + [(i, f"text {i}", 1) for i in range(2000, 2400)]
    rows += [(None, None, 1), (7, "", 1), (7, "", 1)]
    found = assign_shards(spark.createDataFrame(rows, "doc_id long, text string, shard int").repartition(3), 5).collect()
    shards = by_shard(found)
    sizes = [sum(r.size for r in rows) for rows in shards.values()]
    assert len(found) == len(rows) and max(sizes) < 1.05 * min(sizes)
    assert all(sorted(r.slot for r in rows) == list(range(len(rows))) for rows in shards.values())


def test_copies_of_light_texts_stay_together(spark):
    rows = [(i, f"text {i // 2} " * (i // 2 % 7 + 1)) for i in range(6000)]
    found = assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 8).collect()
    places = defaultdict(set)
    for r in found:
        places[r.doc_id // 2].add(r.shard)
    assert all(len(p) == 1 for p in places.values())


def test_copies_stay_together_unless_they_outweigh_a_shard(spark):
    # Made-up groups of copies that weigh between 1% and 90% of a shard, among light texts.
    heavy = [(f"copy {g} " * 40, n) for g, n in enumerate([3, 5, 9, 20, 40, 80, 160, 250, 270])]
    texts = [t for t, n in heavy for _ in range(n)] + [f"text {i} " * (i % 60 + 1) for i in range(4000)]
    found = assign_shards(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 9).collect()
    shards, places = by_shard(found), defaultdict(set)
    for r in found:
        places[texts[r.doc_id]].add(r.shard)
    sizes = [sum(r.size for r in rows) for rows in shards.values()]
    assert len(found) == len(texts) and all(len(p) == 1 for p in places.values())
    assert len(shards) == 9 and max(sizes) - min(sizes) < 0.1 * sum(sizes) / 9


def test_few_and_no_documents(spark):
    two = assign_shards(spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string"), 6).collect()
    assert len(two) == 2 and all(0 <= r.shard < 6 for r in two)
    assert assign_shards(spark.createDataFrame([], "doc_id long, text string"), 6).count() == 0
