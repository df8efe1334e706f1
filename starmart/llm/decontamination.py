"""Find documents that hold passages of a benchmark, by built-in Spark functions alone.

A document is contaminated if a window of it, as long as a benchmark item, has a similarity of
0.8 or more to that item over five-word shingles. The search narrows in steps:

1. Documents that share no shingle with the benchmark can't match and leave at once.
2. Where a shingle agrees, the item's own position tells where a window would start. Windows
   start there and up to a shingle's length beside it, which covers inserted or missing words.
3. Each item, and what each window has of the benchmark, gets a SimHash fingerprint of 63 bits.
   Seven blocks of nine bits index them. Within a distance of 20 bits, some block differs in at
   most two, so meeting on the blocks' values and all values two bits away finds every
   fingerprint in that radius.
4. The exact similarity of shingle multisets decides. It is weighted: a shingle that many
   different items share, such as a stock phrase, weighs less than one that only one item has,
   and what a window has in place of an item's shingles weighs as much as they do. Once half
   the weight agrees, more than stock phrases is shared, and the plain similarity is enough too.

Items with equal words are one item with several ids, so repeated rows don't make text common.

The benchmark's own tables are broadcast while they are small and joined by shuffling beyond
that. Documents travel by a digest of the text, so copies are examined once.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.columns import let
from starmart.llm.scratch import Scratch

SIMILARITY = 0.8
SHINGLE_WORDS = 5
#: Fingerprint bits, in blocks that are matched up to so many changed bits.
BLOCKS, BLOCK_BITS, BLOCK_CHANGES = 7, 9, 2
BITS = BLOCKS * BLOCK_BITS
#: Any two fingerprints within this distance agree in a block up to BLOCK_CHANGES bits.
RADIUS = BLOCKS * (BLOCK_CHANGES + 1) - 1
#: Weight of a shingle that one item has; it is divided by the number of items that share it.
RARE = 8
#: Weighted similarity from which the plain one counts as well.
MORE_THAN_PHRASES = 0.5
#: Fingerprints count the root of a weight, in so many steps to the unit.
ROOT_STEPS = 12
#: Benchmark tables of up to so many rows (of at most 40 bytes) are broadcast.
BROADCAST_ROWS = 1_000_000


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"\s+"), "")


def _fives(words: Column) -> Column:
    """Each five words in a row as a struct; none if there are fewer than five."""
    whole = F.greatest(F.size(words) - (SHINGLE_WORDS - 1), F.lit(0))
    return F.arrays_zip(*[F.slice(words, k + 1, whole).alias(f"word{k}") for k in range(SHINGLE_WORDS)])


def text_shingles(text: Column) -> Column:
    """Hashes of a text's five-word shingles in order; none if it has fewer than five words."""
    hashed = lambda five: F.xxhash64(*[five[f"word{k}"] for k in range(SHINGLE_WORDS)])
    return let(_words(text), lambda words: F.transform(_fives(words), hashed))


def shingle_rows(texts: DataFrame, key: str, text: str) -> DataFrame:
    """`key` and `shingle` for each of `text_shingles`, in generated code all through."""
    fives = texts.select(key, _words(F.col(text)).alias("words")).select(key, F.inline(_fives(F.col("words"))))
    return fives.select(key, F.xxhash64(*[f"word{k}" for k in range(SHINGLE_WORDS)]).alias("shingle"))


def _small(table: DataFrame) -> DataFrame:
    """A written benchmark table, marked for broadcasting if it has few enough rows."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def _fingerprints(shingles: DataFrame, *key: str) -> DataFrame:
    """SimHash of each key's shingles (`shingle`, `weight`, `n`), as `fingerprint`, and their whole weight, as `mass`.

    Roots of weights make the angle between two fingerprints follow the share of weight that
    agrees. Two bits' counters share each of the 32 sums, in the halves of a long.
    """
    halves = 0x0000000100000001
    mass = F.col("weight") * F.col("n")
    rooted = shingles.withColumn("mass", mass).withColumn("root", F.round(F.sqrt(mass) * ROOT_STEPS).cast("long"))
    sums = [F.sum(F.shiftrightunsigned("shingle", k).bitwiseAND(F.lit(halves)) * F.col("root")).alias(f"s{k}") for k in range(32)]
    counted = rooted.groupBy(*key).agg(F.sum("mass").alias("mass"), F.sum("root").alias("all"), *sums)
    fingerprint = F.lit(0).cast("long")
    for bit in range(BITS):
        ones = F.shiftrightunsigned(f"s{bit % 32}", 32) if bit >= 32 else F.col(f"s{bit}").bitwiseAND(F.lit(0xFFFFFFFF))
        fingerprint = fingerprint + F.when(ones * 2 > F.col("all"), F.lit(1 << bit)).otherwise(F.lit(0))
    return counted.select(*key, "mass", fingerprint.alias("fingerprint"))


def _blocks(fingerprint: Column, changes: int) -> Column:
    """The fingerprint's blocks, each with all its values within so many changed bits."""
    masks = [sum(1 << b for b in bits) for n in range(changes + 1) for bits in combinations(range(BLOCK_BITS), n)]
    values = []
    for k in range(BLOCKS):
        block = F.shiftright(fingerprint, k * BLOCK_BITS).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1))
        values += [F.lit(k << BLOCK_BITS) + block.bitwiseXOR(F.lit(m)) for m in masks]
    return F.explode(F.array(*values))


def contaminated(docs: DataFrame, benchmark: DataFrame, text_column: str = "text",
                 item_id: str = "item_id", item_text: str = "text", least: float = SIMILARITY) -> DataFrame:
    """`text_key` (digest of a text), `item_id`, `similarity` of each text and item that match.

    The similarity is that of the best window. An item or text of fewer than five words, or
    NULL, matches nothing. Items with equal texts match alike; a NULL item id is reported as such.
    """
    scratch = Scratch(docs.sparkSession, "decontamination")
    items = benchmark.select(F.col(item_id).alias("item_id"), text_shingles(F.col(item_text)).alias("shingles")).where(F.size("shingles") > 0)
    items = scratch.save(items.withColumn("item", F.xxhash64("shingles")))
    different = items.select("item", F.size("shingles").alias("length"), "shingles").distinct()
    placed = scratch.save(different.select("item", "length", F.posexplode("shingles").alias("offset", "shingle")))
    weights = placed.groupBy("shingle").agg((F.lit(RARE) / F.countDistinct("item")).cast("long").alias("weight"))
    weights = _small(scratch.save(weights.withColumn("weight", F.greatest("weight", F.lit(1)))))

    # Texts that share a shingle with an item, once each.
    keyed = docs.select(F.md5(F.col(text_column).cast("binary")).alias("text_key"), F.col(text_column).alias("text"))
    met = shingle_rows(keyed, "text_key", "text").join(weights.select("shingle"), "shingle", "left_semi")
    met = _small(scratch.save(met.select("text_key").distinct()))
    suspects = keyed.join(met, "text_key").groupBy("text_key").agg(F.first("text").alias("text"))
    suspects = scratch.save(suspects.select("text_key", text_shingles(F.col("text")).alias("shingles")))

    # Windows where an item would lie.
    seeds = _small(scratch.save(placed.select("shingle", "length", "offset").distinct()))
    hits = suspects.select("text_key", F.size("shingles").alias("n"), F.posexplode("shingles").alias("at", "shingle")).join(seeds, "shingle")
    hits = hits.select("text_key", "n", "length", (F.col("at") - F.col("offset")).alias("start")).distinct()
    beside = F.explode(F.sequence(F.lit(1 - SHINGLE_WORDS), F.lit(SHINGLE_WORDS - 1)))
    starts = hits.select("text_key", "length", "n", "start", beside.alias("shift"))
    inside = F.greatest(F.least(F.col("start") + F.col("shift"), F.col("n") - F.col("length")), F.lit(0))
    size = F.least("n", "length").alias("size")
    windows = scratch.save(starts.select("text_key", "length", size, inside.alias("start")).distinct())
    cut = windows.join(suspects, "text_key").select(
        "text_key", "length", "size", "start", F.explode(F.slice("shingles", F.col("start") + 1, F.col("length"))).alias("shingle"))
    counted = cut.join(weights, "shingle").groupBy("text_key", "length", "size", "start", "shingle", "weight").agg(F.count("*").alias("n"))
    counted = scratch.save(counted)

    item_counts = placed.join(weights, "shingle").groupBy("item", "length", "shingle", "weight").agg(F.count("*").alias("n"))
    item_counts = scratch.save(item_counts)
    of_windows = _fingerprints(counted, "text_key", "length", "start")
    of_items = _fingerprints(item_counts, "item", "length")
    index = of_items.select("item", "length", F.col("mass").alias("item_mass"), F.col("fingerprint").alias("item_fingerprint"),
                            _blocks(F.col("fingerprint"), BLOCK_CHANGES).alias("block"))
    index = _small(scratch.save(index))
    # A window with too little of the benchmark's text can't reach the similarity.
    enough = F.col("mass") >= F.col("item_mass") * min(least, MORE_THAN_PHRASES)
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))) <= RADIUS
    blocked = of_windows.select("*", _blocks(F.col("fingerprint"), 0).alias("block"))
    pairs = blocked.join(index, ["length", "block"]).where(enough & near)
    pairs = scratch.save(pairs.select("text_key", "length", "start", "item", "item_mass").distinct())

    # Exact similarity: what both have, over all that either has.
    theirs = item_counts.select("item", "shingle", F.col("n").alias("item_n"))
    both = F.least("n", "item_n")
    shared = pairs.join(counted, ["text_key", "length", "start"]).join(_small(theirs), ["item", "shingle"])
    shared = shared.groupBy("text_key", "length", "size", "start", "item", "item_mass").agg(
        F.sum(both).alias("shared"), F.sum(both * F.col("weight")).alias("shared_mass"))
    missing, foreign = F.col("length") - F.col("shared"), F.col("size") - F.col("shared")
    replaced = (F.col("item_mass") - F.col("shared_mass")) * (1 + foreign / F.greatest(missing, F.lit(1)))
    weighted = F.col("shared_mass") / (F.col("shared_mass") + replaced)
    plain = F.col("shared") / (F.col("shared") + missing + foreign)
    similarity = F.greatest(weighted, F.when(weighted >= MORE_THAN_PHRASES, plain))
    best = shared.groupBy("text_key", "item").agg(F.max(similarity).alias("similarity")).where(F.col("similarity") >= least)
    return scratch.save(best.join(items.select("item", "item_id").distinct(), "item").select("text_key", "item_id", "similarity"))


def decontaminate(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", **options) -> DataFrame:
    """All rows and columns of `docs` with `contaminated` and the matching `item_ids`.

    Clean rows, NULL texts among them, have an empty list. `options` are those of
    `contaminated`. Columns of `docs` that bear a result's name are replaced.
    """
    matches = contaminated(docs, benchmark, text_column, **options)
    found = matches.groupBy("text_key").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    found = _small(Scratch(docs.sparkSession, "decontamination").save(found))
    results = ("item_ids", "contaminated")
    given = docs.select(F.struct("*").alias("doc"), F.md5(F.col(text_column).cast("binary")).alias("text_key"))
    joined = given.join(found.withColumn("contaminated", F.lit(True)), "text_key", "left")
    return joined.select(
        *[F.col("doc")[c].alias(c) for c in docs.columns if c.lower() not in results],
        F.coalesce("contaminated", F.lit(False)).alias("contaminated"),
        F.coalesce("item_ids", F.array().cast(found.schema["item_ids"].dataType)).alias("item_ids"))
