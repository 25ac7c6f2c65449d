"""Near-duplicate documents: MinHash bands find candidates, odd sketches sift them, full sets decide.

Two documents are linked when their sets of distinct word runs (shingles) have a
Jaccard similarity of at least the threshold; classes are the connected components.

1. One vectorised pass gives each document its MinHash samples, their band keys,
   and an odd sketch: a bitmap in which every sample toggles one bit, so that the
   number of bits by which two sketches differ estimates the similarity closely.
2. Documents with equal sets are represented by their smallest id.
3. In each band bucket every document is paired with the bucket's most central one,
   so a bucket of n documents gives n - 1 pairs. Pairs whose sketches are close enough
   are confirmed on the full sets, and the links give first components.
4. Documents that share a bucket but not yet a component are then compared as well,
   by finer sketches, so no link between components is missed.
5. In a bucket where many documents stay apart, as texts made from one form do, comparing
   each with each would take too long. Two similar sets must have one of their rarest
   shingles in common, so there only documents that share such a shingle are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feeledger.llm.components import connected_components
from feeledger.llm.storage import broadcast_if_small, stored
from feeledger.llm.text_arrays import BLOCK_BYTES, mix, text_blocks, word_hashes, word_run_hashes

BANDS, BAND_ROWS = 24, 4
#: MinHash samples and bits of every document's sketch, and of the finer one that only documents left over get.
COARSE, FINE = (192, 512), (2048, 8192)
#: Documents outside a bucket's largest component that are compared with the whole bucket; above it, rare shingles choose the pairs.
APART = 100
#: Shingles are counted in this many slots, to tell rare ones from common ones.
SLOTS = 1 << 16
FACTORS = mix(np.arange(1001, 1001 + FINE[0], dtype=np.uint64)) | np.uint64(1)

SIGNATURE_SCHEMA = "doc_id long, n_shingles long, set_hash long, set_hash_2 long, bands array<long>, sketch array<long>"


def _lists(rows: np.ndarray) -> pa.Array:
    """Equal-length rows of 64-bit values as an Arrow list column."""
    width = rows.shape[1]
    return pa.ListArray.from_arrays(
        pa.array(np.arange(len(rows) + 1, dtype=np.int32) * width), pa.array(np.ascontiguousarray(rows).reshape(-1).view(np.int64))
    )


def _samples(runs: np.ndarray, starts: np.ndarray, number: int) -> np.ndarray:
    """MinHash samples, one row for each hash function and one column for each text."""
    samples, scaled = np.empty((number, len(starts)), np.uint64), np.empty_like(runs)
    for k, factor in enumerate(FACTORS[:number]):
        np.multiply(runs, factor, out=scaled)
        np.minimum.reduceat(scaled, starts, out=samples[k])
    return mix(samples + np.arange(number, dtype=np.uint64)[:, None] * FACTORS[1])


def _odd_sketches(samples: np.ndarray, bits: int) -> np.ndarray:
    """For each text the parity of how many of its samples fall on each bit, as 64-bit words."""
    texts = samples.shape[1]
    slots = (samples % np.uint64(bits)).astype(np.int64) + np.arange(texts) * bits
    odd = np.bincount(slots.reshape(-1), minlength=texts * bits).astype(np.uint8) & 1
    return np.packbits(odd.reshape(texts, bits), axis=1).view(np.uint64)


def _signatures(size: int):
    """Arrow batches of (doc_id, text) to signatures."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for first, data, offsets in text_blocks(batch.column("text")):
                words, _, counts = word_hashes(data, offsets)
                runs, counts = word_run_hashes(words, counts, size)
                n = len(counts)
                distinct, sums, folds = np.zeros(n, np.int64), np.zeros(n, np.uint64), np.zeros(n, np.uint64)
                bands, sketch = np.zeros((n, BANDS), np.uint64), np.zeros((n, COARSE[1] // 64), np.uint64)
                full = np.flatnonzero(counts)
                if len(full):
                    starts = (np.cumsum(counts) - counts)[full]
                    for i, start in zip(full, starts, strict=True):
                        own = np.sort(runs[start : start + counts[i]])
                        own = own[np.concatenate([[True], own[1:] != own[:-1]])]
                        distinct[i], sums[i] = len(own), own.sum()
                        folds[i] = np.bitwise_xor.reduce(own * FACTORS[0])
                    samples = _samples(runs, starts, COARSE[0])
                    keys = samples[: BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS, -1)
                    bands[full] = mix((keys * FACTORS[:BAND_ROWS][None, :, None]).sum(axis=1)).T
                    sketch[full] = _odd_sketches(samples, COARSE[1])
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(first, n), pa.array(distinct), pa.array(sums.view(np.int64)), pa.array(folds.view(np.int64)), _lists(bands), _lists(sketch)],
                    ["doc_id", "n_shingles", "set_hash", "set_hash_2", "bands", "sketch"],
                )

    return run


def _shingle_sets(size: int):
    """Arrow batches of (doc_id, text) to the sorted distinct shingle hashes of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column("text")):
                words, _, counts = word_hashes(data, offsets)
                runs, counts = word_run_hashes(words, counts, size)
                ends = np.cumsum(counts)
                sets = [np.unique(runs[end - count : end]) for end, count in zip(ends, counts, strict=True)]
                bounds = np.concatenate([[0], np.cumsum([len(x) for x in sets])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(counts)), pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(sets).view(np.int64)))],
                    ["doc_id", "shingles"],
                )

    return run


def _fine_sketches(size: int):
    """Arrow batches of (doc_id, text) to finer odd sketches; every text has words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column("text"), BLOCK_BYTES // 4):
                words, _, counts = word_hashes(data, offsets)
                runs, counts = word_run_hashes(words, counts, size)
                full = np.flatnonzero(counts)
                if len(full):
                    sketches = _odd_sketches(_samples(runs, (np.cumsum(counts) - counts)[full], FINE[0]), FINE[1])
                    yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(counts)).take(pa.array(full)), _lists(sketches)], ["doc_id", "fine"])

    return run


def _slot_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow batches of (shingles) to how many of them fall in each slot, summed over all that a task reads."""
    counts = np.zeros(SLOTS, np.int64)
    for batch in batches:
        counts += np.bincount(batch.column("shingles").flatten().to_numpy() & (SLOTS - 1), minlength=SLOTS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["slot", "count"])


def _rarest_shingles(common: Broadcast, percent: int):
    """Arrow batches of (doc_id, component, shingles) to the rarest shingles of each set, one a row.

    With shingles in one order for all sets, the first that two similar sets share comes early
    in both: before so many are left that the rest is too small. In the smaller set it comes
    earlier still, which ``leads`` marks. ``left`` counts the shingles from this one on.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch.column("shingles")).to_numpy()
            shingles = batch.column("shingles").flatten().to_numpy()
            row = np.repeat(np.arange(len(sizes)), sizes)
            shingles = shingles[np.lexsort((shingles, common.value[shingles & (SLOTS - 1)], row))]
            size = sizes[row].astype(np.int64)
            left = size - (np.arange(len(row)) - (np.cumsum(sizes) - sizes)[row])
            early = 100 * left >= percent * size
            leads = (100 + percent) * left >= 2 * percent * size
            ids, components = (batch.column(c).take(pa.array(row[early])) for c in ("doc_id", "component"))
            yield pa.RecordBatch.from_arrays(
                [ids, components, *(pa.array(x[early]) for x in (shingles, size, left, leads))], ["doc_id", "component", "shingle", "size", "left", "leads"]
            )

    return run


def _pairs_by_rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of documents of different components that share a rare shingle; no similar pair is missing.

    ``sets`` has doc_id, component and shingles.
    """
    spark = sets.sparkSession
    slots = sets.select("shingles").mapInArrow(_slot_counts, "slot long, count long").groupBy("slot").agg(F.sum("count").alias("count")).toArrow()
    common = np.zeros(SLOTS, np.int64)
    common[slots["slot"].to_numpy()] = slots["count"].to_numpy()
    schema = "doc_id long, component long, shingle long, size long, left long, leads boolean"
    rare = stored(sets.mapInArrow(_rarest_shingles(spark.sparkContext.broadcast(common), percent), schema), "rare_shingles")
    held = rare.groupBy("shingle", "component").agg(F.count("*").alias("members"))
    held = held.groupBy("shingle").agg(F.max_by("component", "members").alias("main"), F.count("*").alias("components"))
    rare = stored(rare.join(held.where("components > 1").drop("components"), "shingle"), "shared_rare_shingles")
    outside = F.col("component") != F.col("main")

    def meeting(smaller: DataFrame, larger: DataFrame) -> DataFrame:
        one, two = smaller.where("leads").alias("s"), larger.alias("l")
        sizes = (F.col("s.size") <= F.col("l.size")) & (F.col("s.component") != F.col("l.component"))
        enough = (100 + percent) * F.least("s.left", "l.left") >= percent * (F.col("s.size") + F.col("l.size"))
        found = one.join(two, (F.col("s.shingle") == F.col("l.shingle")) & sizes & enough)
        return found.select(F.least("s.doc_id", "l.doc_id").alias("a"), F.greatest("s.doc_id", "l.doc_id").alias("b"))

    return meeting(rare.where(outside), rare).unionByName(meeting(rare.where(~outside), rare.where(outside))).distinct()


def sketch_distance_limit(similarity: float, sketch: tuple[int, int], deviations: float = 4.5) -> int:
    """The most differing bits that sketches of a pair with the given similarity show, but for a few cases in a million.

    The samples that agree vary, and so do the bits that the others fall on.
    """
    samples, bits = sketch

    def differing(agree: float) -> float:
        return bits * (1 - (1 - 2 / bits) ** (2 * samples * (1 - agree))) / 2

    usual = differing(similarity)
    lowest = max(0.0, similarity - deviations * math.sqrt(similarity * (1 - similarity) / samples))
    of_bits = deviations * math.sqrt(usual * (1 - usual / bits))
    return math.ceil(usual + math.hypot(differing(lowest) - usual, of_bits))


def _sketch_distance(a: str, b: str) -> Column:
    return sum((F.bit_count(F.col(a)[k].bitwiseXOR(F.col(b)[k])) for k in range(COARSE[1] // 64)), F.lit(0))


def _fine_distance(a: str, b: str) -> Column:
    differing = F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(differing, F.lit(0), lambda total, x: total + x)


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Those pairs (a, b) whose full shingle sets are similar enough, stored."""
    pairs = stored(pairs.distinct(), "candidate_pairs")
    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "candidate_ids")
    sets = texts.join(broadcast_if_small(ids), "doc_id", "left_semi").mapInArrow(_shingle_sets(size), "doc_id long, shingles array<long>")
    sets = stored(sets, "candidate_sets")
    one, two = (sets.select(F.col("doc_id").alias(k), F.col("shingles").alias(f"set_{k}")) for k in "ab")
    common = F.size(F.array_intersect("set_a", "set_b")).cast("long")
    union = F.size("set_a") + F.size("set_b") - common
    return stored(pairs.join(one, "a").join(two, "b").where(100 * common >= percent * union).select("a", "b").distinct(), "links")


def near_duplicate_classes(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are runs
    of characters other than ASCII white space, with A-Z in lower case. A text with
    fewer than ``shingle_words`` words is one shingle; a null or blank text has none
    and is linked with nothing. Rows that repeat a doc_id are one document that is
    linked if any of its texts is. A row without doc_id stays alone, with a null
    component, and is kept.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = stored(texts.mapInArrow(_signatures(shingle_words), SIGNATURE_SCHEMA), "signatures")
    sets = signed.where("n_shingles > 0 and doc_id is not null")
    equal = ["set_hash", "set_hash_2", "n_shingles"]
    first = stored(sets.groupBy(*equal).agg(F.min("doc_id").alias("first_id")), "equal_sets")
    unique = sets.join(first.withColumnRenamed("first_id", "doc_id"), [*equal, "doc_id"], "left_semi").dropDuplicates([*equal, "doc_id"])
    unique = stored(unique.select("doc_id", "bands", "sketch"), "representatives")

    placed = unique.select("doc_id", F.explode("bands").alias("bucket"))
    shared = placed.join(placed.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1"), "bucket")
    shared = stored(shared, "shared_buckets")
    # the text that copies were made from meets the most others, so most copies link with it at once
    centrality = F.sum("members") * 4096 + F.pmod(F.xxhash64("doc_id"), F.lit(4096))
    central = shared.groupBy("doc_id").agg(centrality.alias("centrality"))
    centres = shared.join(central, "doc_id").groupBy("bucket").agg(F.max_by("doc_id", "centrality").alias("centre"))
    buckets = stored(shared.select("doc_id", "bucket").join(centres, "bucket"), "buckets")
    sketches = [unique.select(F.col("doc_id").alias(k), F.col("sketch").alias(f"sketch_{k}")) for k in "ab"]
    near = _sketch_distance("sketch_a", "sketch_b") <= sketch_distance_limit(percent / 100, COARSE)
    stars = buckets.where("doc_id <> centre").select(F.least("doc_id", "centre").alias("a"), F.greatest("doc_id", "centre").alias("b")).distinct()
    stars = stars.join(sketches[0], "a").join(sketches[1], "b").where(near).select("a", "b")
    links = _confirmed(stars, texts, shingle_words, percent)
    found = connected_components(links)

    # what shares a bucket but not yet a component
    labelled = buckets.select("bucket", "doc_id").join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "doc_id"))
    held = labelled.groupBy("bucket", "component").agg(F.count("*").alias("members")).groupBy("bucket")
    mixed = held.agg(F.max_by("component", "members").alias("main"), (F.sum("members") - F.max("members")).alias("apart")).where("apart > 0")
    unjoined = stored(labelled.join(mixed, "bucket"), "unjoined")
    rest = unjoined.where(F.col("apart") <= APART)
    left = stored(rest.select("doc_id").distinct(), "unjoined_ids")
    fine = texts.join(broadcast_if_small(left), "doc_id", "left_semi").mapInArrow(_fine_sketches(shingle_words), "doc_id long, fine array<long>")
    rest = stored(rest.join(unique, "doc_id").join(fine.dropDuplicates(["doc_id", "fine"]), "doc_id"), "unjoined_sketches")
    one, two = (rest.select("bucket", *(F.col(c).alias(f"{c}_{k}") for c in ("doc_id", "component", "main", "bands", "sketch", "fine"))) for k in "ab")
    one = one.where("component_a <> main_a")
    apart = (F.col("component_b") == F.col("main_b")) & (F.col("component_a") != F.col("component_b")) | (F.col("component_a") < F.col("component_b"))
    # each pair once, in the first bucket that it shares, and only if the finer sketches are close as well
    once = F.array_min(F.array_intersect("bands_a", "bands_b")) == one["bucket"]
    closer = _fine_distance("fine_a", "fine_b") <= sketch_distance_limit(percent / 100, FINE)
    across = one.join(two, (one["bucket"] == two["bucket"]) & apart & near & once & closer)
    across = across.withColumnsRenamed({"doc_id_a": "a", "doc_id_b": "b"})
    across = across.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    crowd = stored(unjoined.where(F.col("apart") > APART).select("doc_id", "component").distinct(), "crowd")
    if not crowd.isEmpty():
        crowded = texts.join(broadcast_if_small(crowd.select("doc_id")), "doc_id", "left_semi").mapInArrow(_shingle_sets(shingle_words), "doc_id long, shingles array<long>")
        pairs = _pairs_by_rare_shingles(stored(crowded.join(crowd, "doc_id"), "crowd_sets"), percent)
        across = across.unionByName(pairs.join(sketches[0], "a").join(sketches[1], "b").where(near).select("a", "b"))
    more = _confirmed(across, texts, shingle_words, percent)
    found = connected_components(links.unionByName(more))

    known = first.join(found.withColumnRenamed("node", "first_id"), "first_id", "left")
    known = known.select(*equal, F.coalesce("component", "first_id").alias("component"))
    placed = signed.select("doc_id", *equal).join(known, equal, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return placed.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def without_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that remain when one document of each near-duplicate class stays.

    Of rows that repeat a doc_id one stays; rows without doc_id all stay.
    """
    classes = stored(near_duplicate_classes(docs, shingle_words, percent), "classes")
    per_id = classes.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("rows"), F.min("component_id").alias("component_id"))
    dropped = per_id.where("component_id < doc_id").select("doc_id")
    repeated = per_id.where("rows > 1 and component_id = doc_id").select("doc_id")
    single = docs.join(dropped.unionByName(repeated), "doc_id", "left_anti")
    return single.unionByName(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
