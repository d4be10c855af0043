"""Exact similarity join of documents by the Jaccard distance of their word shingles.

Jaccard distance is a metric, so distances to a pivot bound distances between
documents. Two documents at most LIMIT apart share at least one of the rarest
quarter of their shingles. For each such shared shingle the most
typical document that has it becomes a pivot, and all documents sharing it form
the pivot's region. A document in several regions is copied into each, so every
pair to be linked meets in one.

1. Documents are measured against the pivots of their regions. Those within the limit
   are linked to the pivot, and so connected to each other without comparing them.
2. The others of a region become pivots in turn, against the part of the region
   that the triangle inequality leaves: a document can only be within the limit of
   another if their distances to the first pivot differ by no more than it.

Large groups of near copies cost one comparison each, as nearly all lie close to
the most typical one. Regions with many documents left over are divided into blocks.

Most documents of a region share a rare shingle with others by chance. Before any sets
are sent about, a sketch of one or two bits a shingle rules out those that can't have a link
there; the sets of the others are then taken from their texts. Copies of a text count once.

A document's set holds the distinct shingles of 5 words, in lower case (A-Z);
fewer words form one shingle. Null, empty and blank texts have empty
sets and are linked to nothing. Documents with equal sets are linked. Sets are held as
64-bit hashes and equal sets are recognised by a 64-bit digest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.llm.components import components
from telemetra.llm.key_filter import KeyFilter, key_filter
from telemetra.llm.stored import stored
from telemetra.llm.words import CHUNK_BYTES, grouped, mix, word_hashes

WORDS = 5
SIMILAR = 75  # links need 100 * shared >= SIMILAR * together
LIMIT = 1 - SIMILAR / 100
TIERS = (2, 8, 64, 512)
TIER_BITS = 1 << 23  # of each tier's bitmap, at least
SPARSE = 3  # slots of a bitmap for each shingle in it, at least
BLOCK = 2000
SKETCHED = 500  # documents of a region compared by their sketches, at most; larger regions keep all
FEW = 200
MOST_CODES = 1_000_000  # counted together before they go to Spark
BUCKET_BYTES = 1 << 24  # of text, whose shingles are counted in one bucket
_STEP = np.uint64(0xD6E8FEB86659FD93)
LOWER_HALF = np.uint64(0xFFFFFFFF)


def shingle_hashes(texts: list[str]) -> list[np.ndarray]:
    """Hashes of every text's shingles in order, repeats included."""
    words, first_word = word_hashes(texts)
    words = np.concatenate([words, np.zeros(WORDS, np.uint64)])
    rolling = np.zeros(len(words) - WORDS, np.uint64)
    for k in range(WORDS):
        rolling = rolling * _STEP + words[k:len(words) - WORDS + k]
    rolling = mix(rolling)
    found = []
    for a, b in zip(first_word[:-1], first_word[1:], strict=True):
        if b - a >= WORDS:
            found.append(rolling[a:b - WORDS + 1])
        else:
            short = np.full(int(b > a), b - a, np.uint64)
            for word in words[a:b]:
                short = mix(short * _STEP + word)
            found.append(short)
    return found


def _bucket(shingles: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each shingle, from the upper half of its hash; the lower half tells it from others there."""
    return ((shingles >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)


class Frequencies:
    """How often shingles occur in the corpus, in steps: one bitmap for each of TIERS, in a part for each bucket.

    Only repeated shingles set bits, and each part has room for at least SPARSE times as many.
    A shingle may seem more frequent than it is when it shares a bit; that costs time, never a link.
    """

    def __init__(self, buckets: int, parts: Iterable[tuple[int, int, int, bytes]]):
        """`parts`: bucket, tier, number of slots and bits of each."""
        self._buckets = buckets
        self._slots = np.ones((len(TIERS), buckets), np.uint64)
        self._first = np.zeros((len(TIERS), buckets), np.int64)
        held = [[b"\0"] for _ in TIERS]
        ends = [1] * len(TIERS)
        for bucket, tier, slots, bits in parts:
            self._slots[tier, bucket], self._first[tier, bucket] = slots, ends[tier]
            held[tier].append(bits)
            ends[tier] += len(bits)
        self._bits = [np.frombuffer(b"".join(h), np.uint8) for h in held]

    def tier(self, shingles: np.ndarray) -> np.ndarray:
        """0 for shingles that occur once, up to len(TIERS) for very common ones."""
        bucket, code = _bucket(shingles, self._buckets).astype(np.int64), shingles & LOWER_HALF
        found = np.zeros(len(shingles), np.int8)
        for bits, slots, first in zip(self._bits, self._slots, self._first, strict=True):
            slot = (code % slots[bucket]).astype(np.int64)
            found += ((bits[first[bucket] + (slot >> 3)] >> (slot & 7).astype(np.uint8)) & 1).astype(np.int8)
        return found


def _blocks(shingles: list[np.ndarray], buckets: int) -> pa.RecordBatch:
    """Distinct shingles and their counts, as one pair of packed arrays for each bucket."""
    found = np.concatenate(shingles)
    code, n = np.unique((_bucket(found, buckets) << np.uint64(32)) | (found & LOWER_HALF), return_counts=True)
    n = np.minimum(n, TIERS[-1]).astype(np.uint16)
    bucket, code = (code >> np.uint64(32)).astype(np.int32), code.astype(np.uint32)
    starts = np.flatnonzero(np.diff(bucket, prepend=-1))
    ends = np.append(starts[1:], len(code))
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket[starts]), *(pa.array([x[i:j].tobytes() for i, j in zip(starts, ends, strict=True)], pa.binary())
                                     for x in (code, n))], ["bucket", "codes", "counts"])


def _bitmaps(bucket: int, codes: list[bytes], counts: list[bytes], least_slots: int) -> pa.RecordBatch:
    """One bucket's part of the bitmap of each tier."""
    code = np.frombuffer(b"".join(codes), np.uint32)
    order = np.argsort(code, kind="stable")
    starts = np.flatnonzero(np.diff(code[order].astype(np.int64), prepend=-1))
    n = np.add.reduceat(np.frombuffer(b"".join(counts), np.uint16)[order], starts, dtype=np.int64)
    code, rows = code[order[starts]], []
    for tier, least in enumerate(TIERS):
        often = code[n >= least]
        slots = max(least_slots, SPARSE * len(often))
        bits = np.zeros(slots, np.uint8)
        bits[often % np.uint64(slots)] = 1
        rows.append((bucket, tier, slots, np.packbits(bits, bitorder="little").tobytes()))
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
        zip(*rows, strict=True), (pa.int32(), pa.int32(), pa.int64(), pa.binary()), strict=True)], ["bucket", "tier", "slots", "bits"])


def _frequencies(rows: DataFrame, chosen: Broadcast[KeyFilter] | None = None) -> Frequencies:
    """Count all shingles of the corpus, or of its `chosen` rows, and keep the repeated ones as bitmaps.

    Counts travel in packed blocks, a few bytes a shingle. There are as many buckets as keep one's shingles few,
    so that half a hash is enough to tell them apart however large the corpus is.
    """
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // BUCKET_BYTES + 1
    least_slots = max(TIER_BITS // buckets, 8)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            if chosen is not None:
                batch = batch.filter(pa.array(chosen.value.has(batch.column("key").to_numpy())))
            for first in range(0, batch.num_rows, FEW):  # only these are held as Python's strings
                for _, group in grouped(batch.column(0).slice(first, FEW).to_pylist(), CHUNK_BYTES):
                    held.append(np.concatenate(shingle_hashes(group)))
                    if sum(map(len, held)) >= MOST_CODES:
                        yield _blocks(held, buckets)
                        held = []
        if held:
            yield _blocks(held, buckets)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Blocks arrive in order of their bucket; one bucket is held at a time."""
        blocks = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for bucket, same in groupby(blocks, key=lambda row: row[0]):
            _, codes, counts = zip(*same, strict=True)
            yield _bitmaps(bucket, codes, counts, least_slots)

    blocks = rows.select("text", *(["key"] if chosen is not None else [])).mapInArrow(count, "bucket int, codes binary, counts binary")
    parts = stored(blocks.repartition("bucket").sortWithinPartitions("bucket")
                   .mapInArrow(merge, "bucket int, tier int, slots long, bits binary"), "shingle-bitmaps")
    return Frequencies(buckets, parts.toLocalIterator())


class ShingleSet:
    """A document's distinct shingles and their digest."""

    def __init__(self, hashes: np.ndarray):
        values = np.unique(hashes)
        self.size = len(values)
        self.node = int((values.sum(dtype=np.uint64) ^ np.bitwise_xor.reduce(mix(values))) >> np.uint64(1)) if self.size else 0
        self.values = values

    def rare(self, frequencies: Frequencies) -> tuple[float, np.ndarray]:
        """How common its shingles are, and which of the rarest are repeated."""
        if not self.size:
            return 0.0, np.zeros(0, np.int64)
        tier = frequencies.tier(self.values)
        rarest = np.lexsort((self.values, tier))[:self.size - -(-SIMILAR * self.size // 100) + 1]
        return float(tier.mean()), self.values[rarest[tier[rarest] > 0]].view(np.int64)

    def sketch(self) -> np.ndarray:
        """For each of 2 ** n slots, at least one a shingle, whether an odd number of shingles falls there.

        Two sets differ in at least as many shingles as their sketches in slots.
        """
        slots = max(64, 1 << (self.size - 1).bit_length())
        odd = np.bincount((self.values & np.uint64(slots - 1)).astype(np.int64), minlength=slots) & 1
        return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)


def _documents(rows: DataFrame, frequencies: Frequencies) -> DataFrame:
    """Per row: key, doc_id, node and size of its set; where a rare shingle may be shared, these shingles and a sketch."""
    known = rows.sparkSession.sparkContext.broadcast(frequencies)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch[["key", "doc_id"]].astype({"doc_id": "Int64"})
            for first, group in grouped(batch["text"].tolist(), CHUNK_BYTES):
                out = []
                for hashes in shingle_hashes(group):
                    s = ShingleSet(hashes)
                    typical, shared = s.rare(known.value)
                    some = len(shared) > 0
                    out.append((s.node, s.size, typical, s.sketch() if some else None, shared if some else None))
                yield pd.concat([ids.iloc[first:first + len(group)].reset_index(drop=True),
                                 pd.DataFrame(out, columns=["node", "size", "typical", "sketch", "shared"])], axis=1)

    return rows.mapInPandas(measure, "key long, doc_id long, node long, size int, typical double, "
                                     "sketch array<long>, shared array<long>")


def _sets(rows: DataFrame, chosen: KeyFilter) -> DataFrame:
    """The sets (node, size, shingles) of the chosen rows, and of a few more."""
    known = rows.sparkSession.sparkContext.broadcast(chosen)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"][known.value.has(batch["key"].to_numpy())].tolist()
            for _, group in grouped(texts, CHUNK_BYTES):
                sets = map(ShingleSet, shingle_hashes(group))
                yield pd.DataFrame([(s.node, s.size, s.values.view(np.int64)) for s in sets], columns=["node", "size", "shingles"])

    return rows.select("key", "text").mapInPandas(measure, "node long, size int, shingles array<long>")


def _may_link(size: str, sketch: str, other_size: str, other_sketch: str) -> Column:
    """False only for sets whose sizes or sketches differ more than those of linked ones can.

    Linked sets differ so little in size that one sketch is at most twice as long as the other.
    """
    def folded(one: str, other: str) -> Column:
        half = (F.size(one) / 2).cast("int")
        return F.when(F.size(one) > F.size(other), F.zip_with(F.slice(one, F.lit(1), half), F.slice(one, half + 1, half),
                                                              lambda a, b: a.bitwiseXOR(b))).otherwise(F.col(one))

    apart = F.aggregate(F.zip_with(folded(sketch, other_sketch), folded(other_sketch, sketch), lambda a, b: F.bit_count(a.bitwiseXOR(b))),
                        F.lit(0), lambda total, n: total + n)
    return F.when(100 * F.least(size, other_size) < SIMILAR * F.greatest(size, other_size), False).otherwise(
        (100 + SIMILAR) * apart <= (100 - SIMILAR) * (F.col(size) + F.col(other_size)))


def _sketched(regions: DataFrame, marks: DataFrame) -> DataFrame:
    """The rows of `regions` (pivot, node) whose document may have a link in that region."""
    known = marks.select("node", "size", "sketch")
    centres = known.toDF("pivot", "p_size", "p_sketch")
    members = stored(regions.join(known, "node").join(centres, "pivot").select(
        "pivot", "node", "size", "sketch", _may_link("size", "sketch", "p_size", "p_sketch").alias("near")), "region-sketches")
    sizes = stored(members.groupBy("pivot").agg(F.count("*").alias("n"), F.count_if(~F.col("near")).alias("others"))
                   .where("n > 1 and others > 0").select("pivot", "n"), "region-sizes")
    others = members.where("not near").join(sizes, "pivot")
    beside = members.select(F.col("pivot").alias("region"), F.col("node").alias("o_node"), F.col("size").alias("o_size"),
                            F.col("sketch").alias("o_sketch"))
    found = others.where(F.col("n") <= SKETCHED).join(
        beside, (F.col("pivot") == F.col("region")) & (F.col("node") != F.col("o_node"))
        & _may_link("size", "sketch", "o_size", "o_sketch"), "left_semi")
    kept = [part.select("pivot", "node") for part in (members.where("near"), found, others.where(F.col("n") > SKETCHED))]
    return kept[0].unionByName(kept[1]).unionByName(kept[2])


def _distance(shared: Column, one: Column, other: Column) -> Column:
    return 1 - shared / (one + other - shared)


def _compare_region(region: pd.DataFrame) -> pd.DataFrame:
    """Links between a block of a region and the documents that visit it as pivots.

    The block's shingles are sorted once; a visitor's shared shingles with all
    of its documents are then counted together, in the window of distances
    to the region's own pivot that the triangle inequality allows.
    """
    home, visitors = region[~region["visits"]], region[region["visits"]]
    sizes = home["size"].to_numpy()
    flat = np.concatenate([*home["shingles"], np.zeros(0, np.int64)])
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], np.repeat(np.arange(len(home)), sizes)[order]
    nodes, distance = home["node"].to_numpy(), home["distance"].to_numpy()
    links = []
    for v in visitors.itertuples():
        first, last = np.searchsorted(flat, v.shingles, "left"), np.searchsorted(flat, v.shingles, "right")
        count = last - first
        hits = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        shared = np.bincount(owner[hits], minlength=len(home))
        near = ((100 * shared >= SIMILAR * (sizes + v.size - shared)) & (nodes != v.node)
                & (np.abs(distance - v.distance) <= LIMIT + 1e-9))
        links += [(v.node, n) for n in nodes[near]]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _links(rows: DataFrame, documents: DataFrame) -> DataFrame:
    """Links (`a`, `b`) between different sets, enough of them to connect all that belong together."""
    marks = stored(documents.where("shared is not null").drop("doc_id").dropDuplicates(["node"]), "sketches")
    rare = marks.select("node", "typical", F.explode("shared").alias("shingle"))
    pivots = stored(rare.groupBy("shingle").agg(
        F.max(F.struct("typical", "node")).alias("best"), F.min("node").alias("least"), F.max("node").alias("most"))
        .where("least != most").select("shingle", F.col("best.node").alias("pivot")), "pivots")
    regions = stored(rare.join(pivots, "shingle").where("node != pivot").select("pivot", "node").distinct(), "regions")
    regions = stored(_sketched(regions, marks), "sketched-regions")
    members = regions.select(F.explode(F.array("pivot", "node")).alias("node")).distinct()
    chosen = key_filter(stored(marks.select("node", "key").join(members, "node").select("key"), "chosen-keys"))
    sets = stored(_sets(rows, chosen).dropDuplicates(["node"]), "shingle-sets")
    centres = sets.select(F.col("node").alias("pivot"), F.col("size").alias("p_size"), F.col("shingles").alias("p_shingles"))
    both = F.size(F.array_intersect("shingles", "p_shingles"))
    members = stored(
        regions.join(sets, "node").join(centres, "pivot")
        .select("pivot", "node", "size", "p_size", both.alias("both"))
        .select("pivot", "node", _distance(F.col("both"), F.col("size"), F.col("p_size")).alias("distance"),
                (100 * F.col("both") >= SIMILAR * (F.col("size") + F.col("p_size") - F.col("both"))).alias("linked")),
        "region-members")
    direct = members.where("linked").select(F.col("pivot").alias("a"), F.col("node").alias("b"))

    nearest = members.where("not linked").groupBy("pivot").agg(F.min("distance").alias("nearest"))
    left = stored(members.join(stored(nearest, "region-bounds"), "pivot")
                  .where(~F.col("linked") | (F.col("distance") >= F.col("nearest") - LIMIT - 1e-9)).drop("nearest"), "region-rest")
    blocks = stored(left.groupBy("pivot").agg(F.count("*").alias("n")).where("n > 1")
                    .select("pivot", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")), "region-blocks")
    rest = left.join(blocks, "pivot").join(sets, "node")
    residents = rest.withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int")).withColumn("visits", F.lit(False))
    visitors = (rest.where("not linked").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                .withColumn("visits", F.lit(True)))
    others = residents.unionByName(visitors).groupBy("pivot", "block").applyInPandas(_compare_region, "a long, b long")
    return direct.unionByName(others)


def similar_documents(docs: DataFrame) -> DataFrame:
    """Per row of `docs` (doc_id, text): doc_id, n_shingles and component_id.

    `component_id` is the smallest doc_id reachable by links. Also returned are
    `key`, a hash of the row's id and text, and `first_key`, the key of the
    component's row with the smallest id, for picking one row of each.
    """
    rows = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce("text", F.lit("")).alias("text"))
    first = stored(rows.groupBy(F.xxhash64("text")).agg(F.min("key").alias("key")).select("key"), "first-copies")
    chosen = docs.sparkSession.sparkContext.broadcast(key_filter(first))
    documents = stored(_documents(rows, _frequencies(rows, chosen)), "document-sets")
    roots = components(_links(rows, documents))
    placed = stored(documents.select("key", "doc_id", "node", "size").where("size > 0").join(roots, "node", "left")
                    .select("key", "doc_id", "size", F.coalesce("root", "node").alias("root")), "placed-documents")
    first = stored(placed.groupBy("root").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("first")), "components")
    linked = placed.join(first, "root").select(
        "doc_id", F.col("size").cast("long").alias("n_shingles"), F.col("first.doc_id").alias("component_id"), "key",
        F.col("first.key").alias("first_key"))
    alone = documents.where("size = 0").select("doc_id", F.lit(0).cast("long").alias("n_shingles"),
                                               F.col("doc_id").alias("component_id"), "key", F.col("key").alias("first_key"))
    return linked.unionByName(alone)


def drop_similar_documents(docs: DataFrame) -> DataFrame:
    """One row of `docs`, with all its columns, for each component: the one with the smallest id."""
    kept = stored(similar_documents(docs).where("key = first_key").select("key").distinct(), "kept-documents")
    rows = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.struct("*").alias("doc"))
    return rows.join(kept, "key").dropDuplicates(["key"]).select("doc.*")
