"""Shards of nearly equal size by a k-d tree over the documents' metadata.

The corpus starts as one node. A node that has to yield several shards is
split along its widest metadata dimension, at the value that gives each side
the bytes its shards need (the weighted median, when both sides yield
equally many). Documents that lie close together in source, language and length
therefore tend to share a shard, and a reader who wants one source opens few.

A source may hold a third of all documents, so a split can fall within one
value; a hash of the document then decides. Split points come from
histograms that Spark adds up over all documents and that are refined around
the wanted point until what is left is at most TOLERANCE of a shard.

Size: UTF-8 bytes of the text plus 1, so that empty documents count too. A null
text has no bytes; null metadata come before all others. Rows repeated with the
same id and text lie in the same shard. An empty table gives no shards. Columns
named `shard` or `slot` are replaced.
"""

from __future__ import annotations

from dataclasses import dataclass
from os.path import commonprefix

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetra.llm.stored import stored

DIMENSIONS = ("source", "lang", "length")
TOLERANCE = 0.001
BINS = 1024
FILE_BYTES = 1 << 27


@dataclass
class Node:
    """A part of the corpus that yields `shards` shards, the first of them numbered `first`."""
    first: int
    shards: int
    dimension: str | None = None
    value: float = 0.0
    tie: float = 0.0
    left: Node | None = None
    right: Node | None = None

    def choose(self, leaf) -> Column:
        """`leaf(node)` of the undivided node in which a row lies."""
        if self.left is None:
            return leaf(self)
        before = (F.col(self.dimension) < self.value) | ((F.col(self.dimension) == self.value) & (F.col("tie") < self.tie))
        return F.when(before, self.left.choose(leaf)).otherwise(self.right.choose(leaf))


def text_size(text: Column) -> Column:
    """UTF-8 bytes of a text (null: none) plus 1."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def _text_place(name: str, shared: int) -> Column:
    """Six bytes of a text behind the `shared` ones that all rows have, as a number in the texts' order; null: -1."""
    digits = F.rpad(F.hex(F.substring(F.encode(F.col(name), "UTF-8"), shared + 1, 6)), 12, "0")
    return F.coalesce(F.conv(digits, 16, 10).cast("double"), F.lit(-1.0))


def _places(docs: DataFrame) -> dict[str, Column]:
    """Every dimension as a number, and `tie`, a hash that parts documents with equal metadata."""
    ends = docs.agg(*(f(c).alias(f"{f.__name__}_{c}") for c in ("source", "lang") for f in (F.min, F.max))).first()
    shared = {c: len(commonprefix([(ends[f"min_{c}"] or "").encode(), (ends[f"max_{c}"] or "").encode()]))
              if ends[f"min_{c}"] != ends[f"max_{c}"] else 0 for c in ("source", "lang")}
    return {"source": _text_place("source", shared["source"]), "lang": _text_place("lang", shared["lang"]),
            "length": F.log2(text_size(F.col("text"))),
            "tie": F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11).cast("double")}


class _Search:
    """Looks for the point that splits one node, in ever finer histograms."""

    def __init__(self, node: Node, bytes_: int, dimension: str, least: float, most: float):
        self.node, self.by, self.least, self.most = node, dimension, least, most
        node.dimension = dimension
        self.wanted = bytes_ * (node.shards // 2) / node.shards
        self.enough = TOLERANCE * bytes_ / node.shards
        self.done = False

    def within(self) -> Column:
        """Rows of the node among which the point still lies."""
        inside = F.col(self.by).between(self.least, self.most)
        return inside if self.by != "tie" else inside & (F.col(self.node.dimension) == self.node.value)

    def bin(self) -> Column:
        width = max(self.most - self.least, 1e-300)
        return F.least(F.floor((F.col(self.by) - self.least) / width * BINS), F.lit(BINS - 1)).cast("int")

    def refine(self, bins: list) -> None:
        """Narrow the search to the bin that holds the wanted point, or settle it at the bin's nearer edge."""
        before = np.cumsum([0, *(b.bytes for b in bins)])
        at = min(int(np.searchsorted(before, self.wanted, "right")) - 1, len(bins) - 1)
        found = bins[at]
        self.wanted -= before[at]
        if found.least < found.most and found.bytes > self.enough:
            self.least, self.most = found.least, found.most
        elif self.by != "tie" and found.bytes > self.enough:
            self.node.value, self.by, self.least, self.most = found.least, "tie", 0.0, float(1 << 53)
        else:
            past = 2 * self.wanted > found.bytes
            edge = np.nextafter(found.most, np.inf) if past else found.least
            if self.by == "tie":
                self.node.tie = float(edge)
            else:
                self.node.value = float(edge)
            self.done = True


def shard_tree(places: DataFrame, shards: int) -> Node:
    """The k-d tree that divides rows (DIMENSIONS, `tie`, `size`) into `shards` parts of nearly equal size.

    All nodes of a depth are searched together: a few scans each, from which
    Spark's driver receives at most BINS rows for each node.
    """
    root, level, whole = Node(0, shards), [], None
    level = [root]
    while level := [n for n in level if n.shards > 1]:
        wanted = {n.first: n for n in level}
        rows = places.withColumn("node", root.choose(lambda n: F.lit(n.first if n.first in wanted and n.shards > 1 else None).cast("int")))
        extents = rows.where("node is not null").groupBy("node").agg(
            F.sum("size").alias("bytes"), *(f(d).alias(f"{f.__name__}_{d}") for d in DIMENSIONS for f in (F.min, F.max))).collect()
        searches = {}
        for e in extents:
            widths = {d: e[f"max_{d}"] - e[f"min_{d}"] for d in DIMENSIONS}
            whole = whole or {d: w or 1.0 for d, w in widths.items()}
            widest = max(DIMENSIONS, key=lambda d: widths[d] / whole[d])
            searches[e.node] = _Search(wanted[e.node], e.bytes, widest, e[f"min_{widest}"], e[f"max_{widest}"])
        while active := {k: s for k, s in searches.items() if not s.done}:
            bin_, column = F.lit(None).cast("int"), F.lit(None).cast("double")
            for k, s in active.items():
                here = (F.col("node") == k) & s.within()
                bin_, column = F.when(here, s.bin()).otherwise(bin_), F.when(here, F.col(s.by)).otherwise(column)
            bins: dict[int, list] = {k: [] for k in active}
            for b in (rows.select("node", "size", bin_.alias("bin"), column.alias("x")).where("bin is not null")
                      .groupBy("node", "bin").agg(F.sum("size").alias("bytes"), F.min("x").alias("least"), F.max("x").alias("most"))
                      .orderBy("node", "bin").collect()):
                bins[b.node].append(b)
            for k, s in active.items():
                s.refine(bins[k])
        for n in level:
            half = n.shards // 2
            n.left, n.right = Node(n.first, half), Node(n.first + half, n.shards - half)
            n.dimension = n.dimension or DIMENSIONS[0]
        level = [child for n in level for child in (n.left, n.right)]
    return root


def write_shards(docs: DataFrame, folder: str, shards: int = 16, file_bytes: int = FILE_BYTES) -> None:
    """Write `docs` into `folder`, one subfolder for each shard, with `slot`, a row's place within its shard.

    Needs columns doc_id, text, source and lang and keeps all others. Slots
    count from 0 without gaps, in the order of a hash, so reading a shard by slot
    reads it shuffled. Texts are shuffled once; the tree is built from a narrow
    copy of the metadata.
    """
    places = _places(docs)
    narrow = stored(docs.select(*(c.alias(n) for n, c in places.items()), text_size(F.col("text")).alias("size")), "document-places")
    tree = shard_tree(narrow, shards)
    shard = tree.choose(lambda n: F.lit(n.first))
    most = narrow.agg(F.sum("size")).first()[0] or 0
    files = max(1, -(-most // (shards * file_bytes)))
    file = F.pmod(F.col("tie").cast("long"), F.lit(files)).cast("int")
    earlier = Window.partitionBy("shard").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(narrow.groupBy(shard.alias("shard"), file.alias("file")).agg(F.count("*").alias("n"))
                    .select("shard", "file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start")), "file-starts")

    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    rows = (docs.select(F.struct(*kept).alias("doc"), *(c.alias(n) for n, c in places.items()))
            .select("doc", "tie", shard.alias("shard"), file.alias("file")))
    place = F.row_number().over(Window.partitionBy("shard", "file").orderBy("tie", "doc.doc_id"))
    (rows.withColumn("place", place).join(starts, ["shard", "file"])
     .select("doc.*", (F.col("start") + F.col("place") - 1).alias("slot"), "shard")
     .write.partitionBy("shard").parquet(folder))


def read_shards(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The rows of a folder that `write_shards` filled; `schema` names the columns wanted."""
    return spark.read.schema(schema).parquet(folder)
