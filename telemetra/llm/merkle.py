"""A tamper-evident manifest of a corpus: a persistent Merkle tree over its documents.

Every document is a leaf. Within a source, leaves are ordered by id, and while
several nodes remain, each run of FAN consecutive ones is hashed into one. The
sources' roots, ordered by source, form the root of the corpus in the same way.

The tree is persistent: a changed leaf yields a new version that copies only
the leaf's ancestors and shares all other nodes. Nodes are handled in
aligned blocks of BLOCK, a group each: the first pass hashes blocks upwards
until one node is left, the second hands every block the path above it, and
versions continue along that path. So no task holds more than a block,
and a source with a third of all documents spreads over many.

Digests are SHA-256 as lower-case hexadecimal text. Null values are allowed in
every column; a null source comes first. Of rows repeated with one id, the
smaller digest comes first. An empty table gives an empty result.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.llm.ranks import ranked
from telemetra.llm.stored import stored

FAN = 16
HEIGHT = 2
BLOCK = FAN ** HEIGHT
DIGEST = 64
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
NODES = "key string, pos long, count long, digest string"
PATH = "path array<struct<at: int, others: string>>"


def hashed(*parts: str) -> str:
    """SHA-256 of the parts, one after the other."""
    return sha256("".join(parts).encode()).hexdigest()


def leaf_digest(**changed: Column) -> Column:
    """A document's digest, from the length and text of each field; `changed` replaces fields."""
    fields = [changed.get(f, F.col(f)).cast("string") for f in FIELDS]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(f).cast("string"), F.lit(":"), f), F.lit("-"))
                             for f in fields)), 256)


def height(count: int) -> int:
    """Levels above `count` nodes."""
    levels = 0
    while count > 1:
        count, levels = -(-count // FAN), levels + 1
    return levels


class Block:
    """The nodes of one aligned block, from its lowest level to its top."""

    def __init__(self, digests: list[str], count: int):
        self.levels = [digests]
        for _ in range(min(HEIGHT, height(count))):
            below = self.levels[-1]
            self.levels.append([hashed(*below[i:i + FAN]) for i in range(0, len(below), FAN)])

    @property
    def top(self) -> str:
        return self.levels[-1][0]

    def path(self, place: int) -> list[tuple[int, str]]:
        """Per level, a node's place in its run and the run's other digests."""
        steps = []
        for level in self.levels[:-1]:
            first, at = place - place % FAN, place % FAN
            steps.append((at, "".join(level[first:place] + level[place + 1:first + FAN])))
            place //= FAN
        return steps


def version(leaf: str, path: list[tuple[int, str]]) -> list[str]:
    """The nodes that a version with this leaf copies, from the leaf to the root; all others stay shared."""
    copies = [leaf]
    for at, others in path:
        copies.append(hashed(others[:DIGEST * at], copies[-1], others[DIGEST * at:]))
    return copies


def _block(column: str = "pos") -> Column:
    return F.floor(F.col(column) / BLOCK).cast("long")


def _tops(nodes: DataFrame) -> DataFrame:
    """The nodes HEIGHT levels further up, one for each block of `nodes`."""
    def top(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("pos")
        first = block.iloc[0]
        return pd.DataFrame({"key": [first["key"]], "pos": [first["pos"] // BLOCK], "count": [-(-first["count"] // BLOCK)],
                             "digest": [Block(block["digest"].tolist(), first["count"]).top]})

    return nodes.select("key", "pos", "count", "digest").groupBy("key", _block().alias("block")).applyInPandas(top, NODES)


def _paths(nodes: DataFrame, most: int) -> DataFrame:
    """Per node (key, pos): the path to its key's root, and `root`; no key has more than `most` nodes."""
    if most <= 1:
        return nodes.select("key", "pos", F.expr(f"cast(array() as {PATH.removeprefix('path ')})").alias("path"),
                            F.col("digest").alias("root"))
    upper = _paths(stored(_tops(nodes), "tree-nodes"), -(-most // BLOCK))

    def extend(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block, above = block.sort_values("pos"), above.iloc[0]
        tree, rest = Block(block["digest"].tolist(), block["count"].iloc[0]), [(s["at"], s["others"]) for s in above["path"]]
        return pd.DataFrame({"key": block["key"], "pos": block["pos"], "path": [tree.path(i) + rest for i in range(len(block))],
                             "root": above["root"]})

    return (nodes.groupBy("key", _block().alias("block")).cogroup(upper.groupBy("key", F.col("pos").alias("block")))
            .applyInPandas(extend, f"key string, pos long, {PATH}, root string"))


def _most(nodes: DataFrame) -> int:
    return nodes.agg(F.max("count")).first()[0] or 0


def audit(docs: DataFrame, tampered: Column, **changed: Column) -> DataFrame:
    """Check documents against the manifest of `docs`: one row each.

    Where `tampered` holds, the document found has the fields `changed` instead
    of the original's. Returns doc_id, leaf, subroot (its source's root), root,
    proof_sha256 (digest of all siblings on the way to the root), folded_root
    (from the document found and those siblings), verified (whether it equals
    the root), and `version`, the nodes copied for a tampered leaf.
    """
    key = F.coalesce(F.concat(F.lit("s"), F.col("source")), F.lit("n"))
    # Stored before they are ranked, since sorting by range reads its input twice.
    digests = stored(docs.select(key.alias("key"), F.col("doc_id").cast("long").alias("doc_id"), leaf_digest().alias("digest"),
                                 F.when(tampered, leaf_digest(**changed)).alias("found")), "digests")
    leaves = stored(ranked(digests, "key", [F.col("doc_id"), F.col("digest")]), "leaves")
    blocks = stored(_paths(stored(_tops(leaves), "tree-nodes"), -(-_most(leaves) // BLOCK)), "block-paths")

    subroots = blocks.where("pos = 0").select(F.lit("").alias("key"), F.col("key").alias("source"), F.col("root").alias("digest"))
    sources = stored(ranked(subroots, "key", [F.col("source")]), "subroots")
    upper = sources.select("pos", "source").join(_paths(sources.drop("source"), _most(sources)), "pos").select(
        F.col("source").alias("key"), F.col("path").alias("source_path"), F.col("root").alias("whole"))
    above = blocks.join(stored(upper, "source-paths"), "key").select(
        "key", "pos", F.concat("path", "source_path").alias("path"), F.col("root").alias("subroot"), F.col("whole").alias("root"))

    def check(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block, above = block.sort_values("pos"), above.iloc[0]
        tree, rest = Block(block["digest"].tolist(), block["count"].iloc[0]), [(s["at"], s["others"]) for s in above["path"]]
        rest_others = "".join(others for _, others in rest)
        rows = []
        for i, (leaf, found) in enumerate(zip(block["digest"], block["found"], strict=True)):
            path = tree.path(i)
            copies = version(found or leaf, path + rest)
            rows.append((hashed(*(others for _, others in path), rest_others), copies[-1], copies[-1] == above["root"],
                         copies if found else None))
        out = pd.DataFrame(rows, columns=["proof_sha256", "folded_root", "verified", "version"])
        return out.assign(doc_id=block["doc_id"].astype("Int64").to_numpy(), leaf=block["digest"].to_numpy(),
                          subroot=above["subroot"], root=above["root"])

    return (leaves.groupBy("key", _block().alias("block")).cogroup(above.groupBy("key", F.col("pos").alias("block")))
            .applyInPandas(check, "doc_id long, leaf string, subroot string, root string, proof_sha256 string, "
                                  "folded_root string, verified boolean, version array<string>"))
