"""Exact near-duplicate search among embeddings with cover trees.

Vectors of one label are scaled to length 1, where a cosine of at least `c` is a
distance of at most sqrt(2 - 2c). They are spread over leaves around
centres drawn from the data. Two leaves have to meet only if their
centres are no further apart than their covering radii and that distance. Where two
leaves meet, each gets a cover tree: nested nodes whose radii halve from level to
level. Both trees are walked together: a pair of nodes too far apart
for any link is dropped, a pair so close that all its vectors are linked is
counted whole, and only the others are opened or finally compared in
double precision.

Equal vectors are one node with a count. Links are counted, not listed: every meeting
gives the number of links per vector and a spanning forest of them.

Null labels and vectors that are null, zero or hold null or non-finite components link with
nothing; so do vectors of different lengths. At most MOST_CENTRES centres are used and sent to the tasks;
leaves beyond BLOCK vectors are divided, so no task grows with the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.llm.components import components
from telemetra.llm.stored import stored

BLOCK = 2048
MOST_CENTRES = 1024
FANOUT = 32
SMALL = 64
SLACK = 1e-9


@dataclass
class Node:
    """A cover-tree node: its vectors' positions, centre, covering radius and the nodes it opens into."""
    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


def _distances(x: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(((x - centre) ** 2).sum(1))


def cover_tree(x: np.ndarray, rows: np.ndarray, least_radius: float) -> Node:
    """Nodes nest until they are small or tight; each child covers half its parent's radius.

    Vectors that stay apart from all of a node's first FANOUT children remain together as one
    closed node, whose own radius keeps the bounds right.
    """
    distance = _distances(x[rows], x[rows[0]])
    node = Node(rows, x[rows[0]], float(distance.max()))
    if len(rows) <= SMALL or node.radius <= least_radius:
        return node
    left = rows
    for _ in range(FANOUT):
        near = _distances(x[left], x[left[0]]) <= node.radius / 2
        node.children.append(cover_tree(x, left[near], least_radius))
        left = left[~near]
        if not len(left):
            return node
    node.children.append(Node(left, x[left[0]], float(_distances(x[left], x[left[0]]).max())))
    return node


def _forest(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """Smallest position reachable from each position by the links (a, b)."""
    label = np.arange(size)
    while True:
        least = np.minimum(label[a], label[b])
        after = label.copy()
        np.minimum.at(after, a, least)
        np.minimum.at(after, b, least)
        after = after[after]
        if (after == label).all():
            return label
        label = after


def dual_traversal(x: np.ndarray, copies: np.ndarray, one: Node, other: Node, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of every vector between two trees (or within one): their number, and a root that they connect it to."""
    limit = np.sqrt(2 - 2 * cosine)
    links, left, right = np.zeros(len(x), np.int64), [], []
    waiting = [(one, other)]
    while waiting:
        a, b = waiting.pop()
        apart = float(np.sqrt(((a.centre - b.centre) ** 2).sum()))
        if apart - a.radius - b.radius > limit + SLACK:
            continue
        if apart + a.radius + b.radius < limit - SLACK:
            links[a.rows] += copies[b.rows].sum()
            if a is b:
                links[a.rows] -= copies[a.rows]
            else:
                links[b.rows] += copies[a.rows].sum()
            left += [a.rows, b.rows]
            right += [np.full(len(a.rows), a.rows[0]), np.full(len(b.rows), a.rows[0])]
        elif a is b and a.children:
            waiting += [(c, d) for i, c in enumerate(a.children) for d in a.children[i:]]
        elif a.children and (a.radius >= b.radius or not b.children):
            waiting += [(c, b) for c in a.children]
        elif b.children:
            waiting += [(a, c) for c in b.children]
        else:
            linked = x[a.rows] @ x[b.rows].T >= cosine
            if a is b:
                np.fill_diagonal(linked, False)
            else:
                links[b.rows] += copies[a.rows] @ linked
            links[a.rows] += linked @ copies[b.rows]
            i, j = np.nonzero(linked)
            left.append(a.rows[i])
            right.append(b.rows[j])
    none = [np.zeros(0, np.int64)]
    return links, _forest(np.concatenate(left + none), np.concatenate(right + none), len(x))


def _meet(cosine: float):
    def meet(group: pd.DataFrame) -> pd.DataFrame:
        x = np.stack(group["unit"].to_numpy())
        first, second = (np.flatnonzero(group["side"] == s) for s in (0, 1))
        tight = np.sqrt(2 - 2 * cosine) / 4
        one = cover_tree(x, first, tight)
        other = cover_tree(x, second, tight) if len(second) else one
        links, root = dual_traversal(x, group["copies"].to_numpy(), one, other, cosine)
        found = np.flatnonzero(links)
        node = group["node"].to_numpy()
        return pd.DataFrame({"node": node[found], "links": links[found], "root": node[root[found]]})
    return meet


def _placed(classes: DataFrame, centres: pd.DataFrame) -> DataFrame:
    """`classes` with the scaled vector, its leaf (nearest centre of its label, -1 without one) and distance to it."""
    by_label = {key: (group.index.to_numpy(), np.stack(group["embedding"].to_numpy()).astype(float))
                for key, group in centres.groupby(["label", "length"])}
    by_label = {key: (at, x / np.linalg.norm(x, axis=1)[:, None]) for key, (at, x) in by_label.items()}

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, group in batch.groupby(["label", "length"]):
                x = np.stack(group["embedding"].to_numpy()).astype(float)
                x /= np.abs(x).max(1)[:, None]
                x /= np.linalg.norm(x, axis=1)[:, None]
                leaf, distance = np.full(len(x), -1), np.full(len(x), 2.0)
                if key in by_label:
                    at, c = by_label[key]
                    nearest = (x @ c.T).argmax(1)
                    leaf, distance = at[nearest], np.sqrt(((x - c[nearest]) ** 2).sum(1))
                yield pd.DataFrame({"node": group["node"].array, "copies": group["copies"].array, "label": group["label"].array,
                                    "length": group["length"].array, "unit": list(x), "leaf": leaf, "distance": distance})

    return classes.mapInPandas(place, "node long, copies long, label long, length int, unit array<double>, leaf int, distance double")


def _leaf_pairs(placed: DataFrame, centres: pd.DataFrame, cosine: float) -> DataFrame:
    """Pairs of different leaves of one label that may hold links, by their covering radii."""
    radius = placed.where("leaf >= 0").groupBy("leaf").agg(F.max("distance")).toPandas().set_index("leaf").iloc[:, 0]
    limit, pairs = np.sqrt(2 - 2 * cosine) + SLACK, []
    for _, group in centres.loc[radius.index].groupby(["label", "length"]):
        x = np.stack(group["embedding"].to_numpy()).astype(float)
        x /= np.linalg.norm(x, axis=1)[:, None]
        r, at = radius[group.index].to_numpy(), group.index.to_numpy()
        for i in range(len(x) - 1):
            near = np.flatnonzero(_distances(x[i + 1:], x[i]) - r[i] - r[i + 1:] <= limit) + i + 1
            pairs += [(int(at[i]), int(at[j])) for j in near]
    return placed.sparkSession.createDataFrame(pairs, "one int, other int")


def _meetings(placed: DataFrame, pairs: DataFrame) -> DataFrame:
    """Which blocks of leaves meet: (label, length, leaf, block, blocks, meeting, side)."""
    leaves = stored(placed.groupBy("label", "length", "leaf").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")),
                    "leaves")
    own = leaves.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("i")).select(
        "*", F.explode(F.expr("sequence(i, blocks - 1)")).alias("j"))
    sides = F.expr("if(i = j, array(struct(0 as side, i as block)), array(struct(0 as side, i as block), struct(1 as side, j as block)))")
    within = own.select("*", F.xxhash64("label", "length", "leaf", "leaf", "i", "j").alias("meeting"), F.explode(sides).alias("s")).select(
        "label", "length", "leaf", "blocks", "meeting", "s.*")
    one = leaves.select("label", "length", F.col("leaf").alias("one"), F.explode(F.expr("sequence(0, blocks - 1)")).alias("i"),
                        F.col("blocks").alias("one_blocks"))
    other = leaves.select(F.col("leaf").alias("other"), F.explode(F.expr("sequence(0, blocks - 1)")).alias("j"),
                          F.col("blocks").alias("other_blocks")).where("other >= 0")
    across = pairs.join(one, "one").join(other, "other").select(
        "label", "length", F.xxhash64("label", "length", "one", "other", "i", "j").alias("meeting"),
        F.explode(F.expr("array(struct(one as leaf, one_blocks as blocks, 0 as side, i as block), "
                         "struct(other as leaf, other_blocks as blocks, 1 as side, j as block))")).alias("s"))
    return within.unionByName(across.select("label", "length", "meeting", "s.*"))


def similar_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Per row of `vectors` (vec_id, embedding, label): vec_id, n_links, component_id and kept."""
    usable = (F.col("label").isNotNull() & F.col("embedding").isNotNull()
              & F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
              & F.exists("embedding", lambda v: v != 0))
    rows = vectors.select("vec_id", "embedding", F.col("label").cast("long").alias("label"))
    rows = rows.select("*", F.coalesce(usable, F.lit(False)).alias("usable"),
                       F.xxhash64("label", "embedding").alias("node"))
    classes = stored(rows.where("usable").groupBy("node").agg(
        F.count("*").alias("copies"), F.first("label").alias("label"), F.first("embedding").alias("embedding"))
        .withColumn("length", F.size("embedding")), "vector-classes")
    wanted = min(MOST_CENTRES, classes.count() // BLOCK)
    centres = classes.orderBy("node").limit(wanted).select("label", "length", "embedding").toPandas()
    placed = stored(_placed(classes, centres), "placed-vectors")
    meetings = stored(_meetings(placed, _leaf_pairs(placed, centres, cosine)), "meetings")
    keys = ["label", "length", "leaf", "block"]
    ready = (placed.join(meetings.select("label", "length", "leaf", "blocks").distinct(), ["label", "length", "leaf"])
             .withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int")).drop("blocks", "distance"))
    found = stored(ready.join(meetings.drop("blocks"), keys).groupBy("meeting").applyInPandas(
        _meet(cosine), "node long, links long, root long"), "vector-links")
    roots = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    linked = stored(classes.select("node", "copies").join(counts, "node", "left").join(roots, "node", "left")
                    .select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                            F.coalesce("root", "node").alias("root")), "class-links")
    placed_rows = stored(rows.where("usable").select("vec_id", "node").join(linked, "node"), "linked-vectors")
    first = stored(placed_rows.groupBy("root").agg(F.min("vec_id").alias("component_id")), "vector-components")
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return (placed_rows.join(first, "root").select("vec_id", "n_links", "component_id").unionByName(alone)
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
