"""Shards, hash trees and vector codes against plain versions, on rows with nulls, repeats and ties."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from telemetra.llm import merkle, sharding, vector_codes
from telemetra.llm.stored import table

DOCS = "doc_id long, text string, lang string, source string, n_chars long, shard string, pos int, key string"


@pytest.fixture(scope="module", autouse=True)
def importable_on_workers(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("any"))
    spark.range(1).write.parquet(f"{path}/one.parquet")
    table(spark, path, "one")


def corpus(n: int) -> list[tuple]:
    """A hot source, a null and a lone one, texts of very different lengths, nulls in every column."""
    rng = np.random.default_rng(5)
    sources = [*["hot"] * 6, "b", "ä", None, "c"]
    rows = [(i * 3, "Word " * int(rng.integers(0, 60)), ["en", "de", None][i % 3], sources[rng.integers(10)], i, "x", 1, "k")
            for i in range(n)]
    return [*rows, (1, None, None, "lone", None, None, None, None), (2, "Long " * 900, "en", "hot", 3, "x", 1, "k"),
            (4, "", "en", "b", 0, "x", 1, "k"), (None, "No id", "en", "b", 0, "x", 1, "k"), (5, "Z", "en", "z", 0, "x", 1, "k"),
            (5, "Z", "en", "z", 0, "x", 1, "k")]


@pytest.mark.parametrize("shards", [16, 5])
def test_shards_are_near_equal_and_hold_every_row(spark, scratch_dir, shards):
    rows = corpus(4000)
    sharding.write_shards(spark.createDataFrame(rows, DOCS), f"{scratch_dir}/out", shards, file_bytes=4000)
    found = spark.read.parquet(f"{scratch_dir}/out").toPandas()
    assert Counter(zip(found["doc_id"].fillna(-1), found["text"].fillna("?"))) == Counter(
        (-1 if r[0] is None else r[0], "?" if r[1] is None else r[1]) for r in rows)
    assert set(found.columns) == {"doc_id", "text", "lang", "source", "n_chars", "pos", "key", "shard", "slot"}
    size = found["text"].fillna("").str.encode("utf-8").str.len() + 1
    per = size.groupby(found["shard"]).sum()
    assert len(per) == shards and per.max() - per.min() <= 2 * size.max()
    for _, slots in found.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    # A tree over metadata keeps sources together: far fewer pairs than with random shards.
    assert found.groupby(["shard", "source"]).ngroups < 0.7 * shards * found["source"].nunique()


def test_shards_of_equal_and_of_no_documents(spark, scratch_dir):
    same = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("equal text").alias("text"),
                                    F.lit(None).cast("string").alias("source"), F.lit("en").alias("lang"))
    sharding.write_shards(same, f"{scratch_dir}/same", 16)
    counts = [r["count"] for r in spark.read.parquet(f"{scratch_dir}/same").groupBy("shard").count().collect()]
    assert len(counts) == 16 and max(counts) - min(counts) <= 4
    sharding.write_shards(same.limit(0), f"{scratch_dir}/none", 16)
    assert sharding.read_shards(spark, f"{scratch_dir}/none", "doc_id long, shard int").count() == 0


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(doc_id, text, lang, source, n_chars, *_):
    fields = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)]
    return digest(*fields)


def plain_paths(nodes: list[str]) -> tuple[str, list[list[tuple[int, list[str]]]]]:
    """Root and, per node, its place and run on every level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            first = place // 16 * 16
            paths[i].append((place - first, nodes[first:first + 16]))
        nodes = [digest(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
        at = [place // 16 for place in at]
    return nodes[0], paths


def test_manifest_equals_plain_tree(spark):
    rows = corpus(900)
    docs = spark.createDataFrame(rows, DOCS)
    found = merkle.audit(docs, F.col("doc_id") % 5 == 0, text=F.lower("text")).toPandas()
    by_source = {}
    for r in rows:
        by_source.setdefault(r[3], []).append(r)
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for s in order:
        by_source[s].sort(key=lambda r: (r[0] is not None, r[0] or 0, plain_leaf(*r)))
        trees[s] = plain_paths([plain_leaf(*r) for r in by_source[s]])
    root, source_paths = plain_paths([trees[s][0] for s in order])
    expected = Counter()
    for s, above in zip(order, source_paths, strict=True):
        for r, path in zip(by_source[s], trees[s][1], strict=True):
            path = path + above
            others = [d for at, run in path for d in run[:at] + run[at + 1:]]
            tampered = r[0] is not None and r[0] % 5 == 0
            node = plain_leaf(r[0], r[1].lower() if tampered and r[1] else r[1], *r[2:])
            for at, run in path:
                node = digest(*run[:at], node, *run[at + 1:])
            expected[(-1 if r[0] is None else r[0], plain_leaf(*r), trees[s][0], root, digest(*others), node, node == root)] += 1
    columns = ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert Counter(found[columns].fillna({"doc_id": -1}).itertuples(index=False, name=None)) == expected
    assert 0 < (~found["verified"]).sum() < len(found) / 4
    copied = found[found["version"].notna()]
    assert (copied["version"].map(lambda v: v[-1]) == copied["folded_root"]).all()
    assert merkle.audit(docs.limit(0), F.lit(True), text=F.lower("text")).count() == 0


def plain_codes(ids, vectors):
    """Codes, errors and codebooks by comparing every part with every entry."""
    whole = np.floor(vectors * 4096).astype(np.int64).reshape(len(vectors), 8, -1)
    books = whole[np.argsort(ids, kind="stable")[:16]].transpose(1, 0, 2).copy()
    for step in range(7):
        distance = ((whole[:, :, None] - books[None]) ** 2).sum(-1)
        best = distance.argmin(-1)
        if step == 6:
            return best, distance.min(-1).sum(1), books
        for part in range(8):
            for entry in range(books.shape[1]):
                mine = whole[best[:, part] == entry, part]
                if len(mine):
                    books[part, entry] = mine.sum(0) // len(mine)


@pytest.mark.parametrize("n", [600, 7])
def test_codes_equal_plain_clustering(spark, n):
    rng = np.random.default_rng(3)
    x = rng.normal(0, 0.2, (n, 32)).round(2)
    x[n // 2:] = x[rng.integers(0, n // 2, n - n // 2)]
    ids = rng.permutation(n * 2)[:n]
    rows = [(int(i), v.tolist(), int(i) % 3 or None, "extra") for i, v in zip(ids, x, strict=True)]
    odd = [(-1, None, 1, ""), (-2, [float("nan")] * 32, 1, ""), (-3, [None] * 32, 1, ""), (-4, [float("-inf")] * 32, 1, "")]
    schema = "vec_id long, embedding array<double>, label int, code string"
    found = vector_codes.compress_vectors(spark.createDataFrame(rows + odd, schema)).toPandas().set_index("vec_id")
    best, error, books = plain_codes(ids, x)
    assert len(found) == n
    found = found.loc[ids]
    assert found["code"].tolist() == ["".join(f"{c:02x}" for c in row) for row in best]
    assert found["error"].tolist() == error.tolist()
    group = ids % 3
    assert found["label_error"].tolist() == [error[group == g].sum() for g in group]
    assert set(found["codebooks_sha256"]) == {digest(",".join(map(str, books.ravel())))}


def test_codes_of_no_short_and_huge_vectors(spark):
    schema = "vec_id long, embedding array<float>, label int"
    assert vector_codes.compress_vectors(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, [1e30] * 9, 1), (2, [], 1), (2, [], 1), (3, [0.5], None)]
    found = vector_codes.compress_vectors(spark.createDataFrame(rows, schema)).orderBy("vec_id").collect()
    assert [r.error for r in found] == [0, 0, 0, 0]
