"""Near-duplicate vectors against a brute-force comparison."""

from __future__ import annotations

import numpy as np

from telemetra.llm import embedding_pairs
from telemetra.llm.stored import table


def test_vector_links_match_brute_force(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(embedding_pairs, "BLOCK", 40)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 16))
    x = np.concatenate([rng.normal(size=(120, 16)), centres[rng.integers(0, 6, 200)] + rng.normal(0, 0.12, (200, 16))])
    x = np.concatenate([x, x[-20:]]).round(3)
    rows = [(i, [float(v) for v in row], i % 2) for i, row in enumerate(x)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, rows[0][1], None), (904, [None] * 16, 0)]
    path = f"{scratch_dir}/in"
    spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>, label int").write.parquet(f"{path}/v.parquet")
    found = embedding_pairs.similar_vectors(table(spark, path, "v")).orderBy("vec_id").toPandas()

    unit = x / np.linalg.norm(x, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.98) & (np.arange(len(x))[:, None] % 2 == np.arange(len(x)) % 2)
    root = np.arange(len(x))
    for _ in x:
        root = np.where(linked, root, len(x)).min(1)
    assert found["n_links"].tolist() == [*(linked.sum(1) - 1), 0, 0, 0, 0, 0]
    assert found["component_id"].tolist() == [*root, 900, 901, 902, 903, 904]
    assert embedding_pairs.similar_vectors(table(spark, path, "v").limit(0)).count() == 0
