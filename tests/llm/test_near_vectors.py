"""Linked vectors against all cosines."""

import numpy as np

from loadcast.llm.near_vectors import near_vectors


def test_links_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 24))
    vectors = np.concatenate([base, base + rng.normal(size=base.shape) * 0.12, base[:9], 3 * base[:5]]).astype(np.float32)
    labels = [k % 60 % 3 for k in range(len(vectors))]
    rows = [(k, v.tolist(), label) for k, (v, label) in enumerate(zip(vectors, labels))]
    odd = [(500, None, 1), (501, [0.0] * 24, 1), (502, [float("nan")] * 24, 1), (503, vectors[0].tolist(), None), (504, [], 1), (505, [None] + [1.0] * 23, 1)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors(df).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & np.equal.outer(labels, labels)
    lowest = np.arange(len(vectors))
    for _ in range(len(vectors)):
        lowest = np.array([lowest[row].min() for row in linked])
    want = {k: (int(linked[k].sum()) - 1, int(lowest[k])) for k in range(len(vectors))}
    assert got == want | {k: (0, k) for k, *_ in odd}
    assert near_vectors(df.limit(0)).count() == 0
