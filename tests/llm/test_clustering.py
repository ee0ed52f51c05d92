"""Clusters against a plain version in Python's own integers, on small made-up vectors."""

import hashlib
import random

from pyspark.sql import functions as F

from cerrado.llm import clustering


def _plain(vectors, k, rounds):
    def nearest(x):
        return min((sum((a - b) ** 2 for a, b in zip(x, c, strict=True)), i) for i, c in enumerate(centroids))

    order = sorted(vectors, key=lambda v: hashlib.sha256(str(v[0]).encode()).hexdigest())
    centroids = [x for _, x in order[:k]]
    for _ in range(rounds):
        groups = [[] for _ in centroids]
        for _, x in vectors:
            groups[nearest(x)[1]].append(x)
        centroids = [[sum(d) // len(g) for d in zip(*g, strict=True)] if g else c for g, c in zip(groups, centroids, strict=True)]
    return {i: (nearest(x)[1], nearest(x)[0], ",".join(map(str, centroids[nearest(x)[1]]))) for i, x in vectors}


def test_clusters_equal_the_plain_version(spark):
    made = random.Random(5)
    # Entries are halves and repeat often, so distances tie and some clusters stay empty.
    vectors = [(i, [made.choice([-1.0, -0.5, 0.0, 0.5, 2000.0 if i % 40 == 0 else 1.0]) for _ in range(3)]) for i in range(300)]
    odd = [(900, None), (901, []), (902, [1.0, 2.0]), (903, [1.0, None, 0.0]), (904, [float("nan"), 0.0, 0.0]),
           (905, [float("inf"), 0.0, 0.0]), (906, [1e30, 0.0, 0.0])]
    rows = spark.createDataFrame([(*v, "clash") for v in vectors + odd], "vec_id long, embedding array<float>, cluster string").repartition(5)
    found = clustering.cluster_vectors(rows, k=7, dims=3, factor=2, rounds=4).collect()
    expected = _plain([(i, [int(2 * a) for a in x]) for i, x in vectors], 7, 4)
    assert {r.vec_id: (r.cluster, r.distance, r.centroid) for r in found} == expected
    assert {r.inertia for r in found} == {sum(d for _, d, _ in expected.values())}
    for cluster in {c for c, _, _ in expected.values()}:
        assert {r.cluster_inertia for r in found if r.cluster == cluster} == {sum(d for c, d, _ in expected.values() if c == cluster)}


def test_few_repeated_and_no_vectors(spark):
    rows = spark.createDataFrame([(1, [1.0]), (1, [1.0]), (None, [3.0])], "vec_id long, embedding array<double>")
    found = clustering.cluster_vectors(rows, k=8, dims=1, factor=1).collect()
    # The repeated row gives two equal centroids, and the smaller number takes both.
    assert sorted((r.vec_id or 0, r.cluster, r.distance) for r in found) == [(0, 2, 0), (1, 0, 0), (1, 0, 0)]
    assert clustering.cluster_vectors(rows.limit(0), dims=1).count() == 0
    assert clustering.cluster_vectors(rows.where(F.size("embedding") > 5), dims=1).count() == 0
