import random

from pyspark.sql import functions as F

from ratingflow.llm.centroids import cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain(vectors, clusters, rounds, scale):
    """The same clustering, vector by vector in whole numbers."""
    points = [(i, [int(scale * x // 1) for x in v]) for i, v in vectors]
    middles = [v for _, v in sorted(points)[:clusters]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(middles))
    for _ in range(rounds):
        groups = {}
        for _, v in points:
            groups.setdefault(nearest(v)[1], []).append(v)
        middles = [[sum(x) // len(x) for x in zip(*groups[n])] if n in groups else c for n, c in enumerate(middles)]
    return sorted((i, *nearest(v)[::-1]) for i, v in points), middles


def test_equals_plain_clustering(spark):
    r = random.Random(3)
    for size, spread in ((5, 0.1), (20, 3.0)):
        middles = [[r.gauss(0, spread) for _ in range(size)] for _ in range(4)]
        good = [(i, [r.choice(range(-8, 8)) / 8 + round(x * 16) / 16 for x in r.choice(middles)]) for i in range(300)]
        good += [(1000 + i, good[0][1]) for i in range(20)]  # many equal vectors, also among the first centroids
        odd = [(-1, None), (-2, []), (-3, [1.0] * (size - 1)), (-4, [None] * size), (-5, [float("nan")] * size),
               (-6, [float("inf")] * size), (-7, [0.0] * (size + 1))]
        table = spark.createDataFrame([(i, v, "clash") for i, v in good + odd], SCHEMA).repartition(3)
        for clusters in (6, 400):
            found, centroids = cluster_vectors(table, F.col("vec_id"), clusters, 3, size)
            expected = plain(good, clusters, 3, 64)
            assert (sorted(map(tuple, found.collect())), centroids) == expected


def test_no_vectors(spark):
    found, centroids = cluster_vectors(spark.createDataFrame([], SCHEMA), F.col("vec_id"))
    assert found.count() == 0 and centroids == []
