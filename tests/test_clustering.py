"""Ward agglomeration against all-pairs merging, and the laws of a k-means answer."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from demandlake.operators.clustering import cluster_profile, kmeans_assignments, size_stddev, ward_cuts


def _brute_ward(values, k):
    """All-pairs Ward merging of single values; ties go to the pair with the lower values."""
    clusters = [[v] for v in sorted(values)]
    while len(clusters) > k:
        best = None
        for i, j in itertools.combinations(range(len(clusters)), 2):
            a, b = clusters[i], clusters[j]
            cost = len(a) * len(b) / (len(a) + len(b)) * (np.mean(a) - np.mean(b)) ** 2
            key = (round(cost, 12), min(a + b), min(a))
            if best is None or key < best[0]:
                best = (key, i, j)
        _, i, j = best
        clusters[i] = clusters[i] + clusters[j]
        del clusters[j]
    return sorted(sorted(c) for c in clusters)


@pytest.mark.parametrize("seed", range(8))
def test_ward_on_value_counts_matches_all_pairs_merging(seed):
    rng = np.random.default_rng(seed)
    values = list(np.round(rng.normal(10, 6, size=40), 0))
    distinct, counts = np.unique(values, return_counts=True)
    for k in (2, 3, 5):
        labels = ward_cuts(distinct.astype(float), counts.astype(float), [k])[k]
        got = sorted(sorted(v for v in values if labels[list(distinct).index(v)] == c) for c in set(labels))
        assert got == _brute_ward(values, k)


def test_kmeans_clusters_are_ordered_disjoint_and_self_consistent(spark):
    rng = np.random.default_rng(3)
    values = np.concatenate([rng.normal(0, 1, 200), rng.normal(10, 1, 150), rng.normal(25, 2, 100)]).round(1)
    distinct, counts = np.unique(values, return_counts=True)
    summary = spark.createDataFrame([(float(v), float(c)) for v, c in zip(distinct, counts)],
                                    "value double, weight double")
    assigned = kmeans_assignments(summary, 3)
    prof = sorted(cluster_profile(assigned).collect(), key=lambda r: r.cluster)
    assert [r.cluster for r in prof] == [1, 2, 3]
    assert sum(r.n for r in prof) == len(values)
    assert all(a.max_value < b.min_value for a, b in zip(prof, prof[1:]))
    centres = [r.mean_value for r in prof]
    for r in assigned.collect():
        own = centres[r.cluster - 1]
        assert all(abs(r.value - own) <= abs(r.value - c) + 1e-9 for c in centres)
    sd = size_stddev(cluster_profile(assigned), 3).first().size_stddev
    assert sd == pytest.approx(float(np.std([r.n for r in prof])))
