"""Segmentation jobs on the smallest shared tables, checked by their laws and
against a NumPy Lloyd iteration."""

import numpy as np

from kwlens.plans.analysis import CORE_METRICS, keyword_segments, kmeans_from_fixed_start
from kwlens.plans.consolidate import consolidated


def _standardised(spark, base):
    table = consolidated(spark, base).select("keyword", *CORE_METRICS).toPandas().sort_values("keyword")
    x = table[list(CORE_METRICS)].to_numpy(dtype=float)
    sd = x.std(axis=0)
    z = np.where(sd > 0, (x - x.mean(axis=0)) / np.where(sd > 0, sd, 1), 0.0)
    return table["keyword"].tolist(), z


def test_segments_obey_their_laws(spark, data_dir, scratch):
    base = f"{data_dir}/sf0.001"
    keywords, z = _standardised(spark, base)
    labelled = keyword_segments(spark, base, k=4, n_init=3, out_dir=scratch).select("keyword", "cluster").toPandas()
    labels = labelled.set_index("keyword").loc[keywords, "cluster"].to_numpy()
    assert sorted(set(labels)) == [0, 1, 2, 3]
    means = np.array([z[labels == j].mean(axis=0) for j in range(4)])
    d = ((z[:, None, :] - means[None, :, :]) ** 2).sum(-1)
    own = d[np.arange(len(z)), labels]
    assert np.all(own <= d.min(axis=1) * (1 + 1e-9) + 1e-12)
    assert list(means[:, 0]) == sorted(means[:, 0])


def test_fixed_start_matches_numpy_lloyd(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    keywords, z = _standardised(spark, base)
    starts, seen = [], set()
    for row in z:
        key = tuple(row)
        if key not in seen:
            seen.add(key)
            starts.append(row)
        if len(starts) == 4:
            break
    centers = np.array(starts)
    prev = None
    steps = 0
    for _ in range(300):
        steps += 1
        labels = ((z[:, None, :] - centers[None, :, :]) ** 2).sum(-1).argmin(axis=1)
        if prev is not None and np.array_equal(labels, prev):
            break
        centers = np.array([z[labels == j].mean(axis=0) if (labels == j).any() else centers[j] for j in range(4)])
        prev = labels
    got = kmeans_from_fixed_start(spark, base).toPandas().set_index("keyword").loc[keywords]
    assert np.array_equal(got["cluster"].to_numpy(), labels)
    dist = np.sqrt(((z - centers[labels]) ** 2).sum(-1))
    np.testing.assert_allclose(got["distance"].to_numpy(), dist, rtol=1e-9, atol=1e-9)
    assert set(got["n_steps"]) == {steps}
