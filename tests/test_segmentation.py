"""Segments from a stored model and from planner files, checked by recomputing them in NumPy."""

import numpy as np
import pytest
from kwlens.plans.analysis import CORE_METRICS, cluster_quality, keyword_segment_quality


def test_quality_of_equal_points(spark):
    df = spark.createDataFrame([(0.0, 0), (-0.0, 0), (0.0, 1), (3.0, 1), (3.0, 2)], "x double, c int")
    found = cluster_quality(df, ["x"], "c").first()
    # By hand: 1/1 for the first two is 0 against 1.5, the singleton counts 0.
    terms = [1.0, 1.0, (0 - 3) / 3, (0 - 3) / 3, 0.0]
    assert found.silhouette == pytest.approx(sum(terms) / 5)
