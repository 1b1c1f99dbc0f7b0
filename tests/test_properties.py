"""Properties over generated inputs: partition-independent results, bounded
scores, histogram totals."""

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kwlens.operators.explore import histogram
from kwlens.operators.features import minmax_scale
from kwlens.operators.stats import column_quantiles

values = st.lists(
    st.one_of(st.none(), st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), st.sampled_from([0.0, 1.0, 10.0])),
    min_size=1,
    max_size=60,
)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, xs, parts):
    df = spark.createDataFrame([(f"k{i:03d}", x) for i, x in enumerate(xs)], "keyword string, x double")
    return df.repartition(parts)


@SETTINGS
@given(xs=values, parts=st.integers(min_value=1, max_value=5), bins=st.integers(min_value=1, max_value=12))
def test_histogram_counts_total_non_null(spark, xs, parts, bins):
    df = _frame(spark, xs, parts)
    rows = histogram(df, ["x"], bins).collect()
    present = [x for x in xs if x is not None]
    assert sum(r["count"] for r in rows) == len(present)
    if present:
        assert len(rows) == bins


@SETTINGS
@given(xs=values, parts=st.integers(min_value=1, max_value=5))
def test_quantiles_independent_of_partitioning(spark, xs, parts):
    got = column_quantiles(_frame(spark, xs, parts), ["x"], [0.25, 0.5, 0.9])["x"]
    present = [x for x in xs if x is not None]
    if not present:
        assert got == [None, None, None]
    else:
        np.testing.assert_allclose(got, np.quantile(present, [0.25, 0.5, 0.9]), rtol=1e-9, atol=1e-9)


@SETTINGS
@given(xs=values, parts=st.integers(min_value=1, max_value=5))
def test_scaled_values_in_unit_interval(spark, xs, parts):
    scaled = [r["x"] for r in minmax_scale(_frame(spark, xs, parts), ["x"]).collect()]
    assert all(v is None or 0.0 <= v <= 1.0 for v in scaled)
    assert sum(v is None for v in scaled) == sum(x is None for x in xs)
