"""Three-segment fits over the benchmark tables against independently computed figures.

The figures (iterations, first and last cost, cluster sizes) come from a
recursive SQL formulation of the same rules with the same deterministic seeds.
"""

import os

import pytest

from sparkcluster.operators import sampling
from sparkcluster.operators.fit import PointSet
from sparkcluster.plans import views

CASES = [
    ("sf0.001", views.event_user_points, 6, "user_id", 4, 27904.7418, 13968.6477, [6, 2, 7]),
    ("sf0.01", views.event_user_points, 6, "user_id", 9, 95881.6814, 75620.4934, [69, 59, 22]),
    ("sf0.01", views.customer_value_points, 3, "c_custkey", 20, 5.19086413e11, 1.57067509e11, [318, 664, 518]),
    ("sf0.01", views.embedding_points, 64, "vec_id", 2, 1.7705, 0.9733, [171, 154, 175]),
    ("sf0.01", views.line_measure_points, 4, None, 37, 3.60166111e9, 9.99841708e7, [20020, 19875, 20105]),
]


@pytest.mark.parametrize("sf, build, d, id_col, iters, first, last, sizes", CASES)
def test_fit_matches_reference_figures(spark, data_root, sf, build, d, id_col, iters, first, last, sizes):
    base = os.path.join(data_root, sf)
    pts = PointSet(build(spark, base), d, id_col=id_col)
    if id_col:
        init = sampling.first_distinct_vectors(pts.with_features(), 3, id_col)
    else:
        init = sampling.smallest_distinct_vectors(pts.with_features(), 3)
    result = pts.fit(init, 10.0, 100)
    assert result.iterations == iters
    # The figures are quoted to about nine significant digits or four decimals.
    assert result.first_cost == pytest.approx(first, rel=1e-8, abs=5e-5)
    assert result.final_cost == pytest.approx(last, rel=1e-8, abs=5e-5)
    assert result.sizes == sizes
    pts.close()
