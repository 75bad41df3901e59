from __future__ import annotations

import random
import statistics

import pytest

from daytrail.operators.correlation import pairwise_correlations
from tests.builders import create_df, values


def test_correlations_use_pairwise_complete_rows_and_are_numerically_stable(spark):
    rng = random.Random(8)
    noise = [(rng.random(), rng.random()) for _ in range(200)]
    rows = [
        (1e9 + a, a + b if n % 3 else None, 0.1, a if n < 2 else None)
        for n, (a, b) in enumerate(noise)
    ]
    df = create_df(
        spark, rows, "far double, sparse double, constant double, rare double"
    ).repartition(5)

    stats_by_pair = {
        (a, b): stats
        for a, b, *stats in values(pairwise_correlations(df, df.columns, min_rows=3))
    }
    complete_rows = [row[:2] for row in rows if row[1] is not None]
    assert stats_by_pair.pop(("far", "sparse")) == [
        len(complete_rows),
        pytest.approx(statistics.correlation(*zip(*complete_rows, strict=True))),
    ]
    assert stats_by_pair == {
        ("far", "constant"): [200, None],
        ("far", "rare"): [2, None],
        ("sparse", "constant"): [len(complete_rows), None],
        ("sparse", "rare"): [1, None],
        ("constant", "rare"): [2, None],
    }
