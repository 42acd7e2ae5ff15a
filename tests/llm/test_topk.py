import math
import random

import pytest
from pyspark.sql import functions as F

from reelpulse.llm import topk


@pytest.mark.parametrize("wide", [False, True])
def test_equals_scoring_every_pair(spark, wide):
    rng = random.Random(wide)
    rows = [(i, [rng.gauss(0, 0.2) for _ in range(24)] if wide else [rng.choice([-1.0, 0.0, 0.5]) for _ in range(3)])
            for i in range(400)]
    rows += [(1000 + i, [0.25] * 3) for i in range(60)]
    rows += [(2000, None), (2050, [float("nan"), 1.0]), (2100, [None, 1.0]), (2150, []), (2200, [float("inf")]),
             (None, [1.0]), (2250, [0.5])]
    good = {i: [math.floor(256 * x) for x in v] for i, v in rows
            if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    want = []
    for q in (i for i in good if i % 50 == 0):
        scored = sorted((-sum(a * b for a, b in zip(good[q], v)), i) for i, v in good.items() if i != q)[:5]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scored, 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = topk.top_k(df, F.col("vec_id") % 50 == 0, block_rows=64, query_rows=4).collect()
    assert sorted(map(tuple, found)) == sorted(want)


def test_few_and_no_rows(spark):
    df = spark.createDataFrame([(0, [1.0]), (50, [1.0])], "vec_id long, embedding array<float>")
    assert sorted(map(tuple, topk.top_k(df, F.col("vec_id") % 50 == 0).collect())) == [
        (0, 1, 50, 65536), (50, 1, 0, 65536)]
    assert topk.top_k(df.limit(0), F.col("vec_id") % 50 == 0).count() == 0
