import math
import random

import numpy as np
from pyspark.sql import functions as F

from feedframe.llm.hard_negatives import Summaries, hard_negatives, scores_between

SCHEMA = "vec_id bigint, label int, embedding array<float>, rank string"


def mined_by_trial(rows):
    known = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v, _ in rows
             if None not in (i, label, v) and None not in v and all(map(math.isfinite, v))]
    out = set()
    for anchor, label, vector in known:
        if anchor % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, other, v in known if i != anchor)
        for positive, p, _ in [s for s in scored if s[2] == label][:5]:
            fit = [s for s in scored if s[2] != label and -30 * positive <= -100 * s[0] <= -90 * positive][:10]
            out |= {(anchor, p, rank, n, -positive, -score) for rank, (score, n, _) in enumerate(fit, 1)}
    return out


def made_rows():
    rng = random.Random(3)
    centres = [[rng.gauss(0, 0.3) for _ in range(12)] for _ in range(4)]
    rows = [(i, rng.randrange(3), [x + rng.gauss(0, 0.1) for x in rng.choice(centres)], "clash") for i in range(400)]
    rows += [(i, i % 3, centres[0], None) for i in range(400, 520)]  # equal vectors, so equal scores
    rows += [(600, None, centres[0], None), (610, 1, None, None), (620, 1, [None, 1.0], None), (None, 1, centres[0], None),
             (630, 1, [float("nan")] * 12, None), (640, 2, [float("inf")] * 12, None), (650, 1, [], None), (660, 1, [0.5], None)]
    return rows


def test_negatives_equal_those_found_by_trial(spark):
    rows = made_rows()
    single = [(i, label, v and [None if x is None else float(np.float32(x)) for x in v], r) for i, label, v, r in rows]
    got = hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0).collect()
    assert len(got) > 1000
    assert {tuple(r) for r in got} == mined_by_trial(single) and len(got) == len({tuple(r) for r in got})


def test_repeated_rows_count_once(spark):
    rows = made_rows()[:100]
    once = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    twice = hard_negatives(spark.createDataFrame(rows * 2, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    assert sorted(once) == sorted(twice)


def test_no_rows_give_no_negatives(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0


def test_segment_bounds_never_rule_out_a_score_within_the_limits():
    rng = np.random.default_rng(2)
    smooth = np.floor(np.cumsum(rng.normal(0, 20, (500, 30)), axis=1))
    rows, anchors = Summaries(smooth), Summaries(smooth[:20])
    scores = smooth[:20] @ smooth.T
    low, high = np.quantile(scores, 0.97, axis=1), np.full(20, np.inf)
    live, found = scores_between(anchors, rows, low, high)
    assert set(np.flatnonzero((scores >= low[:, None]).any(axis=0))) <= set(live) and len(live) < 400
    assert (found == scores[:, live]).all()
