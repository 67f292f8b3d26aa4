"""Hard negatives against a full ranking of small made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from vecrec.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, anchor_id string"  # the last one clashes with the result


def _plain(rows, chosen, positives=5, negatives=5):
    ids = sorted(rows)
    out = set()
    for a in filter(chosen, ids):
        label, values = rows[a]
        score = {i: int(values @ rows[i][1]) for i in ids if i != a}
        ranked = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in ranked if rows[i][0] == label][:positives]:
            fits = [i for i in ranked if rows[i][0] != label and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            out |= {(a, p, k + 1, i, score[p], score[i]) for k, i in enumerate(fits[:negatives])}
    return out


@pytest.mark.parametrize("tile", [8192, 20])
def test_equals_a_full_ranking(spark, monkeypatch, tile):
    monkeypatch.setattr("vecrec.llm.hard_negatives.TILE", tile)
    monkeypatch.setattr("vecrec.llm.hard_negatives.SCORES", 100)
    rng = np.random.default_rng(4)
    # Coarse made-up values, so that many scores are equal.
    values = rng.integers(-1, 3, size=(120, 4)) / 4
    rows = [(i, [float(x) for x in v], int(rng.integers(3)), "own") for i, v in enumerate(values)]
    odd = [None, [], [None] * 4, [float("nan")] * 4, [float("inf")] * 4]
    extra = [(500 + i, v, 0, "own") for i, v in enumerate(odd)] + [(600, rows[0][1], None, "own"), (None, rows[0][1], 0, "own")]
    frame = spark.createDataFrame(rows + rows[:30] + extra, SCHEMA).repartition(3)
    got = hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()
    want = _plain({r[0]: (r[2], np.floor(256 * np.array(r[1]))) for r in rows}, lambda i: i % 10 == 0)
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_no_anchors_and_empty_tables(spark):
    frame = spark.createDataFrame([(1, [1.0], 1, ""), (2, [1.0], 2, "")], SCHEMA)
    assert hard_negatives(frame, F.lit(False)).count() == hard_negatives(frame.limit(0), F.lit(True)).count() == 0
