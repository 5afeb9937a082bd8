"""Hard negatives against scores of every pair, on made-up vectors with ties, gaps and odd components."""

import math
import random

import pytest
from pyspark.sql import functions as F

from engagekit.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, vector string, query string"


def plain(rows, scale=256):
    """Anchor, positive, rank, negative and both scores from the scores of all pairs."""
    fit = {}
    for key, vector, label in rows:
        if key is None or label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        row = (label, [math.floor(scale * x) for x in vector])
        fit[key] = min(fit.get(key, row), row)
    out = set()
    for a, (label, vector) in fit.items():
        if a % 10 == 0:
            scored = sorted((-sum(x * y for x, y in zip(vector, other)), key, own) for key, (own, other) in fit.items() if key != a)
            for positive, p, _ in [s for s in scored if s[2] == label][:5]:
                near = [s for s in scored if s[2] != label and 30 * -positive <= 100 * -s[0] <= 90 * -positive][:10]
                out |= {(a, p, n, key, -positive, -score) for n, (score, key, _) in enumerate(near, 1)}
    return out


@pytest.mark.parametrize("blocks", [(4096, 16384, 2048), (7, 40, 9)])
def test_matches_all_pairs(spark, monkeypatch, blocks):
    for name, size in zip(("QUERIES", "ROWS", "LOT"), blocks):
        monkeypatch.setattr(negatives, name, size)
    rng = random.Random(8)
    centres = [[rng.gauss(0, .3) for _ in range(11)] for _ in range(4)]
    rows = []
    for n in range(260):
        label = rng.randrange(4)
        vector = [round(c + rng.gauss(.1, .2), 1) for c in centres[label]]  # rounded, so that scores tie
        rows.append((n + (1 << 60) * (n % 3 == 0) // 10 * 10, vector, rng.choice([label, 2])))
    # Floats as they are stored, so both sides round down the same numbers.
    odd = [(300, None, 1), (310, [1.0, None], 1), (320, [math.nan] * 11, 1), (330, [math.inf], 1), (340, [1.0] * 11, None),
           (None, [1.0] * 11, 1), (350, [0.5], 1), (360, [], 2), (370, [-0.5] * 11, 77), rows[10], (20, [0.25] * 11, 0)]
    df = spark.createDataFrame([(*row, "clash", "clash", "clash") for row in rows + odd], SCHEMA).repartition(3)
    stored = [(r.vec_id, r.embedding, r.label) for r in df.collect()]
    got = negatives.mine_negatives(df, F.col("id") % 10 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert {tuple(r) for r in got.collect()} == plain(stored)


def test_empty_table(spark):
    assert negatives.mine_negatives(spark.createDataFrame([], SCHEMA), F.col("id") % 10 == 0).count() == 0
