"""Keeping the first row per key among copies equals a brute-force pass over the rows."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from engagekit import schemas
from engagekit.operators.copies import expand_copies, mark_all_but_first
from engagekit.operators.quality import accept_rows

T0 = dt.datetime(2020, 1, 1)

# Made up for the test: key 1 holds a large group of identical copies plus one
# earlier row; key 2 has only untimed rows; key 3 has a row already marked;
# key None is a null key.
ROWS = ([(1, "a", T0 + dt.timedelta(days=1), None)] * 40
        + [(1, "b", T0, None), (1, "c", None, None)]
        + [(2, "x", None, None), (2, "x", None, None), (2, "w", None, None)]
        + [(3, "m", T0, "not_null"), (3, "n", T0 + dt.timedelta(days=2), None)]
        + [(None, "z", T0, None), (None, "z", T0, None)]
        + [(4, "solo", T0, None)])
SCHEMA = "k bigint, v string, t timestamp_ntz, _rule string"


def _brute(rows):
    """Per key: the least pending row by (time nulls last, v) stays; other pending rows get the rule."""
    out = []
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for key, group in by_key.items():
        pending = [r for r in group if r[3] is None]
        first = min(pending, key=lambda r: (r[2] is None, r[2] or T0, r[1])) if pending else None
        kept = False
        for r in group:
            if r[3] is not None:
                out.append(r)
            elif r == first and not kept:
                out.append(r)
                kept = True
            else:
                out.append(r[:3] + ("duplicate_key",))
    return Counter(out)


def test_mark_all_but_first_matches_brute_force(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    key = [F.col("k")]
    got = mark_all_but_first(df, key, [F.col("t").asc_nulls_last()], "duplicate_key", chunk_rows=3)
    assert Counter(map(tuple, got.collect())) == _brute(ROWS)


def test_expand_copies_restores_every_copy(spark):
    counts = [("a", 0), ("b", 1), ("c", 7), ("d", 10)]
    df = spark.createDataFrame(counts, "v string, n bigint")
    got = Counter(r.v for r in expand_copies(df, "n", chunk_rows=3).collect())
    assert got == Counter({v: n for v, n in counts if n})


def test_copies_stay_counted_until_references_are_checked(spark):
    # Made up for the test: many copies of an accepted like, of a later one and of one whose photo is missing.
    rows = [(1, 1, T0)] * 40 + [(1, 1, T0 + dt.timedelta(days=1))] * 30 + [(1, 2, T0)] * 20
    parents = {name: spark.createDataFrame([(1,)], "id bigint") for name in ("users", "photos")}
    marked = accept_rows("likes", spark.createDataFrame(rows, schemas.LIKES), parents)
    assert "REPARTITION_BY_NUM" not in marked._jdf.queryExecution().executedPlan().toString()
    assert Counter((r.photo_id, r.created_at, r["_rule"]) for r in marked.collect()) == {
        (1, T0, None): 1, (1, T0, "duplicate_key"): 39, (1, T0 + dt.timedelta(days=1), "duplicate_key"): 30,
        (2, T0, "foreign_key"): 1, (2, T0, "duplicate_key"): 19}
