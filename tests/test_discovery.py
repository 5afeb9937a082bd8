"""Influence scores against a plain solution of their equations."""

import numpy as np
from edge_data import edge_tables

from engagekit import schemas
from engagekit.plans import discovery
from engagekit.sources.dataset import SocialTables


def solved(users, edges, damping=0.85):
    """Scores by solving the linear system directly."""
    place, n = {u: k for k, u in enumerate(users)}, len(users)
    moves = np.zeros((n, n))
    for a, b in edges:
        moves[place[b], place[a]] = 1
    idle = moves.sum(axis=0) == 0
    moves[:, idle] = 1
    moves /= moves.sum(axis=0)
    return dict(zip(users, np.linalg.solve(np.eye(n) - damping * moves, np.full(n, (1 - damping) / n))))


def test_influence_solves_its_equations(spark):
    got = {r.user_id: r.score for r in discovery.influence_rank(edge_tables(spark)).collect()}
    want = solved([1, 2, 3, 4, 5], {(1, 2), (2, 1), (1, 3), (3, 1)})
    assert got.keys() == want.keys()
    assert all(abs(got[u] / want[u] - 1) < 0.01 for u in want)


def test_influence_of_a_long_chain_and_of_no_users(spark):
    users = list(range(30))
    edges = {(u, u + 1) for u in users[:-1]} | {(0, 5), (3, 29)}
    frames = {"users": spark.createDataFrame([(u, f"u{u}", None) for u in users], schemas.USERS),
              "follows": spark.createDataFrame([(a, b, None) for a, b in edges] * 2 + [(4, 4, None)], schemas.FOLLOWS)}
    got = {r.user_id: r.score for r in discovery.influence_rank(SocialTables(spark, frames=frames)).collect()}
    want = solved(users, edges)
    assert all(abs(got[u] / want[u] - 1) < 0.01 for u in users)
    empty = {name: df.limit(0) for name, df in frames.items()}
    assert discovery.influence_rank(SocialTables(spark, frames=empty)).count() == 0


def test_influence_that_swings_between_two_sides_is_found_in_few_passes(spark, monkeypatch):
    stored, write = [], discovery.write_and_read
    monkeypatch.setattr(discovery, "write_and_read", lambda df, job: stored.append(job) or write(df, job))
    users = list(range(12))
    edges = {(0, u) for u in users[1:]} | {(u, 0) for u in users[1:]} | {(3, 4)}
    frames = {"users": spark.createDataFrame([(u, f"u{u}", None) for u in users], schemas.USERS),
              "follows": spark.createDataFrame([(a, b, None) for a, b in edges], schemas.FOLLOWS)}
    got = {r.user_id: r.score for r in discovery.influence_rank(SocialTables(spark, frames=frames)).collect()}
    want = solved(users, edges)
    assert all(abs(got[u] / want[u] - 1) < 0.01 for u in users)
    assert len(stored) <= 15  # starting each pass from the last result alone takes over 30


def test_a_photo_found_under_several_tags_takes_one_place(spark):
    found = [(1, 7, 10, 5), (1, 8, 10, 5), (1, 9, 10, 5), (1, 7, 11, 5), (1, 8, 12, 9), (1, 7, 13, 1), (2, 7, 13, 1), (2, 9, 13, 1)]
    best = discovery._best_photos(spark.createDataFrame(found, "user_id long, list_id long, photo_id long, likes long"), 3)
    assert "Aggregate" not in best._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, best.collect())) == [(1, 1, 12, 9), (1, 2, 10, 5), (1, 3, 11, 5), (2, 1, 13, 1)]
