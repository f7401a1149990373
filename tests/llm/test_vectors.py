"""Vector codes and clusters on small made-up vectors, against plain versions that compute every distance."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from gridlens.llm.clustering import cluster
from gridlens.llm.vector_codes import distances, nearest_entries, spread_pivots, with_codes

SCHEMA = "vec_id long, embedding array<float>, row string, code string, cluster string"


def made_up_vectors(count=300, width=8, seed=1):
    """Vectors on a coarse grid, so that many distances tie, with repeated rows."""
    vectors = np.random.default_rng(seed).integers(-3, 4, (count, width)) / 8
    vectors[20:40] = vectors[5]
    return [(n * 7 % count, v.tolist(), "r", "c", None) for n, v in enumerate(vectors)]


def unusable(width=8):
    return [(900, None, "r", "c", "k"), (901, [math.nan] * width, "r", "c", "k"), (902, [None] + [0.5] * (width - 1), "r", "c", "k"), (903, [math.inf] * width, "r", "c", "k")]


def refined(rows, centres, rounds):
    """Centres after some rounds, and each row's nearest one with its squared distance."""
    for turn in range(rounds + 1):
        squared = ((rows[:, None] - centres) ** 2).sum(2)
        nearest = squared.argmin(1)
        for place in set(nearest.tolist()) if turn < rounds else ():
            centres[place] = rows[nearest == place].sum(0) // (nearest == place).sum()
    return centres, nearest, squared.min(1)


def test_codes_equal_those_of_all_distances(spark):
    rows = made_up_vectors()
    coded, books = with_codes(spark.createDataFrame(rows + unusable(), SCHEMA).repartition(5), parts=2, entries=30, rounds=3, scale=100, pivots=3)
    assert coded.columns == ["vec_id", "row", "cluster", "code", "error"]
    rows.sort(key=lambda r: r[0])
    whole = np.floor(np.array([r[1] for r in rows], np.float32).astype(float) * 100).astype(np.int64)
    expected = [refined(part, part[:30].copy(), 3) for part in (whole[:, :4], whole[:, 4:])]
    assert (books == np.stack([e[0] for e in expected])).all()
    codes, errors = np.stack([e[1] for e in expected], 1), sum(e[2] for e in expected)
    assert {r["vec_id"]: (r["code"], r["error"]) for r in coded.collect()} == {n: (c.tolist(), e) for n, (c, e) in enumerate(zip(codes, errors, strict=True))}


def test_pivots_save_distances_and_lose_no_entry():
    rng = np.random.default_rng(2)
    entries = rng.integers(0, 1000, (10, 4))[rng.integers(0, 10, 200)] + rng.integers(0, 20, (200, 4))
    rows = entries[rng.integers(0, 200, 500)] + rng.integers(0, 5, (500, 4))
    pivots = spread_pivots(entries, 6)
    found, squared, tried = nearest_entries(rows, distances(rows, pivots), entries, pivots)
    every = ((rows[:, None] - entries) ** 2).sum(2)
    assert (found == every.argmin(1)).all() and (squared == every.min(1)).all()
    assert tried < 0.2 * every.size


def test_short_vectors_end_in_zeros(spark):
    rows = [(1, [1.0, 2.0, 3.0]), (2, [1.0]), (3, [])]
    coded, books = with_codes(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), parts=2, rounds=0, scale=1)
    assert books.tolist() == [[[1, 2], [1, 0], [0, 0]], [[3, 0], [0, 0], [0, 0]]]
    assert {r["vec_id"]: r["code"] for r in coded.collect()} == {1: [0, 0], 2: [1, 1], 3: [2, 1]}


def test_clusters_equal_those_of_all_distances(spark):
    rows = made_up_vectors(seed=3)
    short = [(904, [0.5], "r", "c", "k")]
    placed, centroids = cluster(spark.createDataFrame(rows + unusable() + short, SCHEMA).repartition(5), width=8, clusters=12, rounds=3, scale=100)
    assert placed.columns == ["vec_id", "row", "code", "cluster", "distance"]
    rows.sort(key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())
    whole = np.floor(np.array([r[1] for r in rows], np.float32).astype(float) * 100).astype(np.int64)
    centres, nearest, squared = refined(whole, whole[:12].copy(), 3)
    assert (centroids == centres).all()
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in placed.collect()} == {r[0]: (c, d) for r, c, d in zip(rows, nearest, squared, strict=True)}


@pytest.mark.parametrize("run", [with_codes, cluster])
def test_no_usable_vectors_give_an_empty_table(spark, run):
    for rows in ([], unusable()):
        found, points = run(spark.createDataFrame(rows, SCHEMA))
        assert found.count() == 0 and points.size == 0


@pytest.mark.parametrize("run", [with_codes, cluster])
def test_repeated_rows_without_key_each_count(spark, run):
    found, _ = run(spark.createDataFrame([(None, [0.25] * 64, "r", "c", "k")] * 3, SCHEMA))
    assert found.count() == 3


def test_too_large_components_are_refused(spark):
    with pytest.raises(Exception, match="components must not exceed"):
        cluster(spark.createDataFrame([(1, [1e30] * 64)], "vec_id long, embedding array<float>"))
