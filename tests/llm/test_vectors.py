"""Near-duplicate vectors and hard negatives, held against all pairs."""

import numpy as np
import pytest

from logsift.llm import hard_negatives, multi_index, queries, vector_shards
from tests.llm import vector_brute

VECTORS = "vec_id long, label int, embedding array<float>, width string, shard int"


def table(spark, rows):
    """Vectors with further columns whose names the operations use themselves."""
    return spark.createDataFrame([(i, label, None if v is None else [None if x is None else float(x) for x in v], "w", 7) for i, label, v in rows], VECTORS)


def near_copies(count: int, cosine: float, seed: int = 3) -> np.ndarray:
    """Pairs of vectors, one after the other, of just the given cosine."""
    random = np.random.default_rng(seed)
    first = multi_index.units(random.normal(size=(count, 64)))
    aside = random.normal(size=first.shape)
    aside = multi_index.units(aside - (aside * first).sum(axis=1)[:, None] * first)
    return np.stack([first, cosine * first + np.sqrt(1 - cosine**2) * aside], axis=1).reshape(-1, 64)


@pytest.mark.parametrize("part_rows", [100_000, 90])
def test_nearly_all_links_at_the_limit_are_found_and_no_others(spark, part_rows):
    vectors = np.concatenate([near_copies(1500, 0.935), near_copies(200, 0.925, seed=4)])
    rows = [(i, i // 2 % 3, v) for i, v in enumerate(vectors)]
    found = {r.vec_id: r for r in multi_index.near_duplicate_vectors(table(spark, rows), codes=8, part_rows=part_rows).collect()}
    links = [found[i].n_links for i in range(3400)]
    assert sum(links[3000:]) == 0 and np.mean(links[:3000]) > 0.99 and max(links) == 1
    assert all(found[i].component_id == i - i % 2 * found[i].n_links for i in found)


def test_large_groups_of_copies_and_near_copies(spark):
    random = np.random.default_rng(5)
    near = random.normal(size=64) + 0.05 * random.normal(size=(700, 64))
    vectors = np.concatenate([near, np.repeat(near[:1], 400, axis=0) * np.repeat([1, 2], 200)[:, None], random.normal(size=(300, 64))]).astype(np.float32)
    rows = [(5000 - i, 1, v) for i, v in enumerate(vectors)]
    wanted = vector_brute.links(np.ones(len(vectors)), vectors, 0.93)
    for part_rows in (100_000, 64):
        found = {r.vec_id: r for r in multi_index.near_duplicate_vectors(table(spark, rows), codes=4, part_rows=part_rows).collect()}
        assert [found[5000 - i].n_links for i in range(len(vectors))] == wanted.sum(axis=1).tolist()
        assert {found[5000 - i].component_id for i in range(1100)} == {5000 - 1099}
        assert all(found[5000 - i].component_id == 5000 - i for i in range(1100, 1400))


def test_links_on_tables(spark, tables):
    data = spark.read.parquet(f"{tables}/embeddings.parquet").toPandas()
    rows = queries.near_duplicate_vectors(spark, tables).collect()
    assert len(rows) == len(data) and all(r.kept == (r.vec_id == r.component_id) for r in rows)


#: Made up for the tests: rows that take no part, or have no partner.
ODD = [(1, 0, None), (2, None, [1, 0]), (3, 0, [0, 0]), (4, 0, [1, None]), (5, 0, [1, float("nan")]), (6, 0, [1, float("inf")]), (7, 0, []),
       (8, 0, [3, 4, 0]), (None, 0, [1, 2])]


def test_odd_vectors_stay_alone(spark):
    rows = [*ODD, (50, 0, [1e30, 1e30]), (51, 0, [1, 1]), (51, 0, [1, 1]), (52, 1, [1, 1]), (53, 0, [-0.0, 1]), (54, 0, [0.0, 1])]
    found = multi_index.near_duplicate_vectors(table(spark, rows)).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id) for r in found if r.vec_id != 51 and r.vec_id is not None) == [
        *((i, 0, i) for i in range(1, 9)), (50, 2, 50), (52, 0, 52), (53, 1, 53), (54, 1, 53)]
    assert [(r.n_links, r.component_id) for r in found if r.vec_id == 51] == [(2, 50)] * 2
    assert [(r.n_links, r.component_id) for r in found if r.vec_id is None] == [(0, None)]
    assert multi_index.near_duplicate_vectors(table(spark, [])).count() == 0
    assert multi_index.near_duplicate_vectors(table(spark, ODD[:3])).count() == 3


@pytest.mark.parametrize(("shard_rows", "block_rows"), [(100_000, 100_000), (60, 7)])
def test_hard_negatives_equal_all_pairs(spark, shard_rows, block_rows):
    random = np.random.default_rng(6)
    middles = random.normal(size=(5, 16))
    vectors = (middles[random.integers(0, 5, 900)] * random.uniform(0, 2, 900)[:, None] + 0.4 * random.normal(size=(900, 16))).astype(np.float32).round(1)
    vectors[:40] = vectors[40]  # ties
    labels = np.where(random.random(900) < 0.35, 0, random.integers(1, 5, 900))
    ids = random.permutation(900)
    found = hard_negatives.mine_hard_negatives(table(spark, zip(ids.tolist(), labels.tolist(), vectors, strict=True)), "vec_id % 10 = 0",
                                               shard_rows=shard_rows, block_rows=block_rows).collect()
    assert len(found) > 500
    assert len({tuple(r) for r in found}) == len(found)
    assert {tuple(r) for r in found} == vector_brute.hard_negatives(ids, labels, vectors, ids % 10 == 0)


def test_hard_negatives_of_odd_rows(spark):
    mine = hard_negatives.mine_hard_negatives
    rows = [*ODD, (100, 0, [1, 0]), (100, 0, [1, 0]), (101, 0, [1, 0]), (101, 0, [1, 0]), (102, 1, [0.9, 0]), (102, 1, [0.9, 0]), (103, 1, [1, 0]), (104, 1, [0.2, 0])]
    assert [tuple(r) for r in mine(table(spark, rows), "vec_id = 100").collect()] == [(100, 101, 1, 102, 65536, 256 * 230)]
    huge = [(1, 0, [1e12, 1]), (2, 0, [1e12, 1]), (3, 1, [5e11, 0])]
    assert all(r.negative_score > 0 for r in mine(table(spark, huge), "vec_id = 1").collect())
    assert mine(table(spark, []), "vec_id = 1").count() == 0
    assert mine(table(spark, ODD), "vec_id >= 1").count() == 0
    assert mine(table(spark, [(1, 0, [1]), (2, 0, [-1]), (3, 1, [-1])]), "vec_id = 1").count() == 0


def test_bounds_hold_for_all_scores():
    random = np.random.default_rng(7)
    a, b = random.integers(-300, 300, (50, 8)), random.integers(-300, 300, (400, 8))
    references = vector_shards.directions(b.astype(float), 5)
    (own, norm), (other, norms) = vector_shards.angles(a, references), vector_shards.angles(b, references)
    low, high = vector_shards.score_bounds(own, norm, other, other, norms, norms)
    scores = vector_shards.products(a, b)
    assert (scores == a @ b.T).all() and (low <= scores).all() and (scores <= high).all()
    assert np.mean(high - low) < 1.5 * np.mean(norm) * np.mean(norms)
