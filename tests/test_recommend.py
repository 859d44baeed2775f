import math

from kestrel.operators import pairs
from kestrel.operators.pairs import pairs_above, usable_vectors

TABLES = ["embeddings"]


def test_pairs_across_blocks(spark):
    rows = [(i, [math.cos(i / 7.0), math.sin(i / 7.0)]) for i in range(60)]
    df = usable_vectors(spark.createDataFrame(rows, "id long, v array<double>"), "id", "v", unit=True)
    small = {(r.left_id, r.right_id) for r in pairs_above(df, 0.9, block_rows=7).collect()}
    big = {(r.left_id, r.right_id) for r in pairs_above(df, 0.9, block_rows=1000).collect()}
    want = {(a, b) for a, _ in rows for b, _ in rows if a != b and math.cos((a - b) / 7.0) > 0.9}
    assert small == big == want


def test_top_k_pairs_either_side_copied(spark):
    import numpy as np

    from kestrel.operators.pairs import top_k_pairs

    rng = np.random.default_rng(5)
    users = [(i, rng.normal(size=4).tolist()) for i in range(40)]
    items = [(100 + j, rng.normal(size=4).tolist()) for j in range(7)]
    u = usable_vectors(spark.createDataFrame(users, "id long, v array<double>"), "id", "v")
    it = usable_vectors(spark.createDataFrame(items, "id long, v array<double>"), "id", "v")
    want = {}
    for i, a in users:
        scores = sorted(((-(np.dot(a, b)), j) for j, b in items))[:3]
        want[i] = [j for _, j in scores]
    for block_rows in (3, 1000):
        got = {}
        for r in top_k_pairs(u, it, 3, block_rows=block_rows).orderBy("left_id", "rank").collect():
            got.setdefault(r.left_id, []).append(r.right_id)
        assert got == want


def _shuffled_after_scoring(df) -> bool:
    """Whether rows that a Python task made are shuffled again."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return "Exchange" in plan[: plan.index("MapInArrow")]


def test_block_size_follows_vector_length(spark):
    from kestrel.operators.pairs import BLOCK_VALUES, _size

    short, long = (spark.range(3).selectExpr("id", f"{dim} dim") for dim in (64, 1024))
    assert _size(short) == (3, BLOCK_VALUES // 64) and _size(long) == (3, BLOCK_VALUES // 1024)


def test_given_pairs_travel_without_vectors(spark, monkeypatch):
    """Made-up vectors in many blocks: every pair meets its two vectors, and no join carries them."""
    monkeypatch.setattr(pairs, "LOOKUP_VALUES", 12)
    left = spark.createDataFrame([(i, [float(i), 1.0, 0.5]) for i in range(20)], "id long, features array<float>")
    right = spark.createDataFrame([(i * 7, [2.0, float(i), -1.0]) for i in range(9)], "id long, features array<float>")
    wanted = [(u, m, f"{u}-{m}") for u in range(22) for m in range(0, 70, 7)] * 2
    given = spark.createDataFrame(wanted, "u long, m long, note string")
    scored = pairs.with_pair_scores(given, left, right, "u", "m")
    assert "Join" not in scored._jdf.queryExecution().optimizedPlan().toString()
    rows = scored.collect()
    assert sorted((r.u, r.m, r.note) for r in rows) == sorted(wanted)
    for r in rows:
        if r.u < 20 and r.m < 63:
            assert r.score == 2 * r.u + r.m / 7 - 0.5
        else:
            assert math.isnan(r.score)


def test_similar_pairs_are_gathered_before_the_shuffle(spark):
    """Made-up vectors: tasks hand on lists of an id's pairs, not single pairs."""
    rows = [(i, [math.cos(i / 7.0), math.sin(i / 7.0)]) for i in range(60)]
    items = usable_vectors(spark.createDataFrame(rows, "id long, v array<double>"), "id", "v", unit=True)
    singles = sorted((r.left_id, r.right_id, r.score) for r in pairs_above(items, 0.5).collect())
    lists = pairs_above(items, 0.5, lists=True).collect()
    assert sorted((r.left_id, *p) for r in lists for p in zip(r.right_ids, r.scores)) == singles
    assert 3 * len(lists) < len(singles)
    nested = pairs.lists_above(items, 0.5, block_rows=9).collect()
    assert all([(-p.score, p.right_id) for p in r.found] == sorted((-p.score, p.right_id) for p in r.found) for r in nested)
    assert sum(len(r.found) for r in nested) == len(singles)


def test_copies_of_a_vector_tie_wherever_they_stand():
    """Made-up vectors, many of them equal: lists have exact scores, and equal vectors come by id."""
    import numpy as np

    rng = np.random.default_rng(11)
    left, kinds = rng.normal(size=(37, 50)), rng.normal(size=(9, 50)) * 1e-30
    # Two kinds differ by less than single precision shows.
    kinds[1] = kinds[0] * (1 + 1e-12)
    ids = rng.permutation(1003)
    right = kinds[ids % 9]
    best = pairs._Best(np.arange(37), left, None, 150, None)
    for begin in range(0, 1003, 211):
        best.add(ids[begin : begin + 211], right[begin : begin + 211])
    (batch,) = best.done()
    found = batch.column("right_id").to_numpy().reshape(37, 150)
    scores = np.einsum("ij,kj->ik", left, kinds)
    for row, score in zip(found, scores):
        assert row.tolist() == sorted(range(1003), key=lambda i: (-score[i % 9], i))[:150]
