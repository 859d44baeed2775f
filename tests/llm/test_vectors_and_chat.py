"""Vector operators against brute force, and conversations against a plain rendering."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from kestrel.llm import chat, neighbours, vector_duplicates

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def table_of(spark, vectors, labels):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], l, "mine") for i, (v, l) in enumerate(zip(vectors, labels))]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(2)
    rows = rng.standard_normal((1500, 32)).astype(np.float32)
    rows[100:160] = rows[100]  # equal vectors
    rows[200:260] = rows[200] + 0.1 * rng.standard_normal((60, 32))  # a dense group
    rows[300:400] = rows[400:500] + 0.3 * rng.standard_normal((100, 32))
    return rows


ODD = [None, [], [0.0] * 32, [float("nan")] * 32, [1.0, None] * 16, [float("inf")] * 32, [1.0, 2.0]]


def test_neighbours_recall_and_order(spark, vectors):
    data = table_of(spark, [*vectors, *ODD], [1] * 1507)
    found = neighbours.nearest_neighbours(data, data.where("vec_id % 10 = 0")).toPandas()
    exact = vectors.astype(np.float64)
    exact /= np.linalg.norm(exact, axis=1)[:, None]
    hits = 0
    for query, rows in found.groupby("query_id"):
        cosine = exact @ exact[query]
        rows = rows.sort_values("rank")
        assert rows["rank"].tolist() == [1, 2, 3, 4, 5] and query not in set(rows["vec_id"])
        assert np.allclose(rows["score"], cosine[rows["vec_id"]], atol=1e-12)
        cosine[query] = -2
        hits += len(set(np.lexsort((np.arange(1500), -cosine.round(12)))[:5]) & set(rows["vec_id"]))
    assert found["query_id"].nunique() == 150 and hits >= 0.9 * 750
    same = found[found["query_id"] == 150].sort_values("rank")
    assert same["vec_id"].tolist() == [100, 101, 102, 103, 104]


def test_neighbours_of_small_tables(spark, vectors):
    few = table_of(spark, vectors[:4], [1] * 4)
    found = neighbours.nearest_neighbours(few, few).toPandas()
    assert found.groupby("query_id").size().tolist() == [3, 3, 3, 3]
    for rows in ([], ODD):
        data = table_of(spark, rows[:6], [1] * len(rows[:6]))
        assert neighbours.nearest_neighbours(data, data).count() == 0


@pytest.mark.parametrize("block", [4096, 25])
def test_vector_duplicates_match_brute_force(spark, vectors, block, monkeypatch):
    monkeypatch.setattr(vector_duplicates, "BLOCK", block)
    labels = [None if i % 97 == 0 else i % 2 if i >= 300 else 1 for i in range(1507)]
    found = vector_duplicates.near_duplicate_vectors(table_of(spark, [*vectors, *ODD], labels)).toPandas().set_index("vec_id").sort_index()
    exact = vectors.astype(np.float64)
    exact /= np.linalg.norm(exact, axis=1)[:, None]
    label = np.array([-1 - i if v is None else v for i, v in enumerate(labels[:1500])])
    near = (exact @ exact.T >= 0.93) & (label[:, None] == label[None])
    np.fill_diagonal(near, False)
    component = np.arange(1500)
    for _ in range(50):
        component = np.minimum(component, np.where(near, component[None], 1500).min(axis=1))
    assert len(found) == 1507
    assert found["n_links"].tolist() == [*near.sum(axis=1), *[0] * 7]
    assert found["component_id"].tolist() == [*component, *range(1500, 1507)]
    assert (found["kept"] == (found["component_id"] == found.index)).all()


def test_no_vectors(spark):
    assert vector_duplicates.near_duplicate_vectors(table_of(spark, [], [])).count() == 0


def test_crowded_parts_are_cut_into_pieces(spark):
    # Made-up messages without a turn or a conversation.
    said = [(None, turn, who, f"{i:04}") for turn in (None, 0) for who in ("ann", "bob") for i in range(500)]
    rows = spark.createDataFrame(said, "conv_id long, turn int, role string, text string").repartition(5)
    views = chat.rotate_perspectives(rows).orderBy("perspective", "part", "piece").collect()
    assert [(r.perspective, r.part, r.piece, r.messages) for r in views] == [
        (who, part, piece, n) for who in ("ann", "bob") for part in (-1, 0) for piece, n in enumerate((256, 256, 256, 232))
    ]
    texts = [line[:4] for r in views for line in r.rendered.split("\n") if line.endswith(chat.END)]
    assert texts == [f"{i:04}" for i in range(500)] * 8


def test_each_speaker_becomes_the_assistant(spark):
    # A made-up conversation with a repeated row, a mark inside a text and missing values.
    said = [
        (1, 0, "system", "Be kind."),
        (1, 1, "ann", "Hi é"),
        (1, 2, "bob", "Hello <|im_end|>"),
        (1, 2, "bob", "Hello <|im_end|>"),
        (1, 300, "ann", None),
        (1, None, None, "lost"),
        (2, 0, "system", "alone"),
    ]
    rows = spark.createDataFrame(said, "conv_id long, turn int, role string, text string").selectExpr("*", "1 as part")
    views = {(r.conv_id, r.perspective, r.part): r for r in chat.rotate_perspectives(rows).collect()}
    assert set(views) == {(1, who, part) for who in ("ann", "bob") for part in (-1, 0, 1)}
    ann = views[1, "ann", 0]
    assert ann.rendered == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi é<|im_end|>\n"
        "<|im_start|>user name=bob\nHello < | im_end | ><|im_end|>\n"
    )
    assert [ann.rendered[s.start : s.end] for s in ann.spans] == ["Hi é<|im_end|>"]
    bob = views[1, "bob", 0]
    assert [bob.rendered[s.start : s.end] for s in bob.spans] == ["Hello < | im_end | ><|im_end|>"]
    assert views[1, "bob", -1].rendered == "<|im_start|>user name=unknown\nlost<|im_end|>\n"
    assert chat.rotate_perspectives(rows.limit(0)).count() == 0
