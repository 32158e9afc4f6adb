"""Vector operators against plain Python over all pairs, on made-up vectors."""

import numpy as np
import pytest

from tillpoint.llm.hard_negatives import mine_hard_negatives
from tillpoint.llm.vector_codes import compress_vectors, nearest_entries
from tillpoint.llm.vectors import whole_vectors

SCHEMA = "label int, embedding array<float>, vec_id long, error string, codes string, score int"


def made_up(n: int, width: int, seed: int = 1) -> list[tuple]:
    """Vectors in a few close groups, many of them equal, and rows that have no usable vector."""
    rng = np.random.default_rng(seed)
    middles = rng.normal(size=(6, width))
    rows = []
    for i in range(n):
        x = middles[i % 6] * (1 + (i % 5 == 0)) + rng.normal(size=width) * (0 if i % 4 == 0 else 0.2)
        rows.append((None if i % 31 == 0 else int(rng.integers(4)), x.astype(np.float32).tolist(), i * 5, "x", "y", 1))
    bad = [None, [], [1.0], [None] * width, [float("nan")] * width, [float("inf")] + [0.0] * (width - 1)]
    return rows + [(1, x, 10_000 + i, "x", "y", 1) for i, x in enumerate(bad)]


def whole(rows, scale):
    width = len(rows[0][1])
    ok = [r for r in rows if r[1] and len(r[1]) == width and all(x is not None and np.isfinite(x) for x in r[1])]
    return ok, np.floor(np.array([r[1] for r in ok], float) * scale).astype(np.int64)


def test_ball_search_is_exact_with_ties():
    rng = np.random.default_rng(2)
    entries = rng.integers(-3, 4, (60, 3))
    entries[40:] = entries[:20]
    points = rng.integers(-5, 6, (2000, 3))
    distances = ((points[:, None] - entries) ** 2).sum(axis=2)
    best, least = nearest_entries(points, entries, rng.integers(0, 60, 2000))
    assert (best == distances.argmin(axis=1)).all() and (least == distances.min(axis=1)).all()


def test_codes_match_plain_rounds(spark):
    rows = made_up(400, 10)
    ok, values = whole(rows, 64)
    books = [values[:32, p * 5:p * 5 + 5].copy() for p in range(2)]

    def assign():
        d = [((values[:, None, p * 5:p * 5 + 5] - books[p]) ** 2).sum(axis=2) for p in range(2)]
        return np.stack([x.argmin(axis=1) for x in d], axis=1), sum(x.min(axis=1) for x in d)

    for _ in range(3):
        codes, _ = assign()
        for p in range(2):
            for k in set(codes[:, p].tolist()):
                own = values[codes[:, p] == k, p * 5:p * 5 + 5]
                books[p][k] = own.sum(axis=0) // len(own)
    codes, error = assign()
    frame = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = compress_vectors(whole_vectors(frame, 64), parts=2, entries=32, rounds=3)
    assert (found.codebooks == np.stack(books)).all()
    got = {r.vec_id: (r.label, r.codes, r.error) for r in found.rows.collect()}
    assert got == {r[2]: (r[0], c, e) for r, c, e in zip(ok, codes.tolist(), error.tolist(), strict=True)}


def test_no_vectors(spark):
    for rows in ([], [(1, None, 1, "", "", 1)]):
        values = whole_vectors(spark.createDataFrame(rows, SCHEMA), 64)
        assert compress_vectors(values).rows.collect() == []
        assert mine_hard_negatives(values, values).collect() == []


@pytest.mark.parametrize("block", [50, 100_000])
def test_hard_negatives_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr("tillpoint.llm.hard_negatives._BLOCK", block)
    rows = made_up(500, 8, 3)
    ok, values = whole(rows, 32)
    kept = [i for i, r in enumerate(ok) if r[0] is not None]
    scores = values @ values.T
    want = []
    for a in kept:
        if ok[a][2] % 50:
            continue
        ranked = sorted((i for i in kept if i != a), key=lambda i: (-scores[a, i], ok[i][2]))
        for p in [i for i in ranked if ok[i][0] == ok[a][0]][:3]:
            hard = [i for i in ranked if ok[i][0] != ok[a][0] and 80 * scores[a, p] <= 100 * scores[a, i] <= 100 * scores[a, p]]
            want += [(ok[a][2], ok[p][2], k + 1, ok[i][2], scores[a, p], scores[a, i]) for k, i in enumerate(hard[:4])]
    vectors = whole_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), 32)
    found = mine_hard_negatives(vectors, vectors.where("vec_id % 50 = 0"), positives=3, negatives=4)
    assert len(want) > 50 and sorted(map(tuple, found.collect())) == sorted(want)
