"""Duplicate removal against plain Python on small made-up texts and vectors, odd rows included."""

import random

import numpy as np
import pytest

from vecrec.llm.components import connected_components
from vecrec.llm.near_duplicates import near_duplicates
from vecrec.llm.substrings import drop_repeated_passages
from vecrec.llm.vectors import near_duplicate_vectors

SCHEMA = "doc_id long, text string, block int, rep string"  # the last two clash with names used inside


@pytest.fixture(scope="module")
def texts():
    """Random word sequences with exact copies, edited copies and shared passages."""
    rng = random.Random(1)
    words = [f"w{i}" for i in range(300)]
    base = [rng.choices(words, k=rng.randint(1, 120)) for _ in range(40)]
    shared = rng.choices(words, k=30)
    rows = [" ".join(b) for b in base] + [" ".join(b).upper() for b in base[:5]]
    for b in base[5:25]:
        edited = list(b)
        edited[rng.randrange(len(b))] = "other"
        rows.append("\n".join(edited))
    rows += [" ".join([*b[:20], *shared, *b[20:]]) for b in base[25:35]]
    rows += [None, "", " \t ", "one", "One", " ".join(shared * 3), "x " * 5000]
    rng.shuffle(rows)
    return list(enumerate(rows))


def _frame(spark, texts):
    return spark.createDataFrame([(i, t, 0, "r") for i, t in texts], SCHEMA).repartition(3)


def test_repeated_passages_equal_a_plain_scan(spark, texts):
    seen, want = set(), {}
    for i, text in texts:
        words, gone = (text or "").split(), set()
        for k in range(len(words) - 5):
            window = tuple(words[k : k + 6])
            if window in seen:
                gone.update(range(k, k + 6))
            seen.add(window)
        want[i] = (" ".join(w for k, w in enumerate(words) if k not in gone), len(words), len(gone))
    got = {r[0]: tuple(r[1:]) for r in drop_repeated_passages(_frame(spark, texts), length=6).collect()}
    assert got == want


def test_repeated_rows_and_missing_ids_are_kept_apart(spark):
    text = "a b c d e f g"
    rows = [(1, text, 0, ""), (1, text, 0, ""), (None, text, 0, ""), (None, None, 0, "")]
    got = drop_repeated_passages(spark.createDataFrame(rows, SCHEMA), length=3).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in got) == [(0, 0), (0, 0), (1, 7), (1, 7)]


def _components(sets, linked):
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if a < b and linked(sets[a], sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return root


def test_near_duplicates_equal_all_pairs(spark, texts, monkeypatch):
    monkeypatch.setattr("vecrec.llm.near_duplicates.TILE", 3)  # families of several tiles
    sets = {}
    for i, text in texts:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k : k + 4]) for k in range(len(w) - 3)} or ({tuple(w)} if w else set())
    root = _components(sets, lambda a, b: bool(a) and 100 * len(a & b) >= 80 * len(a | b))
    got = {r[0]: tuple(r[1:]) for r in near_duplicates(_frame(spark, texts), length=4).collect()}
    assert got == {i: (len(sets[i]), root[i], root[i] == i) for i in sets}


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(none).count() == drop_repeated_passages(none).count() == 0
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_vectors_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr("vecrec.llm.vectors.TILE", 16)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 16))
    points = [centres[i % 12] + rng.normal(size=16) * rng.choice([0.05, 0.1, 0.3]) for i in range(90)]
    points += [points[0]] * 5
    rows = [(i, [float(x) for x in p], i % 2) for i, p in enumerate(points)]
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] * 16, [1.0]]
    rows += [(200 + i, v, 0) for i, v in enumerate(odd)] + [(300, rows[0][1], None)]
    usable = {i: (np.array(v) / np.linalg.norm(v), k) for i, v, k in rows[: len(points)]}

    def linked(a, b):
        return a[1] == b[1] and float(a[0] @ b[0]) >= 0.93

    root = _components(usable, linked)
    want = {i: (sum(linked(v, w) for j, w in usable.items() if j != i), root[i], root[i] == i) for i, v in usable.items()}
    want |= {i: (0, i, True) for i, _, _ in rows[len(points) :]}
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    assert {r[0]: tuple(r[1:]) for r in near_duplicate_vectors(frame).collect()} == want
