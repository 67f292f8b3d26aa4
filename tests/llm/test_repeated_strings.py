"""Removal of repeated byte strings against a plain scan of small made-up texts."""

import random

import numpy as np
import pytest

from vecrec.llm.run_index import drop_repeated_bytes, first_windows

LENGTH = 60


def _plain(docs):
    """Per document: remaining bytes, size, removed bytes and gaps."""
    seen, out = set(), {}
    for doc_id, text in sorted(docs):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for k in range(len(data) - LENGTH + 1):
            window = data[k : k + LENGTH]
            if window in seen:
                gone[k : k + LENGTH] = True
            seen.add(window)
        left = bytes(b for b, g in zip(data, gone, strict=False) if not g)
        gaps = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        out[doc_id] = (left, len(data), len(data) - len(left), gaps)
    return out


@pytest.mark.parametrize("seed", range(4))
def test_first_windows_of_repetitive_pieces(seed):
    rng = random.Random(seed)
    for length in (1, 3, 9, 20):
        bases = [bytes(rng.choices(b"ab\x00", k=rng.randint(1, 80))) for _ in range(4)]
        pieces = [rng.choice(bases)[rng.randint(0, 9) :] + rng.choice(bases) for _ in range(12)]
        seen, want = set(), []
        for piece in pieces:
            for k in range(len(piece)):
                window = piece[k : k + length]
                want.append(len(window) == length and window not in seen)
                seen.add(window)
        assert first_windows(pieces, length).tolist() == want


def test_documents_equal_a_plain_scan(spark, monkeypatch):
    monkeypatch.setattr("vecrec.llm.run_index.CHUNK", 500)  # long texts are cut into several parts
    monkeypatch.setattr("vecrec.llm.run_index.BUCKET", 2000)
    rng = random.Random(5)
    base = ["".join(rng.choices("abcdé \n", k=rng.randint(1, 600))) for _ in range(25)]
    notice = "".join(rng.choices("abcdefgh ", k=150))
    texts = base + base[:8] + [b[:90] + notice + b[90:] for b in base] + [b[:200] + "!" + b[200:] for b in base]
    texts += [None, "", "x", "ab" * 700, "x" * 3000, notice * 4, "é" * LENGTH, "\U0001f642" * 40]
    rng.shuffle(texts)
    docs = list(enumerate(texts))
    frame = spark.createDataFrame([(i, t, 0, "own") for i, t in docs], "doc_id long, text string, mark int, key string")
    got = {r.doc_id: (bytes(r.content), *r[2:]) for r in drop_repeated_bytes(frame.repartition(3), LENGTH).collect()}
    assert got == _plain(docs)


def test_equal_rows_are_one_document_and_empty_tables_work(spark):
    text = "".join(random.Random(1).choices("abcdefgh", k=200))
    rows = [(1, text), (1, text), (2, text), (None, text[:120]), (None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_removed) for r in drop_repeated_bytes(frame, LENGTH).collect())
    assert got == [(0, 0), (0, 0), (1, 120), (1, 120), (2, 200)]
    assert drop_repeated_bytes(frame.limit(0), LENGTH).count() == 0
    with pytest.raises(ValueError, match="length"):
        drop_repeated_bytes(frame, 10)
