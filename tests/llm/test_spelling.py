"""Spelling variants against all pairs of small made-up vocabularies."""

import random

import pytest

from vecrec.llm import spelling
from vecrec.llm.spelling import near_words, spelling_variants, word_counts


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(a) + 1 == len(b) and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def test_near_words_equal_all_pairs(spark):
    rng = random.Random(2)
    words = {"".join(rng.choices("aeimé", k=rng.randint(1, 6))) for _ in range(300)} | {"m" * 3000, "m" * 3001}
    frame = spark.createDataFrame([(w,) for w in sorted(words)], "word string").repartition(3)
    got = near_words(frame).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == {(a, b) for a in words for b in words if _near(a, b)}


def test_vocabularies_are_not_broadcast(spark, capsys):
    frame = spark.createDataFrame([("colour", 9), ("color", 1)], "word string, n long")
    near_words(frame).explain()
    spelling_variants(frame).explain()
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans


def test_words_are_counted_over_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "PIECE", 10)
    monkeypatch.setattr(spelling, "COUNTED", 3)
    texts = ["Été ÉTÉ été abc-ABC abc1abc", None, "", "x" * 25 + " straße" * 4, "abc × abc÷"]
    frame = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    got = {r.word: r.n for r in word_counts(frame, least_length=3, least_count=1).collect()}
    # Only A-Z change case; the signs × and ÷ lie among the letters.
    assert got == {"Été": 1, "ÉtÉ": 1, "été": 1, "abc": 5, "abc÷": 1, "x" * 25: 1, "straße": 4}
    assert {r.word for r in word_counts(frame, least_length=3, least_count=4).collect()} == {"abc", "straße"}


def test_forms_lead_to_the_most_frequent_word(spark):
    counts = {"colour": 2000, "color": 390, "colr": 70, "coolr": 80, "clr": 2, "colours": 1000, "single": 7, "kolour": 400}
    frame = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = {r.word: tuple(r)[1:] for r in spelling_variants(frame).collect()}
    assert got["color"] == ("colour", "colour", 390, 2, 2000)
    assert got["colr"] == ("color", "colour", 70, 3, 390)
    assert got["clr"] == ("colr", "colour", 2, 1, 70)
    assert got["colours"] == (None, "colours", 1000, 1, None)
    assert got["single"] == (None, "single", 7, 0, None)
    assert got["kolour"] == ("colour", "colour", 400, 1, 2000)
    assert spelling_variants(frame.limit(0)).count() == 0
    with pytest.raises(ValueError, match="factor"):
        spelling_variants(frame, factor=1)
