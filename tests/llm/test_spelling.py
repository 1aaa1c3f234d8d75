"""Spelling variants against brute force. The words are made up for the tests."""

from __future__ import annotations

import random

import pytest

from pitchside.llm import spelling


def one_edit_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def drawn_words(letters: str, longest: int, n: int) -> list[str]:
    rng = random.Random(len(letters) * longest)
    return sorted({"".join(rng.choices(letters, k=rng.randrange(longest + 1))) for _ in range(n)})


@pytest.mark.parametrize("letters, longest, n", [("ab", 7, 200), ("abc", 6, 400), ("abcdefgh", 4, 300), ("é×ß", 5, 90)])
def test_composition_accepts_each_pair_one_edit_apart_once(letters, longest, n):
    words = drawn_words(letters, longest, n)
    found = [tuple(sorted(pair[:2])) for pair in spelling.one_edit_pairs(words)]
    assert sorted(found) == [(a, b) for i, a in enumerate(words) for b in words[i + 1:] if one_edit_apart(a, b)]


def test_acceptor_is_minimal_and_exact():
    states = spelling.minimal_acceptor(["nation", "notion", "ration", "station"])
    assert len(states) == 9  # all four words end in the same states
    assert not states[-1][0] and [*states[-1][1]] == ["n", "r", "s"]
    assert [*spelling.one_edit_pairs([])] == []


@pytest.mark.parametrize("group", [3, 40, 5_000])
def test_variant_groups_equal_brute_force(spark, monkeypatch, group):
    monkeypatch.setattr(spelling, "GROUP", group)
    rng = random.Random(group)
    counts = {word: rng.choice((3, 4, 6, 8, 12, 24, 50)) for word in drawn_words("abc", 9, 500)}
    counts |= {"x" * 3_000: 3, "x" * 3_001: 9, "x" * 2_999 + "y": 3}
    got = {r.word: r for r in spelling.variant_groups(
        spark.createDataFrame([(*row, 1) for row in counts.items()], "word string, n long, root int")).collect()}
    assert got.keys() == counts.keys()
    form = {}
    for word, n in counts.items():
        near = [x for x in counts if abs(len(x) - len(word)) < 2 and one_edit_apart(x, word)]
        best = min(near, key=lambda x: (-counts[x], x), default=None)
        form[word] = best if best and counts[best] >= 2 * n else None
        assert (got[word].n, got[word].n_near, got[word].form) == (n, len(near), form[word])
        assert got[word].form_n == counts.get(form[word])
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        assert got[word].root == root


def test_words_are_counted_over_all_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "COUNTED", 5)
    texts = [None, "", "Hello, hello! HELLO", "ÉCOLE École école", "école-école école", "four four four", "z" * 70_000 + "'s"] * 2
    docs = spark.createDataFrame([(text, 1) for text in texts], "text string, n int")
    assert dict(spelling.word_counts(docs, 5, 2).collect()) == {"hello": 6, "école": 8, "École": 4, "z" * 70_000: 2}
    assert spelling.word_counts(docs.limit(0)).count() == 0
    assert spelling.variant_groups(spelling.word_counts(docs.limit(0))).count() == 0
