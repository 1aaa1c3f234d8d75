"""The filter audit against a plain count over all orders. Texts and labels are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

import pytest

from pitchside.llm import filter_audit

SCHEMA = "doc_id long, text string, lang string, mask int, n string"


def drawn_documents(seed: int, n: int) -> list[tuple]:
    rng = random.Random(seed)
    word = lambda: rng.choice(("alpha", "Beta", "GAMMA", "été")) + str(rng.randrange(rng.choice((5, 9_000))))
    texts = [None, "", " \n", "x" * 70_000, "A" * 30, "a|b", *(
        rng.choice((" ", "\x0b\t", "\n")).join(word() for _ in range(rng.choice((20, 99, 100, 130)))) + rng.choice(("", "", " #"))
        for _ in range(n // 3))]
    rows = [(i, rng.choice(texts), rng.choice((None, "en", "de"))) for i in range(n)]
    rows += [(i, text, rng.choice(("en", "fr"))) for i, text, _ in rng.sample(rows, n // 10)] + [(None, "a|b", "en")] * 2
    rng.shuffle(rows)
    return [(*row, 1, "x") for row in rows]


def plain_audit(rows: list[tuple], labels: dict[int, tuple]) -> dict[tuple, tuple]:
    first = {}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    failed = []
    for doc_id, text, lang, *_ in rows:
        text, words = text or "", (text or "").encode().split()
        tests = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                 "C": 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text), "D": any(c in text for c in "#$%&*|"),
                 "E": doc_id is not None and first[text] < doc_id}
        failed.append((lang or "", {k for k, v in tests.items() if v}, *labels.get(doc_id, (None, None))))
    out, total = {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        for i, own in enumerate(order):
            for part in {x[0] for x in failed}:
                here = [x for x in failed if x[0] == part]
                left = [x for x in here if not x[1] & set(order[:i])]
                gone = [x for x in left if own in x[1]]
                total[part, own] += len(gone)
                out[part, order, i + 1] = (
                    len(left) - len(gone), len(gone), sum(own in x[1] for x in here) - len(gone), sum(x[1] == {own} for x in here),
                    sum(x[2] == 1 for x in gone), sum(x[3] == 1 for x in gone))
    return {key: (*row, total[key[0], key[1][key[2] - 1]]) for key, row in out.items()}


@pytest.mark.parametrize("files", [1, 5])
def test_audit_equals_a_plain_count_whatever_comes_first(spark, tmp_path, files):
    rows, rng = drawn_documents(files, 150), random.Random(1)
    labels = {i: (rng.choice((0, 1, None)), rng.choice((0, 1))) for i in range(0, 150, 2)}
    for i in range(files):
        spark.createDataFrame(rows[i::files], SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(k, *v) for k, v in labels.items()] + [(1_000, 1, 1)], "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    got = filter_audit.filter_audit_job(spark, str(tmp_path))
    assert got.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost",
                           "toxic_lost", "shapley"]
    assert {tuple(row[:3]): tuple(row[3:]) for row in got.collect()} == plain_audit(rows, labels)


def test_no_documents_give_no_rows(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert filter_audit.filter_audit_job(spark, str(tmp_path)).count() == 0
