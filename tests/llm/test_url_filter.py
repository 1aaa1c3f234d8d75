"""URL verdicts against a plain reading of the rules. Urls and rules are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from pitchside.llm import url_filter


def fitting(host: str, path: str, rules: list[tuple[str, str, str]]) -> tuple[str | None, str]:
    found = [(len(h + p), len(h), h + p, verdict == "block") for h, p, verdict in rules
             if host and (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (max(found)[2], "block" if max(found)[3] else "allow") if found else (None, "allow")


def drawn(seed: int) -> tuple[list[tuple[str, str]], list[tuple[str, str, str]]]:
    rng = random.Random(seed)
    host = lambda: ".".join(rng.choices(("a", "b", "cc", "www"), k=rng.randrange(1, 5)) + [rng.choice(("com", "net"))])
    path = lambda: "".join(rng.choices(("/en", "/e", "/", "/x.html"), k=rng.randrange(0, 4)))
    return [(host(), path()) for _ in range(3_000)], [(host(), path(), rng.choice(("allow", "block"))) for _ in range(400)]


@pytest.mark.parametrize("most_keys", [20_000_000, 150])
def test_longest_rule_decides(spark, monkeypatch, most_keys):
    monkeypatch.setattr(url_filter, "MOST_KEYS", most_keys)
    pages, rules = drawn(5)
    urls = [(i, f"http://{host.upper()}{path}{'?q=://x/' if i % 3 else '#/en/'}", 1) for i, (host, path) in enumerate(pages)]
    got = url_filter.judge_urls(spark.createDataFrame(urls, "page_id long, url string, labels int"),
                                spark.createDataFrame(rules + rules[:9], "host string, path string, verdict string"))
    assert got.columns == ["page_id", "url", "labels", "host", "path", "rule", "verdict"]
    rows = {r.page_id: r for r in got.collect()}
    for i, (host, path) in enumerate(pages):
        assert (rows[i].host, rows[i].path) == (host, path)
        assert (rows[i].rule, rows[i].verdict) == fitting(host, path, rules)
    assert len({r.verdict for r in rows.values()}) == 2


def test_odd_urls(spark):
    urls = [None, "", "example.com/en/", "https://", "https://example.com", "https://EXAMPLE.com/en/" + "x" * 90_000,
            "a\nb://www.example.com/en/?x", "http://xample.com/EN/", "://net/fr/", "://net/fr/"]
    rules = spark.createDataFrame(url_filter.RULES, "host string, path string, verdict string")
    pages = spark.createDataFrame([(url,) for url in urls], "url string")
    got = url_filter.judge_urls(pages, rules).collect()
    assert [(r.rule, r.verdict) for r in got] == [(None, "allow")] * 5 + [
        ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("com/", "allow"), ("net/fr/", "block"),
        ("net/fr/", "block")]
    assert [len(r.host) + len(r.path) for r in got[:5]] == [0, 0, 0, 0, 11]
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in url_filter.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_cascade_is_exact_for_all_keys_of_the_corpus(spark):
    keys = spark.range(3_000).selectExpr("cast(id as string) as key")
    universe = spark.range(60_000).selectExpr("cast(id as string) as key")
    cascade = url_filter.build_cascade(keys, universe, 60_000)
    hashes = url_filter._hashes(url_filter._hashed(universe).toPandas())
    assert np.flatnonzero(url_filter.listed(cascade, hashes)).tolist() == [*range(3_000)]
    assert len(cascade) > 2 and sum(bloom.words.nbytes for bloom in cascade) < 3 * 3_000
