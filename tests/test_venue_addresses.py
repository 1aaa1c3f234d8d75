"""Venue search addresses checked against a plain-Python reading of the fixtures log."""

from __future__ import annotations

import os
import re
import unicodedata
from collections import Counter

import pyarrow.parquet as pq
import pytest

from pitchside.plans import venues
from tests.conftest import data_root

NON_ASCII = re.compile(r"[^\x00-\x7f]")


def _fold(text):
    if text is None:
        return None
    marks_removed = "".join(ch for ch in unicodedata.normalize("NFKD", text)
                            if unicodedata.category(ch) not in ("Mn", "Mc", "Me"))
    return NON_ASCII.sub("", marks_removed).strip()


def _expected(folder: str) -> Counter:
    rows = pq.read_table(os.path.join(data_root(), folder, "fixtures.parquet")).to_pylist()
    newest = {}
    for r in rows:
        best = newest.get(r["fixture_id"])
        if best is None or r["polled_at"] > best["polled_at"]:
            newest[r["fixture_id"]] = r
    keys = set()
    for r in newest.values():
        vid, name, city = r["fixture_venue_id"], r["fixture_venue_name"], r["fixture_venue_city"]
        if vid is None or name is None or city is None:
            continue
        keys.add((vid, name, city, r["league_country"]))
    out = Counter()
    for vid, name, city, country in keys:
        city_country = None if country is None else _fold(f"{city}, {country}")
        out[(vid, name, city, country, _fold(f"{name}, {city}"), city_country)] += 1
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_venue_addresses(spark, folder):
    df = venues.venue_addresses_job(spark, os.path.join(data_root(), folder))
    assert df.columns == ["fixture_venue_id", "fixture_venue_name", "fixture_venue_city",
                          "league_country", "addr_name_city", "addr_city_country"]
    got = Counter(tuple(r) for r in df.collect())
    want = _expected(folder)
    assert want
    assert any(k[4] != f"{k[1]}, {k[2]}" for k in want), "no folded text exercised"
    assert got == want


def test_gazetteer_matches_whatever_the_case_and_takes_the_first_known_place(spark):
    from pitchside.plans import venues
    # Made-up places and venues for this test.
    places = spark.createDataFrame([(3, "SÃO PARK, Lund ", 1.0, 2.0), (2, "Sao Park, Lund", 3.0, 4.0), (1, "Sao Park, Lund", None, 4.0),
                                    (4, "lund, Arvenia", 5.0, 6.0), (5, None, 7.0, 8.0)],
                                   "place_id long, address string, latitude double, longitude double")
    found = spark.createDataFrame([(1, "São Park", "Lund", "Arvenia"), (2, "Other", "Lund", "Arvenia"), (3, "Other", "Elsewhere", None)],
                                  "fixture_venue_id long, fixture_venue_name string, fixture_venue_city string, league_country string")
    got = venues.resolve_coordinates(venues.venue_addresses(found), venues.gazetteer(places)).orderBy("fixture_venue_id").collect()
    assert [(r.latitude, r.matched_on) for r in got] == [(3.0, "name_city"), (5.0, "city_country"), (None, None)]
