"""Small hand-built inputs for worked cases (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

FIXTURE_SCHEMA = (
    "fixture_id long, fixture_date timestamp_ntz, fixture_status_short string, "
    "fixture_status_elapsed int, league_id long, league_season int, teams_home_id long, "
    "teams_away_id long, goals_home int, goals_away int, score_halftime_home int, "
    "score_halftime_away int, polled_at timestamp_ntz, fixture_venue_id long, "
    "fixture_venue_name string, fixture_venue_city string, league_country string")

SCORE_SCHEMA = (
    "fixture_id long, polled_at timestamp_ntz, fixture_date timestamp_ntz, league_id long, "
    "league_country string, league_name string, home_team string, away_team string, "
    "status_short string, status_elapsed int, goals_home int, goals_away int, "
    "home_team_id long, away_team_id long")

ODDS_SCHEMA = ("fixture_id long, league_id long, bookmaker_id long, odd_type string, "
               "home decimal(8,2), draw decimal(8,2), away decimal(8,2), "
               "update_at timestamp_ntz, polled_at timestamp_ntz")

EVENT_SCHEMA = ("fixture_id long, event_seq int, time_elapsed int, time_extra int, team_id long, "
                "player_id long, assist_id long, type string, detail string, "
                "polled_at timestamp_ntz")

LEAGUE_SCHEMA = ("league_id long, season int, league_name string, league_type string, "
                 "country_name string, country_code string, season_start date, season_end date, "
                 "is_current boolean, cov_events boolean, cov_lineups boolean, "
                 "cov_statistics boolean, cov_standings boolean, cov_odds boolean, "
                 "league_level int, is_men string, is_senior string, h_tag string")

T0 = dt.datetime(2025, 5, 1, 12, 0)


def ts(days: float = 0, minutes: float = 0) -> dt.datetime:
    return T0 + dt.timedelta(days=days, minutes=minutes)


def fixture(fid, home, away, gh, ga, date, status="FT", league=1, polled=None, ht=(None, None),
            elapsed=90):
    return (fid, date, status, elapsed, league, 2024, home, away, gh, ga, ht[0], ht[1],
            polled or date + dt.timedelta(hours=3), None, None, None, None)


def score(fid, polled, gh, ga, status="1H", league=1, minute=30, country="Arvenia",
          name="Test League"):
    return (fid, polled, T0, league, country, name, "Home FC", "Away FC", status, minute, gh, ga,
            100, 200)


def odds(fid, home, draw, away, bookmaker=4, polled=None, league=1):
    from decimal import Decimal as D
    p = polled or T0
    return (fid, league, bookmaker, "Match Winner", D(str(home)), D(str(draw)), D(str(away)), p, p)


def league(lid, level=1, tag="#Tag", current=True, season=2024):
    return (lid, season, "Test League", "League", "Arvenia", "QA", dt.date(2024, 8, 1),
            dt.date(2025, 5, 31), current, True, True, True, True, True, level, "Y", "Y", tag)
