"""Streaming statistics: cleaned team statistics, and per-poll deltas."""

from __future__ import annotations

import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pitchside.plans.live import DELTA_COUNTERS
from pitchside.sources.ingest import ingest_team_stats
from pitchside.streaming.runner import EVENT_TS, with_event_time


def stream_team_stats(raw_responses: DataFrame) -> DataFrame:
    """Landed statistics responses cleaned and widened as they arrive.

    Parsing is per-row, so the stream is stateless; the file sink and the
    checkpoint make each response land exactly once, also after a restart.
    Bad responses yield no rows and never stop the stream.
    """
    return ingest_team_stats(raw_responses)


DELTA_OUT = ("fixture_id long, team_id long, polled_at timestamp_ntz, minute int, "
             "status_short string, " + ", ".join(f"d_{c} int" for c in DELTA_COUNTERS)
             + ", late boolean")
#: Arrow tables: polls that wait for their turn, and the last kept poll of each team.
DELTA_STATE = "pending binary, last binary"
#: Groups of fixtures that share a state. A checkpoint keeps the number it was started with.
DELTA_GROUPS = 512
_TEAM = ["fixture_id", "team_id"]


def _pack(polls: pd.DataFrame) -> bytes:
    out = io.BytesIO()
    polls.reset_index(drop=True).to_feather(out, compression="zstd")
    return out.getvalue()


def _unpack(packed: bytes) -> pd.DataFrame:
    return pd.read_feather(io.BytesIO(packed))


def _output(polls: pd.DataFrame, changes: pd.DataFrame, late: bool) -> pd.DataFrame:
    ints = pd.concat([polls[["minute"]], changes.add_prefix("d_")], axis=1).astype("Int32")
    return pd.concat([polls[_TEAM], pd.to_datetime(polls["us"], unit="us").rename("polled_at"), ints["minute"],
                      polls["status_short"], ints.drop(columns="minute")], axis=1).assign(late=late)


def _release(ready: pd.DataFrame, last: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Align the polls in ``ready`` with their scores and take the changes since each team's poll before.

    ``last`` has each team's last kept poll. Returns the rows to emit and the new ``last``.
    """
    scores = ready.loc[~ready["is_stat"], ["fixture_id", "us", "status_short"]]
    aligned = ready[ready["is_stat"]].drop(columns="status_short").merge(scores, on=["fixture_id", "us"])
    polls = pd.concat([part for part in (last.assign(new=False), aligned.assign(new=True)) if len(part)] or [last.assign(new=False)])
    polls = polls.sort_values([*_TEAM, "us"], ignore_index=True)
    halftime = polls["status_short"].eq("HT")
    polls = polls[~(halftime & halftime.shift(fill_value=False) & polls.duplicated(_TEAM))]
    counters = polls[DELTA_COUNTERS]
    changes = counters - counters.shift().where(polls.duplicated(_TEAM))
    return (_output(polls[polls["new"]], changes[polls["new"]], late=False),
            polls.drop_duplicates(_TEAM, keep="last")[last.columns])


def _deltas_fn(expire_ms: int):
    def fn(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pending, last = map(_unpack, state.get) if state.exists else (None, None)
        if not state.hasTimedOut:
            new = pd.concat(list(pdfs), ignore_index=True).drop(columns=[EVENT_TS, "fixture_group"], errors="ignore")
            new = new.astype(dict.fromkeys(["minute", *DELTA_COUNTERS], "float64"))
            if last is None:
                pending = last = new.iloc[:0]
            late = new["us"] <= new["fixture_id"].map(last.groupby("fixture_id")["us"].max())
            missed = new[late & new["is_stat"]]
            if len(missed):
                yield _output(missed, missed[DELTA_COUNTERS] * float("nan"), late=True)
            pending = pd.concat([part for part in (pending, new[~late]) if len(part)] or [pending])
            pending = pending.drop_duplicates([*_TEAM, "us", "is_stat"])
            heard = new["fixture_id"]
        else:
            heard = pending["fixture_id"]
        wm = state.getCurrentWatermarkMs()
        # Matches that nothing is heard of any more are forgotten.
        ends = last.groupby("fixture_id")["us"].transform("max") // 1000 + expire_ms
        last = last[(ends >= wm) | last["fixture_id"].isin(heard) | last["fixture_id"].isin(pending["fixture_id"])]
        ready = pending["us"] <= wm * 1000
        if ready.any():
            out, last = _release(pending[ready], last)
            pending = pending[~ready]
            if len(out):
                yield out
        if not len(pending) and not len(last):
            if state.exists:
                state.remove()
            return
        state.update((_pack(pending), _pack(last)))
        ends = last.groupby("fixture_id")["us"].max() // 1000 + expire_ms
        state.setTimeoutTimestamp(max(int(min([*(pending["us"] // 1000).nsmallest(1), *ends.nsmallest(1)])), wm + 1))
    return fn


def _polls(rows: DataFrame, is_stat: bool) -> DataFrame:
    """Statistics or scores in the columns that both share; a score has no team."""
    def own(name: str, kind: str, has: bool):
        return (F.col(name) if has else F.lit(None)).cast(kind).alias(name)

    return rows.select("fixture_id", (F.col("team_id") if is_stat else F.lit(-1)).cast("long").alias("team_id"),
                       F.unix_micros(EVENT_TS).alias("us"), EVENT_TS, F.lit(is_stat).alias("is_stat"),
                       own("status_short", "string", not is_stat),
                       *[own(c, "int", is_stat) for c in ["minute", *DELTA_COUNTERS]])


def stream_stat_deltas(stats: DataFrame, scores: DataFrame, delay: str = "10 minutes",
                       expire: int = 6 * 3600 * 1000) -> DataFrame:
    """Per team and poll, the change since the previous poll, as statistics stream in.

    Both streams are buffered in state, many fixtures at a time, until the watermark
    (latest poll seen minus ``delay``) passes them; then polls are aligned with
    their score row, repeated half-time polls dropped and deltas taken in poll
    order, so the result equals the batch deltas whatever the batch split.
    A poll that arrives after its fixture has moved past it gives no deltas: it
    is emitted with ``late = true`` or, once the watermark has passed it, dropped
    and counted (``runner.run_available_now`` reports the count).
    """
    polls = _polls(with_event_time(stats, "polled_at"), True).unionByName(
        _polls(with_event_time(scores, "polled_at"), False)).withWatermark(EVENT_TS, delay)
    group = F.pmod(F.xxhash64("fixture_id"), F.lit(DELTA_GROUPS)).alias("fixture_group")
    return polls.select("*", group).groupBy("fixture_group").applyInPandasWithState(
        _deltas_fn(expire), DELTA_OUT, DELTA_STATE, "append", GroupStateTimeout.EventTimeTimeout)
