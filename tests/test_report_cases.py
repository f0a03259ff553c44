"""Reports over small tables, with results worked out by hand."""

import datetime as dt

import pytest

from strata import config
from strata.operators import events, games
from strata.plans import report_jobs
from strata.sources.schemas import TABLES
from tests import brute

START = 1_748_908_800_000  # 2025-06-03 00:00 UTC
MINUTE = 60_000


def at(ms):
    return dt.datetime.fromtimestamp(ms / 1000)


def table(spark, name, rows):
    """Rows of a landed table; columns that are not given are null."""
    schema = TABLES[name]
    fields = schema.fieldNames() if hasattr(schema, "fieldNames") else [c.split()[0] for c in schema.split(",")]
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], schema)


def test_visits_end_after_half_an_hour_of_silence(spark):
    def event(uuid, player, minutes, name="x", payload="{}", **more):
        ms = START + minutes * MINUTE
        return {"uuid": uuid, "distinct_id": player, "event_timestamp": ms, "event_name": name, "properties": payload,
                "dt": "2025-06-04", "hour": "00", "os": "android", **more}

    move = '{"game_id": "7", "game_type": "0"}'
    rows = [
        event("a", "p", -20, config.MOVE_EVENT, move), event("a", "p", -20, config.MOVE_EVENT, move),  # one event, sent twice
        event("b", "p", 10, config.MOVE_EVENT, '{"game_id": "8"}'),  # exactly 30 minutes later, over midnight
        event("c", "p", 40.001, config.BANNER_REVENUE_EVENT, '{"revenue": 0.5}'),  # just too late
        event("d", "p", 60, config.MEDIATION_REVENUE_EVENTS[0], '{"revenue": 0.25, "adFormat": " INTER "}'),
        event("e", "p", 60, config.MEDIATION_REVENUE_EVENTS[0], '{"revenue": 9, "adFormat": "native"}'),
        event("f", "p", 89, "x", '{"game_id"'),
        event("g", "q", 0), event("h", "q", 60 * 24 * 90),  # the second from a clock months ahead
    ]
    for r in rows:
        r["event_timestamp"] = int(r["event_timestamp"])
    found = sorted(map(tuple, events.player_visits(table(spark, "game_events", rows)).collect()))
    assert found == [
        ("p", 1, at(START - 20 * MINUTE), at(START + 10 * MINUTE), 2, 2, 2, 0.0),
        ("p", 2, at(START + 40 * MINUTE + 60), at(START + 89 * MINUTE), 4, 0, 0, 0.75),
        ("q", 1, at(START), at(START), 1, 0, 0, 0.0),
    ]


def test_visits_match_a_walk_through_the_log(spark, data_root):
    d = f"{data_root}/sf0.001"
    log = events.accepted_first_copies(report_jobs.Telemetry(spark, d).raw).select("distinct_id", "event_timestamp").collect()
    want, last = {}, {}
    for player, ms in sorted(map(tuple, log)):
        new = player not in last or ms - last[player] > 30 * MINUTE
        last[player] = ms
        visits = want.setdefault(player, [])
        visits += [0] * new
        visits[-1] += 1
    found = {}
    for r in report_jobs.player_visits(spark, d).orderBy("visit_no").collect():
        found.setdefault(r.player_id, []).append(r.events)
    assert found == want


def test_survival_curve(spark):
    ended = [("p", 1, 0, 2), ("p", 2, 0, 2), ("p", 3, 0, 5), ("p", None, 0, 9), ("p", 4, 0, 0), ("p", 9, None, 1)]
    # Game 5 has no logged end; it is known up to its third round.
    rounds = [("p", 5, 0, 1, None), ("p", 5, 0, 3, None), ("p", 1, 0, 2, brute.board_text(0)), ("q", 1, 0, 2, "[]")]
    curve = games.survival_curve(
        spark.createDataFrame(ended, "player_id string, game_id long, game_mode int, final_round int"),
        spark.createDataFrame(rounds, "player_id string, game_id long, game_mode int, round_id int, board_before string"))
    found = {(r.game_mode, r.round_no): tuple(r)[2:] for r in curve.collect()}
    assert found == {
        (0, 2): (5, 2, 0.4, 0.6, -15.0), (0, 3): (2, 0, 0.0, 0.6, None), (0, 5): (1, 1, 1.0, 0.0, None), (None, 1): (1, 1, 1.0, 0.0, None),
    }


@pytest.mark.parametrize("job", [report_jobs.round_survival_curve, report_jobs.creative_incident_report])
def test_reports_over_odd_tables(spark, data_root, job):
    assert job(spark, f"{data_root}/odd").count() > 0
