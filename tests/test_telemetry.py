"""Vehicle message decoding, lines, windows and lateness on invented messages."""

import datetime
import json

import pytest

from fieldstone.operators import telemetry as T

SCHEMA = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
T0 = datetime.datetime(2026, 3, 1, 0, 0, 0)


def _msgs(spark, rows):
    """rows: (topic, value text or None, offset, broker seconds after T0)."""
    data = [(None, None if v is None else bytearray(v.encode()), t, 0, off, T0 + datetime.timedelta(seconds=s))
            for t, v, off, s in rows]
    return spark.createDataFrame(data, SCHEMA)


def _alarm(key, type_id, ts, **extra):
    body = {"ProcessKey": key, "Alarm": {"AlertTypeID": type_id, "AlertType": f"t{type_id}", "TimeStamp": ts,
                                         "Speed": 10.5, "Position": {"Lat": 1.5, "GPSValid": True}}}
    body.update(extra)
    return json.dumps(body)


def test_gps_defaults_and_line(spark):
    # Invented GPS messages for the test.
    full = json.dumps({"processKey": "pk", "devId": "d", "time": 1550807964, "mileage": 16777217, "speed": 11.6,
                       "gpsValid": True, "lat": 30.5, "unknownField": 1})
    rows = [("veh.gps", full, 0, 0), ("veh.gps", "{}", 1, 0), ("veh.gps", '{"processKey": "x",', 2, 0),
            ("veh.gps", None, 3, 0)]
    msgs = _msgs(spark, rows)
    parsed = {r["offset"]: r for r in T.parse_gps(msgs).collect()}
    assert set(parsed) == {0, 1}
    assert parsed[1]["process_key"] is None and parsed[1]["event_time"] == 0 and parsed[1]["gps_valid"] is False
    lines = {r["offset"]: r["line"].split("\t") for r in T.flatten_gps(msgs, "NOW").collect()}
    assert len(lines[0]) == 32
    assert lines[0][9] == "16777216.000000" and lines[0][15] == "11.600000" and lines[0][20] == "1"
    assert lines[1][0] == "null" and lines[1][2] == "0" and lines[1][20] == "0" and lines[1][31] == "0"
    assert lines[0][28:32] == ["NOW", "NOW", "AI", "1550807964"]
    reasons = {r["offset"]: r["reason"] for r in T.quarantine(msgs).collect()}
    assert reasons == {2: "malformed", 3: "null_value"}


def test_alarm_defaults_and_hour(spark):
    # Invented alarm messages for the test, one without an Alarm object.
    rows = [("veh.alarm", _alarm("k", 2, 1550807964, StateList=[{"TimeStamp": 1}, {"TimeStamp": 2}]), 0, 0),
            ("veh.alarm", json.dumps({"ProcessKey": "k2", "StateList": None}), 1, 0)]
    msgs = _msgs(spark, rows)
    parsed = {r["offset"]: r for r in T.parse_alarms(msgs).collect()}
    assert parsed[0]["state_count"] == 2 and parsed[0]["lat"] == 1.5
    assert (parsed[1]["alert_type"], parsed[1]["event_time"], parsed[1]["state_count"]) == ("", 0, 0)
    flat = {r["offset"]: r for r in T.flatten_alarms(msgs, "NOW").collect()}
    assert flat[0]["event_hour"] == "2019022211"
    assert flat[1]["event_hour"] == "1970010108"
    fields = flat[0]["line"].split("\t")
    assert len(fields) == 40 and fields[18] == "true" and fields[33] == "-1" and fields[39] == "t2"
    assert flat[1]["line"].split("\t")[18] == "false"


def test_filter_types(spark):
    rows = [("veh.alarm", _alarm("k", t, 100), i, 0) for i, t in enumerate([2, 5, 14])]
    rows.append(("veh.alarm", json.dumps({"ProcessKey": "k"}), 9, 0))
    kept = {r["offset"] for r in T.filter_alarm_types(T.parse_alarms(_msgs(spark, rows))).collect()}
    assert kept == {0, 2}


def test_repeated_pairs(spark):
    base = 1772323200
    rows = [("veh.alarm", _alarm("k", 2, base + s), i, i) for i, s in enumerate([0, 10, 25, 45])]
    rows.append(("veh.alarm", _alarm("k", 5, base + 12), 10, 3))
    pairs = sorted((r["first_time"] - base, r["second_time"] - base)
                   for r in T.repeated_alarm_pairs(_msgs(spark, rows)).collect())
    assert pairs == [(0, 10), (10, 25)]


def test_pairs_across_days(spark):
    midnight = 1772323200
    rows = [("veh.alarm", _alarm("k", 2, midnight - 5), 0, 0), ("veh.alarm", _alarm("k", 2, midnight + 5), 1, 1)]
    pairs = [(r["first_offset"], r["second_offset"]) for r in T.repeated_alarm_pairs(_msgs(spark, rows)).collect()]
    assert pairs == [(0, 1)]


def test_lateness(spark):
    base = 1772323200
    rows = [("veh.alarm", _alarm("a", 1, base + 5000), 0, 0),
            ("veh.alarm", _alarm("b", 1, base + 3700), 1, 10),     # 1300 s behind: late
            ("veh.alarm", _alarm("c", 1, base + 3900), 2, 10),     # 1100 s behind: on time
            ("veh.alarm", _alarm("d", 1, base), 3, 0),             # same broker time as the first: not behind it
            ("veh.alarm", _alarm("e", 1, base + 4000), 4, 200)]    # a later minute bucket
    late = {r["offset"]: r["behind"] for r in T.late_alarms(_msgs(spark, rows)).collect()}
    assert late == {1: 1300}
    windows = T.alarm_first_per_sliding_window(_msgs(spark, rows)).collect()
    assert {r["process_key"] for r in windows} == {"a", "c", "d", "e"}
    assert all(r["alarms"] == 1 for r in windows) and len(windows) == 16


def test_first_per_window_and_thinning(spark):
    base = 1772323200
    rows = [("veh.alarm", _alarm("k", 1, base + 3), 5, 0), ("veh.alarm", _alarm("k", 1, base + 3), 2, 1),
            ("veh.alarm", _alarm("k", 1, base + 7), 1, 2)]
    got = {r["window_start"].timestamp() - base: (r["first_offset"], r["alarms"])
           for r in T.alarm_first_per_sliding_window(_msgs(spark, rows)).collect()}
    assert got[0] == (2, 3) and got[5] == (1, 1) and got[-15] == (2, 2)
    gps = [("veh.gps", json.dumps({"processKey": None, "time": 0, "speed": 1.0}), 0, 0),
           ("veh.gps", json.dumps({"processKey": "p", "time": base + 25, "speed": 2.0}), 1, 0),
           ("veh.gps", json.dumps({"processKey": "p", "time": base + 21, "speed": 3.0}), 2, 0)]
    thin = {(r["process_key"], r["window_start"].timestamp()): (r["offset"], r["points"])
            for r in T.gps_thinning(_msgs(spark, gps)).collect()}
    assert thin == {(None, 0): (0, 1), ("p", base + 20): (2, 2)}


def test_dedup(spark):
    v = _alarm("k", 1, 100)
    rows = [("veh.alarm", v, 7, 5), ("veh.alarm", v, 3, 9), ("veh.gps", v, 1, 0), ("veh.alarm", None, 8, 0)]
    got = sorted((r["topic"], r["offset"], r["copies"]) for r in T.dedup_messages(_msgs(spark, rows)).collect())
    assert got == [("veh.alarm", 7, 2), ("veh.gps", 1, 1)]


def _brute_force_late(rows, lateness=1200):
    """(partition, offset) -> behind, for alarms more than ``lateness`` s behind earlier arrivals."""
    late = {}
    for p, o, t, ts in rows:
        earlier = [e for _, _, e, other in rows if other < ts]
        if earlier and max(earlier) - t > lateness:
            late[(p, o)] = max(earlier) - t
    return late


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("buckets", [1, 7, 64])
def test_lateness_matches_brute_force(spark, data_root, folder, buckets):
    msgs = spark.read.parquet(f"{data_root}/{folder}/vehicle_messages.parquet")
    alarms = T.alarm_rows_with_time(msgs)
    rows = [(r["partition"], r["offset"], r["event_time"], r["timestamp"]) for r in alarms.collect()]
    expected = _brute_force_late(rows)
    got = {(r["partition"], r["offset"]): r["behind"]
           for r in T.with_lateness(alarms, buckets=buckets).where("behind > 1200").collect()}
    assert got == expected


def test_local_hour_ignores_session_zone(spark):
    rows = [("veh.alarm", _alarm("k", 2, 1550807964), 0, 0), ("veh.alarm", json.dumps({"ProcessKey": "k"}), 1, 0)]
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        hours = {r["offset"]: r["event_hour"] for r in T.flatten_alarms(_msgs(spark, rows), "NOW").collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert hours == {0: "2019022211", 1: "1970010108"}


def test_fail_instead_of_quarantine(spark):
    # Made-up messages for the test; the first is deliberately cut short.
    rows = [("veh.gps", '{"processKey": "x",', 0, 0), ("veh.alarm", _alarm("k", 2, 100), 1, 0)]
    msgs = _msgs(spark, rows)
    with pytest.raises(T.UnusableMessagesError):
        T.parse_gps(msgs, on_error="fail")
    assert T.parse_alarms(msgs, on_error="fail").count() == 1
    assert T.parse_gps(msgs).count() == 0
