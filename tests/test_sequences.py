"""Jobs that follow rows over time, compared with plain loops and with small made-up rows."""

import json
import math
import os
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from fieldstone.operators import changes, readmissions, trips
from fieldstone.operators import telemetry as T
from fieldstone.plans import cohort, keyed, lines, services, telemetry
from fieldstone.plans.linkchecks import link_outages
from tests.compare import spark_rows

MESSAGE = "topic string, partition int, offset long, timestamp timestamp, value binary"


def messages(spark, *rows):
    """Made-up topic messages of (topic, JSON value), one offset each."""
    return spark.createDataFrame(
        [(topic, 0, i, None, bytearray(json.dumps(value).encode())) for i, (topic, value) in enumerate(rows)], MESSAGE)


def gps(time, valid=True, key="v", lat=10.0, lon=20.0, speed=1.0):
    return "veh.gps", {"processKey": key, "time": time, "gpsValid": valid, "lat": lat, "lon": lon, "speed": speed}


def alarm(time, key="v", valid=False):
    return "veh.alarm", {"ProcessKey": key, "Alarm": {"TimeStamp": time, "Position": {"GPSValid": valid, "Lat": 5.0, "Lon": 6.0}}}


def test_alarm_takes_the_latest_point_up_to_its_time(spark):
    rows = messages(spark, gps(160, lat=2.0), gps(100, lat=1.0), gps(158, valid=False), alarm(159), alarm(160), alarm(99),
                    alarm(1_000_000), alarm(159, valid=True), alarm(159, key="w"), gps(1, key=None), alarm(5, key=None))
    got = {r.offset: (r.lat, r.position_from, r.age_s) for r in trips.fill_alarm_positions(rows).collect()}
    assert got == {3: (1.0, "gps", 59), 4: (2.0, "gps", 0), 5: (None, None, None), 6: (2.0, "gps", 999_840),
                   7: (5.0, "alarm", 0), 8: (None, None, None), 10: (None, None, None)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_alarm_positions_match_a_loop(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    points = defaultdict(list)
    for p in telemetry.parse_gps_messages(spark, base).where("gps_valid").collect():
        points[p.process_key].append((p.event_time, p.partition, p.offset, p.lat, p.lon))
    expected = []
    for a in telemetry.parse_alarm_messages(spark, base).collect():
        best = max((p for p in points.get(a.process_key, []) if p[0] <= a.event_time), default=None)
        place = ((a.lat, a.lon, "alarm", 0) if a.gps_valid else (None,) * 4 if best is None
                 else (best[3], best[4], "gps", a.event_time - best[0]))
        expected.append((a.partition, a.offset, a.process_key, a.event_time, *place))
    got = [tuple(r) for r in telemetry.alarm_position_fill(spark, base).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_trips_are_cut_after_the_pause(spark):
    rows = messages(spark, gps(3601), gps(0, lat=0.0, lon=0.0), gps(1800, lat=0.0, lon=1.0, speed=9.0), gps(1800, lat=0.0, lon=1.0, speed=9.0),
                    gps(50, key=None), gps(60, key=None), gps(900, valid=False))
    got = {(r.process_key, r.start_time): (r.end_time, r.points, r.max_speed, round(r.distance_km, 6))
           for r in trips.vehicle_trips(rows).collect()}
    assert got == {("v", 0): (1800, 2, 9.0, round(6371 * math.pi / 180, 6)), ("v", 3601): (3601, 1, 1.0, 0.0),
                   (None, 50): (60, 2, 1.0, 0.0)}


def test_trips_match_a_loop(spark, sf001):
    kept = {(r.partition, r.offset) for r in telemetry.vehicle_message_dedup(spark, sf001).where("topic = 'veh.gps'").collect()}
    by_vehicle = defaultdict(set)
    for p in telemetry.parse_gps_messages(spark, sf001).where("gps_valid").collect():
        if (p.partition, p.offset) in kept:
            by_vehicle[p.process_key].add((p.event_time, p.partition, p.offset))
    expected = []
    for vehicle, points in by_vehicle.items():
        run = []
        for point in sorted(points):
            if run and point[0] - run[-1] > 1800:
                expected.append((vehicle, run[0], run[-1], len(run)))
                run = []
            run.append(point[0])
        expected.append((vehicle, run[0], run[-1], len(run)))
    got = [tuple(r)[:4] for r in telemetry.vehicle_trips(spark, sf001).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def change(kind, before, after, at="1"):
    return {"entry_type": "ROWDATA", "header": {"eventType": kind, "tableName": "t", "logfileName": "f", "logfileOffset": at},
            "body": json.dumps({"before": before, "after": after})}


def test_replay_of_changes(spark):
    complete = [change("INSERT", None, {"id": 1, "x": "a"}, "9"), change("UPDATE", {"id": 1}, {"id": 2, "x": None}, "10"),
                change("INSERT", None, {"id": 3}, "11"), change("DELETE", {"id": 3}, None, "12"),
                change("UPDATE", {"id": 2}, {"x": "lost id"}, "13"), change("DELETE", {"id": 2}, None, "x"),
                change("TRUNCATE", {"id": 2}, None, "14"), change("INSERT", None, {"id": "4"}, "15")]
    left_open = [{"entry_type": "TRANSACTIONBEGIN", "header": {}, "body": ""}, change("DELETE", {"id": 2}, None, "16")]
    rows = messages(spark, ("svc.binlog", {"id": 1, "entries": complete}), ("svc.binlog", {"id": 2, "entries": left_open}),
                    ("svc.binlog", {"id": 1, "entries": complete}))
    good, bad = changes.row_changes(changes.parse_batches(rows)[0])
    got = {r.row_id: (r.fields, r.logfile_offset) for r in changes.replay(good).collect()}
    assert got == {"2": ({"id": "2", "x": None}, "10"), "4": ({"id": "4"}, "15")}
    assert sorted((r.offset, r.entry_index, r.reason) for r in bad.collect()) == [
        (0, 4, "missing_id"), (0, 5, "bad_log_offset"), (2, 4, "missing_id"), (2, 5, "bad_log_offset")]


def test_replicated_tables_are_written(spark, sf001, scratch):
    written = services.run_replicate_changed_tables(spark, sf001, f"{scratch}/tables", f"{scratch}/bad")
    assert written.count() == services.replicate_changed_tables(spark, sf001).count() > 0


def test_log_offsets_sort_as_numbers_of_any_length(spark):
    numbers = ["-" + "9" * 60, "-" + "9" * 59 + "8", "-10", "-9", "-0", "+0007", "8", "10", "1" + "0" * 45, "2" + "0" * 45]
    rows = spark.createDataFrame([(n,) for n in reversed(numbers)], "n string")
    assert [r.n for r in rows.orderBy(changes.number_order(rows.n)).collect()] == numbers


def test_versions_of_changed_rows(spark):
    def timed(time, *change_parts):
        entry = change(*change_parts)
        entry["header"]["executeTime"] = time
        return entry

    # Made-up changes: an update, a deletion, a row stored again, a changed id, and times that are missing or no number.
    entries = [timed(10, "INSERT", None, {"id": 1, "x": "a"}, "1"), timed("20", "UPDATE", {"id": 1}, {"id": 1, "x": "b"}, "2"),
               timed(30, "DELETE", {"id": 1}, None, "3"), timed(40, "INSERT", None, {"id": 1, "x": "c"}, "1" + "0" * 40),
               timed("soon", "INSERT", None, {"id": 2}, "5"), timed(60, "UPDATE", {"id": 2}, {"id": 3}, "6"),
               change("DELETE", {"id": 3}, None, "7"), timed(80, "INSERT", None, {"id": 4}, "8")]
    rows = messages(spark, ("svc.binlog", {"id": 1, "entries": entries}), ("svc.binlog", {"id": 1, "entries": entries}))
    good, _ = changes.row_changes(changes.parse_batches(rows)[0])
    history = changes.row_history(good)
    got = sorted((r.row_id, r.version, r.fields.get("x"), r.valid_from, r.valid_to, r.current) for r in history.collect())
    assert got == [("1", 1, "a", 10, 20, False), ("1", 2, "b", 20, 30, False), ("1", 3, "c", 40, None, True),
                   ("2", 1, None, None, 60, False), ("3", 1, None, 60, None, False), ("4", 1, None, 80, None, True)]
    assert [(r.row_id, r.version) for r in changes.rows_as_of(history, 25).collect()] == [("1", 2)]


def test_current_versions_are_the_replicated_rows(spark, sf001, odd):
    for base in (sf001, odd):
        history = services.changed_row_history(spark, base)
        current = history.where("current").select("schema_name", "table_name", "row_id", "fields")
        rows = services.replicate_changed_tables(spark, base).select(*current.columns)
        assert spark_rows(current) == spark_rows(rows) and rows.count()


def test_readmission_within_thirty_days(spark):
    visits = spark.createDataFrame(
        [("a", 1, 20260320, 20260331), ("a", 1, 20260320, 20260331), ("b", 1, 20260430, 20260501), ("c", 2, 20260320, 20260331),
         ("d", 2, 20260501, None), ("e", None, 20260301, 20260302), ("f", None, 20260303, 20260230)],
        "visit_number string, patient_id long, admission_date int, discharge_date int")
    members = spark.createDataFrame([(v, 7) for v in "aabcdef"], "visit_number string, disease_id int")
    rules = spark.createDataFrame([(7, "seven"), (8, "eight")], "disease_id int, disease_name string")
    assert [tuple(r) for r in readmissions.readmission_rates(visits, members, rules).collect()] == [(7, "seven", 4, 1, 0.25)]


def test_readmissions_match_a_loop(spark, sf001):
    day = lambda n: date(n // 10000, n // 100 % 100, n % 100) if n else None
    stays = defaultdict(lambda: ([], []))
    for v in cohort.load_cohort_tables(spark, sf001).visits.collect():
        for dates, value in zip(stays[v.visit_number, v.patient_id], (v.admission_date, v.discharge_date)):
            dates.extend([day(value)] if value else [])
    expected = defaultdict(lambda: [0, 0])
    members = {(r.visit_number, r.disease_id) for r in cohort.cohort_classification(spark, sf001).collect()}
    for (visit, patient), (_, out) in stays.items():
        if out:
            again = patient is not None and any(
                p == patient and v != visit and ins and max(out) <= min(ins) <= max(out) + timedelta(30)
                for (v, p), (ins, _) in stays.items())
            for disease in (d for m, d in members if m == visit):
                expected[disease][0] += 1
                expected[disease][1] += again
    got = {r.disease_id: [r.discharges, r.readmitted] for r in cohort.cohort_readmissions(spark, sf001).collect()}
    assert got == dict(expected)


def test_folder_token_counts(spark, scratch):
    for folder, name, text in [("day1", "a.txt", "a, b,,a,\n \n"), ("day1", "b.txt", "a\r\nb\rB"), ("day2", "a.txt", "a")]:
        os.makedirs(f"{scratch}/{folder}", exist_ok=True)
        with open(f"{scratch}/{folder}/{name}", "w", newline="") as out:
            out.write(text)
    got = lines.folder_token_counts(spark, [f"{scratch}/day1", f"{scratch}/day2"]).collect()
    assert sorted(tuple(r) for r in got) == [("day1", "", 1), ("day1", "B", 1), ("day1", "a", 3), ("day1", "b", 2), ("day2", "a", 1)]


def test_keyed_import_reports_rows(spark, sf001, scratch):
    rows = keyed.run_keyed_query_import(spark, sf001, f"{scratch}/cells")
    cells = spark.read.parquet(f"{scratch}/cells")
    assert rows >= cells.select("row_key").distinct().count() > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_trip_alarms_equal_a_loop_over_trips(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    messages = spark.read.parquet(f"{base}/vehicle_messages.parquet")
    first = {(r.topic, r.partition, r.offset) for r in T.dedup_messages(messages).collect()}
    alarms = defaultdict(list)
    for a in {(a.partition, a.offset): a for a in T.parse_alarms(messages).collect()}.values():
        if (T.ALARM_TOPIC, a.partition, a.offset) in first and a.process_key is not None:
            alarms[a.process_key].append((a.event_time, a.alert_type_id))
    got = {(r.process_key, r.start_time): r for r in telemetry.trip_alarms(spark, base).collect()}
    seen = 0
    for trip in telemetry.vehicle_trips(spark, base).collect():
        types = Counter(kind for time, kind in alarms[trip.process_key] if trip.start_time <= time <= trip.end_time)
        row, n = got.pop((trip.process_key, trip.start_time)), types.total()
        assert (row.end_time, row.alarms, row.alarm_types) == (trip.end_time, n, dict(types))
        assert row.per_100km == (pytest.approx(100 * n / trip.distance_km) if trip.distance_km >= 1 else None)
        seen += n
    assert not got and seen
