"""Streaming jobs: batch equivalence, restart and replay without loss or repeats."""

import os

from pyspark.sql import functions as F
from pyspark.sql.window import Window
from fieldstone.operators import telemetry as T
from fieldstone.plans import streams
from fieldstone.streaming import archives as A
from fieldstone.streaming import row_counts as R

DRAIN = {"availableNow": True}


def _parts(df, parts, order):
    """``df`` cut into ``parts`` consecutive slices by ``order``."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    return [ranked.where(F.col("_part") == i).drop("_part") for i in range(1, parts + 1)]


def _split_into_files(df, folder, parts, order):
    """Write ``df`` as ``parts`` Parquet files, each one micro-batch later."""
    for i, part in enumerate(_parts(df, parts, order), start=1):
        part.coalesce(1).write.parquet(f"{folder}/part-{i:03d}")


def _stream(spark, folder):
    schema = spark.read.parquet(f"{folder}/*").schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/*")


def _drain(query):
    query.awaitTermination()
    assert query.exception() is None


def test_alarm_archive_restart_and_replay(spark, sf001, scratch):
    messages = spark.read.parquet(f"{sf001}/vehicle_messages.parquet")
    src = f"{scratch}/src"
    first, second, third = _parts(messages, 3, ["partition", "offset"])
    root, ckpt = f"{scratch}/archive", f"{scratch}/ckpt"
    # The first run sees two of the three files.
    first.coalesce(1).write.parquet(f"{src}/part-001")
    second.coalesce(1).write.parquet(f"{src}/part-002")
    _drain(A.archive_alarms(_stream(spark, src), root, ckpt, "NOW", trigger=DRAIN))
    # Drop the last batch's commit marker, as after a crash before the commit: it must be replayed.
    last = max(int(n) for n in os.listdir(f"{ckpt}/commits") if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(f"{ckpt}/commits/{name}"):
            os.remove(f"{ckpt}/commits/{name}")
    third.coalesce(1).write.parquet(f"{src}/part-003")
    _drain(A.archive_alarms(_stream(spark, src), root, ckpt, "NOW", trigger=DRAIN))
    archived = sorted(r["line"] for r in A.read_index(spark, root).collect())
    expected = sorted(r["line"] for r in T.flatten_alarms(messages, "NOW").collect())
    assert archived == expected
    text = sorted(r["value"] for r in A.read_archive_text(spark, root).collect())
    assert text == expected


def test_gps_parquet_archive_matches_batch(spark, sf001, scratch):
    messages = spark.read.parquet(f"{sf001}/vehicle_messages.parquet")
    src = f"{scratch}/src"
    _split_into_files(messages, src, 2, ["partition", "offset"])
    root = f"{scratch}/gps"
    _drain(A.archive_gps_parquet(_stream(spark, src), root, f"{scratch}/ckpt", trigger=DRAIN))
    archived = A.read_parquet_archive(spark, root)
    assert set(archived.columns) >= {"bucket", "partition", "offset"}
    cols = [c for c in T.parse_gps(messages).columns]
    assert sorted(map(tuple, archived.select(*cols).collect())) == sorted(map(tuple, T.parse_gps(messages).collect()))


def test_row_counts_seeded_from_snapshot(spark, scratch):
    schema = "seq bigint, op string, row_key binary, family string, qualifier string, ts bigint, value string"
    snapshot = spark.createDataFrame([(bytearray(b"a"), "C1", "q", 1, 0, "v")],
                                     "row_key binary, family string, qualifier string, ts bigint, seq bigint, "
                                     "value string")
    rows = [(1, "put", bytearray(b"a"), "C1", "q", 2, "w"), (2, "put", bytearray(b"b"), "C1", "q", 2, "w"),
            (3, "delete", bytearray(b"z"), None, None, 3, None)]
    src = f"{scratch}/src"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{src}/part-001")
    state = f"{scratch}/state"
    _drain(R.maintain_row_counts(_stream(spark, src), state, f"{scratch}/ckpt", splits=[], snapshot=snapshot,
                                 trigger=DRAIN))
    (row,) = R.latest_counts(spark, state).collect()
    assert (row["net_mutations"], row["live_rows"]) == (2, 2)


def test_row_counts_of_one_hot_row_over_batches_and_a_restart(spark, scratch):
    schema = "seq bigint, op string, row_key binary, family string, qualifier string, ts bigint, value string"
    src, state, ckpt = f"{scratch}/src", f"{scratch}/state", f"{scratch}/ckpt"

    def arrive(name, rows):
        """Store mutations ``(seq, op, family, qualifier)`` of the row, drain them, and return both counters."""
        data = [(seq, op, bytearray(b"hot"), family, qualifier, seq, None) for seq, op, family, qualifier in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(f"{src}/{name}")
        _drain(R.maintain_row_counts(_stream(spark, src), state, ckpt, splits=[], trigger=DRAIN))
        (row,) = R.latest_counts(spark, state).collect()
        return row["net_mutations"], row["live_rows"]

    assert arrive("1", [(i, "put", f"C{i % 2}", f"q{i}") for i in range(300)]) == (300, 1)
    assert arrive("2", [(400, "delete", "C0", None), (401, "delete", "C1", "q1")]) == (298, 1)
    assert arrive("3", [(500, "delete", None, None)]) == (297, 0)
    assert arrive("4", [(450, "put", "C0", "q0")]) == (298, 0)  # late: the row's delete is newer
    assert arrive("5", [(501, "put", "C0", "q0")]) == (299, 1)
    assert arrive("6", [(502, "delete", "C0", "q0")]) == (298, 0)


def test_row_counts_touch_state_once_for_many_cells_and_deletes(spark, scratch):
    schema = "seq bigint, op string, row_key binary, family string, qualifier string, ts bigint, value string"
    src, state, ckpt = f"{scratch}/src", f"{scratch}/state", f"{scratch}/ckpt"
    puts = [(i, "put", b"%d" % (i % 50), "C1", f"q{i // 50}", i, None) for i in range(400)]
    deletes = [(400 + i, "delete", b"%d" % i, None, None, 0, None) for i in range(49)]
    spark.createDataFrame(puts + deletes, schema).coalesce(1).write.parquet(f"{src}/1")
    query = R.maintain_row_counts(_stream(spark, src), state, ckpt, splits=[], trigger=DRAIN)
    _drain(query)
    (row,) = R.latest_counts(spark, state).collect()
    assert (row["net_mutations"], row["live_rows"]) == (351, 1)
    entries = max(sum(op["numRowsTotal"] for op in p["stateOperators"]) for p in query.recentProgress)
    assert entries <= 400 + 50  # one for each cell and each row at most


def test_row_counts_of_a_table_keep_about_a_hundred_cells_in_a_page(spark, sf001, monkeypatch):
    started, start = [], R.maintain_row_counts
    monkeypatch.setattr(R, "maintain_row_counts", lambda *args, **options: started.append(start(*args, **options)) or started[0])
    assert streams.maintained_row_counts(spark, sf001).count() == 4
    pages = max(op["numRowsTotal"] for p in started[0].recentProgress for op in p["stateOperators"])
    assert 0 < pages <= spark.read.parquet(f"{sf001}/cell_mutations.parquet").count() / 100
