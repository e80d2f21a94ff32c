"""Per-range row counters maintained from the mutation stream.

Two stateful steps follow each other. The first keeps the latest mutation of
every cell. The cells of a family are dealt into ``SPREAD`` groups, so a row
with very many cells or mutations is tracked by many tasks. A group reports its
newest put that stands. Deletes of a whole row or family need no cells and pass
on as they are. The second step compares a row's newest puts, one for each
group, with these deletes and tells when the row appears or disappears. State
does not depend on the order in which mutations arrive.

One access to the state costs as much as handling about a hundred cells. Groups
and rows are therefore kept in pages, dealt by hash, and a batch reads and
writes each page that it touches once. ``pages`` should be about a hundredth of
the cells that the table will have (``pages_for``); like the number of shuffle
partitions, it stays as it was when the query first started.

A ``foreachBatch`` sink adds these changes per key range to the counters of the
previous batch and writes them under the batch id, so a replayed batch (state
store and counters are both versioned by batch) counts exactly once.

``net_mutations`` is the fast counter (+1 per put, -1 per delete, seeded with
the snapshot's rows); ``live_rows`` is exact. A snapshot of an existing table
seeds the state as a second file stream of its cells.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.utils import AnalysisException

from fieldstone.operators import cells as C

MUTATION_COLUMNS = ["seq", "op", "row_key", "family", "qualifier"]
SEED_OP = "seed"
SPREAD = 1024
CELLS_IN_PAGE = 100
PAGES = 1 << 17  # for a table whose size is not known beforehand
COVERING = -1  # the group of deletes that cover a whole row or family
NEVER = -(1 << 62)  # before every sequence number
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
GROUP_SCHEMA = "row_key binary, family string, group int, newest bigint, net bigint, seeded boolean"
DELTA_SCHEMA = "row_key binary, live_delta bigint, net_delta bigint"


class CellPage(StatefulProcessor):
    """Tracks groups of cells; reports the newest put among a group's cells whose latest mutation is a put."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.cells = handle.getValueState("cells", "row_keys array<binary>, families array<string>, groups array<int>, "
                                                   "qualifiers array<string>, seqs array<bigint>, deleted array<boolean>")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        latest = {(bytes(row_key), *cell): (seq, deleted) for row_key, *cell, seq, deleted in zip(*(self.cells.get() or ()))}
        net, seeded = Counter(), set()
        for r in rows:
            group, mutation = (r.row_key, r.family, r.group), (r.seq, r.op == "delete")
            cell = *group, r.qualifier
            latest[cell] = max(mutation, latest.get(cell, mutation))
            net[group] += (r.op == "put") - (r.op == "delete")
            if r.op == SEED_OP:
                seeded.add(group)
        newest = dict.fromkeys(net, NEVER)
        for (*group, _), (seq, deleted) in latest.items():
            if (group := tuple(group)) in newest and (not deleted or group[2] == COVERING):
                newest[group] = max(seq, newest[group])
        kept = [(*cell, *mutation) for cell, mutation in latest.items() if cell[2] != COVERING]
        if kept:
            self.cells.update(tuple(map(list, zip(*kept))))
        for group, seq in newest.items():
            yield Row(row_key=group[0], family=group[1], group=group[2], newest=seq, net=net[group], seeded=group in seeded)

    def close(self) -> None:
        pass


class RowPage(StatefulProcessor):
    """Keeps rows' covering deletes and their groups with a newer put; a row is live while it has such a group."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.rows = handle.getValueState("rows", "row_keys array<binary>, families array<string>, groups array<int>, "
                                                 "newest array<bigint>, seeded array<binary>")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        *stored, seeded = self.rows.get() or ((), (), (), (), ())
        known, touched, seeded = defaultdict(dict), defaultdict(list), set(map(bytes, seeded))
        for row_key, family, group, newest in zip(*stored):
            known[bytes(row_key)][family, group] = newest
        for r in rows:
            touched[r.row_key].append(r)
        for row_key, groups in touched.items():
            before, net = self._is_live(known[row_key]), sum(g.net for g in groups)
            if row_key not in seeded and any(g.seeded for g in groups):
                seeded.add(row_key)
                net += 1
            known[row_key] = self._standing(known[row_key], groups)
            yield Row(row_key=row_key, live_delta=self._is_live(known[row_key]) - before, net_delta=net)
        kept = [(row_key, *group, newest) for row_key, groups in known.items() for group, newest in groups.items()]
        self.rows.update((*map(list, zip(*kept) if kept else ((), (), (), ())), list(seeded)))

    @staticmethod
    def _standing(known: dict[tuple, int], groups: list[Row]) -> dict[tuple, int]:
        """A row's covering deletes, and the groups whose newest put they do not cover."""
        for g in groups:
            earlier = known.get((g.family, g.group), NEVER) if g.group == COVERING else NEVER
            known[g.family, g.group] = max(g.newest, earlier)
        of_row = known.get((None, COVERING), NEVER)
        return {(family, group): newest for (family, group), newest in known.items()
                if group == COVERING or newest > max(of_row, known.get((family, COVERING), NEVER))}

    @staticmethod
    def _is_live(known: dict[tuple, int]) -> bool:
        return any(group != COVERING for _, group in known)

    def close(self) -> None:
        pass


def pages_for(cells: int) -> int:
    """The number of pages for a table of about so many cells."""
    return max(1, cells // CELLS_IN_PAGE)


def row_deltas(mutations: DataFrame, pages: int = PAGES) -> DataFrame:
    """Streaming changes of liveness and of the fast counter, per touched row and batch."""
    page_of = lambda *columns: F.pmod(F.xxhash64(*columns), F.lit(pages)).alias("page")
    covering = (F.col("op") == "delete") & (F.col("family").isNull() | F.col("qualifier").isNull())
    own = F.pmod(F.xxhash64("qualifier"), F.lit(SPREAD)).cast("int")
    dealt = (mutations.select(*MUTATION_COLUMNS).where(F.col("op").isin("put", "delete", SEED_OP))
             .withColumn("group", F.when(covering, COVERING).otherwise(own)))
    groups = (dealt.select("*", page_of("row_key", "family", "group")).groupBy("page")
              .transformWithState(CellPage(), GROUP_SCHEMA, "append", "None"))
    return groups.select("*", page_of("row_key")).groupBy("page").transformWithState(RowPage(), DELTA_SCHEMA, "append", "None")


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def apply_deltas(spark: SparkSession, state: str, deltas: DataFrame, batch_id: int, splits: list[bytes]) -> None:
    """Add one batch of row deltas to the counters and write them under the batch id."""
    root = state.rstrip("/")
    done = _read(spark, f"{root}/_latest")
    earlier = None if done is None else done.where(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()[0]
    ranges = C.ranges_from_splits(spark, splits).select("range_id")
    previous = (spark.read.parquet(f"{root}/batch={earlier}/counts") if earlier is not None
                else ranges.select("range_id", F.lit(0).cast("bigint").alias("net_mutations"),
                                   F.lit(0).cast("bigint").alias("live_rows")))
    per_range = (deltas.groupBy(C.range_of(F.col("row_key"), splits).alias("range_id"))
                 .agg(F.sum("live_delta").alias("_live"), F.sum("net_delta").alias("_net")))
    counts = (ranges.join(previous, "range_id", "left").join(per_range, "range_id", "left")
              .select("range_id",
                      (F.coalesce("net_mutations", F.lit(0)) + F.coalesce("_net", F.lit(0))).cast("bigint")
                      .alias("net_mutations"),
                      (F.coalesce("live_rows", F.lit(0)) + F.coalesce("_live", F.lit(0))).cast("bigint")
                      .alias("live_rows")))
    counts.coalesce(1).write.mode("overwrite").parquet(f"{root}/batch={batch_id}/counts")
    spark.createDataFrame([(batch_id,)], "batch_id bigint").write.mode("overwrite").parquet(
        f"{root}/_latest/b={batch_id}")


def seed_stream(spark: SparkSession, snapshot: DataFrame, state: str) -> DataFrame:
    """The snapshot's cells as a one-time file stream of seed mutations (written once per state folder)."""
    folder = f"{state.rstrip('/')}/_seed"
    if _read(spark, folder) is None:
        (snapshot.select(F.lit(-1).cast("bigint").alias("seq"), F.lit(SEED_OP).alias("op"), "row_key", "family",
                         "qualifier").write.mode("errorifexists").parquet(folder))
    schema = spark.read.parquet(folder).schema
    return spark.readStream.schema(schema).parquet(folder)


def maintain_row_counts(mutations: DataFrame, state: str, checkpoint: str, splits: list[bytes] = C.DEFAULT_SPLITS,
                        snapshot: DataFrame | None = None, trigger: dict | None = None, pages: int = PAGES):
    """Start the streaming job; returns the query."""
    spark = mutations.sparkSession
    source = mutations.select(*MUTATION_COLUMNS)
    if snapshot is not None:
        source = seed_stream(spark, snapshot, state).unionByName(source)

    def handle(deltas: DataFrame, batch_id: int) -> None:
        apply_deltas(deltas.sparkSession, state, deltas, batch_id, splits)

    writer = (row_deltas(source, pages).writeStream.outputMode("append").foreachBatch(handle)
              .option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "10 seconds"})))
    # These stateful steps need this store. A query keeps the settings that it started with.
    usual = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKS_DB)
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE, usual) if usual else spark.conf.unset(STATE_STORE)


def latest_counts(spark: SparkSession, state: str) -> DataFrame:
    """The counters after the newest completed batch."""
    root = state.rstrip("/")
    done = spark.read.parquet(f"{root}/_latest").agg(F.max("batch_id")).first()[0]
    return spark.read.parquet(f"{root}/batch={done}/counts").orderBy("range_id")
