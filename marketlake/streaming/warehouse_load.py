"""Keep a whole warehouse current from nine extracts that arrive bit by bit, in any order.

Each extract is a file stream. A batch goes through the same rules as a full load: rows whose values don't fit are
quarantined, and rows whose parent isn't there yet wait. After the new files of all tables are read, waiting rows are
offered again, parents first, so that an order which comes late still brings in its items, payments and reviews.
Admitted rows keep their place in file order; persons and reviews are told apart when the tables are published, so an earlier
row takes the place of a later one no matter when it arrives.

What has been done is kept in numbered state files. A batch becomes part of the state in one step, together with its
number, so a stopped run neither loses nor repeats rows. Files are only ever added.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.model import PROBLEM_TYPE, RAW_SCHEMAS, TABLES, column_names, ddl
from marketlake.operators.geo import prefix_centroids
from marketlake.operators.keys import Exceptions, assert_key
from marketlake.plans import loads as L
from marketlake.plans.warehouse import CENTROIDS, CHILD_TABLES, CUSTOMER_RECORDS, new_version, publish
from marketlake.sources import fs
from marketlake.sources.extracts import SEQ
from marketlake.streaming.jobs import run, stream_extract

SEQ_TYPE = f"{SEQ} struct<file:string,row:bigint>"
ROWS, QUARANTINE, WAITING = KINDS = ("rows", "quarantine", "waiting")


class Arrivals:
    """All rows that have arrived below a folder: admitted, quarantined, or waiting for a parent."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def _state(self) -> dict:
        numbers = [int(p.rsplit("/", 1)[1][:-5]) for p, _, _ in fs.list_files(self.spark, f"{self.folder}/state") if p.endswith(".json")]
        if not numbers:
            return {"number": 0, "batches": {}, **{kind: {} for kind in KINDS}}
        return json.loads(fs.read_text(self.spark, f"{self.folder}/state/{max(numbers)}.json"))

    def _commit(self, state: dict) -> None:
        """Make a new state current; writing it under another name first keeps half-written ones from being read."""
        state["number"] += 1
        draft = f"{self.folder}/drafts/{uuid.uuid4().hex}"
        fs.write_text(self.spark, draft, json.dumps(state))
        fs.rename(self.spark, draft, f"{self.folder}/state/{state['number']}.json")

    def read(self, table: str, kind: str = ROWS, state: dict | None = None) -> DataFrame:
        """Rows of one kind: typed if admitted, else as they arrived; each with its place in file order."""
        schema = {ROWS: ddl(table), QUARANTINE: f"{RAW_SCHEMAS[table]}, {L.PROBLEMS} {PROBLEM_TYPE}", WAITING: RAW_SCHEMAS[table]}[kind]
        paths = (state or self._state())[kind].get(table)
        if not paths:
            return self.spark.createDataFrame([], f"{schema}, {SEQ_TYPE}")
        return self.spark.read.schema(f"{schema}, {SEQ_TYPE}").parquet(*paths)

    def _admit(self, table: str, raw: DataFrame, state: dict) -> None:
        """Write a batch's rows by their fate and note where they are."""
        parents = {t: self.read(t, state=state) for t in TABLES}
        parents[CUSTOMER_RECORDS] = parents["customers"]
        exceptions = Exceptions()
        ann = L.annotate_table(table, {table: raw}, parents, exceptions=exceptions).persist(StorageLevel.MEMORY_AND_DISK)
        fate, base = F.col(L.FATE), f"{self.folder}/{table}/{uuid.uuid4().hex}"
        # repeated records of a person still tell whose their orders are
        admitted = ann.where(fate.isin(L.LOADED, L.DUPLICATE) if table == "customers" else fate == L.LOADED)
        parts = {
            ROWS: admitted.select(*column_names(table), SEQ),
            QUARANTINE: ann.where(fate == L.INVALID).select(SEQ, f"{L.RAW}.*", L.PROBLEMS),
            WAITING: L.orphaned_raw(ann),
        }
        counts = {r[L.FATE]: r["count"] for r in ann.groupBy(L.FATE).count().collect()}
        held = {ROWS: counts.get(L.LOADED, 0) + counts.get(L.DUPLICATE, 0), QUARANTINE: counts.get(L.INVALID, 0), WAITING: counts.get(L.ORPHAN, 0)}
        for kind, rows in parts.items():
            if held[kind]:
                rows.write.parquet(f"{base}/{kind}")
                state[kind].setdefault(table, []).append(f"{base}/{kind}")
        ann.unpersist()
        exceptions.release()

    def add_batch(self, table: str, raw: DataFrame, number: int) -> None:
        """Take in one batch of a table's stream; one that is already part of the state is left out."""
        state = self._state()
        if number > state["batches"].get(table, -1):
            self._admit(table, raw, state)
            state["batches"][table] = number
            self._commit(state)

    def offer_waiting(self) -> None:
        """Admit waiting rows whose parents are there by now."""
        for table in CHILD_TABLES:
            state = self._state()
            if state[WAITING].get(table):
                raw = self.read(table, WAITING, state)
                state[WAITING][table] = []
                self._admit(table, raw, state)
                self._commit(state)

    def publish(self, root: str) -> DataFrame:
        """Make the nine tables current in the warehouse at ``root``; count stored and waiting rows.

        Tables are the admitted rows where they lie; only customers (first record of each person) and reviews (first row of
        each id, if its values fit) are written anew. Repeated or missing keys fail the job before anything is published.
        """
        state, version = self._state(), new_version(root, "streamed")
        tables = {t: self.read(t, state=state) for t in TABLES}
        records = tables["customers"]
        assert_key(records, ["customer_id"], "customer records")
        tables["customers"] = L.first_wins(records, "customer_unique_id")
        seen = tables["reviews"].select("review_id", SEQ).unionByName(self.read("reviews", QUARANTINE, state).select("review_id", SEQ))
        tables["reviews"] = tables["reviews"].join(L.first_wins(seen, "review_id").select(SEQ), SEQ, "left_semi")
        paths: dict[str, object] = {CUSTOMER_RECORDS: state[ROWS].get("customers")}
        for t in TABLES:
            paths[t] = state[ROWS].get(t)
            if t in ("customers", "reviews") or not paths[t]:
                paths[t] = f"{version}/{t}"
                tables[t].select(column_names(t)).write.parquet(paths[t])
            tables[t] = self.spark.read.schema(ddl(t)).parquet(*([paths[t]] if isinstance(paths[t], str) else paths[t]))
            L.check_keys(t, tables[t])
        paths[CUSTOMER_RECORDS] = paths[CUSTOMER_RECORDS] or paths["customers"]
        paths[CENTROIDS] = f"{version}/{CENTROIDS}"
        prefix_centroids(tables["geolocation"]).write.parquet(paths[CENTROIDS])
        publish(self.spark, root, paths, note=f"streamed {state['number']}", replace=True, parked={t: p for t, p in state[WAITING].items() if p})
        counts = [(t, tables[t].count(), self.read(t, WAITING, state).count()) for t in TABLES]
        return self.spark.createDataFrame(counts, "table_name string, loaded bigint, waiting bigint")

    def quarantined(self, table: str) -> DataFrame:
        """Rows whose values don't fit, as a full load would quarantine them."""
        state = self._state()
        rows = self.read(table, QUARANTINE, state)
        if table == "reviews":  # a row counts only if no earlier one has its id
            seen = self.read(table, state=state).select("review_id", SEQ).unionByName(rows.select("review_id", SEQ))
            rows = rows.join(L.first_wins(seen, "review_id").select(SEQ), SEQ, "left_semi")
        return rows.drop(SEQ)


def load_arrived(spark: SparkSession, sources: Mapping[str, str], root: str, tables: Iterable[str] = TABLES, files_per_batch: int | None = None) -> DataFrame:
    """Read all files that have arrived since the last call, and publish the warehouse at ``root`` as it stands now.

    ``sources`` maps tables to paths or globs of their extract files, whose names sort in file order. ``tables`` is the order in
    which the streams are read; neither it nor the size of batches changes the result. Call it again whenever files may have
    arrived, also after a stop. Returns stored rows and rows still waiting for a parent, per table.
    """
    arrivals = Arrivals(spark, f"{root}/arrivals")
    for t in tables:
        if t in sources:
            stream = stream_extract(spark, sources[t], t, files_per_batch)
            run(stream.writeStream.foreachBatch(lambda df, number, t=t: arrivals.add_batch(t, df, number)), f"{root}/arrivals/checkpoints/{t}")
    arrivals.offer_waiting()
    return arrivals.publish(root)
