"""The warehouse: stored tables, built lazily from extracts or read from storage, and the load job.

Storage layout under a warehouse root::

    <root>/<version>/<table>/             Parquet files of one table version
    <root>/<version>/_quarantine/<table>/ rows whose values did not fit
    <root>/<version>/_done/<table>.json   finished-table markers with audit counts
    <root>/_manifests/<n>.json            numbered manifests: table -> path

Readers use the highest-numbered manifest.  A job writes its tables into a new
version folder and then adds one manifest, so a failed or stopped job never
changes what readers see, and unchanged tables are shared between versions
instead of copied.  Old versions are retired, not deleted.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import json
import uuid
from collections.abc import Callable, Iterator, Mapping
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.numeric import decimal_text
from marketlake.model import PROBLEM_TYPE, RAW_SCHEMAS, TABLES, ddl
from marketlake.operators.geo import prefix_centroids
from marketlake.operators.keys import Exceptions, assert_key
from marketlake.plans import integrity
from marketlake.plans import loads as L
from marketlake.plans.time_layout import LAYOUT_SCHEMA, read_orders_by_time, with_purchase_partitions, write_orders_by_time
from marketlake.sources import fs
from marketlake.sources.extracts import found_path, read_extract, read_extracts

# Valid customer records, deduplicated ones included: maps every offered
# customer_id to its person.  Stored beside the nine tables.
CUSTOMER_RECORDS = "customer_records"
STORED = (*TABLES, CUSTOMER_RECORDS)
# One row per postal prefix, stored with the location samples that it sums up.
CENTROIDS = "prefix_centroids"
# The orders once more, laid out by purchase time for reports on a period.
ORDERS_BY_TIME = "orders_by_time"
# Tables derived from a stored one; new rows of that one retire them.
DERIVED = {CENTROIDS: "geolocation", ORDERS_BY_TIME: "orders"}
# Quarantined reviews, named among the rows that manifests list as left out.
QUARANTINED_REVIEWS = "quarantined_reviews"
# Tables whose rows can be dropped for a missing parent.
CHILD_TABLES = ("products", "orders", "order_items", "payments", "reviews")
# Tables whose rows neither need a parent nor give way to an earlier row.
CLEANED_ONLY = ("categories", "sellers", "geolocation")
AUDIT_COLUMNS = ("table_name", "rows_read", "blank", "orphans", "duplicates", "invalid", "loaded")
AUDIT_SCHEMA = "table_name string, rows_read bigint, blank bigint, orphans bigint, duplicates bigint, invalid bigint, loaded bigint"


def _schema_of(table: str) -> str:
    if table == CENTROIDS:
        return "zip_code_prefix string, lat double, lng double, samples bigint"
    if table == ORDERS_BY_TIME:
        return LAYOUT_SCHEMA
    return ddl("customers" if table == CUSTOMER_RECORDS else table)


class _LazyAnnotations(Mapping):
    """Annotated load plans built on first use, each child after its parents."""

    _PARENTS = {
        "products": ("categories",), "orders": ("customers",),
        "order_items": ("orders", "products", "sellers"), "payments": ("orders",), "reviews": ("orders",),
    }

    def __init__(self, raw: Mapping[str, DataFrame]):
        self._raw = raw
        self._ann: dict[str, DataFrame] = {}
        self._stored: dict[str, DataFrame] = {}

    def stored(self, t: str) -> DataFrame:
        """Stored rows, planned directly (semi joins), not through the annotated plan."""
        if t not in self._stored:
            if t == CUSTOMER_RECORDS:
                self._stored[t] = L.customer_records_direct(self._raw["customers"])
            else:
                parents = {p: self.stored(p) for p in self._PARENTS.get(t, ()) if p != "customers"}
                if "customers" in self._PARENTS.get(t, ()):
                    parents[CUSTOMER_RECORDS] = self.stored(CUSTOMER_RECORDS)
                self._stored[t] = L.stored_direct(t, self._raw, parents)
        return self._stored[t]

    def __getitem__(self, t: str) -> DataFrame:
        if t not in self._ann:
            parents = {}
            for p in self._PARENTS.get(t, ()):
                if p == "customers":
                    parents[CUSTOMER_RECORDS] = self.stored(CUSTOMER_RECORDS)
                else:
                    parents[p] = self.stored(p)
            self._ann[t] = L.annotate_table(t, self._raw, parents)
        return self._ann[t]

    def __iter__(self) -> Iterator[str]:
        return iter(TABLES)

    def __len__(self) -> int:
        return len(TABLES)


class Warehouse(Mapping):
    """Mapping of stored table name to DataFrame, plus load annotations when built from extracts."""

    def __init__(self, spark: SparkSession, tables: Mapping[str, DataFrame], annotated: Mapping[str, DataFrame] | None = None,
                 root: str | None = None, manifest: dict | None = None):
        self.spark = spark
        self._tables = tables
        self.annotated = annotated if annotated is not None else {}
        self.root = root
        self.manifest = manifest or {}

    def __getitem__(self, name: str) -> DataFrame:
        if isinstance(self._tables, dict) and name in self._tables:
            return self._tables[name]
        if name == CENTROIDS:
            return prefix_centroids(self["geolocation"])
        if name == ORDERS_BY_TIME:
            return with_purchase_partitions(self["orders"])
        if isinstance(self.annotated, _LazyAnnotations):
            return self.annotated.stored(name)
        return self._tables[name]

    def __iter__(self) -> Iterator[str]:
        return iter(STORED)

    def __len__(self) -> int:
        return len(STORED)

    @property
    def customer_records(self) -> DataFrame:
        return self[CUSTOMER_RECORDS]

    def replace(self, **tables: DataFrame) -> "Warehouse":
        """A copy with some tables swapped for new DataFrames."""
        current = {t: self[t] for t in STORED}
        return Warehouse(self.spark, {**current, **tables}, None, self.root, self.manifest)

    @classmethod
    def from_extracts(cls, spark: SparkSession, src_dir: str) -> "Warehouse":
        """Loaded tables as lazy plans over the raw extracts (no writes, no key gate).

        Only the tables a job touches (and their parents) are planned.
        """
        ann = _LazyAnnotations(_LazyRaw(spark, src_dir))
        return cls(spark, {}, ann)

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "Warehouse":
        """The current version of a warehouse written by ``load_all``."""
        manifest = current_manifest(spark, root)
        if manifest is None:
            raise FileNotFoundError(f"no warehouse at {root}")
        tables = {t: read_table(spark, t, p) for t, p in manifest["tables"].items()}
        return cls(spark, tables, root=root, manifest=manifest)


class _LazyRaw(Mapping):
    """Raw extracts read on first use."""

    def __init__(self, spark: SparkSession, src_dir: str):
        self._spark, self._src = spark, src_dir
        self._dfs: dict[str, DataFrame] = {}

    def __getitem__(self, t: str) -> DataFrame:
        if t not in self._dfs:
            self._dfs[t] = read_extract(self._spark, self._src, t)
        return self._dfs[t]

    def __iter__(self) -> Iterator[str]:
        return iter(TABLES)

    def __len__(self) -> int:
        return len(TABLES)


def read_table(spark: SparkSession, table: str, paths) -> DataFrame:
    """A stored table from one folder or a list of folders (appended batches)."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    if table == ORDERS_BY_TIME:  # Spark finds the months of one folder at a time
        return reduce(DataFrame.unionAll, [read_orders_by_time(spark, p) for p in paths])
    return spark.read.schema(_schema_of(table)).parquet(*paths)


def _manifest_dir(root: str) -> str:
    return f"{root}/_manifests"


def current_manifest(spark: SparkSession, root: str) -> dict | None:
    """The newest manifest of a warehouse root, or None when nothing was published."""
    files = fs.list_files(spark, _manifest_dir(root))
    names = sorted((p for p, _, _ in files if p.endswith(".json")), key=lambda p: int(p.rsplit("/", 1)[1][:-5]))
    if not names:
        return None
    return json.loads(fs.read_text(spark, names[-1]))


def published_notes(spark: SparkSession, root: str) -> set[str]:
    """Notes of the published versions that the current one builds on: back to the last that replaced everything."""
    cur = current_manifest(spark, root)
    return set(cur.get("history", [cur["note"]])) if cur else set()


def publish(spark: SparkSession, root: str, tables: Mapping[str, object], note: str, audit: list | None = None,
            replace: bool = False, parked: Mapping[str, list] | None = None) -> dict:
    """Make ``tables`` (name -> path or list of paths) current by adding the next numbered manifest.

    Tables not named keep the paths of the current manifest, unless ``replace``
    makes the new manifest list exactly ``tables``.  New location samples or orders
    retire the tables derived from them; unless ``tables`` brings new ones, readers derive them.
    """
    cur = current_manifest(spark, root)
    merged = dict(cur["tables"]) if cur and not replace else {}
    for derived, source in DERIVED.items():
        if source in tables:
            merged.pop(derived, None)
    merged.update(tables)
    number = (cur["number"] + 1) if cur else 1
    kept_parked = dict(cur.get("parked", {})) if cur and not replace else {}
    kept_parked.update(parked or {})
    history = [*(cur.get("history", [cur["note"]]) if cur and not replace else []), note]
    manifest = {"number": number, "note": note, "history": history, "tables": merged, "audit": audit, "parked": kept_parked,
                "published_at": _dt.datetime.now(_dt.timezone.utc).isoformat()}
    fs.write_text(spark, f"{_manifest_dir(root)}/{number}.json", json.dumps(manifest))
    return manifest


def new_version(root: str, label: str) -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d_%H%M%S_%f")
    return f"{root}/{label}-{stamp}"


def source_fingerprint(spark: SparkSession, src_dir: str) -> str:
    """Identifies one set of extracts by the names, sizes and times of their files."""
    h = hashlib.sha1()
    for t in TABLES:
        found = found_path(spark, src_dir, t)
        for path, size, mtime in fs.list_files(spark, found) or [(found, -1, -1)]:
            h.update(f"{path}|{size}|{mtime}\n".encode())
    return h.hexdigest()[:16]


def audit_frame(spark: SparkSession, counts: list[dict]) -> DataFrame:
    rows = [tuple([c["table_name"]] + [int(c[k]) for k in AUDIT_COLUMNS[1:]]) for c in counts]
    return spark.createDataFrame(rows, AUDIT_SCHEMA)


#: Stores the rows of a table below a folder; returns the paths that hold the table, and facts to keep with them.
Store = Callable[[str, DataFrame, str], tuple[object, dict]]


def load_into(spark: SparkSession, src_dir: str, version: str, stop_after: str | None = None,
              constrained: bool = False, store: Store | None = None) -> tuple[list[dict], dict[str, object]]:
    """Write every table of one load into ``version``; resume from finished tables.

    Returns the audit counts and the paths of the written tables.  Raises
    KeyCheckError on a repeated or NULL key; the version is then never
    published.  ``stop_after`` ends the run after the named table (to stage a
    resumable partial load).  ``constrained`` keeps only rows on which the value
    rules hold, and only orders whose customer is stored.  ``store`` replaces the
    plain writing of stored rows; its facts join the audit counts.
    """
    raw = read_extracts(spark, src_dir)
    parents: dict[str, DataFrame] = {}
    counts: list[dict] = []
    paths: dict[str, object] = {}
    for t in TABLES:
        marker = f"{version}/_done/{t}.json"
        done = fs.read_text(spark, marker)
        if done is None:
            # Each attempt writes to its own folder; only the attempt named in
            # the finished marker is ever read, so a stopped attempt stays invisible.
            attempt = uuid.uuid4().hex[:8]
            tdir = f"{version}/{t}/attempt-{attempt}"
            # Kept (memory, spilling to disk) while this table's stored rows,
            # quarantine and parked orphans are written: one pass over the raw
            # rows and their joins.  Lost blocks are recomputed from lineage.
            # Tables whose rows are only cleaned aren't kept: that takes longer
            # than cleaning them again should some be quarantined.
            if constrained and t == "orders":
                parents[CUSTOMER_RECORDS] = parents["customers"]
            exceptions = Exceptions()
            ann = L.annotate_table(t, raw, parents, constrained, exceptions)
            if store or t not in CLEANED_ONLY:
                ann = ann.persist(StorageLevel.MEMORY_AND_DISK)
            if store:
                row = ann.agg(*L.audit_row(ann)).first().asDict()
                held, facts = store(t, L.stored(ann, t), tdir)
                row |= facts
            else:
                obs = Observation(f"load_{t}_{attempt}")
                fs.write_rows(L.stored(ann.observe(obs, *L.audit_row(ann)), t), tdir)
                row, held = dict(obs.get), tdir
            row["paths"] = {t: held}
            # The observed counts say whether quarantine and parked rows exist;
            # empty ones are not written.
            if row["invalid"]:
                qdir = f"{version}/_quarantine/{t}/attempt-{attempt}"
                fs.write_rows(L.quarantined_raw(ann), qdir)
                row["paths"]["_quarantine"] = qdir
            if t in CHILD_TABLES and row["orphans"]:
                # Raw rows whose parent was missing are parked, so a later batch
                # that brings the parent can load them (see storage.incremental_load).
                odir = f"{version}/_orphans/{t}/attempt-{attempt}"
                fs.write_rows(L.orphaned_raw(ann), odir)
                row["paths"]["_orphans"] = odir
            if t == "customers":
                cdir = f"{version}/{CUSTOMER_RECORDS}/attempt-{attempt}"
                records = L.valid_customer_records(ann)
                if store:
                    cdir, _ = store(CUSTOMER_RECORDS, records, cdir)
                else:
                    fs.write_rows(records, cdir)
                row["paths"][CUSTOMER_RECORDS] = cdir
                assert_key(read_table(spark, CUSTOMER_RECORDS, cdir), ["customer_id"], "customer records")
            if t == "geolocation":
                gdir = f"{version}/{CENTROIDS}/attempt-{attempt}"
                fs.write_rows(prefix_centroids(read_table(spark, t, held)), gdir)
                row["paths"][CENTROIDS] = gdir
            if t == "orders":
                laid = f"{version}/{ORDERS_BY_TIME}/attempt-{attempt}"
                write_orders_by_time(read_table(spark, t, held), laid)
                row["paths"][ORDERS_BY_TIME] = laid
            ann.unpersist()
            exceptions.release()
            L.check_keys(t, read_table(spark, t, held))
            row["table_name"] = t
            fs.write_text(spark, marker, json.dumps(row))
        else:
            row = json.loads(done)
        counts.append(row)
        for name, p in row["paths"].items():
            if not name.startswith("_"):
                paths[name] = p
                parents[name] = read_table(spark, name, p)
        if stop_after == t:
            break
    return counts, paths


def left_out(counts: list[dict]) -> dict[str, list[str]]:
    """Where a load left rows that later batches have to know: those without a parent, and quarantined reviews."""
    out = {c["table_name"]: [c["paths"]["_orphans"]] for c in counts if "_orphans" in c["paths"]}
    return out | {QUARANTINED_REVIEWS: [c["paths"]["_quarantine"]] for c in counts if c["table_name"] == "reviews" and "_quarantine" in c["paths"]}


class RuleError(ValueError):
    """Stored tables break a declared rule; nothing was published."""


def load_all(spark: SparkSession, src_dir: str, root: str, fresh: bool = False, constrained: bool = False) -> DataFrame:
    """Load all nine extracts parents first into the warehouse at ``root``; return the audit.

    The version folder is named after the extracts' fingerprint, so a run that
    was stopped part-way resumes where it stopped; ``fresh`` forces a new
    version (a full rebuild).  Nothing becomes visible until every table has
    passed its key check.  ``constrained`` loads tables on which every declared
    key, reference and value rule holds, and checks all of them before publishing.
    """
    label = f"{'constrained' if constrained else 'load'}-{source_fingerprint(spark, src_dir)}"
    version = new_version(root, label) if fresh else f"{root}/{label}"
    counts, paths = load_into(spark, src_dir, version, constrained=constrained)
    if constrained:
        broken = integrity.integrity_report({t: read_table(spark, t, p) for t, p in paths.items()}).where("NOT passed").collect()
        if broken:
            raise RuleError(", ".join(f"{r.rule_name}: {r.violations} rows" for r in broken))
    # Loading extracts again that are already part of the warehouse keeps what was added since.
    if fresh or f"load_all {label}" not in published_notes(spark, root):
        publish(spark, root, paths, note=f"load_all {label}", audit=counts, replace=True, parked=left_out(counts))
    return audit_frame(spark, counts)


def stored_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every row that the current load quarantined: its table, failing columns and all raw values as text."""
    out = spark.createDataFrame([], "table_name string, failing_columns array<string>, raw_values array<string>")
    for row in current_manifest(spark, root)["audit"] or []:
        if path := row["paths"].get("_quarantine"):
            t = row["table_name"]
            df = spark.read.schema(f"{RAW_SCHEMAS[t]}, {L.PROBLEMS} {PROBLEM_TYPE}").parquet(path)
            columns = [(name, kind) for name, kind in df.dtypes if name != L.PROBLEMS]
            failing = F.filter(F.array(*[F.lit(name) for name, _ in columns]), lambda c: F.array_contains(f"{L.PROBLEMS}.column", c))
            values = [F.when(F.isnan(name), "NaN").otherwise(decimal_text(name)) if kind == "double" else F.col(name).cast("string") for name, kind in columns]
            # a value that its type can't hold is only in the list of problems
            values = [F.coalesce(v, F.expr(f"get(filter({L.PROBLEMS}, p -> p.column = '{name}'), 0).value")) for v, (name, _) in zip(values, columns)]
            out = out.unionByName(df.select(F.lit(t).alias("table_name"), failing.alias("failing_columns"), F.array(*values).alias("raw_values")))
    return out


def load_payments_with_cents(spark: SparkSession, src_dir: str, orders: DataFrame, root: str) -> DataFrame:
    """Write payments of ``orders`` with their cents below ``root``, check their key, and return them as stored.

    The quarantine and the audit counts (orphans among them) are stored beside the table.
    """
    raw = read_extract(spark, src_dir, "payments")
    exceptions = Exceptions()
    ann = L.annotate_payments(raw, orders, keep_cents=True, exceptions=exceptions)
    table = L.stored(ann, "payments")
    assert_key(table, ["order_id", "payment_sequential"], "payments")
    fs.write_rows(table, f"{root}/payments")
    L.quarantined_raw(ann).write.parquet(f"{root}/_quarantine/payments")
    ann.agg(*L.audit_row(ann)).write.parquet(f"{root}/_audit/payments")
    exceptions.release()
    return spark.read.schema(table.schema).parquet(f"{root}/payments")


def audit_from_annotations(annotated: Mapping[str, DataFrame]) -> DataFrame:
    """The load audit computed directly from annotated plans (one row per table)."""
    parts = [annotated[t].agg(*L.audit_row(annotated[t])).select(F.lit(t).alias("table_name"), "*") for t in TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*AUDIT_COLUMNS)


def write_version(spark: SparkSession, source: Warehouse, changed: Mapping[str, DataFrame], root: str, note: str) -> Warehouse:
    """Write ``changed`` tables as a new version and publish it under ``root``.

    Unchanged tables keep the files of ``source``'s manifest (shared, not
    copied).  When ``root`` differs from the source's root this creates a
    branch of the warehouse; the source stays as it was.
    """
    version = new_version(root, "change")
    paths = {}
    for name, df in changed.items():
        p = f"{version}/{name}"
        fs.write_rows(df, p)
        paths[name] = p
    base = dict(source.manifest.get("tables", {})) if root != source.root else {}
    for derived, table in DERIVED.items():
        if table in changed:
            base.pop(derived, None)
    base.update(paths)
    parked = source.manifest.get("parked") if root != source.root else None
    publish(spark, root, base, note=note, replace=root != source.root, parked=parked)
    return Warehouse.read(spark, root)
