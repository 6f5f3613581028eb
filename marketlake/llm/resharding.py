"""Even out shards while moving as few bytes as possible.

Rows of each old shard are counted by size class. A minimum-cost flow over these counts decides how many rows of
each class leave their shard and where room is; only then are rows numbered, placed and the changed shards rewritten.
The flow has a node for each shard and size class, so it doesn't grow with the data.
"""

from __future__ import annotations

from collections import defaultdict, deque

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.storage import table
from marketlake.session import new_run_dir

ROW_OVERHEAD = 16
#: Parts in which rows of one shard and size class are numbered.
BUCKETS = 64


def min_cost_flow(arcs: list[tuple[object, object, int, float]], source: object, sink: object) -> list[int]:
    """Flow on each arc (from, to, capacity, cost) of the cheapest maximum flow, by successive shortest paths."""
    ends, room, cost, out = [], [], [], defaultdict(list)
    for a, b, capacity, price in arcs:
        for node, other, free, each in ((a, b, capacity, price), (b, a, 0, -price)):
            out[node].append(len(ends))
            ends.append(other)
            room.append(free)
            cost.append(each)
    while True:
        far, via, queue, queued = {source: 0.0}, {}, deque([source]), {source}
        while queue:
            node = queue.popleft()
            queued.discard(node)
            for arc in out[node]:
                other = ends[arc]
                if room[arc] and far[node] + cost[arc] < far.get(other, float("inf")) - 1e-9:
                    far[other], via[other] = far[node] + cost[arc], arc
                    if other not in queued:
                        queued.add(other)
                        queue.append(other)
        if sink not in far:
            return [room[2 * i + 1] for i in range(len(arcs))]
        path, node = [], sink
        while node != source:
            path.append(via[node])
            node = ends[via[node] ^ 1]
        flow = min(room[arc] for arc in path)
        for arc in path:
            room[arc] -= flow
            room[arc ^ 1] += flow


def plan_moves(counts: dict[tuple[int, int], tuple[int, int]], shards: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the rows of each (old shard, size class) go, given their (rows, bytes).

    Returns stretches (old shard, class, first row, end row, shard, first slot). Afterwards the shards' row counts differ
    by one at most. Old shards beyond the new number are emptied.
    """
    held = defaultdict(int)
    for (old, _), (rows, _) in counts.items():
        held[old] += rows
    total = sum(held.values())
    largest = sorted(range(shards), key=lambda s: (-held[s], s))[: total % shards]
    target = {s: total // shards + (s in largest) for s in range(shards)}
    arcs = []
    for (old, kind), (rows, size) in sorted(counts.items()):
        arcs.append(("all", (old, kind), rows, 0))
        arcs.append(((old, kind), "moved", rows, size / rows))
        if old < shards:
            arcs.append(((old, kind), old, rows, 0))
    for s in range(shards):
        arcs += [("moved", s, target[s], 0), (s, "done", target[s], 0)]
    flows = {(a, b): flow for (a, b, _, _), flow in zip(arcs, min_cost_flow(arcs, "all", "done")) if flow}
    free = deque((s, flows[("moved", s)]) for s in range(shards) if ("moved", s) in flows)
    slots, stretches = defaultdict(int), []

    def place(old: int, kind: int, first: int, rows: int, shard: int) -> None:
        stretches.append((old, kind, first, first + rows, shard, slots[shard]))
        slots[shard] += rows

    for old, kind in sorted(counts):
        stay, leave = flows.get(((old, kind), old), 0), flows.get(((old, kind), "moved"), 0)
        if stay:
            place(old, kind, 0, stay, old)
        while leave:
            shard, room = free.popleft()
            rows = min(room, leave)
            place(old, kind, stay, rows, shard)
            stay, leave = stay + rows, leave - rows
            if room > rows:
                free.appendleft((shard, room - rows))
    return stretches


def reshard(docs: DataFrame, old_shard: Column, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spread documents over ``shards`` shards whose row counts differ by one at most, and rewrite the shards that change.

    ``old_shard`` says where a row is now (an int from 0; null counts as 0). A row's size is that of its text in UTF-8 (null: none)
    plus ROW_OVERHEAD. Returns the id, the text, ``size``, ``shard`` and ``slot`` (0, 1, 2 and so on in each shard), with rewritten
    shards read from their new files below ``spark.checkpoint.dir``. Repeated rows and rows without an id are placed
    like all others; other columns are ignored; an empty table stays empty.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + ROW_OVERHEAD
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"), F.coalesce(old_shard.cast("int"), F.lit(0)).alias("old")).withColumn("size", size)
    rows = rows.withColumns({"kind": F.floor(F.log2("size")).cast("int"), "bucket": F.pmod(F.xxhash64("id"), F.lit(BUCKETS)).cast("int")})
    # at most BUCKETS rows for each shard and power of two
    cells = rows.groupBy("old", "kind", "bucket").agg(F.count("*").alias("n"), F.sum("size").alias("bytes")).collect()
    counts, firsts = defaultdict(lambda: (0, 0)), []
    for c in sorted(cells):
        n, total = counts[c.old, c.kind]
        firsts.append((c.old, c.kind, c.bucket, n))
        counts[c.old, c.kind] = (n + c.n, total + c.bytes)
    stretches = plan_moves(counts, shards)
    places = spark.createDataFrame(stretches, "old int, kind int, first long, end long, shard int, slots long")
    offsets = spark.createDataFrame(firsts, "old int, kind int, bucket int, before long")
    # the same range partitioning serves the numbering and keeps the rows of a shard in few tasks, and so in few files
    numbered = rows.repartitionByRange("old", "kind", "bucket").withColumn("at", F.expr("row_number() OVER (PARTITION BY old, kind, bucket ORDER BY id, size) - 1"))
    ranked = numbered.join(F.broadcast(offsets), ["old", "kind", "bucket"]).withColumn("rank", F.col("before") + F.col("at"))
    placed = ranked.join(F.broadcast(places), ["old", "kind"]).where("rank >= first AND rank < end")
    placed = placed.select(F.col("id").alias(id_col), F.col("text").alias(text_col), "size", "shard", (F.col("slots") + F.col("rank") - F.col("first")).alias("slot"))
    changed = sorted({s for old, _, _, _, shard, _ in stretches if old != shard for s in (old, shard) if s < shards})
    if not changed:
        return placed
    path = new_run_dir(spark, "shards")
    placed.where(F.col("shard").isin(changed)).write.partitionBy("shard").option("compression", "zstd").parquet(path)
    rewritten = spark.read.schema(placed.schema).parquet(path).select(placed.columns)
    return rewritten if len(changed) == shards else rewritten.unionAll(placed.where(~F.col("shard").isin(changed)))


def shard_report(spark, folder: str, shards: int = 40) -> DataFrame:
    """Spread the ``documents`` table, now sharded by its uneven sources, evenly over 40 shards."""
    docs = table(spark, folder, "documents")
    placed = reshard(docs, F.crc32("source") % shards, shards)
    return placed.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
