"""Near-duplicate groups with an LSH forest over MinHash signatures.

Each distinct set of word shingles gets a signature of minimum hashes. The forest holds every signature several
times, each time sorted by another run of its values, so similar sets stand together where their longest common
prefix is deep. Regions that share a short prefix are searched whole: close sketches join their members to clumps.
Inside a clump the full sets are compared until no pair between two groups is left, so a pair that turns out not to
be similar never hides another one. Groups are the connected components.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.components import connected_components
from marketlake.llm.storage import beside, saved, table
from marketlake.llm.words import mix, word_hashes

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
#: Minimum hashes per signature; one bit of each makes the sketch.
SIGNATURE = 128
TREES = 20
#: Values of a signature that a tree sorts by, and how many must agree at least.
DEPTH, MIN_DEPTH = 8, 4
#: Bits in which the sketches of two linked sets may differ (12.8 are expected at a similarity of 0.8).
SKETCH_BITS = 27
#: Sets and shingles of a block, about; larger clumps are compared block by block.
BLOCK_SETS, BLOCK_SHINGLES = 1_000, 500_000

_RNG = np.random.default_rng(20)
_MULTIPLY = _RNG.integers(0, 1 << 31, SIGNATURE, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_FLIP = _RNG.integers(0, 1 << 32, SIGNATURE, dtype=np.uint32)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of ``size`` consecutive words; fewer words count as one shingle, none as no shingle."""
    if not len(words):
        return words
    width = min(size, len(words))
    out = mix(words[: len(words) - width + 1] + np.uint64(width))
    for i in range(1, width):
        out = mix(out * np.uint64(3) + words[i : len(words) - width + 1 + i])
    return np.unique(out)


def signature(items: np.ndarray) -> np.ndarray:
    """The minimum of each hash function over a set that isn't empty."""
    low = np.full(SIGNATURE, np.uint32(0xFFFFFFFF))
    for at in range(0, len(items), 4096):
        part = (items[at : at + 4096] >> np.uint64(32)).astype(np.uint32)
        np.minimum(low, ((part[:, None] ^ _FLIP) * _MULTIPLY).min(axis=0), out=low)
    return low


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, lows = [], [], []
            for words, bounds in word_hashes(batch.column(1)):
                for begin, end in zip(bounds[:-1], bounds[1:]):
                    items = shingles(words[begin:end], size)
                    counts.append(len(items))
                    digests.append(hashlib.blake2b(items.tobytes(), digest_size=16).digest() if len(items) else None)
                    lows.append(signature(items).tobytes() if len(items) else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), pa.array(lows, pa.binary())], names=["id", "n_shingles", "set", "low"])

    return run


def _tree_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every signature once for each tree: the values it is sorted by, and the sketch."""
    starts = np.arange(TREES) * (SIGNATURE // TREES)
    for batch in batches:
        if not batch.num_rows:
            continue
        low = np.frombuffer(b"".join(batch.column(1).to_pylist()), dtype=np.uint32).reshape(-1, SIGNATURE)
        bits = np.packbits((mix(low.astype(np.uint64)) & np.uint64(1)).astype(bool), axis=1).tobytes()
        sketch = pa.array([bits[i : i + SIGNATURE // 8] for i in range(0, len(bits), SIGNATURE // 8)])
        for tree, start in enumerate(starts):
            keys = (low[:, (start + np.arange(DEPTH)) % SIGNATURE] >> np.uint32(8)).astype(">u2").tobytes()
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(low), tree, np.int32)), pa.array([keys[i : i + 2 * DEPTH] for i in range(0, len(keys), 2 * DEPTH)]), batch.column(0), sketch], names=["tree", "key", "id", "sketch"])


def _links(sketches: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that hold together all members of a region which a chain of close sketches connects."""
    left, rest = np.arange(len(sketches)), np.ascontiguousarray(sketches.T)
    reached: list[int] = []
    while len(left) > bool(not reached):
        if not reached:
            reached, left, rest = [int(left[0])], left[1:], rest[:, 1:]
        at = reached.pop()
        near = np.bitwise_count(rest ^ sketches[at][:, None]).sum(axis=0, dtype=np.uint8) <= SKETCH_BITS
        if near.any():
            found = left[near].tolist()
            yield from ((at, i) for i in found)
            reached += found
            left, rest = left[~near], rest[:, ~near]


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between close sketches among the sorted rows of a partition, which holds whole regions."""
    rest: pa.Table | None = None

    def search(rows: pa.Table) -> pa.RecordBatch:
        keys = np.frombuffer(b"".join(rows["key"].to_pylist()), dtype=">u2").reshape(-1, DEPTH)
        keys = np.column_stack([rows["tree"].to_numpy(), keys[:, :MIN_DEPTH]])
        sketches = np.frombuffer(b"".join(rows["sketch"].to_pylist()), dtype=np.uint64).reshape(len(keys), -1)
        bounds = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
        pairs = [(a + i, a + j) for a, b in zip(bounds[:-1], bounds[1:]) if b - a > 1 for i, j in _links(sketches[a:b])]
        one, other = (rows["id"].take(pa.array([p[k] for p in pairs], pa.int64())).combine_chunks() for k in (0, 1))
        return pa.RecordBatch.from_arrays([one, other], names=["a", "b"])

    for batch in batches:
        rows = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
        if rows.num_rows > 20_000:
            # the last region may go on in the next batch
            region = lambda i: (rows["tree"][i].as_py(), rows["key"][i].as_py()[: 2 * MIN_DEPTH])
            if cut := bisect_left(range(rows.num_rows), region(rows.num_rows - 1), key=region):
                yield search(rows.slice(0, cut))
                rows = rows.slice(cut)
        rest = rows
    if rest is not None and rest.num_rows:
        yield search(rest)


def similar_links(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links that hold together all sets which a chain of similar ones connects; each link is a similar pair.

    A set that was reached is compared with all that weren't, so every pair between two groups is compared.
    """
    sizes = np.array([len(x) for x in sets])
    _, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    items, owner, marked = np.split(codes, np.cumsum(sizes)[:-1]), np.repeat(np.arange(len(sets)), sizes), np.zeros(len(counts), bool)
    left = np.ones(len(sets), bool)
    # only items that several sets hold can be common ones
    keep = counts[codes] > 1
    codes, owner, held = codes[keep], owner[keep], len(sets)
    for first in range(len(sets)):
        reached = [first] if left[first] else []
        left[first] = False
        while reached and (n := np.count_nonzero(left)):
            if n < 0.7 * held:
                keep = left[owner]
                codes, owner, held = codes[keep], owner[keep], n
            at = reached.pop()
            marked[items[at]] = True
            common = np.bincount(owner[marked[codes]], minlength=len(sets))
            marked[items[at]] = False
            near = np.flatnonzero(left & (100 * common >= percent * (sizes + sizes[at] - common))).tolist()
            left[near] = False
            yield from ((at, i) for i in near)
            reached += near


def _confirm(size: int, percent: int):
    """Similar pairs among the texts of each part; rows are sorted by part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, ids, sets = None, [], []

        def search() -> pa.RecordBatch:
            pairs = list(similar_links(sets, percent)) if len(sets) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([ids[p[k]] for p in pairs], kind) for k in (0, 1)], names=["a", "b"])

        for batch in batches:
            kind = batch.schema.field(1).type
            hashed = (shingles(words[b:e], size) for words, bounds in word_hashes(batch.column(2)) for b, e in zip(bounds[:-1], bounds[1:]))
            for of, ident, items in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), hashed):
                if of != part:
                    if len(sets) > 1:
                        yield search()
                    part, ids, sets = of, [], []
                if len(items):
                    ids.append(ident)
                    sets.append(items)
        if len(sets) > 1:
            yield search()

    return run


def _parts(clumps: DataFrame) -> DataFrame:
    """(id, part) from (id, component, n_shingles): any two sets of a clump are together in at least one part.

    A large clump is dealt into blocks, and each two blocks make a part. Parts whose hashes agree are compared as one.
    """
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
    dealt = clumps.join(clumps.groupBy("component").agg(blocks.alias("blocks")), "component").withColumn("block", F.expr("cast(pmod(xxhash64(id), blocks) as int)"))
    others = F.expr("if(blocks = 1, array(0), filter(sequence(0, blocks - 1), x -> x <> block))")
    return dealt.select("id", "component", "block", F.explode(others).alias("other")).select("id", F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other")).alias("part"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Group documents whose sets of word shingles are similar: 100 * intersection >= ``percent`` * union.

    One row per document: the id, ``n_shingles`` (size of the set), ``component_id`` (smallest id that can be
    reached over links) and ``kept`` (whether the document has that id). Words are separated by white space, with
    A-Z in lower case. Documents without words, null texts too, are linked with nothing. Rows that repeat an id
    are all returned. Other columns are ignored; an empty table gives an empty result. Links at the limit itself
    are searched with a probability above 0.9999, closer ones more surely; no link is made without the full sets.
    """
    kind = docs.select(docs[id_col]).schema[0].dataType.simpleString()
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    sets = saved(texts.mapInArrow(_sets(shingle_words), f"id {kind}, n_shingles bigint, set binary, low binary"), "near-sets")
    # equal sets are linked anyway: one of each goes on
    first = saved(sets.where("set is not null and id is not null").groupBy("set").agg(F.min("id").alias("id"), F.min("low").alias("low"), F.min("n_shingles").alias("n_shingles")), "near-distinct")
    forest = first.select("id", "low").mapInArrow(_tree_rows, f"tree int, key binary, id {kind}, sketch binary")
    ordered = forest.repartition("tree", F.substring("key", 1, 2 * MIN_DEPTH)).sortWithinPartitions("tree", "key", "id")
    clumps = connected_components(ordered.mapInArrow(_candidates, f"a {kind}, b {kind}"))
    members = saved(clumps.join(first.groupBy("id").agg(F.max("n_shingles").alias("n_shingles")), "id"), "near-clumps")
    found = saved(texts.join(beside(members.select("id")), "id").dropDuplicates(["id", "text"]), "near-texts")
    parts = found.join(_parts(members), "id").select("part", "id", "text").repartition("part").sortWithinPartitions("part")
    groups = connected_components(parts.mapInArrow(_confirm(shingle_words, percent), f"a {kind}, b {kind}"))
    of_set = saved(first.select("set", "id").join(groups, "id", "left").select("set", F.coalesce("component", "id").alias("component")), "near-groups")
    component = F.coalesce("component", "id")
    return sets.select("id", "n_shingles", "set").join(of_set, "set", "left").select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))


def near_duplicate_report(spark, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table on shingles of four words."""
    return near_duplicates(table(spark, folder, "documents"), shingle_words=4)
