"""Exact duplicates by sorting the corpus on its content.

Sampled splitters range-partition the normalised texts, Spark's external sort brings equal texts next to
each other, and full comparisons of neighbours find the runs. The splitters also hold the document id, so
a text with very many copies is spread over several partitions; the two outermost runs of each partition
are then put together by digest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.storage import saved, table
from marketlake.llm.text import lower_ascii


class _Runs:
    """Rows of one sorted partition, released run by run; an open run keeps its ids and one text."""

    def __init__(self, schema: pa.Schema) -> None:
        self.schema, self.part = schema, TaskContext.get().partitionId()
        self.ids: list[pa.Array] = []
        self.text: pa.Scalar | None = None
        self.first = True

    def release(self, ids: pa.Array, starts: np.ndarray, texts: list[pa.Scalar], last: bool) -> pa.RecordBatch:
        """Rows of the runs that begin at ``starts`` in ``ids``; ``last``: the final run ends the partition."""
        sizes = np.diff(np.append(starts, len(ids)))
        digests = pa.array([hashlib.sha256(t.as_buffer()).hexdigest() for t in texts])
        edge = np.zeros(len(starts), dtype=bool)
        edge[0] |= self.first
        edge[-1] |= last
        self.first = False
        run = np.repeat(np.arange(len(starts)), sizes)
        lead = np.zeros(len(ids), dtype=bool)
        lead[starts] = True
        columns = [ids, digests.take(pa.array(run)), ids.take(pa.array(starts[run])), pa.array(sizes[run]), pa.array(lead), pa.array(edge[run]), pa.array(np.full(len(ids), self.part, dtype=np.int32))]
        return pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, self.schema)], schema=self.schema)

    def add(self, ids: pa.Array, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        new = np.ones(len(ids), dtype=bool)
        new[1:] = pc.not_equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)
        new[0] = self.text is None or not texts[0].equals(self.text)
        starts = np.flatnonzero(new)
        if not len(starts):
            self.ids.append(ids)
            return
        closed = pa.concat_arrays([*self.ids, ids[: starts[-1]]])
        before = len(closed) - int(starts[-1])
        if len(closed):
            begin = starts[:-1] + before
            leading = [] if self.text is None else [self.text]
            yield self.release(closed, np.concatenate([[0] * len(leading), begin]).astype(np.int64), [*leading, *(texts[int(i)] for i in starts[:-1])], False)
        # a copy, so that the batch's texts can go
        self.ids, self.text = [ids[starts[-1] :]], pa.scalar(texts[int(starts[-1])].as_py(), texts.type)

    def end(self) -> Iterator[pa.RecordBatch]:
        if self.text is not None:
            yield self.release(pa.concat_arrays(self.ids), np.zeros(1, dtype=np.int64), [self.text], True)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """Group documents whose texts are identical after lower-casing A-Z.

    One row per document: the id, ``keep_id`` (id of the row that stays), ``group_size``, ``kept`` and
    ``text_sha256`` (of the normalised text). ``keep`` names the id that stays, ``smallest`` or ``largest``.
    Null texts count as empty. Of rows that repeat the same id and text one is kept. A null id stays only
    if its group has no other. Other columns are ignored; an empty table gives an empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be smallest or largest, not {keep}")
    ident = docs[id_col]
    order = F.col("id").asc_nulls_last() if keep == "smallest" else F.col("id").desc_nulls_last()
    texts = docs.select(ident.alias("id"), lower_ascii(F.coalesce(docs[text_col], F.lit(""))).alias("text"))
    keyed = texts.select("id", "text", F.substring("text", 1, 32).alias("head"), F.xxhash64("text").alias("hash"))
    ordered = keyed.repartitionByRange("head", "hash", order).sortWithinPartitions("head", "hash", "text", order)
    kind = docs.select(ident.alias("id")).schema["id"].dataType.simpleString()

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = None
        for batch in batches:
            if runs is None:
                ids = batch.schema.field(0).type
                runs = _Runs(pa.schema([("id", ids), ("digest", pa.string()), ("first_id", ids), ("size", pa.int64()), ("lead", pa.bool_()), ("edge", pa.bool_()), ("part", pa.int32())]))
            if batch.num_rows:
                yield from runs.add(batch.column(0), batch.column(1))
        if runs is not None:
            yield from runs.end()

    marked = saved(ordered.select("id", "text").mapInArrow(mark, f"id {kind}, digest string, first_id {kind}, size bigint, lead boolean, edge boolean, part int"), "exact-runs")
    # at most two runs of each partition
    across = marked.where("edge and lead").groupBy("digest").agg(F.min("part").alias("first_part"), F.min_by("first_id", "part").alias("first_id_all"), F.sum("size").alias("size_all"))
    return marked.join(F.broadcast(across), "digest", "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("first_part").isNull(), F.col("first_id")).otherwise(F.col("first_id_all")).alias("keep_id"),
        F.coalesce("size_all", "size").alias("group_size"),
        (F.col("lead") & (F.col("part") == F.coalesce("first_part", "part"))).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def normalised(text: Column) -> Column:
    """What equal texts have in common, in Spark's own functions: A-Z in lower case, null as empty."""
    return F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)


def distinct_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """One whole row of each group that `exact_duplicates` finds, taken straight from the sort: texts move once.

    The row has the smallest or largest id of its group, or none if no other has one. All columns stay as they are.
    """
    ident, own = docs[id_col], F.struct(*docs.columns).alias("row")
    order = F.asc_nulls_last("id") if keep == "smallest" else F.desc_nulls_last("id")
    keyed = docs.select(own, ident.alias("id"), normalised(docs[text_col]).alias("text")).select("row", "id", F.substring("text", 1, 32).alias("head"), F.xxhash64("text").alias("hash"))
    dealt = keyed.repartitionByRange("head", "hash", order)
    # the texts are normalised once more behind the shuffle, which then moves one copy only
    ordered = dealt.withColumn("text", normalised(F.col("row")[text_col])).sortWithinPartitions("head", "hash", "text", order)
    kind = f"row {docs.select(own).schema['row'].dataType.simpleString()}, digest binary, edge boolean, part int"

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last = TaskContext.get().partitionId(), None
        for batch in batches:
            rows, texts = batch.columns
            if not len(texts):
                continue
            new = np.ones(len(texts), dtype=bool)
            new[1:] = pc.not_equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)
            new[0] = last is None or texts[0].as_py() != last
            first, last = last is None, texts[-1].as_py()
            at = np.flatnonzero(new)
            digests = [hashlib.sha256(texts[int(i)].as_buffer()).digest() for i in at]
            edge = np.zeros(len(at), dtype=bool)
            edge[:1] = first  # only the first run of a partition can have begun in an earlier one
            yield pa.RecordBatch.from_arrays([rows.take(pa.array(at)), pa.array(digests, pa.binary()), pa.array(edge), pa.array(np.full(len(at), part, np.int32))], ["row", "digest", "edge", "part"])

    led = saved(ordered.select("row", "text").mapInArrow(lead, kind), "exact-leads")
    starts = led.where("edge").select("digest", F.col("part").alias("later"))  # one row for each partition
    begun = led.join(F.broadcast(starts), "digest").where("part < later").select("digest", F.col("later").alias("part")).distinct()
    return led.join(F.broadcast(begun), ["digest", "part"], "left_anti").select("row.*")


def duplicate_report(spark, folder: str) -> DataFrame:
    """Exact duplicates of the whole ``documents`` table; the copy with the largest id stays."""
    return exact_duplicates(table(spark, folder, "documents"), keep="largest")
