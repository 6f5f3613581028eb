"""Rank documents for queries by their words, with an index that is stratified by document length.

A document's score depends on its length only through a whole number m. Documents with equal m form a stratum, in which a
term's impact depends on nothing but how often it occurs; so impacts are computed once for each number of occurrences,
and the highest one gives an upper bound for all documents of the stratum. A query visits strata in the order of their
bounds and stops when no document can reach its best ones any more. Scores are whole numbers, so results are exact.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.decontamination import words_of
from marketlake.llm.storage import saved, table

#: Bytes of query texts that are answered in one pass over the documents.
BLOCK_BYTES = 4 << 20
#: Postings that a task ranks at once, and queries for which it holds the bounds of all strata.
BLOCK_POSTINGS, BLOCK_QUERIES = 4 << 20, 1 << 10

#: A piece of a long text, which ends with a whole word.
_PIECE = re.compile(rb"[\x00-\xff]{1,1048576}[0-9A-Za-z\x80-\xff]*")


def term_counts(text: bytes, numbers: dict[bytes, int]) -> tuple[int, Counter]:
    """Number of terms in a text, and how often it holds each term that has a number."""
    length, counts = 0, Counter()
    for piece in _PIECE.findall(text):
        words = words_of(piece)
        length += len(words)
        counts.update(map(numbers.get, words, repeat(-1)))
    counts.pop(-1, None)
    return length, counts


def _postings(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Per document with terms: its length and how often it holds each numbered term."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [term_counts(text.as_py() or b"", shared.value) for text in batch.column("text").cast(pa.large_binary())]
            terms, times = ([list(part(counts)) for _, counts in found] for part in (Counter.keys, Counter.values))
            columns = [batch.column("doc"), pa.array([n for n, _ in found], pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "n", "terms", "times"])

    kind = docs.schema["doc"].dataType.simpleString()
    return docs.mapInArrow(count, f"doc {kind}, n long, terms array<int>, times array<int>").where("n > 0")


class Stratum:
    """Postings of documents with equal m: by term, and for each term by number of occurrences."""

    def __init__(self, m: int, size: int, docs: np.ndarray, terms: np.ndarray, times: np.ndarray) -> None:
        order = np.lexsort((times, terms))
        self.size, self.docs = size, docs[order]
        distinct, place = np.unique(times[order], return_inverse=True)
        self.impacts = np.array([10**9 * t // (1000 * t + 8 * m) for t in distinct.tolist()], dtype=np.int64)[place]
        self.terms, self.first = np.unique(terms[order], return_index=True)
        self.upto = np.append(self.first[1:], len(terms))

    def bounds(self, terms: np.ndarray, weights: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The highest score that any document can have, for queries whose terms begin at ``starts``."""
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        return np.add.reduceat(np.where(self.terms[at] == terms, self.impacts[self.upto[at] - 1] * weights, 0), starts)

    def scores(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The documents' scores for one query."""
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        held, out = self.terms[at] == terms, np.zeros(self.size, dtype=np.int64)
        for a, b, weight in zip(self.first[at[held]].tolist(), self.upto[at[held]].tolist(), weights[held].tolist()):
            out[self.docs[a:b]] += self.impacts[a:b] * weight  # a document has one posting of a term
        return out


def _strata(rows: pa.Table) -> list[tuple[int, Stratum]]:
    """Strata of documents that are sorted by m, each with its first row."""
    terms, times = (rows[name].combine_chunks() for name in ("terms", "times"))
    m, posted = rows["m"].to_numpy(), np.append(0, np.cumsum(pc.list_value_length(terms).to_numpy()))
    terms, times = terms.flatten().to_numpy(), times.flatten().to_numpy()
    edges = [0, *(np.flatnonzero(np.diff(m)) + 1).tolist(), len(m)]
    out = []
    for a, b in zip(edges, edges[1:]):
        part = slice(posted[a], posted[b])
        if posted[a] < posted[b]:
            out.append((a, Stratum(int(m[a]), b - a, np.repeat(np.arange(b - a), np.diff(posted[a : b + 1])), terms[part], times[part])))
    return out


def best_documents(rows: pa.Table, queries: list[tuple[np.ndarray, np.ndarray]], k: int) -> tuple[list[int], list[int], list[int]]:
    """Query number, row and score of the k best documents for each query, given as terms and weights.

    ``rows`` (doc, m, terms, times) are sorted by m; of equal scores, the smaller doc wins.
    """
    strata, by_id = _strata(rows), np.empty(len(rows), dtype=np.int64)
    by_id[pc.sort_indices(rows["doc"]).to_numpy()] = np.arange(len(rows))
    found: tuple[list[int], list[int], list[int]] = ([], [], [])
    for block in range(0, len(queries) if strata else 0, BLOCK_QUERIES):
        asked = queries[block : block + BLOCK_QUERIES]
        starts = np.cumsum([0, *(len(terms) for terms, _ in asked[:-1])])
        together = [np.concatenate(part) for part in zip(*asked)]
        bounds = np.array([stratum.bounds(*together, starts) for _, stratum in strata])
        for number, (terms, weights) in enumerate(asked):
            docs = scores = np.zeros(0, dtype=np.int64)
            least = 1  # the score that a document needs
            for visit in np.argsort(-bounds[:, number], kind="stable"):
                if bounds[visit, number] < least:
                    break
                first, stratum = strata[visit]
                new = stratum.scores(terms, weights)
                enough = np.flatnonzero(new >= least)
                docs, scores = np.append(docs, first + enough), np.append(scores, new[enough])
                top = np.lexsort((by_id[docs], -scores))[:k]
                docs, scores = docs[top], scores[top]
                least = max(1, scores[-1]) if len(docs) == k else 1
            for column, values in zip(found, (repeat(block + number, len(docs)), docs.tolist(), scores.tolist())):
                column.extend(values)
    return found


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text", query_col: str = "item_id", query_text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The k documents that fit each query best: ``query_col``, ``rank`` (from 1), ``id_col`` and ``score``.

    Terms are runs of digits, letters and non-ASCII characters, with A-Z in lower case; a term that a query repeats counts
    as often. Rare terms weigh more, and long documents need more occurrences. Only documents with a score above 0 appear, so a
    query without terms, or with unknown ones, has no rows; of equal scores, the smaller id comes first and a missing id last.

    All documents and whole texts are ranked; null and empty ones have no terms. Repeated documents are ranked each by itself.
    Of queries equal in id and text one counts. Empty tables give an empty result; other columns are ignored. Queries come in
    blocks of about ``block_bytes``, and documents are read once for each block.
    """
    spark = docs.sparkSession
    texts = docs.select(docs[id_col].alias("doc"), docs[text_col].alias("text"))
    asked = queries.select(queries[query_col].alias("query"), queries[query_text_col].alias("text")).where("text is not null").distinct()
    blocks = max(1, math.ceil((asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / block_bytes))
    found = [_rank_block(texts, asked.where(F.pmod(F.xxhash64("query", "text"), F.lit(blocks)) == block), block, k) for block in range(blocks)]
    best = found[0]
    for more in found[1:]:
        best = best.unionAll(more)
    order = Window.partitionBy("block", "number").orderBy(F.desc("score"), F.asc_nulls_last("doc"))
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("query").alias(query_col), "rank", F.col("doc").alias(id_col), "score")


def _rank_block(docs: DataFrame, asked: DataFrame, block: int, k: int) -> DataFrame:
    """Candidates for one block of queries: the k best of every part of the index."""
    block_of = asked.toArrow()
    numbers: dict[bytes, int] = {}
    for text in block_of["text"]:
        for word in words_of(text.as_py().encode()):
            numbers.setdefault(word, len(numbers))
    index = saved(_postings(docs, numbers), "postings")
    documents, length = index.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    held = index.select(F.explode("terms").alias("term")).groupBy("term").count().collect()  # as many rows as the block has terms at most
    weights = np.zeros(len(numbers), dtype=np.int64)
    for term, df in held:
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))
    wanted, ids = [], []
    for number, text in enumerate(block_of["text"]):
        _, counts = term_counts(text.as_py().encode(), numbers)
        if counts:
            terms = np.fromiter(counts, np.int64, len(counts))
            wanted.append((terms, weights[terms] * np.fromiter(counts.values(), np.int64, len(counts))))
            ids.append(number)
    shared = docs.sparkSession.sparkContext.broadcast((wanted, block_of["query"].combine_chunks().take(pa.array(ids, pa.int64()))))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, names = shared.value

        def ranked(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
            whole = pa.Table.from_batches(rows)
            number, row, score = (pa.array(c, pa.int64()) for c in best_documents(whole, queries, k))
            return pa.RecordBatch.from_arrays([number, names.take(number), whole["doc"].combine_chunks().take(row), score], ["number", "query", "doc", "score"])

        rows, size = [], 0
        for batch in batches:
            rows.append(batch)
            size += len(batch.column("terms").flatten())
            if size >= BLOCK_POSTINGS:
                yield ranked(rows)
                rows, size = [], 0
        if rows:
            yield ranked(rows)

    m = F.expr(f"25 + (75 * n * {documents}L) div {length}L").alias("m")
    strata = index.select("doc", m, "terms", "times").repartitionByRange("m", "doc").sortWithinPartitions("m")
    kinds = [df.schema[name].dataType.simpleString() for df, name in ((asked, "query"), (docs, "doc"))]
    return strata.mapInArrow(rank, f"number long, query {kinds[0]}, doc {kinds[1]}, score long").withColumn("block", F.lit(block))


def search_report(spark, folder: str) -> DataFrame:
    """The ten documents of the whole table that fit each ``benchmark`` item best."""
    return rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
