"""Find benchmark passages in documents with a Wu-Manber search over words.

The patterns are all windows of 13 consecutive words of the test items. A shift table over pairs of words
tells how far the search may jump, the last pair of a window selects a bucket of patterns, and comparing the
words confirms an occurrence. Patterns go to the executors in blocks of bounded size, and the documents are
searched once for each block, so a benchmark of any size can be used.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable
from itertools import repeat

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.storage import saved, table

WINDOW_WORDS = 13
#: Bytes of item texts whose patterns are searched for in one pass.
BLOCK_BYTES = 16 << 20

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
FOUND = "struct<n_words:bigint,hits:array<struct<start:int,end:int>>,items:array<string>>"
_ARROW = pa.struct([("n_words", pa.int64()), ("hits", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), ("items", pa.list_(pa.string()))])


def words_of(text: bytes) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters, with A-Z in lower case."""
    return _WORD.findall(text.lower())


class _Windows:
    """Wu-Manber tables for patterns of one length in words."""

    def __init__(self, length: int, size: int) -> None:
        self.length, self.size = length, size  # size: more than the largest word number
        self.block = min(2, length)
        self.shift: dict[int, int] = {}
        self.buckets: dict[int, dict[int, list[tuple[list[int], set[str]]]]] = defaultdict(lambda: defaultdict(list))

    def _pair(self, words: list[int], end: int) -> int:
        return words[end] if self.block == 1 else words[end - 1] * self.size + words[end]

    def add(self, words: list[int], item: set[str]) -> None:
        for end in range(self.block - 1, self.length):
            pair = self._pair(words, end)
            self.shift[pair] = min(self.shift.get(pair, self.length), self.length - 1 - end)
        self.buckets[self._pair(words, self.length - 1)][words[0]].append((words, item))

    def search(self, words: list[int], hits: list[tuple[int, int]], items: set[str]) -> None:
        length, size, single, shift, buckets = self.length, self.size, self.block == 1, self.shift, self.buckets
        farthest, at, end = length - self.block + 1, length - 1, len(words)
        while at < end:
            word = words[at]
            if not word:  # in no pattern at all
                at += length
                continue
            pair = word if single else words[at - 1] * size + word
            jump = shift.get(pair, farthest)
            if not jump:
                start = at - length + 1
                for pattern, names in buckets[pair].get(words[start], ()):
                    if words[start : at + 1] == pattern:
                        items |= names
                        if hits and hits[-1][0] <= start <= hits[-1][1]:
                            hits[-1] = (hits[-1][0], at + 1)
                        else:
                            hits.append((start, at + 1))
                jump = 1
            at += jump


class PassageIndex:
    """Patterns of a block of test items, by length."""

    def __init__(self, items: Iterable[tuple[str | None, str | None]], window: int = WINDOW_WORDS) -> None:
        patterns: dict[tuple[bytes, ...], set[str]] = defaultdict(set)
        for item, text in items:
            words = words_of((text or "").encode())
            for start in range(max(1, len(words) - window + 1) if words else 0):
                patterns[tuple(words[start : start + window])] |= {item} - {None}
        self.numbers = {w: i for i, w in enumerate(dict.fromkeys(w for p in patterns for w in p), 1)}
        self.tables: dict[int, _Windows] = {}
        for pattern, names in patterns.items():
            length = len(pattern)
            if length not in self.tables:
                self.tables[length] = _Windows(length, len(self.numbers) + 1)
            self.tables[length].add([self.numbers[w] for w in pattern], names)
        for windows in self.tables.values():
            windows.buckets = {k: dict(v) for k, v in windows.buckets.items()}

    def find(self, text: bytes, hits: list[tuple[int, int]], items: set[str]) -> tuple[int, list[tuple[int, int]], set[str]]:
        """Words of the text, ranges of words inside occurrences, and the items they belong to."""
        words = list(map(self.numbers.get, words_of(text), repeat(0)))
        before = bool(hits)
        for windows in self.tables.values():
            found: list[tuple[int, int]] = []
            windows.search(words, found, items)
            before, hits = before or bool(hits and found), hits + found
        return len(words), _merged(hits) if before else hits, items


def _merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _search(index: Broadcast[PassageIndex]):
    """A column function that adds the findings of one block of patterns to the earlier ones."""

    def search(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        find, rows = index.value.find, []
        for text, old in zip(texts.cast(pa.binary()), earlier):
            old = old.as_py()
            hits = [(h["start"], h["end"]) for h in old["hits"]] if old else []
            n, hits, items = find(text.as_py() or b"", hits, set(old["items"]) if old else set())
            rows.append({"n_words": n, "hits": [{"start": a, "end": b} for a, b in hits], "items": sorted(items)})
        return pa.array(rows, type=_ARROW)

    return F.arrow_udf(search, FOUND)


def find_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES, into: str = "passages") -> DataFrame:
    """Add to each document the benchmark passages that it holds.

    The new column ``into`` (an older one of that name is replaced) is a struct: ``n_words``; ``hits``, ranges
    of words (end excluded) inside occurrences of any window; ``items``, ids of the items found, as strings. A test item
    shorter than a window, but not empty, is one window. Null and empty texts have no words, an item without
    an id counts in ``hits`` only, and an empty benchmark finds nothing. All rows and other columns stay.
    """
    spark = docs.sparkSession
    tests = benchmark.select(benchmark[item_col].cast("string").alias("item"), benchmark[item_text_col].alias("text"))
    size = tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    out = docs.withColumn(into, F.lit(None).cast(FOUND))
    for block in range(blocks):
        index = spark.sparkContext.broadcast(PassageIndex(tests.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toLocalIterator(), window))

        out = out.withColumn(into, _search(index)(F.col(text_col), F.col(into)))
        if block < blocks - 1:
            out = saved(out, "passages")
    return out


def hit_words(passages: str = "passages") -> F.Column:
    """Words inside occurrences."""
    return F.expr(f"aggregate({passages}.hits, 0L, (n, h) -> n + h.end - h.start)")


def is_contaminated(passages: str = "passages") -> F.Column:
    """True where at least one word in twenty is part of a benchmark passage."""
    return (hit_words(passages) > 0) & (20 * hit_words(passages) >= F.col(f"{passages}.n_words"))


def contamination_report(spark, folder: str) -> DataFrame:
    """Per document of the whole table: words, words in benchmark passages, and the items found."""
    found = find_passages(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        F.col("passages.n_words").alias("n_words"),
        hit_words().alias("n_hit"),
        F.size("passages.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("passages.items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
