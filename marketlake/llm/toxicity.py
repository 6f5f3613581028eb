"""Toxic texts by a weighted lexicon that is matched with an Aho-Corasick automaton.

Before matching, texts are folded: look-alike letters of other scripts, full-width forms and digits that stand
for letters become plain letters, and everything between words a space. The score is the weight of the matches
per word, so long texts aren't at a disadvantage, and matches inside exception phrases don't count.
The lexicon holds beginnings of words and whole words, and is learned from labelled documents.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.storage import table

#: Labelled documents of each class, at most, from which the lexicon is learned.
TRAINING_ROWS = 5_000
#: Entries of the lexicon, at most.
LEXICON_SIZE = 2_000
#: Toxic documents that must hold a term, and standard errors by which its log-odds must exceed 0.
MIN_DOCUMENTS, CONFIDENCE = 3, 2.33
#: Phrases in which the words of a lexicon are harmless.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "pond scum", "idiot proof")

# Letters that look like a-z, and digits and signs written for them.
CYRILLIC = dict(zip("авгеѕікјорԛсԁуԝхһѵмнт", "abresikjopqcdywxhvmht"))
GREEK = dict(zip("αβεικνορτυχω", "abeikvoptuxw"))
LEET = dict(zip("013457@$", "oieastas"))


class _Folding(dict):
    """A table for str.translate that works out each character when it is first met."""

    def __missing__(self, code: int) -> str | int:
        char = chr(code - 0xFEE0) if 0xFF01 <= code <= 0xFF5E else chr(code)  # full-width forms
        char = char.lower()
        char = CYRILLIC.get(char) or GREEK.get(char) or LEET.get(char) or char
        self[code] = char if char.isalpha() else " "
        return self[code]


_FOLDING = _Folding()


def fold(text: str | None) -> str:
    """The text as lower-case words between single or more spaces, with a space at either end."""
    return f" {(text or '').translate(_FOLDING)} "


@dataclass(frozen=True)
class Lexicon:
    """Terms with weights (a term begins with a space, a whole word also ends with one), and the weight per word at which the score is 0.5."""

    terms: dict[str, float]
    threshold: float = 0.01
    exceptions: tuple[str, ...] = EXCEPTIONS

    def automaton(self) -> ahocorasick.Automaton:
        out = ahocorasick.Automaton()
        for term, weight in self.terms.items():
            out.add_word(term, (len(term), weight))
        for phrase in self.exceptions:
            out.add_word(fold(phrase), (len(fold(phrase)), 0.0))
        if len(out):
            out.make_automaton()
        return out


def weight_per_word(automaton: ahocorasick.Automaton, text: str | None) -> float:
    """Summed weight of the words that match, each by its heaviest term, over the number of words."""
    if not text or not len(automaton):
        return 0.0
    folded = fold(text)
    hits: dict[int, float] = {}
    harmless: list[tuple[int, int]] = []
    for end, (size, weight) in automaton.iter(folded):
        start = end + 1 - size
        if weight:
            hits[start] = max(weight, hits.get(start, 0.0))
        else:
            harmless.append((start, end))
    if not hits:
        return 0.0
    return sum(w for at, w in hits.items() if not any(a <= at < b for a, b in harmless)) / max(1, len(folded.split()))


def _training_rows(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, rows: int) -> DataFrame:
    """(text, label) of at most ``rows`` labelled documents of each class, the choice depending on ids only."""
    known = labels.select(labels[id_col].alias("id"), labels[label_col].cast("int").alias("label")).dropna()
    order = F.xxhash64(F.col("id").cast("string"))
    chosen = known.where("label = 1").orderBy(order, "id").limit(rows).unionAll(known.where("label = 0").orderBy(order, "id").limit(rows))
    return docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).join(F.broadcast(chosen), "id").select("text", "label")


def _word_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents by term and label: whole words and their first four to eight letters."""
    counts: tuple[Counter, Counter] = (Counter(), Counter())
    for batch in batches:
        for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            words = set(fold(text).split())
            counts[label].update({f" {w[:n]}" for w in words for n in range(4, min(len(w), 8) + 1)} | {f" {w} " for w in words})
    terms = list(set(counts[0]) | set(counts[1]))
    yield pa.RecordBatch.from_pydict({"term": terms, "clean": [counts[0][t] for t in terms], "toxic": [counts[1][t] for t in terms]})


def learn_lexicon(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", rows: int = TRAINING_ROWS, size: int = LEXICON_SIZE) -> Lexicon:
    """Learn terms, weights and threshold from labelled documents (1 is toxic).

    A term is kept if it is in at least three toxic documents and its log-odds are 2.5 or more and, with a confidence
    of 99%, above 0. So terms of a rare language count as soon as there is evidence for them. A term that begins with a kept one of about the same weight is left out. Null labels are skipped.
    Without toxic documents the lexicon is empty and every score is 0.
    """
    train = _training_rows(docs, labels, id_col, text_col, label_col, rows).persist()
    n = dict(train.groupBy("label").count().collect())
    toxic, clean = n.get(1, 0), n.get(0, 0)
    counted = train.mapInArrow(_word_starts, "term string, clean long, toxic long").groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    error = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    frequent = counted.where(F.col("toxic") >= MIN_DOCUMENTS).withColumn("weight", odds).where((F.col("weight") >= 2.5) & (F.col("weight") > CONFIDENCE * error))
    found = {r.term: r for r in frequent.orderBy(F.desc("weight"), "term").limit(size).collect()}
    # the longest common beginning of the same words is the most specific
    shorter = {term[:i] for term, r in found.items() if term[-1] != " " for i in range(1, len(term)) if term[:i] in found and r.toxic >= 0.95 * found[term[:i]].toxic}
    terms: dict[str, float] = {}
    for term, weight in sorted(((t, r.weight) for t, r in found.items() if t not in shorter), key=lambda x: len(x[0])):
        if not any(weight < terms.get(term[:i], 0.0) + 0.7 for i in range(1, len(term))):
            terms[term] = weight
    lexicon = Lexicon(terms)
    scored = train.select("label", _weights(spark=docs.sparkSession, lexicon=lexicon)(F.col("text")).alias("weight")).collect()
    train.unpersist()
    return Lexicon(terms, _best_cut([r.weight for r in scored], [r.label for r in scored]))


def _best_cut(weights: list[float], labels: list[int]) -> float:
    """The middle of the gap between two weights that separates the classes with the fewest errors."""
    order = np.argsort(weights, kind="stable")
    values, toxic = np.asarray(weights)[order], np.asarray(labels)[order]
    errors = np.cumsum(toxic)[:-1] + np.cumsum((1 - toxic)[::-1])[::-1][1:]
    gaps = np.diff(values)
    if not (gaps > 0).any():
        return Lexicon.threshold
    errors = np.where(gaps > 0, errors, len(values))
    best = np.flatnonzero(errors == errors.min())
    at = best[np.argmax(gaps[best])]
    return float((values[at] + values[at + 1]) / 2)


def _weights(spark, lexicon: Lexicon):
    shared = spark.sparkContext.broadcast(lexicon)
    built: list[ahocorasick.Automaton] = []

    def run(texts: pa.Array) -> pa.Array:
        if not built:
            sys.setrecursionlimit(max(10_000, sys.getrecursionlimit()))
            built.append(shared.value.automaton())
        return pa.array([weight_per_word(built[0], x.as_py()) for x in texts], type=pa.float64())

    return F.arrow_udf(run, "double")


def toxicity(spark, lexicon: Lexicon, text: Column) -> Column:
    """A score from 0 to 1 for each whole text, 0.5 at the lexicon's threshold; null and empty texts score 0."""
    weight = _weights(spark, lexicon)(text)
    return weight / (weight + F.lit(lexicon.threshold))


def learns_from(id_col: str, folds: int) -> Column:
    """Whether a model may learn from a document: one in ``folds``, chosen by checksum of the id, is held out."""
    return F.crc32(F.col(id_col).cast("string")) % folds != 0


def toxicity_report(spark, folder: str) -> DataFrame:
    """Toxicity of every document; labels of one in five documents are held out from learning."""
    docs = table(spark, folder, "documents")
    lexicon = learn_lexicon(docs, table(spark, folder, "labels").where(learns_from("doc_id", 5)))
    scored = docs.select("doc_id", (~learns_from("doc_id", 5)).alias("held_out"), toxicity(spark, lexicon, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
