"""Text quality by gradient-boosted trees over document statistics.

The statistics (shares of letters, signs and repeated words and lines, word lengths and so on) are binned, trees are
grown on histograms of gradients, and the finished forest is three arrays that numpy walks for a whole batch at once.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from marketlake.llm.storage import table
from marketlake.llm.toxicity import learns_from

#: Labelled documents, at most, that the trees are fitted on.
TRAINING_ROWS = 20_000
TREES, DEPTH, BINS, RATE, SMOOTHING = 60, 4, 64, 0.2, 1.0

STATISTICS = (
    "bytes", "words", "word_bytes", "longest_word", "distinct_words", "top_word", "lines", "line_words", "distinct_lines",
    "ended_lines", "lower", "upper", "digits", "commas_and_stops", "other_signs", "beyond_ascii", "signed_words",
)
_CLASS = np.full(256, 4)
_CLASS[ord("a") : ord("z") + 1], _CLASS[ord("A") : ord("Z") + 1], _CLASS[ord("0") : ord("9") + 1] = 0, 1, 2
_CLASS[[ord(c) for c in ",."]], _CLASS[128:], _CLASS[[9, 10, 11, 12, 13, 32]] = 3, 5, 6


def statistics(text: str | None) -> list[float]:
    """The STATISTICS of one whole text; all 0 without words."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return [0.0] * len(STATISTICS)
    n, counts = len(words), Counter(words)
    lines = [x for x in data.split(b"\n") if x.strip()]
    kinds = np.bincount(_CLASS, weights=np.bincount(np.frombuffer(data, np.uint8), minlength=256), minlength=7)[:6] / len(data)
    return [
        len(data), n, (len(data) - n) / n, max(map(len, counts)), len(counts) / n, max(counts.values()) / n, len(lines), n / len(lines), len(set(lines)) / len(lines),
        sum(x.rstrip()[-1:] in b".!?" for x in lines) / len(lines), *kinds, sum(c for w, c in counts.items() if _CLASS[w[-1]] == 4) / n,
    ]


@dataclass(frozen=True)
class Forest:
    """Complete binary trees as arrays: the children of node i are 2i + 1 (value at most the limit) and 2i + 2."""

    feature: np.ndarray  # (trees, inner nodes)
    limit: np.ndarray
    leaf: np.ndarray  # (trees, leaves)
    base: float

    def probability(self, rows: np.ndarray) -> np.ndarray:
        total, at = np.full(len(rows), self.base), np.arange(len(rows))
        for feature, limit, leaf in zip(self.feature, self.limit, self.leaf):
            node = np.zeros(len(rows), dtype=np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[at, feature[node]] > limit[node])
            total += leaf[node - len(limit)]
        return 1 / (1 + np.exp(-total))


def fit_forest(rows: np.ndarray, labels: np.ndarray) -> Forest:
    """Boost trees for the log-loss; each split is the best over all bins of all statistics."""
    inner, n_features = 2**DEPTH - 1, rows.shape[1]
    feature, limit, leaf = np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf), np.zeros((TREES, inner + 1))
    share = (labels.sum() + 1) / (len(labels) + 2)
    base = float(np.log(share / (1 - share)))
    if not len(rows):
        return Forest(feature, limit, leaf, base)
    cuts = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, BINS)[1:-1], method="lower")) for f in range(n_features)]
    binned = np.column_stack([np.searchsorted(cuts[f], rows[:, f]) for f in range(n_features)])
    total = np.full(len(rows), base)
    for tree in range(TREES):
        p = 1 / (1 + np.exp(-total))
        slope, curve, node = labels - p, p * (1 - p), np.zeros(len(rows), dtype=np.int64)
        for depth in range(DEPTH):
            first, width = 2**depth - 1, 2**depth
            gain = np.zeros((width, n_features, BINS))
            for f in range(n_features):
                place = (node - first) * BINS + binned[:, f]
                g, h = (np.bincount(place, w, width * BINS).reshape(width, BINS).cumsum(axis=1) for w in (slope, curve))
                score = lambda a, b: a**2 / (b + SMOOTHING)
                gain[:, f] = score(g, h) + score(g[:, -1:] - g, h[:, -1:] - h) - score(g[:, -1:], h[:, -1:])
                gain[:, f, len(cuts[f]) :] = 0
            best = gain.reshape(width, -1).argmax(axis=1)
            for i in np.flatnonzero(gain.reshape(width, -1).max(axis=1) > 1e-6):
                feature[tree, first + i], limit[tree, first + i] = best[i] // BINS, cuts[best[i] // BINS][best[i] % BINS]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[tree, node]] > limit[tree, node])
        g, h = (np.bincount(node - inner, w, inner + 1) for w in (slope, curve))
        leaf[tree] = RATE * g / (h + SMOOTHING)
        total += leaf[tree, node - inner]
    return Forest(feature, limit, leaf, base)


@F.arrow_udf(ArrayType(DoubleType()))
def document_statistics(texts: pa.Array) -> pa.Array:
    return pa.array([statistics(x.as_py()) for x in texts], type=pa.list_(pa.float64()))


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", rows: int = TRAINING_ROWS) -> Forest:
    """Fit the trees on at most ``rows`` labelled documents (1 is good), chosen by a hash of their ids.

    Null labels are skipped. Without labelled documents every text scores 0.5.
    """
    known = labels.select(labels[id_col].alias("id"), labels[label_col].cast("int").alias("label")).dropna()
    chosen = known.orderBy(F.xxhash64(F.col("id").cast("string")), "id").limit(rows)
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).join(F.broadcast(chosen), "id")
    train = texts.select("id", "label", document_statistics("text").alias("row")).toPandas().sort_values("id")
    return fit_forest(np.array(train.row.tolist(), dtype=float).reshape(-1, len(STATISTICS)), train.label.to_numpy(dtype=float))


def quality(spark, forest: Forest, text: Column) -> Column:
    """Probability that a text is good, from its whole length; null and empty texts are scored alike."""
    shared = spark.sparkContext.broadcast(forest)

    def run(texts: pa.Array) -> pa.Array:
        rows = np.array([statistics(x.as_py()) for x in texts], dtype=float).reshape(-1, len(STATISTICS))
        return pa.array(shared.value.probability(rows))

    return F.arrow_udf(run, "double")(text)


def quality_report(spark, folder: str) -> DataFrame:
    """Quality of every document; labels of one in five documents are held out from learning."""
    docs = table(spark, folder, "documents")
    forest = learn_quality(docs, table(spark, folder, "labels").where(learns_from("doc_id", 5)))
    scored = docs.select("doc_id", (~learns_from("doc_id", 5)).alias("held_out"), quality(spark, forest, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
