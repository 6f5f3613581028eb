"""Score texts with a bigram model by deleted interpolation.

Counts of words and word pairs are far too many for one machine, so texts travel neither to them nor they to every
task. The corpus is packed into chunks of about a million tokens. Each chunk asks for the totals of the distinct words and pairs
that it holds; the keys are spread over buckets by hash, a bucket adds up what all chunks have, and answers each chunk
in the order of its question. A chunk with its answers can then score its texts alone.

The probability of a word is a mixture of its share after the word before it and its smoothed share in the corpus. The
weights depend on how frequent the context is. They are learned by expectation-maximisation on one document in ten, from
whose counts the chunk's own are deleted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.storage import saved, table
from marketlake.llm.words import mix, word_hashes

CHUNK_TOKENS = 1_000_000
#: Tokens of the corpus for each bucket of keys.
BUCKET_TOKENS = 2_000_000
#: Added to each word's count.
SMOOTHING = 0.1
#: Documents whose checksum leaves these remainders by FOLDS are held out, or used to learn the weights.
FOLDS, HELD_OUT, TUNING = 10, 0, 1
#: Steps per doubling in which likelihood ratios are counted to learn the weights.
STEPS = 8
END = np.uint64(0x5EED)
WORDS, PAIRS = 0, 1

_pack = lambda x: zstandard.compress(x.tobytes(), 3)
_unpack = lambda x, kind: np.frombuffer(zstandard.decompress(x), dtype=kind)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as word numbers and the sorted hashes that these stand for; tuning documents have their own chunks."""
    waiting: dict[bool, list] = {False: [], True: []}
    part, made, kind = TaskContext.get().partitionId() << 32, 0, None

    def close(tuning: bool) -> pa.RecordBatch:
        nonlocal made
        rows, made = waiting[tuning], made + 1
        waiting[tuning] = []
        vocabulary, numbers = np.unique(np.concatenate([x for _, _, x in rows]), return_inverse=True)
        columns = {"chunk": [part + made], "tuning": [tuning], "ids": pa.array([[i for i, _, _ in rows]], pa.list_(kind)), "folds": [[f for _, f, _ in rows]], "sizes": [[len(x) for _, _, x in rows]]}
        return pa.RecordBatch.from_pydict(columns | {"vocabulary": [_pack(vocabulary)], "tokens": [_pack(numbers.astype(np.uint32))]})

    held = {False: 0, True: 0}
    for batch in batches:
        kind, row = batch.schema.field(0).type, 0
        ids, folds = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for words, bounds in word_hashes(batch.column(2)):
            for begin, end in zip(bounds[:-1], bounds[1:]):
                tuning = folds[row] == TUNING
                waiting[tuning].append((ids[row], folds[row], np.append(words[begin:end], END)))
                row, held[tuning] = row + 1, held[tuning] + end - begin + 1
                if held[tuning] >= CHUNK_TOKENS:
                    held[tuning] = 0
                    yield close(tuning)
    yield from (close(tuning) for tuning in waiting if waiting[tuning])


class _Chunk:
    """A chunk's tokens, with the distinct words and pairs that it asks for."""

    def __init__(self, row: dict) -> None:
        self.sizes, self.folds = np.array(row["sizes"], dtype=np.int64), np.array(row["folds"])
        self.vocabulary, self.word = _unpack(row["vocabulary"], np.uint64), _unpack(row["tokens"], np.uint32)
        self.starts = np.cumsum(self.sizes) - self.sizes
        end = np.searchsorted(self.vocabulary, END)
        self.before = np.concatenate([[end], self.word[:-1]])  # a text begins after the end of another
        pairs = mix(self.vocabulary[self.before] * np.uint64(3) + self.vocabulary[self.word]) >> np.uint64(16)
        self.pairs, self.pair = np.unique(pairs, return_inverse=True)
        learned = np.repeat(self.folds != HELD_OUT, self.sizes)
        self.own = [np.bincount(at[learned], minlength=len(keys)) for at, keys in ((self.word, self.vocabulary), (self.pair, self.pairs))]


def _questions(bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                chunk, out = _Chunk(row), []
                for kind, keys, width, own in ((WORDS, chunk.vocabulary, 8, chunk.own[WORDS]), (PAIRS, chunk.pairs, 6, chunk.own[PAIRS])):
                    cuts = np.searchsorted(keys, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(8 * width - bits)) if bits else []
                    for bucket, (k, n) in enumerate(zip(np.split(keys, cuts), np.split(own, cuts))):
                        out.append({"bucket": bucket, "kind": kind, "chunk": row["chunk"], "keys": k.view(np.uint8).reshape(-1, 8)[:, :width].tobytes(), "counts": _pack(n.astype(np.uint32))})
                yield pa.RecordBatch.from_pylist(out, schema=pa.schema([("bucket", pa.int32()), ("kind", pa.int32()), ("chunk", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())]))

    return run


def _answer(rows: pa.Table) -> pa.Table:
    """Totals over all chunks for the keys of one bucket and kind, for each chunk in its own order."""
    kind = rows["kind"][0].as_py()
    width, asked = (8, 6)[kind], []
    for x in rows["keys"].to_pylist():
        wide = np.zeros((len(x) // width, 8), dtype=np.uint8)
        wide[:, :width] = np.frombuffer(x, np.uint8).reshape(-1, width)
        asked.append(wide.view(np.uint64).ravel())
    counts = np.concatenate([_unpack(x, np.uint32) for x in rows["counts"].to_pylist()])
    keys, at = np.unique(np.concatenate(asked), return_inverse=True)
    totals = np.bincount(at, weights=counts, minlength=len(keys)).astype(np.int64)
    answers = np.split(totals[at], np.cumsum([len(x) for x in asked])[:-1])
    known = [int((totals > 0).sum()), *[0] * (len(asked) - 1)]
    return pa.table({"chunk": rows["chunk"], "kind": rows["kind"], "bucket": rows["bucket"], "totals": pa.array([_pack(x) for x in answers], pa.binary()), "known": known})


def _totals(answers: pa.Table) -> list[np.ndarray]:
    """A chunk's answers for all its words and all its pairs."""
    rows = sorted(answers.select(["kind", "bucket", "totals"]).to_pylist(), key=lambda r: (r["kind"], r["bucket"]))
    return [np.concatenate([_unpack(r["totals"], np.int64) for r in rows if r["kind"] == kind]) for kind in (WORDS, PAIRS)]


def _shares(chunk: _Chunk, words: np.ndarray, pairs: np.ndarray, tokens: int, known: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each token: the context's count, the word's share after the context, and its smoothed share overall."""
    context = words[chunk.before]
    after = np.divide(pairs[chunk.pair], context, out=np.zeros(len(context)), where=context > 0)
    return context, after, (words[chunk.word] + SMOOTHING) / (tokens + SMOOTHING * (known + 1))


def _level(context: np.ndarray) -> np.ndarray:
    """Contexts by frequency: 0 for unseen ones, then a level per doubling."""
    return np.where(context > 0, np.log2(np.maximum(context, 1)).astype(np.int64) + 1, 0)


def _ratios(tokens: int, known: int):
    """Tokens of a tuning chunk by context level and by how much likelier the context makes the word."""

    def run(chunks: pa.Table, answers: pa.Table) -> pa.Table:
        if not chunks.num_rows:
            return pa.table({"level": pa.array([], pa.int64()), "step": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
        chunk = _Chunk(chunks.to_pylist()[0])
        words, pairs = (total - own for total, own in zip(_totals(answers), chunk.own))
        context, after, overall = _shares(chunk, words, pairs, max(1, tokens - len(chunk.word)), known)
        steps = np.where(after > 0, np.round(STEPS * np.log2(np.maximum(after, 1e-300) / overall)), -9999).astype(np.int64)
        found, n = np.unique(np.column_stack([_level(context), steps]), axis=0, return_counts=True)
        return pa.table({"level": found[:, 0], "step": found[:, 1], "n": n})

    return run


def learn_weights(counts: list[tuple[int, int, int]], rounds: int = 100) -> np.ndarray:
    """The context's weight for each level by expectation-maximisation, from (level, step, tokens)."""
    weights = np.full(66, 0.5)
    weights[0] = 0.0
    for level in {row[0] for row in counts} - {0}:
        steps, n = np.array([row[1:] for row in counts if row[0] == level], dtype=float).T
        ratio = np.where(steps > -9999, 2.0 ** (steps / STEPS), 0.0)
        for _ in range(rounds):
            weight = weights[level]
            weights[level] = np.clip((n * weight * ratio / (weight * ratio + 1 - weight)).sum() / n.sum(), 1e-6, 1 - 1e-6)
    return weights


def _scores(tokens: int, known: int, weights: np.ndarray):
    def run(chunks: pa.Table, answers: pa.Table) -> pa.Table:
        row = chunks.to_pylist()[0]
        chunk, (words, pairs) = _Chunk(row), _totals(answers)
        context, after, overall = _shares(chunk, words, pairs, tokens, known)
        weight = weights[_level(context)]
        per_text = lambda x: np.add.reduceat(x, chunk.starts)
        return pa.table({
            "id": chunks["ids"].combine_chunks().flatten(), "held_out": chunk.folds == HELD_OUT, "n_tokens": chunk.sizes, "n_known": per_text((words[chunk.word] > 0).astype(np.int64)),
            "base_score": per_text(np.log10(overall)), "score": per_text(np.log10(weight * after + (1 - weight) * overall)),
        })

    return run


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The log10 probability of every whole text under a model learned from nine documents in ten.

    Tokens are words between white space, with A-Z in lower case, and one end per text; a null text has just that. Documents
    whose crc32 of the id leaves no remainder by FOLDS are held out (those without an id aren't). Returns the id, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens seen in learning), ``train_tokens``, ``base_score`` (smoothed word shares alone) and
    ``score``. Repeated rows count and are scored like others; other columns are ignored; an empty table stays empty.
    """
    kind = docs.select(docs[id_col]).schema[0].dataType.simpleString()
    fold = F.coalesce(F.crc32(docs[id_col].cast("string")) % FOLDS, F.lit(FOLDS - 1)).cast("int")
    texts = docs.select(docs[id_col].alias("id"), fold.alias("fold"), docs[text_col].alias("text"))
    schema = f"chunk bigint, tuning boolean, ids array<{kind}>, folds array<bigint>, sizes array<bigint>, vocabulary binary, tokens binary"
    chunks = saved(texts.mapInArrow(_chunks, schema), "token-chunks")
    sizes = chunks.select(F.explode(F.arrays_zip("folds", "sizes")).alias("x")).agg(F.sum("x.sizes"), F.sum(F.when(F.col("x.folds") != HELD_OUT, F.col("x.sizes")))).first()
    total, tokens = sizes[0] or 0, sizes[1] or 0
    questions = chunks.mapInArrow(_questions(max(3, (total // BUCKET_TOKENS).bit_length())), "bucket int, kind int, chunk bigint, keys binary, counts binary")
    answers = saved(questions.groupBy("bucket", "kind").applyInArrow(_answer, "chunk bigint, kind int, bucket int, totals binary, known bigint"), "token-totals")
    known = answers.where(F.col("kind") == WORDS).agg(F.sum("known")).first()[0] or 0
    tuning = chunks.where("tuning")
    of_tuning = answers.join(tuning.select("chunk"), "chunk", "left_semi")
    ratios = tuning.groupBy("chunk").cogroup(of_tuning.groupBy("chunk")).applyInArrow(_ratios(tokens, known), "level bigint, step bigint, n bigint")
    weights = learn_weights([tuple(r) for r in ratios.groupBy("level", "step").agg(F.sum("n")).collect()])
    scored = chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(_scores(tokens, known, weights), f"id {kind}, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double")
    return scored.select(F.col("id").alias(id_col), "held_out", "n_tokens", "n_known", F.lit(tokens).cast("bigint").alias("train_tokens"), "base_score", "score")


def score_report(spark, folder: str) -> DataFrame:
    """Scores of the whole ``documents`` table."""
    return score_texts(table(spark, folder, "documents"))
