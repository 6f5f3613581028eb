"""SentencePiece models run by the tokenizers library.

The model file is read as plain protobuf fields, and its normaliser, space marker, pieces (unigram scores or
BPE merges) and byte fallback are rebuilt as a pipeline of the tokenizers library, which encodes whole batches
on several threads. Each task first compares the two libraries on texts of its own batch and stops at a difference.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from marketlake.llm.storage import table

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: Texts of a task's first batch that both libraries encode.
PARITY_TEXTS = 16
#: Texts are encoded in portions of about this size, a longer text alone.
BATCH_BYTES = 1 << 20
#: Distinct words whose ids a task keeps before it starts anew.
REMEMBERED_WORDS = 200_000
#: Words that the library encodes in one call.
LEARNED_AT_ONCE = 10_000
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")

# Kinds of pieces and models, as the model format numbers them.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(field number, value) of a protobuf message; fixed-width values and messages stay bytes."""

    def varint(at: int) -> tuple[int, int]:
        value = shift = 0
        while True:
            byte = data[at]
            value |= (byte & 127) << shift
            at, shift = at + 1, shift + 7
            if byte < 128:
                return value, at

    at = 0
    while at < len(data):
        tag, at = varint(at)
        wire = tag & 7
        if wire == 0:
            value, at = varint(at)
        else:
            size = {1: 8, 5: 4}.get(wire)
            if size is None:
                size, at = varint(at)
            value, at = data[at : at + size], at + size
        yield tag >> 3, value


@dataclass
class SentencePieceModel:
    """What a model file says: pieces with scores and kinds, and how texts are normalised."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    kind: int = UNIGRAM
    byte_fallback: bool = False
    charsmap: bytes = b""
    dummy_prefix: bool = True
    strip_spaces: bool = True
    escape_spaces: bool = True

    @classmethod
    def parse(cls, data: bytes) -> SentencePieceModel:
        out = cls()
        for number, value in _fields(data):
            if number == 1:
                piece = dict(_fields(value))
                out.pieces.append((piece[1].decode(), struct.unpack("<f", piece.get(2, b"\0\0\0\0"))[0], piece.get(3, NORMAL)))
            elif number == 2:
                trainer = dict(_fields(value))
                out.kind, out.byte_fallback = trainer.get(3, UNIGRAM), bool(trainer.get(35, 0))
            elif number == 3:
                norm = dict(_fields(value))
                out.charsmap = norm.get(2, b"")
                out.dummy_prefix, out.strip_spaces, out.escape_spaces = (bool(norm.get(n, 1)) for n in (3, 4, 5))
        return out

    @property
    def wordwise(self) -> bool:
        """Whether no piece runs on into a next word, so that words can be encoded one by one."""
        return not any(SPACE in p.lstrip(SPACE) for p, _, kind in self.pieces if kind in (NORMAL, USER_DEFINED))

    def tokenizer(self) -> Tokenizer:
        """The same encoding as a pipeline of the tokenizers library."""
        vocab = {piece: i for i, (piece, _, _) in enumerate(self.pieces)}
        unknown = next(i for i, p in enumerate(self.pieces) if p[2] == UNKNOWN)
        if self.kind == UNIGRAM:
            model = models.Unigram([(p, score) for p, score, _ in self.pieces], unknown, self.byte_fallback)
        elif self.kind == BPE:
            scores = {p: score for p, score, kind in self.pieces if kind in (NORMAL, USER_DEFINED, UNUSED)}
            joins = [(-score, i, p[:i], p[i:]) for p, score in scores.items() for i in range(1, len(p)) if p[:i] in scores and p[i:] in scores]
            joins.sort(key=lambda x: x[:2])
            model = models.BPE(vocab, [(a, b) for _, _, a, b in joins], unk_token=self.pieces[unknown][0], fuse_unk=True, byte_fallback=self.byte_fallback)
        else:
            raise ValueError(f"models of kind {self.kind} are not supported")
        out = Tokenizer(model)
        steps = [normalizers.Precompiled(self.charsmap)] if self.charsmap else []
        if self.strip_spaces:
            steps += [normalizers.Replace(Regex("^ +| +$"), ""), normalizers.Replace(Regex(" {2,}"), " ")]
        if self.dummy_prefix:
            steps.append(normalizers.Prepend(" "))
        if self.escape_spaces:
            steps.append(normalizers.Replace(" ", SPACE))
        out.normalizer = normalizers.Sequence(steps)
        if self.wordwise:
            out.pre_tokenizer = pre_tokenizers.Split(Regex(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+"), "isolated")
        steps = [decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse()]
        out.decoder = decoders.Sequence(steps + [decoders.Strip(" ", 1, 0)] * self.dummy_prefix)
        return out


class BatchEncoder:
    """Encodes batches of texts; where the model allows it, the library sees each distinct word once."""

    def __init__(self, model: SentencePieceModel) -> None:
        self.full = model.tokenizer()
        self.words: Tokenizer | None = None
        if model.wordwise and model.escape_spaces and not (model.charsmap or model.strip_spaces):
            self.words = Tokenizer(self.full.model)  # both share one vocabulary in memory
            self.prefix = SPACE * model.dummy_prefix
        # what each piece adds to a text; bytes beyond ASCII are parts of characters and are left to the library
        values = [int(piece[3:-1], 16) if kind == BYTE else -1 for piece, _, kind in model.pieces]
        shown = [piece.replace(SPACE, " ").encode() if value < 0 else bytes([value]) for value, (piece, _, _) in zip(values, model.pieces)]
        self.is_byte = np.array(values) > 127
        self.shown, self.widths = np.frombuffer(b"".join(shown), dtype=np.uint8), np.array([len(x) for x in shown])
        self.strip = model.dummy_prefix
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.ids, self.sizes = np.zeros(0, dtype=np.int32), np.zeros(0, dtype=np.int64)

    def _learn(self, words: list[str]) -> None:
        for at in range(0, len(words), LEARNED_AT_ONCE):
            new = words[at : at + LEARNED_AT_ONCE]
            found = [e.ids for e in self.words.encode_batch_fast(new, add_special_tokens=False)]
            self.numbers.update(zip(new, range(len(self.numbers), len(self.numbers) + len(new))))
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), dtype=np.int32)])
            self.sizes = np.concatenate([self.sizes, np.fromiter(map(len, found), dtype=np.int64)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each text has; empty texts have none."""
        if self.words is None:
            found = [e.ids if x else [] for x, e in zip(texts, self.full.encode_batch_fast(texts, add_special_tokens=False))]
            return np.fromiter(chain.from_iterable(found), dtype=np.int32), np.fromiter(map(len, found), dtype=np.int64)
        if len(self.numbers) > REMEMBERED_WORDS:
            self.forget()
        words = [_WORD.findall(self.prefix + x.replace(" ", SPACE)) if x else [] for x in texts]
        flat = list(chain.from_iterable(words))
        if new := list(set(flat).difference(self.numbers)):
            self._learn(new)
        numbers = np.fromiter(map(self.numbers.__getitem__, flat), dtype=np.int64, count=len(flat))
        sizes = self.sizes[numbers]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        begins = (np.cumsum(self.sizes) - self.sizes)[numbers]
        ids = self.ids[np.arange(ends[-1]) + np.repeat(begins - ends[:-1], sizes)]
        bounds = np.concatenate([[0], np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)))])
        return ids, np.diff(ends[bounds])

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Texts for the ids between one bound and the next."""
        widths = self.widths[ids]
        ends = np.concatenate([[0], np.cumsum(widths)])
        begins = (np.cumsum(self.widths) - self.widths)[ids]
        data = self.shown[np.arange(ends[-1]) + np.repeat(begins - ends[:-1], widths)]
        texts = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(ends[bounds]), pa.py_buffer(data))
        if self.strip:
            texts = pc.replace_substring_regex(texts, r"\A ", "")
        special = np.diff(np.concatenate([[0], np.cumsum(self.is_byte[ids])])[bounds]) > 0
        if special.any():
            rows = [self.full.decode(ids[bounds[i] : bounds[i + 1]].tolist(), skip_special_tokens=False) for i in np.flatnonzero(special)]
            texts = pc.replace_with_mask(texts, pa.array(special), pa.array(rows, type=pa.large_string()))
        return texts


@cache
def _backends(path: str, model: bytes) -> tuple[BatchEncoder, sentencepiece.SentencePieceProcessor]:
    return BatchEncoder(SentencePieceModel.parse(model)), sentencepiece.SentencePieceProcessor(model_proto=model)


def check_parity(encoder: BatchEncoder, reference: sentencepiece.SentencePieceProcessor, texts: list[str]) -> None:
    """Raise a ValueError if the two libraries encode any of the texts differently."""
    ids, sizes = encoder.encode(texts)
    for text, ours in zip(texts, np.split(ids, np.cumsum(sizes)[:-1])):
        if ours.tolist() != reference.encode(text):
            raise ValueError(f"the two libraries encode this text differently: {text[:200]!r}")


def _portions(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about BATCH_BYTES each, a longer text alone."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(texts):
        upto = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + BATCH_BYTES)))
        yield at, upto
        at = upto


def _encode(encoder: BatchEncoder, texts: pa.Array) -> pa.Array:
    """Ids of each text, a portion of texts at a time."""
    ids, sizes = [], []
    for at, upto in _portions(texts):
        for out, part in zip((ids, sizes), encoder.encode([x or "" for x in texts[at:upto].to_pylist()])):
            out.append(part)
    offsets = np.concatenate([[0], *sizes]).cumsum().astype(np.int32)
    null = texts.is_null() if texts.null_count else None
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, dtype=np.int32), *ids])), mask=null)


def _decode(encoder: BatchEncoder, ids: pa.Array) -> pa.Array:
    """The text of each list of ids, a portion of lists at a time."""
    ends = np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    flat, at, texts = ids.flatten().to_numpy(), 0, []
    while at < len(ids):
        begin = ends[at - 1] if at else 0
        upto = max(at + 1, int(np.searchsorted(ends, begin + BATCH_BYTES // 4)))
        texts.append(encoder.decode(flat[begin : ends[upto - 1]], np.concatenate([[0], ends[at:upto] - begin])))
        at = upto
    out = pa.concat_arrays(texts).cast(pa.string()) if texts else pa.array([], type=pa.string())
    return pc.if_else(ids.is_null(), None, out)


class SentencePieceCodec:
    """Column functions that turn texts into piece ids and back.

    ``model_path`` names a model file that the driver can read; its bytes travel to the executors with a
    broadcast (a model has a few megabytes at most). ``threads`` is the number of threads per task.
    """

    def __init__(self, spark, model_path: str, threads: int = 2) -> None:
        with open(model_path, "rb") as file:
            self.model = spark.sparkContext.broadcast(file.read())
        self.path, self.threads = model_path, threads

    def _checked_encoder(self):
        """A function for tasks: the encoder, compared with the reference library on a task's first texts."""
        model, path, threads = self.model, self.path, self.threads
        checked: list[bool] = []

        def ready(texts: pa.Array) -> BatchEncoder:
            os.environ["RAYON_NUM_THREADS"], os.environ["TOKENIZERS_PARALLELISM"] = str(threads), "true"
            encoder, reference = _backends(path, model.value)
            if not checked:
                check_parity(encoder, reference, [x for x in texts[:PARITY_TEXTS].to_pylist() if x])
                checked.append(True)
            return encoder

        return ready

    def encode(self, text: Column) -> Column:
        """Ids as ``array<int>``: null for a null text, none for an empty one. Whole texts, no special tokens."""
        ready = self._checked_encoder()

        def run(texts: pa.Array) -> pa.Array:
            return _encode(ready(texts), texts)

        # marked so that Spark encodes once where several columns use the ids
        return F.arrow_udf(run, "array<int>").asNondeterministic()(text)

    def encode_and_verify(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """One row per document: the id, ``ids`` as by ``encode``, and ``round_trip``: whether these decode to the text (true for null).

        Other columns are left out. Tasks hand their results on in portions of about BATCH_BYTES of text, so memory holds the ids and the decoded texts
        of one portion (a very long text is a portion of its own).
        """
        ready = self._checked_encoder()

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            encoder: BatchEncoder | None = None
            for batch in batches:
                encoder = ready(batch.column(1))
                for at, upto in _portions(batch.column(1)):
                    part = batch.slice(at, upto - at)
                    ids = _encode(encoder, part.column(1))
                    same = pc.fill_null(pc.equal(_decode(encoder, ids).cast(part.column(1).type), part.column(1)), True)
                    yield pa.RecordBatch.from_arrays([part.column(0), ids, same], names=[id_col, "ids", "round_trip"])
            if encoder:
                encoder.forget()  # the worker lives on for other tasks

        rows = docs.select(docs[id_col], docs[text_col])
        return rows.mapInArrow(run, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, ids array<int>, round_trip boolean")

    def decode(self, ids: Column) -> Column:
        """The normalised text that the ids stand for; null for null, empty for none."""
        model, path = self.model, self.path

        def run(ids: pa.Array) -> pa.Array:
            return _decode(_backends(path, model.value)[0], ids)

        return F.arrow_udf(run, "string")(ids)


def encode_documents(spark, folder: str) -> DataFrame:
    """Piece ids of every whole text of the ``documents`` table, their number, and whether decoding them gives the text back.

    The model is ``MODEL_FILE`` in the folder that the environment variable TOKENIZER_DIR names.
    """
    codec = SentencePieceCodec(spark, os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    encoded = codec.encode_and_verify(table(spark, folder, "documents"))
    return encoded.select("doc_id", F.coalesce(F.size("ids"), F.lit(0)).cast("bigint").alias("n_pieces"), "ids", "round_trip")
