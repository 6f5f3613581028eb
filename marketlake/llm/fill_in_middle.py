"""Turn documents into fill-in-the-middle samples.

A text is cut into a prefix, a middle and a suffix, and the middle moves to the end, so that a model learns to fill gaps.
Cuts fall between units: a word with the white space before it, or white space at the end of the text. Units are
found eight bytes at a time: the texts of a batch are read as 64-bit words, arithmetic on whole words marks the bytes that
end a unit, and counting the marks of each word leads from the number of a unit to its last byte.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.storage import table

PREFIX_MARK, SUFFIX_MARK, MIDDLE_MARK = "<P>", "<S>", "<M>"
#: Per cent of documents to transform, and per cent of these in which the suffix comes first.
FIM_RATE, SPM_RATE = 50, 80
#: Bytes of text that are marked at once; a longer text is taken alone.
CHUNK_BYTES = 16 << 20

_ONES, _HIGH, _LOW7 = (np.uint64(0x0101010101010101 * b) for b in (0x01, 0x80, 0x7F))
SAMPLE = "n long, form string, prefix_chars long, middle_chars long, output string"
_TYPE = pa.struct([("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.large_string())])


def _less(words: np.ndarray, bound: int) -> np.ndarray:
    """The high bit of each byte that is below ``bound`` (at most 128)."""
    return ~(((words & _LOW7) + np.uint64(128 - bound) * _ONES) | words) & _HIGH


class _Marks:
    """Marked bytes of a buffer, counted word by word."""

    def __init__(self, marks: np.ndarray) -> None:
        self.marks = marks
        self.before = np.zeros(len(marks) + 1, dtype=np.int64)
        np.cumsum(np.bitwise_count(marks), out=self.before[1:])

    def rank(self, at: np.ndarray) -> np.ndarray:
        """Marks on the first ``at`` bytes."""
        word, byte = at >> 3, (at & 7).astype(np.uint64)
        inside = np.append(self.marks, np.uint64(0))[word] & ((np.uint64(1) << (byte * np.uint64(8))) - np.uint64(1))
        return self.before[word] + np.bitwise_count(inside)

    def select(self, nth: np.ndarray) -> np.ndarray:
        """Positions just behind the ``nth`` marked bytes, counted from 1."""
        word = np.searchsorted(self.before, nth) - 1
        within = (nth - self.before[word]).astype(np.uint64)
        counts = (self.marks[word] >> np.uint64(7)) * _ONES  # byte i: marks up to and with byte i
        reached = ((counts | _HIGH) - within * _ONES) & _HIGH
        return word * 8 + 9 - np.bitwise_count(reached)


def _unit_ends(data: np.ndarray, last: np.ndarray) -> tuple[_Marks, _Marks]:
    """Marks of bytes that end a unit and of bytes that begin a character; ``last`` are the last bytes of texts."""
    words = np.zeros(-(-len(data) // 8), dtype="<u8")
    words.view(np.uint8)[: len(data)] = data
    blank = (_less(words, 14) & ~_less(words, 9)) | (_less(words, 33) & ~_less(words, 32))
    following = blank >> np.uint64(8)  # whether the next byte is blank
    following[:-1] |= blank[1:] << np.uint64(56)
    ends = ~blank & following & _HIGH
    np.bitwise_or.at(ends, last >> 3, np.uint64(128) << ((last & 7).astype(np.uint64) * np.uint64(8)))
    begins = ~(words & ~(words << np.uint64(1))) & _HIGH
    return _Marks(ends), _Marks(begins)


def _chunk(data: np.ndarray, bounds: np.ndarray, draws: np.ndarray, fits: np.ndarray) -> pa.Array:
    """Samples of the texts ``data[bounds[i]:bounds[i + 1]]``, by four random numbers each."""
    start, end = bounds[:-1], bounds[1:]
    units, chars = _unit_ends(data, end[end > start] - 1)
    first = units.rank(start)
    n = units.rank(end) - first
    cuts = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
    moved = fits & (n > 0) & (draws[:, 2] % 100 < FIM_RATE)
    spm = draws[:, 3] % 100 < SPM_RATE
    a, b = (np.where(cut > 0, units.select(np.maximum(first + cut, 1)), start) if len(units.marks) else start for cut in cuts.T)
    sizes = [chars.rank(a) - chars.rank(start), chars.rank(b) - chars.rank(a)]

    raw, outputs = data.tobytes(), []
    for s, p, m, e, move, suffix_first in zip(*(x.tolist() for x in (start, a, b, end, moved, spm))):
        if not move:
            outputs.append(raw[s:e])
        elif suffix_first:
            outputs.append(b"".join((b"<S>", raw[m:e], b"<P>", raw[s:p], b"<M>", raw[p:m])))
        else:
            outputs.append(b"".join((b"<P>", raw[s:p], b"<S>", raw[m:e], b"<M>", raw[p:m])))
    form = np.where(moved, np.where(spm, "spm", "psm"), "plain")
    columns = [pa.array(n), pa.array(form, pa.string()), *(pa.array(s, mask=~moved) for s in sizes), pa.array(outputs, pa.large_binary()).cast(pa.large_string())]
    return pa.StructArray.from_arrays(columns, fields=list(_TYPE))


def _samples(texts: pa.Array, draws: pa.Array) -> pa.Array:
    texts = texts.fill_null("").cast(pa.large_string())
    fits = ~pc.match_substring_regex(texts, "<[PSM]>").to_numpy(zero_copy_only=False)
    numbers = draws.flatten().to_numpy(zero_copy_only=False).reshape(-1, 4)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data, out, at = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8), [], 0
    while at < len(texts):
        upto = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, side="right")) - 1)
        rows = slice(at, upto)
        out.append(_chunk(data[offsets[at] : offsets[upto]], offsets[at : upto + 1] - offsets[at], numbers[rows], fits[rows]))
        at = upto
    return pa.chunked_array(out, _TYPE).combine_chunks()


def restored(output: Column, form: Column) -> Column:
    """The document's text, rebuilt from its sample."""
    parts = F.split(output, "<[PSM]>", -1)
    return F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output)


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 42, into: str = "fim") -> DataFrame:
    """Add to each document its sample: a struct ``into`` (an older column of that name is replaced).

    ``n`` is the number of units and ``output`` the sample. ``form`` is ``plain`` (the text as it is), ``psm`` (prefix, suffix,
    middle) or ``spm`` (suffix, prefix, middle), each part behind its mark; ``prefix_chars`` and ``middle_chars`` are the
    lengths of two parts in characters, null for plain texts.

    Cuts and form depend on the seed and the document's id only, so repeated rows get equal samples and a task that runs
    again gives the same ones; documents without an id all share one draw. Null and empty texts, and texts that hold
    a mark themselves, stay plain. Long texts are cut as all others.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(docs[id_col].cast("string"), F.lit(""))), 256)
    draws = F.array(*[F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)])
    return docs.withColumn(into, F.arrow_udf(_samples, SAMPLE)(docs[text_col], draws))


def sample_report(spark, folder: str) -> DataFrame:
    """Per document of the whole table: units, form and part lengths of its sample, and hashes of sample and rebuilt text."""
    made = fill_in_middle(table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "fim.*")
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
