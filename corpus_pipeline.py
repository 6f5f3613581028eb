"""From raw documents to token ids: toxic texts, copies, near copies and benchmark passages go, the rest is encoded.

Every stage takes the documents that the one before has kept and is written as Parquet before the next begins, so a
stopped run loses one stage at most. Stages decide on rows by their texts, so rows that repeat an id or have none are
treated as all others. Null and empty texts pass as texts without words; columns are kept as they are.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.decontamination import find_passages, is_contaminated
from marketlake.llm.exact_dedup import distinct_texts, normalised
from marketlake.llm.near_dedup import near_duplicates
from marketlake.llm.sentencepiece_codec import MODEL_FILE, SentencePieceCodec
from marketlake.llm.storage import beside, saved, table
from marketlake.llm.toxicity import learn_lexicon, learns_from, toxicity

#: Bytes of rows that a task hands to Python at once, and the setting that says so.
BATCH_BYTES = 4 << 20
BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """A stage whose tasks hand texts to Python in batches of BATCH_BYTES, unless the session sets another size.

    By default a batch has 10,000 rows, however long their texts, and every Python worker holds some batches.
    """

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        if spark.conf.get(BATCH_CONF, None) is None:
            spark.conf.set(BATCH_CONF, str(BATCH_BYTES))
        return stage(spark, docs, sf_dir)

    return run


def _digest(docs: DataFrame) -> Column:
    """What equal texts have in common: the SHA-256 of the text with A-Z in lower case, null as empty."""
    return F.unhex(F.sha2(normalised(docs["text"]), 256))


@in_small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score below 0.5, by a lexicon learned from ``labels``."""
    lexicon = learn_lexicon(docs, table(spark, sf_dir, "labels").where(learns_from("doc_id", 5)))
    return docs.where(toxicity(spark, lexicon, F.col("text")) < 0.5)


@in_small_batches
def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of rows with equal texts, one with the largest id; a row without an id stays only if no other has one."""
    return distinct_texts(docs, keep="largest")


@in_small_batches
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates, the document with the smallest id; texts are expected to be distinct."""
    keyed = docs.withColumn("_digest", _digest(docs))
    near = saved(near_duplicates(keyed, id_col="_digest").select("_digest", "component_id", "kept"), "near")
    members = near.join(near.where("not kept").select("component_id").distinct(), "component_id", "left_semi").select("_digest", "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "_digest"))
    stays = keyed.select("_digest", "doc_id").join(beside(members), "_digest").groupBy("component_id").agg(first["_digest"].alias("_digest"))
    dropped = saved(members.join(stays, "_digest", "left_anti").select("_digest"), "dropped")
    return keyed.join(beside(dropped), "_digest", "left_anti").select(docs.columns)


@in_small_batches
def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth consists of ``benchmark`` passages."""
    found = find_passages(docs, table(spark, sf_dir, "benchmark"), into="_passages")
    return found.where(~is_contaminated("_passages")).select(docs.columns)


@in_small_batches
def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' ids with the SentencePiece ids of their whole texts and whether these decode to the text.

    The model is read from the folder that the environment variable TOKENIZER_DIR names.
    """
    codec = SentencePieceCodec(spark, os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    return codec.encode_and_verify(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
