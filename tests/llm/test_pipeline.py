import os

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from marketlake.llm.decontamination import find_passages, is_contaminated
from marketlake.llm.exact_dedup import exact_duplicates
from marketlake.llm.near_dedup import near_duplicates


def test_stages_leave_clean_distinct_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    encoded = corpus_pipeline.run(spark, folder)
    left = docs.join(encoded.select("doc_id"), "doc_id").cache()
    assert 0.5 * docs.count() < left.count() == encoded.count() < docs.count()
    assert exact_duplicates(left).where("not kept").count() == 0
    assert near_duplicates(left).where("not kept").count() == 0
    assert find_passages(left, spark.read.parquet(f"{folder}/benchmark.parquet")).where(is_contaminated()).count() == 0
    assert encoded.where(~F.col("round_trip")).count() == 0


def test_copies_go_where_ids_repeat_or_are_missing(spark, documents):
    near = " ".join(f"w{i}" for i in range(60))
    docs = documents([(1, "a"), (1, "A"), (1, "b"), (2, "b"), (None, "b"), (None, "c"), (None, "c"), (3, near), (3, near + " x"), (None, near + " y"), (3, "d")])
    exact = corpus_pipeline.drop_exact_copies(spark, docs, "").cache()
    assert exact.columns == docs.columns
    assert sorted((str(r.doc_id), r.text.lower()) for r in exact.collect()) == sorted([("1", "a"), ("2", "b"), ("None", "c"), ("3", near), ("3", near + " x"), ("None", near + " y"), ("3", "d")])
    left = corpus_pipeline.drop_near_copies(spark, exact, "").collect()
    assert sorted((str(r.doc_id), r.text.lower()[:3]) for r in left) == [("1", "a"), ("2", "b"), ("3", "d"), ("3", "w0 "), ("None", "c")]


def test_long_texts_reach_python_in_small_batches(spark, documents):
    docs = documents(["long text " * 100_000] * 16).coalesce(1).select("text")
    corpus_pipeline.drop_exact_copies(spark, documents(["a"]), "")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    assert max(r["size"] for r in docs.mapInArrow(sizes, "size long").collect()) < 2 * corpus_pipeline.BATCH_BYTES
