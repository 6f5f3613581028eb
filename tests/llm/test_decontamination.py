import random

from pyspark.sql import functions as F

from marketlake.llm.decontamination import find_passages, hit_words, is_contaminated, words_of
from tests.llm.conftest import ODD_TEXTS


def brute_force(text, items, window=13):
    words, hit, found = words_of((text or "").encode()), set(), set()
    for item, passage in items:
        p = words_of((passage or "").encode())
        for k in range(max(1, len(p) - window + 1) if p else 0):
            w = p[k : k + window]
            for at in range(len(words) - len(w) + 1):
                if words[at : at + len(w)] == w:
                    hit |= set(range(at, at + len(w)))
                    found |= {str(item)} - {"None"}
    return len(words), len(hit), sorted(found)


def test_hits_equal_brute_force_in_one_or_many_blocks(spark, documents):
    rng = random.Random(3)
    some = lambda n: " ".join(rng.choice("abc") for _ in range(n))
    items = [(i, some(rng.randint(13, 30))) for i in range(12)] + [(20, "zz yy"), (21, "solo"), (22, None), (23, "--"), (None, "no id here"), (24, "zz yy")]
    texts = [t for t in ODD_TEXTS if len(t or "") < 1000]
    texts += [" ".join([some(40), rng.choice(items)[1] or "", some(5), "ZZ, yy", rng.choice(["solo", "no ID here"])]) for _ in range(40)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block_bytes in (1 << 20, 100):
        found = find_passages(documents(texts), benchmark, block_bytes=block_bytes)
        got = {r.doc_id: (r.n, r.hit, r.items) for r in found.select("doc_id", F.col("passages.n_words").alias("n"), hit_words().alias("hit"), "passages.items").collect()}
        assert got == {i: brute_force(t, items) for i, t in enumerate(texts, 1)}


def test_contaminated_from_one_word_in_twenty(spark, documents):
    passage = " ".join(f"w{i}" for i in range(13))
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    docs = documents([passage + " other" * 247, passage + " other" * 248, "other"])
    assert [r.doc_id for r in find_passages(docs, benchmark).where(is_contaminated()).collect()] == [1]


def test_empty_benchmark_and_documents(spark, documents):
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert [(r.passages.n_words, r.passages.items) for r in find_passages(documents(["a b"]), nothing).collect()] == [(2, [])]
    assert find_passages(documents([]), nothing).count() == 0
