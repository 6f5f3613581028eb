import math
import random
import re
from collections import Counter

from marketlake.llm import lexical_search
from marketlake.llm.lexical_search import rank_documents
from tests.llm.conftest import ODD_TEXTS


def terms_of(text):
    return [re.sub("[A-Z]", lambda c: c[0].lower(), w) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def brute_force(docs, queries, k=10):
    bags = [(i, Counter(terms_of(t))) for i, t in docs]
    lengths = [sum(bag.values()) for _, bag in bags]
    n, total, out = sum(map(bool, lengths)), sum(lengths), []
    for name, text in queries:
        scored = []
        for (i, bag), length in zip(bags, lengths):
            score = 0
            for term in terms_of(text):
                if bag[term]:
                    df = sum(term in b for _, b in bags)
                    m = 100 - 75 + 75 * length * n // total
                    score += math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) * (10**9 * bag[term] // (1000 * bag[term] + 8 * m))
            if score:
                scored.append((-score, i is None, i))
        out += [(name, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scored, key=lambda s: s[:2] + (s[2] or 0,))[:k], 1)]
    return sorted(out, key=str)


def ranked(spark, docs, queries, **options):
    asked = spark.createDataFrame([(*q, 7) for q in queries], "item_id string, text string, doc_id int")
    return sorted(map(tuple, rank_documents(docs, asked, **options).collect()), key=str)


def test_ranks_equal_brute_force(spark, documents, monkeypatch):
    rng = random.Random(4)
    some = lambda n: " ".join(rng.choice("aabbbcdefghijk") + rng.choice(["", "", "x", "Ü"]) for _ in range(n))
    docs = list(enumerate(ODD_TEXTS + [some(rng.choice([1, 2, 5, 5, 5, 30, 200])) for _ in range(300)], 1))
    docs += [docs[40], (None, "bx by"), (500, docs[50][1])]
    queries = [(f"q{i}", some(rng.randint(1, 12))) for i in range(25)] + [("none", None), ("blank", " - "), ("unknown", "zzz"), ("twice", "a A-a word"), ("twice", "a A-a word"), (None, "nameless x")]
    expected = brute_force(docs, list(dict.fromkeys(queries)))
    assert ranked(spark, documents(docs), queries) == expected
    monkeypatch.setattr(lexical_search, "BLOCK_QUERIES", 3)
    assert ranked(spark, documents(docs), queries, block_bytes=60) == expected


def test_long_texts_are_counted_whole():
    text = ("wörd A-b " * 300_000).encode()
    assert lexical_search.term_counts(text, {"wörd".encode(): 0, b"a": 1, b"zz": 2}) == (900_000, {0: 300_000, 1: 300_000})


def test_empty_tables(spark, documents):
    assert ranked(spark, documents([]), [("q", "a")]) == []
    assert ranked(spark, documents(["a"]), []) == []
