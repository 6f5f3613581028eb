import random
from collections import defaultdict

import pytest

from marketlake.llm import near_dedup
from marketlake.llm.components import connected_components
from marketlake.llm.exact_dedup import distinct_texts, exact_duplicates
from marketlake.llm.near_dedup import near_duplicates
from tests.llm.conftest import ODD_TEXTS


def lower(text):
    return (text or "").encode().lower()


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_groups_equal_brute_force(documents, keep):
    rng = random.Random(1)
    texts = ODD_TEXTS + [rng.choice(["Same text", "same TEXT", "É", "é", "other", "x" * 50 + str(rng.randrange(9))]) for _ in range(400)]
    groups = defaultdict(list)
    for i, text in enumerate(texts, 1):
        groups[lower(text)].append(i)
    got = {r.doc_id: r for r in exact_duplicates(documents(texts), keep=keep).collect()}
    assert len(got) == len(texts)
    for ids in groups.values():
        stays = min(ids) if keep == "smallest" else max(ids)
        assert {(got[i].keep_id, got[i].group_size) for i in ids} == {(stays, len(ids))}
        assert [i for i in ids if got[i].kept] == [stays]


def test_exact_group_over_many_partitions(spark, documents):
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = exact_duplicates(documents(["copy"] * 3000 + ["single"])).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert {(r.keep_id, r.group_size) for r in rows} == {(1, 3000), (3001, 1)}
    assert sorted(r.doc_id for r in rows if r.kept) == [1, 3001]


def test_exact_repeated_rows_and_null_ids(documents):
    rows = exact_duplicates(documents([(1, "a"), (1, "a"), (None, "a"), (None, "b")])).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept) for r in rows) == [("1", "1", 3, False), ("1", "1", 3, True), ("None", "1", 3, False), ("None", "None", 1, True)]


def near_truth(texts, size, percent):
    sets = {}
    for i, text in enumerate(texts, 1):
        w = lower(text).split()
        sets[i] = {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    top = {i: i for i in sets}

    def root(i):
        while top[i] != i:
            i = top[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) and root(i) != root(j):
                a, b = sorted((root(i), root(j)))
                top[b] = a
    return {i: (len(sets[i]), root(i), root(i) == i) for i in sets}


def test_near_groups_equal_brute_force(documents):
    rng = random.Random(5)
    texts = list(ODD_TEXTS)
    for _ in range(12):  # families of texts with a few words changed
        words = [rng.choice("abcdefghij") + str(rng.randrange(400)) for _ in range(rng.randint(6, 250))]
        for _ in range(rng.randint(1, 25)):
            copy = list(words)
            for _ in range(rng.randrange(1 + len(words) // 20)):
                copy[rng.randrange(len(copy))] = str(rng.random())
            texts.append(rng.choice([" ", "\n "]).join(copy))
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(documents(texts), shingle_words=4).collect()}
    assert got == near_truth(texts, 4, 80)


def test_near_links_inside_a_large_template(documents, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_SETS", 150)
    rng = random.Random(9)
    page, texts = [f"w{i}" for i in range(223)], []
    for n in range(200):  # two pages that share a change are alike at 0.803, others at about 0.746
        same = rng.randrange(223)
        for _ in range(2):
            copy = list(page)
            copy[same] = f"both{n}"
            for at in rng.sample(range(223), 3):
                copy[at] = str(rng.random())
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(documents(texts), shingle_words=4).collect()}
    assert got == near_truth(texts, 4, 80)


def test_near_repeated_rows_and_null_ids(documents):
    rows = near_duplicates(documents([(2, "a b"), (2, "a b"), (None, "a b"), (None, "c")])).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in rows) == [("2", "2"), ("2", "2"), ("None", "2"), ("None", "None")]


def test_empty_tables(documents):
    assert exact_duplicates(documents([])).collect() == near_duplicates(documents([])).collect() == []


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(1, 300)] + [(500, i) for i in range(501, 700)] + [(800, 801), (800, 801), (900, 900)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long").repartition(7)).collect()))
    assert got == {**{i: 1 for i in range(1, 301)}, **{i: 500 for i in range(500, 700)}, 800: 800, 801: 800}


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_distinct_texts_are_the_kept_rows(spark, documents, keep):
    rng = random.Random(2)
    texts = ODD_TEXTS + ["copy", "COPY"] * 2000 + [rng.choice("aAbBéÉ") * rng.randint(1, 3) for _ in range(200)]
    docs = documents([*enumerate(texts, 1), (None, "copy"), (None, "nameless"), (5, texts[4])])
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got, kept = distinct_texts(docs, keep=keep), exact_duplicates(docs, keep=keep).where("kept")
        assert got.columns == docs.columns
        assert sorted((str(r.doc_id), lower(r.text)) for r in got.collect()) == sorted((str(r.doc_id), lower(dict(enumerate(texts, 1)).get(r.doc_id, "nameless"))) for r in kept.collect())
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert distinct_texts(documents([])).count() == 0


def test_short_pairs_at_the_limit_are_linked(documents):
    """Texts of eight and seven words share four of five shingles; every word is made up for one pair."""
    texts = [" ".join(f"p{n}w{i}" for i in range(length)) for n in range(3000) for length in (8, 7)]
    assert near_duplicates(documents(texts), shingle_words=4).where("kept").count() == 3000
