import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.llm.language_model import learn_weights, score_texts
from marketlake.llm.quality import learn_quality, quality
from marketlake.llm.toxicity import Lexicon, fold, learn_lexicon, toxicity, weight_per_word
from tests.llm.conftest import ODD_TEXTS


def test_folding_and_exceptions():
    matcher = Lexicon({" idiot": 2.0, " trash ": 1.0}).automaton()
    assert fold("1D10t, ｉdіоt!").split() == ["idiot", "idiot"]  # digits, full-width and Cyrillic letters
    assert weight_per_word(matcher, "an IDIOTIC thing here") == 0.5
    assert weight_per_word(matcher, "trash talk") == 0.5
    assert weight_per_word(matcher, "the trash can") == weight_per_word(matcher, None) == weight_per_word(matcher, "") == 0.0


@pytest.fixture(scope="module")
def labelled(spark, documents):
    """Made-up texts: toxic ones hold an invented insult, poor ones repeat a word or consist of signs."""
    rng, texts, labels = random.Random(2), list(ODD_TEXTS), []
    for i in range(len(texts) + 1, 500):
        words = [rng.choice("bdfgklm") + rng.choice("aeiou") + rng.choice("nrst") + rng.choice(["", "ab", "et", "ol"]) for _ in range(rng.randint(20, 120))]
        toxic, good = rng.random() < 0.2, rng.random() < 0.7
        if toxic:
            words[rng.randrange(len(words))] = words[3] = rng.choice(["Grumblewit", "grumblew1ts"])
        if not good:
            words = [w + "&&&" for w in words] if i % 2 else words[:4] * 20
        texts.append(" ".join(words))
        labels.append((i, int(toxic), int(good)))
    return documents(texts), spark.createDataFrame(labels + [(1, None, None)], "doc_id long, toxic int, quality int"), len(texts)


def held_out_accuracy(docs, labels, score, column):
    scored = docs.select("doc_id", score.alias("score"))
    assert scored.where("score is null or score < 0 or score > 1 or isnan(score)").count() == 0
    return scored.join(labels.where("doc_id % 4 = 0"), "doc_id").agg(F.avg(((F.col("score") >= 0.5) == (F.col(column) == 1)).cast("int"))).first()[0]


def test_toxicity_on_held_out_documents(spark, labelled):
    docs, labels, _ = labelled
    lexicon = learn_lexicon(docs, labels.where("doc_id % 4 <> 0"))
    assert held_out_accuracy(docs, labels, toxicity(spark, lexicon, F.col("text")), "toxic") >= 0.95


def test_toxic_terms_of_a_rare_language(spark, documents):
    # made-up texts with invented insults; one in forty is in the second language
    texts, labels = [], []
    for i in range(1, 2001):
        rare, toxic = i % 80 < 2, i % 2
        words = [("zu" if rare else "ba") + "dfgklm"[(i // 2 + k * k) % 6] + "aeiou"[(i // 3 + k) % 5] for k in range(12)]
        texts.append(" ".join(words + ["vrolkash" if rare else "grumblewit"] * toxic))
        labels.append((i, toxic))
    docs, known = documents(texts), spark.createDataFrame(labels, "doc_id long, toxic int")
    scored = docs.select("doc_id", toxicity(spark, learn_lexicon(docs, known), F.col("text")).alias("score"))
    assert scored.where((F.col("score") >= 0.5) != (F.col("doc_id") % 2 == 1)).count() == 0


def test_quality_on_held_out_documents(spark, labelled):
    docs, labels, _ = labelled
    forest = learn_quality(docs, labels.where("doc_id % 4 <> 0"))
    assert held_out_accuracy(docs, labels, quality(spark, forest, F.col("text")), "quality") >= 0.95


def test_models_without_labels(spark, labelled):
    docs, labels, _ = labelled
    none = labels.where("false")
    assert docs.select(toxicity(spark, learn_lexicon(docs, none), F.col("text")).alias("s")).distinct().collect() == [(0.0,)]
    assert docs.select(quality(spark, learn_quality(docs, none), F.col("text")).alias("s")).distinct().collect() == [(0.5,)]


def test_weights_find_the_mixture():
    rng = np.random.default_rng(0)  # tokens of two outcomes: the context says 0.9 and 0.1, the corpus 0.3 and 0.7
    share = 0.6 * 0.9 + 0.4 * 0.3
    n = rng.binomial(200_000, share)
    steps = [round(8 * math.log2(x)) for x in (0.9 / 0.3, 0.1 / 0.7)]
    assert learn_weights([(3, steps[0], n), (3, steps[1], 200_000 - n)])[3] == pytest.approx(0.6, abs=0.03)


def test_scores_beat_single_words_and_are_probabilities(spark, documents):
    rng = random.Random(4)
    texts = ODD_TEXTS + [" ".join(w for _ in range(rng.randint(1, 60)) for w in rng.choice(["red apple", "green pear", "blue Plum"]).split()) for _ in range(600)]
    rows = score_texts(documents(texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = (texts[r.doc_id - 1] or "").split()
        assert r.n_tokens == len(words) + 1 and r.n_known <= r.n_tokens and r.score < 0 and r.base_score < 0
    tested = [r for r in rows if r.held_out and r.doc_id > len(ODD_TEXTS)]
    assert sum(r.score for r in tested) > 0.75 * sum(r.base_score for r in tested)
    assert score_texts(documents([])).collect() == []
    assert len(score_texts(documents([(None, "a"), (5, "b"), (5, "b")])).collect()) == 3
