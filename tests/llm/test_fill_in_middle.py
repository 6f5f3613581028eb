import hashlib
import random
import re

from pyspark.sql import functions as F

from marketlake.llm.fill_in_middle import fill_in_middle, restored
from tests.llm.conftest import ODD_TEXTS

UNIT = re.compile("[\x20\x09-\x0d]*[^\x20\x09-\x0d]+|[\x20\x09-\x0d]+")


def brute_force(doc_id, text, seed=42):
    text = text or ""
    units, digest = UNIT.findall(text), hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    p, m, s = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_samples_equal_brute_force_and_give_the_text_back(documents):
    rng = random.Random(9)
    some = lambda n: "".join(rng.choice("ab \n\t\u00a0é🙂\x08\x0e<PS>") for _ in range(n))
    texts = ODD_TEXTS + ["a <M> mark", "<P", " " * 8, "a" * 8, "ab cdef gh ijklm  ", "\U0010ffff \u0800"] + [some(rng.randint(0, 60)) for _ in range(400)]
    rows = list(enumerate(texts, 1)) + [(None, "no id here"), (7, texts[6])]
    made = fill_in_middle(documents(rows)).select("doc_id", "text", "fim.*").withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    assert len(made) == len(rows)
    for r in made:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == brute_force(r.doc_id, r.text)
        assert r.back == (r.text or "")
    assert {r.form for r in made} == {"plain", "psm", "spm"}


def test_texts_longer_than_a_chunk(documents):
    long = "one two  three\n" * 1_300_000
    rows = [(i, t) for i in (3, 5, 8, 11) for t in (long, "short text")]
    for r in fill_in_middle(documents(rows)).select("doc_id", "text", "fim.*").collect():
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == brute_force(r.doc_id, r.text)


def test_empty_table(documents):
    assert fill_in_middle(documents([]), into="text").count() == 0
