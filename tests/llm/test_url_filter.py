import random

import pytest

from marketlake.llm.url_filter import judge_urls


@pytest.fixture
def pages(spark):
    """Pages from URLs, with columns that the operator adds or uses inside."""
    return lambda urls: spark.createDataFrame([(i, u, "x", "x", "x", 7) for i, u in enumerate(urls)], "page_id long, url string, host string, verdict string, address string, word0 int")


def parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = rest[: min([rest.index(c) for c in "/?#" if c in rest] + [len(rest)])]
    path = rest[len(host) :]
    return "".join(c.lower() if c < "\x80" else c for c in host), path[: min([path.index(c) for c in "?#" if c in path] + [len(path)])]


def brute_force(url, rules, listed):
    host, path = parts(url)
    rules = [(h, p or "", v) for h, p, v in rules]
    fitting = [(len(h + p), len(h), h + p, v) for h, p, v in rules if h is not None and v and (host == h or host.endswith("." + h)) and path.startswith(p)]
    if fitting:
        return host, path, *max(fitting)[2:]
    return host, path, None, "block" if (host.removeprefix("www.") + path).rstrip("/") in set(listed) - {"", None} else "allow"


def judged(spark, pages, rules, listed, **options):
    rules = spark.createDataFrame(rules, "host string, path string, verdict string")
    listed = spark.createDataFrame([(a,) for a in listed], "address string")
    return sorted((r.page_id, r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules, listed, **options).collect())


# URLs made up for the tests
ODD_URLS = [None, "", "no scheme", "://", "http://", "HTTP://WWW.A.com", "ftp://a.com?x=/b/", "http://a.com#/b/", "http://a.com/b://c/d", "http://ÄB.com/Ä/", "http://" + "a." * 20_000 + "com/" + "b/" * 20_000, "http://a.com/b/\n/c"]


def test_verdicts_equal_brute_force(spark, pages):
    rng = random.Random(5)
    hosts = ["com", "a.com", "b.a.com", "www.a.com", "xa.com", "org", "b.org"]
    url = lambda: f"{rng.choice(['http', 'https'])}://{rng.choice(hosts)}{rng.choice(['', '/', '/b', '/b/', '/b/c', '/bc/d/'])}{rng.choice(['', '?q=/b/', '#top'])}"
    urls = ODD_URLS + [url() for _ in range(300)]
    rules = [("a.com", "/b", "block"), ("com", "/b/", "allow"), ("b.a.com", None, "allow"), ("org", "/bc/d", "block"), (None, "/", "block"), ("org", "/", None)]
    listed = ["a.com", "xa.com/b", "b.org/b/c", "", None, "b.org/b/c"]
    expected = [(i, *brute_force(u, rules, listed)) for i, u in enumerate(urls)]
    assert judged(spark, pages(urls), rules, listed) == expected


def test_a_full_filter_changes_no_verdict(spark, pages):
    urls = [f"http://site{i}.com/{i % 7}" for i in range(2000)]
    listed = [f"site{i}.com/{i % 7}" for i in range(0, 2000, 3)]
    expected = [(i, *brute_force(u, [], listed)) for i, u in enumerate(urls)]
    assert judged(spark, pages(urls), [], listed, max_filter_bytes=64) == expected


def test_of_contrary_rules_block_counts_and_repeated_pages_stay(spark, pages):
    both = [("a.com", "/", "allow"), ("A.com", "/", "block")]
    twice = pages(["http://a.com/"]).unionAll(pages(["http://a.com/"]))
    assert judged(spark, twice, both, []) == [(0, "a.com", "/", "a.com/", "block")] * 2


def test_empty_tables(spark, pages):
    assert judged(spark, pages([]), [], []) == []
    assert judged(spark, pages(["http://a.com/b"]), [], []) == [(0, "a.com", "/b", None, "allow")]
