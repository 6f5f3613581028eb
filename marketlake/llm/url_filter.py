"""Judge page URLs by rules on hosts and paths and by a list of whole addresses.

Listed addresses of any number are summed up in a blocked Bloom filter: every address sets one bit in each of the
eight 64-bit words of one block. Only what the filter lets pass goes to an exact hash join with the list, which removes
false hits. The filter has an upper size; a longer list makes it pass more, but never changes a result. All steps are
built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.storage import saved, table

#: Upper size of the Bloom filter, which is sent to every executor.
FILTER_BYTES = 8 << 20
BITS_PER_ADDRESS = 12
BLOCK_WORDS = 8

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Verdicts on sites and parts of sites, for a crawl in English, Spanish and German: host, path and verdict.
CRAWL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, with A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash; empty if the URL has no ``://``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def address(host: Column, path: Column) -> Column:
    """One spelling for a page's many URLs: no scheme, ``www.``, query, fragment or slashes at the end."""
    return F.rtrim(F.concat(F.regexp_replace(host, r"^www\.", ""), path), F.lit("/"))


def possible_hits(asked: DataFrame, listed: DataFrame, max_bytes: int = FILTER_BYTES) -> DataFrame:
    """Rows of ``asked`` whose columns ``whole`` and ``address`` are in ``listed``, and a few others, by a Bloom filter."""
    most = max_bytes // (8 * BLOCK_WORDS)
    blocks = max(1, min(most, -(-listed.count() * BITS_PER_ADDRESS // (64 * BLOCK_WORDS))))
    block = F.pmod(F.xxhash64("whole", "address"), F.lit(blocks))
    places = F.xxhash64("address", "whole").alias("places")
    bits = {f"word{i}": f"shiftleft(1L, cast(shiftrightunsigned(places, {6 * i}) & 63 as int))" for i in range(BLOCK_WORDS)}
    filled = listed.select(block.alias("id"), places).groupBy("id").agg(*[F.bit_or(F.expr(bit)).alias(word) for word, bit in bits.items()])
    every = listed.sparkSession.range(blocks).join(filled, "id", "left").fillna(0)
    ordered = every.agg(F.array_sort(F.collect_list(F.struct("id", *bits)))).scalar()
    tested = asked.select("*", places, F.inline(F.array(F.get(ordered, block.cast("int")))))
    return tested.where(" and ".join(f"{word} & {bit} <> 0" for word, bit in bits.items())).select(asked.columns)


def judge_urls(pages: DataFrame, rules: DataFrame, listed: DataFrame, url_col: str = "url", max_filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to each page; older columns of these names go.

    ``rules`` has host, path and verdict. A rule fits its host and all subdomains where the URL's path begins with the rule's;
    the longest one that fits decides, of equally long ones that with the longer host. Without one, pages whose address is in ``listed`` (column ``address``, see
    `address`) are blocked and all others allowed; ``rule`` is then null.

    A null URL or one without ``://`` has an empty host and path. Rules without a host or verdict and null or empty
    addresses are ignored; of equal rules with both verdicts, block counts. Repeated pages are all judged, and an
    empty table of pages, rules or addresses is fine. Very many rules of different lengths make the search slower: each
    combination of host labels and path length costs one look-up a page.
    """
    site = F.translate(rules["host"], _UPPER, _LOWER)
    sites = rules.select(site.alias("host"), F.coalesce(rules["path"], F.lit("")).alias("path"), rules["verdict"]).where("host is not null and verdict is not null")
    by_rule = sites.groupBy(F.lit(False).alias("whole"), F.concat("host", "path").alias("address")).agg(F.max("verdict").alias("verdict"))
    by_list = listed.select(F.lit(True).alias("whole"), listed["address"], F.lit("block").alias("verdict")).where("address <> ''").distinct()
    entries = saved(by_rule.unionAll(by_list), "listed-addresses")
    shapes = sites.select(F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("chars")).distinct().collect()

    url = pages[url_col]
    named = pages.withColumns({"host": url_host(url), "path": url_path(url)})
    asked = [F.struct(F.lit(True).alias("whole"), address(F.col("host"), F.col("path")).alias("address"))]
    for s in shapes:
        start = F.concat(F.substring_index("host", ".", -s.labels), F.left("path", F.lit(s.chars)))
        asked.append(F.struct(F.lit(False).alias("whole"), start.alias("address")))
    lookups = named.select("host", "path", F.inline(F.array(*asked)))
    possible = possible_hits(lookups, entries, max_filter_bytes).distinct()
    best = F.max_by(F.struct(F.when(~F.col("whole"), F.col("address")).alias("rule"), "verdict"), F.struct(~F.col("whole"), F.length("address"), F.length(F.substring_index("address", "/", 1))))
    found = possible.join(entries, ["whole", "address"]).groupBy("host", "path").agg(best.alias("_found"))
    judged = named.drop("rule", "verdict").join(found, ["host", "path"], "left")
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return judged.select(*kept, "host", "path", F.col("_found.rule").alias("rule"), F.coalesce("_found.verdict", F.lit("allow")).alias("verdict"))


def changing_addresses(pages: DataFrame, url_col: str = "url", content_col: str = "html") -> DataFrame:
    """Addresses that gave different content at different captures: calendars, session pages and the like."""
    content = F.xxhash64(pages[content_col])
    found = pages.select(address(url_host(pages[url_col]), url_path(pages[url_col])).alias("address"), content.alias("content"))
    return found.groupBy("address").agg((F.min("content") != F.max("content")).alias("changes")).where("changes and address <> ''").select("address")


def url_report(spark, folder: str) -> DataFrame:
    """Every page's verdict by `CRAWL_RULES`; of the others, pages at changing addresses are blocked."""
    pages = table(spark, folder, "pages")
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    return judge_urls(pages.select("page_id", "url"), rules, changing_addresses(pages)).select("page_id", "host", "path", "rule", "verdict")
