"""Web archives: WARC files with revisit records, and one index over all captures.

Pages become WARC records, written by Spark as plain archive files. A payload that occurs several times is stored once;
the other captures are revisit records. Reading an archive gives its captures sorted by URL key and time. These sorted
runs are merged with a loser tree in each of many key ranges, which together hold every URL's history in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.storage import saved, table
from marketlake.session import new_run_dir

#: Smaller payloads are always stored in full.
REVISIT_BYTES = 100
#: Records in an archive file, at most.
ARCHIVE_RECORDS = 4_000
END = "\r\n\r\n"
CAPTURES = "url_key string, captured_at string, id string, record_type string, refers_to string, payload_bytes bigint, payload_digest string, archive string, offset bigint, length bigint, position bigint"


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", captured_at: Column | None = None) -> None:
    """Write a WARC record for every page into files below ``path``.

    Of pages with equal payloads of REVISIT_BYTES or more, the one with the smallest id is a response record (so is a row that
    repeats it), the others are revisit records that refer to it. Null payloads are empty, pages without an id are
    always responses, and white space in URLs is left out. ``captured_at`` is a timestamp, the epoch if not given.
    """
    payload = F.coalesce(pages[payload_col], F.lit(""))
    time = F.date_format(captured_at if captured_at is not None else F.lit("1970-01-01").cast("timestamp"), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    records = pages.select(pages[id_col].alias("id"), F.regexp_replace(F.coalesce(pages[url_col], F.lit("")), r"\s", "").alias("url"), time.alias("time"), payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    stored = records.where((F.octet_length("payload") >= REVISIT_BYTES) & F.col("id").isNotNull()).groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").select("digest", "first")
    linked = records.join(saved(stored, "payloads"), "digest", "left").withColumn("revisit", F.coalesce(F.col("id") > F.col("first"), F.lit(False)))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("payload"), F.lit(END))
    block = F.when(F.col("revisit"), http).otherwise(F.concat(http, "payload"))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    head = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(F.col("revisit"), "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), name("id")),
        F.concat(F.lit("WARC-Date: "), F.coalesce("time", F.lit("1970-01-01T00:00:00Z"))),
        F.concat(F.lit("WARC-Target-URI: "), "url"),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), "digest"),
        F.when(F.col("revisit"), F.concat(F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "), name("first"))),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("block")),
    )
    # the two line ends after each record are the writer's separator
    linked.withColumn("block", block).select(F.concat(head, F.lit(END), "block")).write.option("lineSep", END).option("maxRecordsPerFile", ARCHIVE_RECORDS).text(path)


def url_key(url: str) -> str:
    """A URL as its reversed host and its path, so that pages of a site sort together."""
    try:
        parts = urlsplit(url)
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{'?' * bool(parts.query)}{parts.query}"


def records_of(archive: bytes) -> Iterator[tuple[int, int, dict[str, str], memoryview]]:
    """(offset, length, header fields in lower case, block) of each record of an archive file."""
    at, view = 0, memoryview(archive)
    while at < len(archive):
        begin = archive.index(END.encode(), at) + len(END)
        lines = archive[at : begin - len(END)].decode().split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        fields = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
        end = begin + int(fields["content-length"])
        yield at, end - at, fields, view[begin:end]
        at = end + len(END)


def _sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The captures of each archive by URL key, time and id."""
    names = [c.split()[0] for c in CAPTURES.split(", ")]
    page = lambda x: x[len("<urn:page:") : -1] or None if x else None
    for batch in batches:
        for path, content in zip(*batch.columns):
            rows = []
            for offset, length, fields, block in records_of(content.as_py()):
                head = bytes(block[:1024]).partition(END.encode())[0]
                kind, payload = fields["warc-type"], block[len(head) + len(END) :]
                size, digest = len(payload), hashlib.sha256(payload).hexdigest()
                if kind == "revisit":  # the payload itself is in the record that this one refers to
                    size, digest = int(head.rpartition(b" ")[2]), fields["warc-payload-digest"].removeprefix("sha256:")
                rows.append((url_key(fields["warc-target-uri"]), fields["warc-date"], page(fields["warc-record-id"]), kind, page(fields.get("warc-refers-to")), size, digest, path.as_py(), offset, length))
            rows.sort(key=lambda r: (r[0], r[1], r[2] or ""))
            yield pa.RecordBatch.from_pylist([dict(zip(names, (*r, i))) for i, r in enumerate(rows)], schema=pa.schema([(n, pa.int64() if n in ("payload_bytes", "offset", "length", "position") else pa.string()) for n in names]))


def merge_runs(keys: list, bounds: list[int]) -> list[int]:
    """Positions of all keys in order, where keys[bounds[i]:bounds[i + 1]] is sorted for each i.

    A loser tree: each inner node remembers the run that lost there, so the next key costs one comparison per level.
    """
    runs = len(bounds) - 1
    at = bounds[:-1]
    ahead = lambda a, b: at[b] >= bounds[b + 1] or (at[a] < bounds[a + 1] and (keys[at[a]], a) < (keys[at[b]], b))
    losers, winners = [0] * runs, [0] * runs + list(range(runs))
    for node in range(runs - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if ahead(a, b) else (b, a)
    winner, out = winners[1] if runs > 1 else 0, []
    for _ in range(len(keys)):
        out.append(at[winner])
        at[winner] += 1
        node = (winner + runs) // 2
        while node:
            if ahead(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2
    return out


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One key range: its rows come run by run, and leave in the order of URL keys and times."""
    rows = pa.Table.from_batches(batches) if (batches := list(batches)) else None
    if rows is not None and rows.num_rows:
        archives = rows["archive"].to_numpy()
        bounds = [0, *(np.flatnonzero(archives[1:] != archives[:-1]) + 1).tolist(), rows.num_rows]
        keys = list(zip(rows["url_key"].to_pylist(), rows["captured_at"].to_pylist(), (x or "" for x in rows["id"].to_pylist())))
        yield from rows.take(pa.array(merge_runs(keys, bounds))).combine_chunks().to_batches(max_chunksize=10_000)


def capture_index(spark, path: str) -> DataFrame:
    """All captures in the archives below ``path``, ordered by URL key, time and id from the first partition to the last.

    Payload sizes and digests of responses are worked out from the bytes in the archive. A range of keys is
    merged in one task; ranges are sampled, and hold about the same number of captures however often one URL was captured.
    """
    archives = spark.read.format("binaryFile").load(path).select("path", "content")
    runs = saved(archives.mapInArrow(_sorted_runs, CAPTURES), "capture-runs")
    return runs.repartitionByRange("url_key", "captured_at", "id").sortWithinPartitions("archive", "position").mapInArrow(_merge, CAPTURES)


def archive_report(spark, folder: str) -> DataFrame:
    """Archive every row of the ``pages`` table, and list what the archives then hold."""
    pages = table(spark, folder, "pages")
    path = new_run_dir(spark, "archives")
    write_archives(pages, path)
    kind = pages.schema["page_id"].dataType
    return capture_index(spark, path).select(F.col("id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to"), "url_key", "archive", "offset", "length")
