"""Archive web captures as WARC files and index what the files hold.

Archives are written by Spark's text writer: a record's header and block are one
line, and what ends a line is the blank line that ends a WARC record.  A capture
whose payload was already captured is a ``revisit`` record, which has the HTTP
header only and refers to the capture with the payload.

Reading gives every archive's captures as a run sorted by URL key and time.  A
shuffle hands each task one range of keys out of all runs, and a loser tree
merges the runs there, so the index is ordered over all of its partitions.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterable, Iterator
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CRLF = "\r\n"
ID_PREFIX = "urn:capture:"
INDEX_SCHEMA = (
    "url_key string, captured_at string, capture_id long, url string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, archive string, offset long, position long"
)
#: A file's records; with pages of usual size, some 100 MB before compression.
RECORDS_PER_FILE = 20_000


def payload_digest(payload: Column) -> Column:
    """The SHA-1 of a text in UTF-8, in base32."""
    digest = F.sha1(payload.cast("binary"))
    # 40 bits, or ten hexadecimal digits, are eight digits of base 32.
    parts = [F.lpad(F.conv(F.substring(digest, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(captures: DataFrame, path: str, key: str = "page_id", url: str = "url", payload: str = "html", captured_at: str = "captured_at") -> None:
    """Write a record for each capture to gzipped WARC files in the new folder
    ``path``.

    ``key`` is an integer that identifies a capture and ``captured_at`` a
    timestamp.  A null payload is written as an empty one, a null URL as an
    empty one, and a null time as 1970.  Of captures with equal payloads the one
    with the smallest key is a response, and the others revisit it; a capture
    with a null key is always a response of its own.
    """
    captures = captures.select(
        F.col(f"`{key}`").cast("long").alias("key"),
        # A line break in a URL would end the header field.
        F.regexp_replace(F.coalesce(F.col(f"`{url}`"), F.lit("")), r"[\r\n]", "").alias("url"),
        F.coalesce(F.col(f"`{payload}`"), F.lit("")).alias("payload"),
        F.date_format(F.coalesce(F.to_utc_timestamp(F.col(f"`{captured_at}`"), F.current_timezone()), F.lit("1970-01-01").cast("timestamp")), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
    ).withColumn("digest", payload_digest(F.col("payload")))
    firsts = captures.groupBy("digest").agg(F.min("key").alias("first"))
    captures = captures.join(firsts, "digest")
    revisit = F.coalesce(F.col("key") > F.col("first"), F.lit(False))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "), F.octet_length("payload"), F.lit(CRLF * 2))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    fields = {
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.concat(F.lit(f"<{ID_PREFIX}"), F.coalesce(F.col("key").cast("string"), F.lit("")), F.lit(">")),
        "WARC-Date": F.col("date"),
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")),
        "WARC-Profile": F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        "WARC-Refers-To": F.when(revisit, F.concat(F.lit(f"<{ID_PREFIX}"), F.col("first"), F.lit(">"))),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(block).cast("string"),
    }
    # concat_ws leaves out the fields that are null.
    header = F.concat_ws(CRLF, F.lit("WARC/1.1"), *(F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()))
    record = F.concat(header, F.lit(CRLF * 2), block)
    captures.select(record).write.option("lineSep", CRLF * 2).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def url_key(url: str) -> str:
    """A URL with its host reversed, so that the captures of a domain sort together;
    scheme, port, ``www.`` and fragment do not count."""
    try:
        parts = urlsplit(url)
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{query}"


def archive_records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """The offset, header and block of each record of a gzipped WARC file; the
    offset is that in the uncompressed file."""
    with gzip.GzipFile(fileobj=io.BytesIO(content)) as file:
        while True:
            offset = file.tell()
            line = file.readline()
            if not line:
                return
            if not line.startswith(b"WARC/"):
                raise ValueError(f"No WARC record at offset {offset}")
            fields = {}
            while line := file.readline().rstrip(b"\r\n"):
                name, _, value = line.decode().partition(": ")
                fields[name.rstrip(":")] = value
            yield offset, fields, file.read(int(fields["Content-Length"]))
            file.read(4)


def _capture_number(record_id: str | None) -> int | None:
    number = (record_id or "").strip("<>").removeprefix(ID_PREFIX)
    return int(number) if number else None


def _run_of(archive: str, content: bytes) -> pd.DataFrame:
    """An archive's captures, sorted."""
    rows = []
    for offset, fields, block in archive_records(content):
        http, _, payload = block.partition(b"\r\n\r\n")
        digest, revisit = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"] == "revisit"
        if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"The payload at offset {offset} of {archive} does not have its digest")
        length = int(http.rpartition(b"Content-Length: ")[2]) if revisit else len(payload)
        url = fields["WARC-Target-URI"]
        rows.append((url_key(url), fields["WARC-Date"], _capture_number(fields["WARC-Record-ID"]), url, fields["WARC-Type"], _capture_number(fields.get("WARC-Refers-To")), length, digest, archive, offset))
    rows.sort(key=_order)
    names = [c.split()[0] for c in INDEX_SCHEMA.split(", ")]
    frame = pd.DataFrame([(*row, i) for i, row in enumerate(rows)], columns=names)
    return frame.astype({"capture_id": "Int64", "refers_to": "Int64"})


def _order(row: tuple) -> tuple:
    """URL key, time, and capture, a null one first."""
    return row[0], row[1], -1 if row[2] is None or row[2] is pd.NA else row[2]


def merge_runs(runs: Iterable[list[tuple]]) -> Iterator[tuple]:
    """All rows of the sorted runs in order.

    A loser tree holds at each inner node the run that lost there, so that the
    next row takes one comparison for each level.
    """
    heads = [iter(run) for run in runs]
    n = len(heads)
    if not n:
        return

    def head(i: int) -> tuple | None:
        row = next(heads[i], None)
        return None if row is None else (_order(row), i, row)

    now = [head(i) for i in range(n)]

    def before(i: int, j: int) -> bool:
        """Whether run i wins over run j; ended runs and the empty place lose."""
        if now[j] is None or now[i] is None:
            return now[i] is not None
        return now[i][:2] < now[j][:2]

    # Leaf i is node n + i; node 0 holds the winner.
    winners, losers = [0] * n + list(range(n)), [0] * n
    for node in range(n - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if before(a, b) else (b, a)
    winner = winners[1] if n > 1 else 0
    while now[winner] is not None:
        yield now[winner][2]
        now[winner] = head(winner)
        node = (n + winner) // 2
        while node:
            if before(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The captures in the archives of a folder, ordered by URL key, time and capture
    over all partitions.  Payloads are checked against their digests."""

    def runs(files: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in files:
            for archive, content in zip(batch["path"], batch["content"], strict=True):
                yield _run_of(archive, content)

    def merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces: dict[str, list[tuple]] = {}
        names: list[str] = []
        for batch in batches:
            names = list(batch.columns)
            for row in batch.astype(object).itertuples(index=False, name=None):
                pieces.setdefault(row[8], []).append(tuple(None if x != x else x for x in row))
        for piece in pieces.values():
            # A run's rows arrive in order, unless the shuffle has spilled.
            piece.sort(key=lambda row: row[10])
        rows = list(merge_runs(pieces.values()))
        for first in range(0, len(rows), 10_000):
            yield pd.DataFrame(rows[first : first + 10_000], columns=names).astype({"capture_id": "Int64", "refers_to": "Int64"})

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInPandas(runs, INDEX_SCHEMA).repartitionByRange("url_key", "captured_at", "capture_id").mapInPandas(merged, INDEX_SCHEMA).drop("position")
