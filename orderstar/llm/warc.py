"""Web archives: writing pages as WARC records, reading them back, and an index of all captures in order.

Archives are written and read with Spark's text files, so they can be in any store that Spark reaches. Each archive is
a gzip file of records with CRLF lines. Pages with equal payloads are stored once; the others are revisit records.

The index is an external merge. The task that reads an archive sorts its captures, which makes a run. Runs are cut into
ranges of URL key and time, and for each range a loser tree merges the parts of all runs. Ranges are chosen by all sort
columns, so captures of one busy address are spread over several.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from orderstar.sources.tables import stored

from orderstar.session import fresh_folder

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX = [
    ("url_key", pa.string()),
    ("captured_at", pa.string()),
    ("id", pa.int64()),
    ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()),
    ("record_type", pa.string()),
    ("refers_to", pa.int64()),
    ("file", pa.string()),
    ("position", pa.int64()),
]
_KINDS = {pa.string(): "string", pa.int64(): "long"}
_INDEX_TYPE = ", ".join(f"{n} {_KINDS[t]}" for n, t in _INDEX)


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def url_key(url: str) -> str:
    """Host labels from the top down, then path and query: `http://a.example.com/x?y` is `com,example,a)/x?y`."""
    try:
        parts = urlsplit(url.strip())
        host, port = parts.hostname or "", f":{parts.port}" if parts.port else ""
    except ValueError:
        return url.strip().lower()
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}{port}){parts.path or '/'}{query}".lower()


def record(own: int, url: str | None, time: str, html: str | None, refers_to: int | None) -> str:
    """One WARC record as text; a revisit has the headers of its response but not the payload."""
    payload = html or ""
    data = payload.encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(data)}\r\n\r\n"
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{own}>", f"WARC-Date: {time}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    lines += [f"WARC-Payload-Digest: sha1:{base32_sha1(data)}", "Content-Type: application/http; msgtype=response"]
    lines.append(f"Content-Length: {len(http) + (len(data) if refers_to is None else 0)}")
    return "\r\n".join(lines) + "\r\n\r\n" + http + (payload if refers_to is None else "") + "\r\n\r\n"


def write_archives(pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url", html_column: str = "html", time_column: str = "captured_at", least_bytes: int = 0) -> None:
    """Write a record for each page below `path`, one archive per task.

    Of pages with equal payloads of at least `least_bytes` bytes the one with the largest id is the response and the
    others revisit it. A null payload is empty, a null time is the start of 1970; pages with a null id are left out.
    Rows that repeat an id have records of their own. Other columns play no part.
    """
    pages = pages.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"),
        F.col(url_column).cast("string").alias("url"),
        F.coalesce(F.col(html_column).cast("string"), F.lit("")).alias("html"),
        F.date_format(F.coalesce(F.col(time_column).cast("timestamp"), F.timestamp_seconds(F.lit(0))), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("time"),
    ).withColumn("digest", F.sha1("html"))
    digests = stored(pages.where(F.octet_length("html") >= least_bytes).select("id", "digest"), "payload-digests")
    shared = stored(digests.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1"), "shared-payloads")
    revisits = digests.join(shared, "digest").where("id != refers_to").select("id", "digest", "refers_to").distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = zip(*(batch[c].slice(at, 500).to_pylist() for c in ("id", "url", "time", "html", "refers_to")))
                # the writer ends each row with the record's last line feed
                yield pa.RecordBatch.from_arrays([pa.array([record(*row)[:-1] for row in rows], pa.string())], ["value"])

    records = pages.join(revisits, ["id", "digest"], "left").select("id", "url", "time", "html", "refers_to").mapInArrow(run, "value string")
    records.write.text(path, compression="gzip", lineSep="\n")


def parse_records(lines: Iterator[bytes]) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Position, headers (names in lower case) and block of each record, from an archive's lines without line feeds."""
    position = 0
    for line in lines:
        start, position = position, position + len(line) + 1
        if not line.startswith(b"WARC/"):
            continue
        headers = {}
        for line in lines:
            position += len(line) + 1
            if line in (b"\r", b""):
                break
            name, _, value = line.decode().partition(":")
            headers[name.strip().lower()] = value.strip()
        size, held, parts = int(headers["content-length"]), 0, []
        while held < size:
            part = next(lines)
            position += len(part) + 1
            held += len(part) + 1
            parts += [part, b"\n"]
        yield start, headers, b"".join(parts)[:size]


def _capture(file: str, position: int, headers: dict[str, str], block: bytes) -> tuple:
    http, _, payload = block.partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in http.decode().split("\r\n")[1:])
    whole = headers["warc-type"] == "response"
    number = lambda name: int(headers[name].strip("<>").rpartition(":")[2]) if name in headers else None
    return (
        url_key(headers.get("warc-target-uri", "")),
        headers["warc-date"],
        number("warc-record-id"),
        len(payload) if whole else int(fields["Content-Length"]),
        base32_sha1(payload) if whole else headers["warc-payload-digest"].removeprefix("sha1:"),
        headers["warc-type"],
        number("warc-refers-to"),
        file,
        position,
    )


def merge(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted lists with a loser tree: each step replays one path from a leaf to the root."""
    k = len(runs)
    at = [0] * k

    def before(a: int, b: int) -> bool:
        """Whether run a's next row comes before run b's; a run that is used up comes last, of equal rows the first run's."""
        if at[a] == len(runs[a]) or at[b] == len(runs[b]):
            return at[b] == len(runs[b]) and (at[a] < len(runs[a]) or a < b)
        return (runs[a][at[a]], a) < (runs[b][at[b]], b)

    winners = [0] * k + list(range(k))
    losers = [0] * k
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if before(a, b) else (b, a)
    best = winners[1] if k > 1 else 0
    for _ in range(sum(map(len, runs))):
        yield runs[best][at[best]]
        at[best] += 1
        node = (best + k) // 2
        while node:
            if before(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2


def _batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, (_, t) in zip(zip(*held), _INDEX)], [n for n, _ in _INDEX])
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, (_, t) in zip(zip(*held), _INDEX)], [n for n, _ in _INDEX])


def capture_index(spark: SparkSession, path: str) -> DataFrame:
    """All captures of the archives below `path`, ordered by URL key, time and id across and within partitions.

    `file` and `position` (in the unpacked archive) say where the record is. Digests are taken anew from the payloads.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def files() -> Iterator[tuple[str, Iterator[bytes]]]:
            lines = ((f, v) for b in batches for f, v in zip(b["file"].to_pylist(), b["value"].cast(pa.binary()).to_pylist()))
            ahead = next(lines, None)

            def of(name: str) -> Iterator[bytes]:
                nonlocal ahead
                while ahead is not None and ahead[0] == name:
                    line, ahead = ahead[1], next(lines, None)
                    yield line

            while ahead is not None:
                yield ahead[0], of(ahead[0])

        for name, lines in files():
            yield from _batches(iter(sorted(_capture(name, *found) for found in parse_records(lines))))

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[str, list[tuple]] = {}
        for batch in batches:
            for row in zip(*(batch[n].to_pylist() for n, _ in _INDEX)):
                runs.setdefault(row[7], []).append(row)
        for run in runs.values():
            run.sort(key=lambda row: row[:3])  # parts of a run may arrive in any order
        keyed = [[(row[:3], row[7:], row) for row in run] for _, run in sorted(runs.items())]
        if keyed:
            yield from _batches(row for _, _, row in merge(keyed))

    lines = spark.read.text(path, lineSep="\n").select("value", F.col("_metadata.file_name").alias("file"))
    return lines.mapInArrow(read, _INDEX_TYPE).repartitionByRange("url_key", "captured_at", "id").mapInArrow(merged, _INDEX_TYPE)


def archived(pages: DataFrame, **columns: str) -> DataFrame:
    """Write the pages to new archives in the shared work folder and return their index."""
    path = fresh_folder(pages.sparkSession, "archives")
    write_archives(pages, path, **columns)
    return capture_index(pages.sparkSession, path)
