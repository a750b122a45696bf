"""Web captures as WARC files, and their index as one globally ordered capture history.

Writing tasks each produce one gzip-compressed WARC file. A payload that another capture already
holds is stored as a revisit record that refers to it. Reading tasks parse the files back and
leave a run each: the file's captures sorted by URL key and time. Runs are merged with a loser
tree, a bounded number at a time; the last merge is split into ranges of that order over many
tasks, so that the captures of one URL can be merged by several.
"""

from __future__ import annotations

import base64
import bisect
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime
from itertools import islice
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.tables import map_batches, one_task_per_row, run_folder, stored

FAN_IN = 32  # runs merged at once
BATCH_ROWS = 500  # rows of a run in memory at a time
CAPTURE = pa.schema([
    ("url_key", pa.string()), ("captured_at", pa.string()), ("page_id", pa.int64()), ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("file", pa.string()),
    ("offset", pa.int64()),
])
Place = tuple[str, str, int]  # of a capture in the history: URL key, time and page id
PLACE = "struct<url_key: string, captured_at: string, page_id: long>"
CAPTURE_COLUMNS = (
    "url_key string, captured_at string, page_id long, payload_bytes long, payload_digest string, record_type string, "
    "refers_to long, file string, offset long"
)


def url_key(url: str | None) -> str:
    """Host labels from the top level down, then path and query, in lower case: pages of a site sort together."""
    try:
        parts = urlsplit((url or "").strip().lower())
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:  # not a URL
        return (url or "").lower()
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{'?' + parts.query if parts.query else ''}"


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _one_line(text: str) -> str:
    return " ".join(text.split())


def record(page_id: int, url: str | None, captured_at: datetime, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC/1.1 record, compressed on its own so that it can be read by its offset."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Target-URI: {_one_line(url or '')}", f"WARC-Date: {captured_at:%Y-%m-%dT%H:%M:%SZ}",
        f"WARC-Payload-Digest: sha1:{base32_sha1(payload)}", "Content-Type: application/http; msgtype=response",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    block = http if refers_to is not None else http + payload
    head.append(f"Content-Length: {len(block)}")
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def _headers(lines: io.BufferedIOBase) -> dict[str, str]:
    found = {}
    while (line := lines.readline().rstrip(b"\r\n")):
        name, _, value = line.decode().partition(":")
        found[name.lower()] = value.strip()
    return found


def _members(data: io.BufferedIOBase) -> Iterator[tuple[int, bytes]]:
    """Offset and content of each gzip member: every record is one."""
    waiting, offset = b"", 0
    while waiting := waiting or data.read(1 << 16):
        opener, parts, size = zlib.decompressobj(31), [], 0
        while not opener.eof:
            if not (chunk := waiting or data.read(1 << 16)):
                raise ValueError("the file ends inside a record")
            parts.append(opener.decompress(chunk))
            waiting = opener.unused_data
            size += len(chunk) - len(waiting)
        yield offset, b"".join(parts)
        offset += size


def read_captures(data: io.BufferedIOBase, file: str) -> Iterator[dict]:
    """Every capture of a WARC file; a stored payload is checked against its digest."""
    for offset, content in _members(data):
        lines = io.BytesIO(content)
        head = _headers(lines)
        block = io.BytesIO(lines.read(int(head["content-length"])))
        http, payload = _headers(block), block.read()
        digest, revisit = head["warc-payload-digest"].removeprefix("sha1:"), head["warc-type"] == "revisit"
        if not revisit and (base32_sha1(payload) != digest or len(payload) != int(http["content-length"])):
            raise ValueError(f"damaged payload in {file}: {head['warc-record-id']}")
        yield {
            "url_key": url_key(head["warc-target-uri"]), "captured_at": head["warc-date"],
            "page_id": int(head["warc-record-id"][10:-1]), "payload_bytes": int(http["content-length"]),
            "payload_digest": digest, "record_type": head["warc-type"],
            "refers_to": int(head["warc-refers-to"][10:-1]) if revisit else None, "file": file, "offset": offset,
        }


def order_of(capture: dict) -> Place:
    return capture["url_key"], capture["captured_at"], capture["page_id"]


def merge_sorted(runs: list[Iterator[dict]]) -> Iterator[dict]:
    """k-way merge with a loser tree: each inner node keeps the loser of its match, so the next
    smallest row costs one comparison per level."""
    size = len(runs)
    heads = [next(run, None) for run in runs]

    def wins(a: int, b: int) -> bool:
        if heads[a] is None or heads[b] is None:
            return heads[b] is None
        return order_of(heads[a]) <= order_of(heads[b])

    winners, losers = [0] * size + list(range(size)), [0] * size
    for node in range(size - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if wins(a, b) else (b, a)
    best = winners[1] if size > 1 else 0
    while size and heads[best] is not None:
        yield heads[best]
        heads[best] = next(runs[best], None)
        node = (best + size) // 2
        while node:
            if wins(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2


def _write_run(folder: str, rows: Iterable[dict]) -> str:
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    name, waiting = f"run-{uuid.uuid4().hex}.arrow", []
    with store.open_output_stream(f"{root}/{name}") as out, pa.ipc.new_file(out, CAPTURE) as writer:
        for row in rows:
            waiting.append(row)
            if len(waiting) == BATCH_ROWS:
                writer.write_batch(pa.RecordBatch.from_pylist(waiting, CAPTURE))
                waiting = []
        if waiting:
            writer.write_batch(pa.RecordBatch.from_pylist(waiting, CAPTURE))
    return name


def read_run(folder: str, name: str, low: Place | None = None, high: Place | None = None) -> Iterator[dict]:
    """Rows of a run with ``low <= order_of(row) < high``; batches before the range are skipped by bisection."""
    store, root = fs.FileSystem.from_uri(folder)
    with store.open_input_file(f"{root}/{name}") as file:
        run = pa.ipc.open_file(file)
        first = 0
        if low is not None:
            starts = range(run.num_record_batches)
            first = max(0, bisect.bisect_left(starts, low, key=lambda k: order_of(run.get_batch(k).slice(0, 1).to_pylist()[0])) - 1)
        for k in range(first, run.num_record_batches):
            for row in run.get_batch(k).to_pylist():
                if high is not None and order_of(row) >= high:
                    return
                if low is None or order_of(row) >= low:
                    yield row


def write_warc(
    pages: DataFrame, folder: str, min_bytes: int = 0, id_col: str = "page_id", url_col: str = "url",
    payload_col: str = "html", time_col: str | None = None,
) -> DataFrame:
    """Write a record per page and return the stored list of files.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with the smallest id is
    stored and the others revisit it. Null payloads are empty ones, rows without an id are left
    out. Without ``time_col``, pages count as captured one second apart in id order.
    """
    when = F.timestamp_seconds(F.pmod(id_col, F.lit(1 << 31))) if time_col is None else F.col(time_col).cast("timestamp")
    pages = pages.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
        F.coalesce(when, F.timestamp_seconds(F.lit(0))).alias("at"), F.coalesce(F.col(payload_col), F.lit("")).alias("payload"))
    digests = pages.where(F.octet_length("payload") >= min_bytes).select("page_id", F.sha1(F.col("payload").cast("binary")).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = digests.join(stored(first, f"{folder}/repeated"), "digest").where("page_id != refers_to")
    revisits = stored(revisits.select("page_id", "refers_to"), f"{folder}/revisits")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        name, out = f"captures-{uuid.uuid4().hex}.warc.gz", None
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                out.write(record(row["page_id"], row["url"], row["at"], row["payload"].encode(), row["refers_to"]))
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [name]})

    return stored(map_batches(pages.join(revisits, "page_id", "left"), write, "file string"), f"{folder}/files")


def capture_history(spark: SparkSession, folder: str) -> DataFrame:
    """All captures of the WARC files that ``write_warc`` left, in order of URL key and time."""
    runs_folder = run_folder(spark, "capture-runs")

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with store.open_input_stream(f"{root}/{name}", compression=None) as data:
                    captures = sorted(read_captures(data, name), key=order_of)
                places = pa.array([captures[::BATCH_ROWS]], pa.list_(pa.struct([CAPTURE.field(k) for k in range(3)])))
                yield pa.RecordBatch.from_pydict({"run": [_write_run(runs_folder, captures)], "places": places})

    def merge_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for names in batch.column(0).to_pylist():
                merged = _write_run(runs_folder, merge_sorted([read_run(runs_folder, n) for n in names]))
                yield pa.RecordBatch.from_pydict({"run": [merged]})

    files = spark.read.schema("file string").parquet(f"{folder}/files")
    first = stored(map_batches(one_task_per_row(files, "file"), index, f"run string, places array<{PLACE}>"), f"{runs_folder}/runs-0")
    runs, level = first.select("run"), 0
    while (count := runs.count()) > FAN_IN:
        level += 1
        group = F.pmod(F.xxhash64("run"), F.lit(2 * count // FAN_IN)).alias("group")
        groups = runs.groupBy(group).agg(F.collect_list("run").alias("names")).select("names")
        runs = stored(map_batches(one_task_per_row(groups, "names"), merge_group, "run string"), f"{runs_folder}/runs-{level}")
    names = [r.run for r in runs.collect()]

    def merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                low, high = (row[end] and order_of(row[end]) for end in ("low", "high"))
                merged = merge_sorted([read_run(runs_folder, n, low, high) for n in names])
                while rows := list(islice(merged, BATCH_ROWS)):
                    yield pa.RecordBatch.from_pylist(rows, CAPTURE)

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = _ranges(first.select(F.inline("places")), parts)
    return map_batches(stored(ranges, f"{runs_folder}/ranges").repartitionByRange(parts, "part"), merge_range, CAPTURE_COLUMNS)


def _ranges(places: DataFrame, parts: int) -> DataFrame:
    """``(part, low, high)``: at most ``parts`` ranges with about as many of the places (one in BATCH_ROWS captures) each."""
    split = places.repartitionByRange(parts, *places.columns).groupBy(F.spark_partition_id()).agg(F.min(F.struct("*")).alias("low"))
    lows = sorted(tuple(r.low) for r in split.collect())
    rows = [(k, low if k else None, high) for k, (low, high) in enumerate(zip(lows, [*lows[1:], None]))]
    return places.sparkSession.createDataFrame(rows, f"part int, low {PLACE}, high {PLACE}")
