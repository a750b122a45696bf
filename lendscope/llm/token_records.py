"""Token ids as files of length-delimited binary records, with an offset index for shuffled reads.

A data file is a run of records: the payload's length (8 bytes), a masked checksum of that
length (4), the payload, a masked checksum of the payload (4), all little-endian. The payload
is one document's ids, as 16-bit integers where the vocabulary allows, else 32-bit. The index
file beside it has one entry of 16 bytes per record: document id and offset of the record.

Files are written by the tasks of a range partitioning on the document id, under names of their
own for each attempt. The manifest table names the files that count, so a task that is repeated
after an executor was lost leaves nothing wrong behind.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.llm.bpe import Encoder
from lendscope.llm.tables import id_and_text, kept_by_worker, map_batches, one_task_per_row, stored

HEAD, TAIL, INDEX_ENTRY = "<QI", "<I", "<qQ"
TEXTS_AT_ONCE = 512
PIECES_REMEMBERED = 700_000  # more than elsewhere: no decoding and no other memory stands beside it
MANIFEST = "file string, width int, first_doc long, n_docs long, n_tokens long"


class LibraryEncoder(Encoder):
    """Whole texts to ids, with the tokenizers library encoding the new pieces of a batch as one text."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks use every core already; more threads take memory
        super().__init__(path, PIECES_REMEMBERED)
        self.opens_piece = np.array([token.startswith(b" ") for token in self.vocabulary.bytes_of])

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        plain = [p for p in pieces if p and p.isprintable()]  # white space could join its neighbour's
        text = " " + " ".join(plain) if plain else ""
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        starts = np.flatnonzero(self.opens_piece[ids])
        if len(starts) != len(plain):
            return super().encode_pieces(pieces)
        data, edges = ids.tobytes(), [*(starts * 4).tolist(), len(ids) * 4]
        known = {p: data[a:b] for p, a, b in zip(plain, edges, edges[1:])}
        others = [p for p in pieces if p not in known]
        known.update(zip(others, super().encode_pieces(others)))
        return [known[p] for p in pieces]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]


@kept_by_worker
def library_encoder(path: str) -> LibraryEncoder:
    return LibraryEncoder(path)


def masked_checksum(data: bytes) -> int:
    """CRC-32, rotated and shifted, so that checksums of data that holds checksums stay random."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def framed(payload: bytes) -> bytes:
    size = struct.pack("<Q", len(payload))
    return b"".join([size, struct.pack(TAIL, masked_checksum(size)), payload, struct.pack(TAIL, masked_checksum(payload))])


def read_record(file: pa.NativeFile) -> bytes | None:
    """The payload at the file's position; None at its end. Raises ValueError on damaged data."""
    head = file.read(struct.calcsize(HEAD))
    if not head:
        return None
    size, check = struct.unpack(HEAD, head)
    if masked_checksum(head[:8]) != check:
        raise ValueError("damaged record length")
    payload = file.read(size)
    if len(payload) != size or struct.unpack(TAIL, file.read(struct.calcsize(TAIL)))[0] != masked_checksum(payload):
        raise ValueError("damaged record")
    return payload


def write_token_records(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode every text, append ``end_id`` and write the records in ascending id order.

    ``folder`` is a path or URI that every executor can write to. Returns the stored manifest,
    one row per data file. Null texts count as empty; rows without an id come first.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(tokenizer)
        width = 2 if max(len(encoder.vocabulary.bytes_of) - 1, end_id) < 1 << 16 else 4
        end = np.array([end_id], "<u4").tobytes()
        store, root = fs.FileSystem.from_uri(folder)
        name, first, n_docs, n_tokens, offset = f"ids-{uuid.uuid4().hex}", None, 0, 0, 0
        data = index = None
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                if data is None:
                    store.create_dir(root, recursive=True)
                    data = store.open_output_stream(f"{root}/{name}.records")
                    index = store.open_output_stream(f"{root}/{name}.index")
                part = batch.slice(start, TEXTS_AT_ONCE)
                ids = part.column(0).to_pylist()
                first = ids[0] if n_docs == 0 else first
                for doc_id, encoded in zip(ids, encoder.encode([t or "" for t in part.column(1).to_pylist()])):
                    record = framed(np.frombuffer(encoded + end, "<u4").astype(f"<u{width}").tobytes())
                    index.write(struct.pack(INDEX_ENTRY, -1 if doc_id is None else doc_id, offset))
                    data.write(record)
                    offset += len(record)
                    n_tokens += len(encoded) // 4 + 1
                n_docs += len(ids)
        if data is not None:
            data.close()
            index.close()
            yield pa.RecordBatch.from_pylist(
                [{"file": name, "width": width, "first_doc": first, "n_docs": n_docs, "n_tokens": n_tokens}],
                pa.schema([("file", pa.string()), ("width", pa.int32()), ("first_doc", pa.int64()),
                           ("n_docs", pa.int64()), ("n_tokens", pa.int64())]),
            )

    ordered = id_and_text(docs, id_col, text_col).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(map_batches(ordered, write, MANIFEST, library_encoder), f"{folder}/manifest")


def read_token_records(spark: SparkSession, folder: str, checksums: bool = False) -> DataFrame:
    """``(doc_id, start, ids)`` of every record; ``start`` counts the ids of all documents before it.

    With ``checksums`` also ``n_tokens`` and ``ids_crc32``, the CRC-32 of the ids as little-endian
    32-bit integers, made in the same pass.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                for part in _documents(store, f"{root}/{row['file']}", row["width"], row["start"]):
                    yield _with_checksums(part) if checksums else part

    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    before = Window.orderBy("first_doc").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    placed = manifest.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    schema = "doc_id long, start long, ids array<int>" + (", n_tokens long, ids_crc32 long" if checksums else "")
    return map_batches(one_task_per_row(placed, "file"), read, schema)


def _documents(store: fs.FileSystem, name: str, width: int, start: int) -> Iterator[pa.RecordBatch]:
    with store.open_input_stream(f"{name}.records") as data, store.open_input_stream(f"{name}.index") as index:
        more = True
        while more:
            ids, starts, tokens = [], [], []
            while len(ids) < TEXTS_AT_ONCE and (more := (payload := read_record(data)) is not None):
                ids.append(struct.unpack(INDEX_ENTRY, index.read(struct.calcsize(INDEX_ENTRY)))[0])
                starts.append(start)
                tokens.append(np.frombuffer(payload, f"<u{width}").astype(np.int32))
                start += len(tokens[-1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(tokens, pa.list_(pa.int32()))],
                ["doc_id", "start", "ids"],
            )


def _with_checksums(records: pa.RecordBatch) -> pa.RecordBatch:
    ids = records.column("ids")
    values, lengths = ids.flatten().to_numpy().astype("<u4"), ids.value_lengths().to_numpy()
    ends = np.cumsum(lengths)
    sums = [zlib.crc32(values[end - n : end]) for n, end in zip(lengths.tolist(), ends.tolist())]
    return pa.RecordBatch.from_arrays(
        [*records.columns, pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())], [*records.schema.names, "n_tokens", "ids_crc32"])


def read_at(folder: str, file: str, width: int, position: int) -> tuple[int, list[int]]:
    """One document by its position in a data file, found through the index: for shuffled reads."""
    store, root = fs.FileSystem.from_uri(folder)
    with store.open_input_file(f"{root}/{file}.index") as index:
        index.seek(position * struct.calcsize(INDEX_ENTRY))
        doc_id, offset = struct.unpack(INDEX_ENTRY, index.read(struct.calcsize(INDEX_ENTRY)))
    with store.open_input_file(f"{root}/{file}.records") as data:
        data.seek(offset)
        return doc_id, np.frombuffer(read_record(data), f"<u{width}").tolist()
