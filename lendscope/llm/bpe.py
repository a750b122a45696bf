"""Byte-level BPE encoding and decoding: speculate with the longest match, verify every token pair.

A token sequence is the encoding of a word exactly if each two neighbours are what BPE makes of
their joined bytes. So a word is first cut greedily into its longest known tokens; then all
neighbouring pairs of all new words are checked at once, as arrays; only words with a failing
pair go through the merges one by one. Every word is encoded once per batch of documents.
"""

from __future__ import annotations

import gc
import json
import os
import re
from collections.abc import Iterator
from itertools import filterfalse, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from lendscope.llm.tables import id_and_text, kept_by_worker, map_batches

#: The split pattern that this kind of vocabulary is made for.
WORD = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Unicode versions disagree on characters beyond these, so the tokenizer's own splitter decides there.
BEYOND = re.compile("[^\u0000-՗ -⁯]")
#: Within three white-space characters a space need not start a word.
INNER_SPACE = re.compile(r"\s \s|\s \Z")
WORDS_REMEMBERED = 200_000  # a worker's memory: some 250 bytes for each of these
PIECES_REMEMBERED = 300_000
BYTES_AT_ONCE = 2 << 20  # of text that is encoded together
LONG_WORD = 64


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


def _token_bytes(spec: dict) -> list[bytes]:
    """The bytes that each token id of a parsed ``tokenizer.json`` stands for."""
    alphabet, added = byte_alphabet(), {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
    known = {i: bytes(alphabet[c] for c in t) for t, i in spec["model"]["vocab"].items()} | added
    return [known.get(i, b"") for i in range(1 + max(known))]


def token_bytes(path: str) -> list[bytes]:
    with open(path, encoding="utf-8") as file:
        return _token_bytes(json.load(file))


class Vocabulary:
    """Tokens, merge ranks and added tokens of a byte-level BPE ``tokenizer.json``."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        alphabet = byte_alphabet()
        as_bytes = {t: bytes(alphabet[c] for c in t) for t in spec["model"]["vocab"]}
        self.ids = {as_bytes[t]: i for t, i in spec["model"]["vocab"].items()}
        self.byte_ids = [self.ids[bytes([b])] for b in range(256)]
        self.reach: dict[bytes, int] = {}  # length of the longest token by its first three bytes
        for token in self.ids:
            self.reach[token[:3]] = max(self.reach.get(token[:3], 2), len(token))
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = _token_bytes(spec)
        size = len(self.bytes_of)

        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        pairs = np.array([[self.ids[as_bytes[a]], self.ids[as_bytes[b]]] for a, b in merges], np.int64)
        made = np.array([self.ids[as_bytes[a] + as_bytes[b]] for a, b in merges])
        self.rank = np.full(size, -1, np.int64)  # when a token is made; single bytes are there from the start
        self.left, self.right = np.arange(size), np.arange(size)
        for k in range(len(merges) - 1, -1, -1):
            self.rank[made[k]], self.left[made[k]], self.right[made[k]] = k, pairs[k, 0], pairs[k, 1]
        order = np.argsort(pairs[:, 0] << 32 | pairs[:, 1], kind="stable")
        self.pair_keys, self.pair_ranks = (pairs[:, 0] << 32 | pairs[:, 1])[order], order
        self.rank_of_pair = {(a, b): k for k, (a, b) in reversed(list(enumerate(map(tuple, pairs.tolist()))))}
        self.made = made.tolist()

    def _merge_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        keys = a << 32 | b
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], len(self.pair_keys))

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether BPE leaves ``a`` and ``b`` apart when they stand side by side.

        Merges are undone from the last one back. At each earlier moment the two tokens that
        then touched must not have had a merge due before the one just undone.
        """
        good = np.ones(len(a), bool)
        open_pairs = np.arange(len(a))
        a, b = a.astype(np.int64), b.astype(np.int64)
        due = np.full(len(a), len(self.pair_keys), np.int64)
        while len(open_pairs):
            fine = self._merge_rank(a, b) >= due
            good[open_pairs[~fine]] = False
            rank_a, rank_b = self.rank[a], self.rank[b]
            undo_a = rank_a > rank_b
            go_on = fine & (np.maximum(rank_a, rank_b) >= 0)
            # of equal merges the left one comes first, so undoing the right one excludes its own rank too
            due = np.where(undo_a, rank_a, rank_b + 1)
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
            open_pairs, a, b, due = open_pairs[go_on], a[go_on], b[go_on], due[go_on]
        return good

    def longest_match(self, word: bytes) -> list[int]:
        tokens, at, ids, size = [], 0, self.ids, len(word)
        while at < size:
            end = min(size, at + self.reach.get(word[at : at + 3], 2))
            while (token := ids.get(word[at:end])) is None:
                end -= 1
            tokens.append(token)
            at = end
        return tokens

    def merged(self, word: bytes) -> list[int]:
        """Exact encoding: apply the lowest-ranked merge, leftmost first, until none is left."""
        rank_of, never = self.rank_of_pair.get, len(self.made)
        tokens = [self.byte_ids[b] for b in word]
        ranks = [rank_of(pair, never) for pair in zip(tokens, tokens[1:])]
        while ranks and (low := min(ranks)) < never:
            if len(tokens) > LONG_WORD:  # many places at once; a merge never makes an earlier one due
                tokens = self._merged_everywhere(tokens, ranks, low)
                ranks = [rank_of(pair, never) for pair in zip(tokens, tokens[1:])]
                continue
            k = ranks.index(low)
            tokens[k : k + 2] = [self.made[low]]
            del ranks[k]
            if k:
                ranks[k - 1] = rank_of((tokens[k - 1], tokens[k]), never)
            if k < len(ranks):
                ranks[k] = rank_of((tokens[k], tokens[k + 1]), never)
        return tokens

    def _merged_everywhere(self, tokens: list[int], ranks: list[int], low: int) -> list[int]:
        joined, k = [], 0
        while k < len(tokens):
            here = k < len(ranks) and ranks[k] == low
            joined.append(self.made[low] if here else tokens[k])
            k += 1 + here
        return joined

    def encode_words(self, words: list[bytes]) -> list[list[int]]:
        guesses = [self.longest_match(w) for w in words]
        owner = np.repeat(np.arange(len(words)), [len(g) for g in guesses])
        flat = np.array([t for g in guesses for t in g], np.int64)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        good = self.compatible(flat[inside], flat[inside + 1])
        for k in np.unique(owner[inside[~good]]).tolist():
            guesses[k] = self.merged(words[k])
        return guesses


class Memory(dict):
    """What was encoded lately. When full it forgets the half that was not asked for since the last time."""

    def __init__(self, most: int) -> None:
        super().__init__()
        self.most, self.older = most, {}

    def missing(self, asked: set[str]) -> list[str]:
        """Those of ``asked`` that are not remembered; the others can be looked up from now on."""
        if len(self) > self.most // 2:
            self.older = dict(self)
            self.clear()
        unknown = list(filterfalse(self.__contains__, asked))  # a difference of sets would walk the whole memory
        again = list(filter(self.older.__contains__, unknown))
        self.update(zip(again, map(self.older.__getitem__, again)))
        return list(filterfalse(self.__contains__, unknown)) if again else unknown


class Encoder:
    """Whole texts to token ids. Texts are cut at spaces; each distinct piece is encoded once."""

    def __init__(self, path: str, pieces_remembered: int = PIECES_REMEMBERED) -> None:
        self.vocabulary = Vocabulary(path)
        self.tokenizer = Tokenizer.from_file(path)
        self.special = regex.compile("|".join(map(regex.escape, self.vocabulary.added)) or "(?!)")
        self.words = Memory(WORDS_REMEMBERED)
        self.pieces = Memory(pieces_remembered)  # a piece stands for itself with a space before it

    def encode_words(self, words: list[str]) -> list[list[int]]:
        return self.vocabulary.encode_words([w.encode() for w in words])

    def _words(self, text: str) -> list[str]:
        if BEYOND.search(text):
            return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        return WORD.findall(text)

    def _encode_all(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers, by words."""
        split, known = [self._words(t) for t in texts], self.words
        new = known.missing({w for words in split for w in words})
        tokens = self.encode_words(new)
        flat = np.array([t for ids in tokens for t in ids], "<u4").tobytes()
        ends = np.cumsum([0, *map(len, tokens)]) * 4
        known.update(zip(new, (flat[a:b] for a, b in pairwise(ends.tolist()))))
        return [b"".join(map(known.__getitem__, words)) for words in split]

    def _with_special(self, text: str) -> bytes:
        found, at = [], 0
        for match in self.special.finditer(text):
            found += [self._encode_all([text[at : match.start()]])[0],
                      np.array([self.vocabulary.added[match[0]]], "<u4").tobytes()]
            at = match.end()
        return b"".join([*found, self._encode_all([text[at:]])[0]])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers."""
        gc.disable()  # nothing here refers to itself, and a collection would walk everything remembered
        try:
            return self._encode(texts)
        finally:
            gc.enable()

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece with a space before it."""
        return self._encode_all([" " + p for p in pieces])

    def _encode(self, texts: list[str]) -> list[bytes]:
        cut = [None if self.special.search(t) or INNER_SPACE.search(t) else t.split(" ") for t in texts]
        new = self.pieces.missing({p for pieces in cut if pieces for p in pieces[1:]})
        self.pieces.update(zip(new, self.encode_pieces(new)))
        heads = self._encode_all([pieces[0] if pieces else "" for pieces in cut])
        return [
            head + b"".join(map(self.pieces.__getitem__, pieces[1:])) if pieces else self._with_special(text)
            for text, pieces, head in zip(texts, cut, heads)
        ]


@kept_by_worker
def worker_encoder(path: str) -> Encoder:
    """One encoder per Python worker: tasks that follow each other there share what it remembers."""
    return Encoder(path)


@kept_by_worker
def worker_token_bytes(path: str) -> list[bytes]:
    """The bytes of each token, all that decoding needs."""
    return token_bytes(path)


def token_arrays(encoded: list[bytes]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(e) // 4 for e in encoded])]).astype(np.int32)
    values = np.frombuffer(b"".join(encoded), "<u4").astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Rows in order, with as many together as hold ``BYTES_AT_ONCE`` of text; a longer text stands alone."""
    ends = np.cumsum(pa.compute.binary_length(batch.column(1)).fill_null(0).to_numpy(zero_copy_only=False))
    edges = [0, *(np.flatnonzero(np.diff(ends // BYTES_AT_ONCE)) + 1).tolist(), len(batch)]
    return (batch.slice(a, b - a) for a, b in pairwise(edges) if a < b)


def _decoded(ids: pa.Array, bytes_of: list[bytes]) -> pa.Array:
    values, edges = ids.flatten().to_pylist(), np.cumsum([0, *ids.value_lengths().fill_null(0).to_pylist()]).tolist()
    return pa.array([b"".join(map(bytes_of.__getitem__, values[a:b])).decode("utf-8", "replace") for a, b in pairwise(edges)], pa.string())


def encode_documents(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", decode: bool = False
) -> DataFrame:
    """``(doc_id, ids)``: the BPE token ids of every whole text.

    ``tokenizer`` is the path of a byte-level BPE ``tokenizer.json`` that every executor can
    read. Added tokens that occur in a text become their own id. Null and empty texts have no ids.
    With ``decode`` a third column, ``text``, holds what the ids decode to, made in the same pass.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer)
        for batch in batches:
            for part in _parts(batch):
                ids = token_arrays(encoder.encode([t or "" for t in part.column(1).to_pylist()]))
                columns = {"doc_id": part.column(0), "ids": ids}
                if decode:
                    columns["text"] = _decoded(ids, encoder.vocabulary.bytes_of)
                yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, ids array<int>" + (", text string" if decode else "")
    return map_batches(id_and_text(docs, id_col, text_col), encode, schema, worker_encoder)


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``(doc_id, ids, text)``: the text that the token ids stand for; broken UTF-8 becomes U+FFFD."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bytes_of = worker_token_bytes(tokenizer)
        for batch in batches:
            ids = batch.column("ids")
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "ids": ids, "text": _decoded(ids, bytes_of)})

    return map_batches(encoded.select("doc_id", "ids"), decode, "doc_id long, ids array<int>, text string", worker_token_bytes)


def default_tokenizer() -> str:
    """``byte_bpe_50k.json`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
