"""Byte-level BPE encoding and decoding by longest matches and backtracking.

A token sequence is what the merges of a BPE vocabulary give exactly if every two neighbours in it
would also stay apart when their joined bytes are merged alone. So a piece of text is encoded by
taking the longest token at each position and stepping back to a shorter one where it cannot follow
its predecessor. The longest token comes from a pyahocorasick automaton; bytes are mapped to the
Latin-1 characters of the same value for it. The answer for a pair of tokens is remembered.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: Cuts a text into the pieces that are merged separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces remembered by a worker before it starts afresh. Bounds memory, has no effect on results.
REMEMBERED_PIECES = 600_000
REMEMBERED_CHARS = 40
#: Rank of what is never merged.
NEVER = 1 << 62


def read_rank_file(path: str) -> bytes:
    """Content of a vocabulary file: lines of a base64 token and its rank."""
    with open(path, "rb") as f:
        return f.read()


def default_rank_file(name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class ByteBpe:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, rank_file: bytes, split_pattern: str = SPLIT_PATTERN) -> None:
        pairs = (line.split() for line in rank_file.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self._split = regex.compile(split_pattern)
        self._automaton = ahocorasick.Automaton()
        self._latin = {token.decode("latin-1"): rank for token, rank in self.ranks.items()}
        self._longest = max(map(len, self._latin), default=0)
        for token, rank in self._latin.items():
            self._automaton.add_word(token, rank)
        self._adjacent: dict[int, bool] = {}
        self._ways: dict[str, list[tuple[int, int]]] = {}
        self._edges: tuple[dict[int, list[tuple[str, int]]], ...] = ({}, {})
        self._pieces: dict[str, tuple[int, ...]] = {}

    def halves(self, token: str) -> tuple[str, str]:
        """The two parts whose merge gives a token of several bytes."""
        parts = list(token)
        while len(parts) > 2:
            ranks = [self._latin.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            i = ranks.index(min(ranks))
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts[0], parts[1]

    def _edge(self, rank: int, side: int) -> list[tuple[str, int]]:
        """What stands at the left (0) or right (1) edge of a token while it is merged: each part, and
        the rank of the merge that takes it up."""
        known = self._edges[side].get(rank)
        if known is None:
            token = self.tokens[rank].decode("latin-1")
            known = [(token, NEVER)]
            while len(token) > 1:
                part = self.halves(token)[side]
                known.append((part, self._latin[token]))
                token = part
            self._edges[side][rank] = known
        return known

    def may_follow(self, left: int, right: int) -> bool:
        """Whether merging the joined bytes of two tokens keeps them apart: no merge across the border
        comes before both its parts are taken up. Of equal merges the leftmost comes first."""
        known = self._adjacent.get(left << 32 | right)
        if known is None:
            known = True
            for a, a_taken in self._edge(left, 1):
                for b, b_taken in self._edge(right, 0):
                    rank = self._latin.get(a + b, NEVER)
                    if rank < a_taken and rank <= b_taken and rank != NEVER:
                        known = False
            self._adjacent[left << 32 | right] = known
        return known

    def _choices(self, piece: str) -> list[tuple[int, int]]:
        """Length and rank of all tokens that a piece begins with, the longest first. Pieces whose
        longest way through the automaton is the same share the answer."""
        way = piece[:self._automaton.longest_prefix(piece)]
        known = self._ways.get(way)
        if known is None:
            known = [(n, self._latin[way[:n]]) for n in range(len(way), 0, -1) if way[:n] in self._latin]
            self._ways[way] = known
        return known

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        """Tokens of one piece, given as the Latin-1 characters of its bytes."""
        whole = self._latin.get(piece)
        if whole is not None:
            return (whole,)
        adjacent, longest, n = self._adjacent.get, self._longest, len(piece)
        ids: list[int] = []
        tried: list[tuple[int, Iterator[tuple[int, int]]]] = []
        dead: set[int] = set()  # positions from which no tokens lead to the end
        at, choices = 0, iter(self._choices(piece[:longest]))
        while at < n:
            last = ids[-1] if ids else None
            for size, rank in choices:
                if at + size in dead:
                    continue
                if last is not None:
                    fits = adjacent(last << 32 | rank)
                    if not (self.may_follow(last, rank) if fits is None else fits):
                        continue
                ids.append(rank)
                tried.append((at, choices))
                at += size
                choices = iter(self._choices(piece[at:at + longest]) if at < n else ())
                break
            else:
                # Only one token can end a valid encoding here, so no other way leads on from it.
                if not ids:
                    raise ValueError("the vocabulary has no tokens for these bytes")
                dead.add(at)
                ids.pop()
                at, choices = tried.pop()
        return tuple(ids)

    def encode(self, text: str, remembered: int = REMEMBERED_PIECES) -> list[int]:
        """Token ids of a text, special tokens' names being ordinary text. At most `remembered` pieces are kept."""
        ids: list[int] = []
        known = self._pieces.get
        for piece in self._split.findall(text):
            found = known(piece)
            if found is None:
                found = self.encode_piece(piece.encode().decode("latin-1"))
                if len(piece) <= REMEMBERED_CHARS:
                    if len(self._pieces) >= remembered:
                        self._pieces.clear()
                    self._pieces[piece] = found
            ids += found
        return ids

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def _shared(rank_file: bytes, split_pattern: str) -> ByteBpe:
    return ByteBpe(rank_file, split_pattern)


def encode_documents(docs: DataFrame, rank_path: str | None = None, id_col: str = "doc_id",
                     text_col: str = "text", split_pattern: str = SPLIT_PATTERN,
                     remembered: int = REMEMBERED_PIECES) -> DataFrame:
    """Token ids of every text: `id_col` and `ids array<int>`, one row per input row.

    Null and empty texts have no ids. The vocabulary (about a megabyte) is read once and sent to
    the executors. Each worker remembers the ids of up to `remembered` pieces, some 150 bytes each;
    fewer take less memory and more time.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_rank_file(rank_path or default_rank_file()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _shared(ranks.value, split_pattern)
        for batch in batches:
            for rows in _row_slices(batch):
                found = [np.array(bpe.encode(t or "", remembered), np.int32) for t in rows.column(1).to_pylist()]
                ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))
                yield pa.RecordBatch.from_arrays([rows.column(0), ids], ["id", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    found = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    return found.mapInArrow(encode, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col)


def decode_documents(encoded: DataFrame, rank_path: str | None = None, id_col: str = "doc_id",
                     keep: tuple[str, ...] = ("decoded",)) -> DataFrame:
    """Decode every row's `ids`: `id_col`, `n_tokens`, `ids_sha256` (of the decimal ids joined by commas),
    `decoded_sha256`, and of `decoded` (the bytes) and `ids` those named in `keep`. Null ids count as none."""
    ranks = encoded.sparkSession.sparkContext.broadcast(read_rank_file(rank_path or default_rank_file()))
    more = {"decoded": "binary", "ids": "array<int>"}

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _shared(ranks.value, SPLIT_PATTERN)
        decimal = {rank: str(rank) for rank in bpe.tokens}
        for batch in batches:
            for rows in _row_slices(batch, 256):
                ids = [x.values.to_numpy().tolist() if x.is_valid else [] for x in rows.column(1)]
                decoded = [bpe.decode(x) for x in ids]
                digests = [hashlib.sha256(",".join(map(decimal.__getitem__, x)).encode()).hexdigest() for x in ids]
                columns = {"id": rows.column(0), "n_tokens": pa.array([len(x) for x in ids], pa.int64()),
                           "ids_sha256": pa.array(digests, pa.string()),
                           "decoded_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in decoded], pa.string())}
                if "decoded" in keep:
                    columns["decoded"] = pa.array(decoded, pa.binary())
                if "ids" in keep:
                    columns["ids"] = rows.column(1)
                yield pa.RecordBatch.from_pydict(columns)

    kind = encoded.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    schema += "".join(f", {name} {more[name]}" for name in more if name in keep)
    return (encoded.select(encoded[id_col].alias("id"), encoded["ids"])
            .mapInArrow(decode, schema).withColumnRenamed("id", id_col))


def _row_slices(batch: pa.RecordBatch, rows: int = 512) -> Iterator[pa.RecordBatch]:
    """A few rows at a time, so that Python objects for a whole batch never exist together."""
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)
