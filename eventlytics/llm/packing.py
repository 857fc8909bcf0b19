"""Packing tokenised documents into training sequences of a fixed length.

Every document is tokenised whole and ends with an end mark.  Documents longer
than a sequence are cut into full sequences; their remainder comes first, as a
shorter piece.  Pieces are then packed by best-fit decreasing: the longest piece
goes to the open sequence with the least room that still holds it, which a
segment tree over the remaining rooms finds in logarithmic time.

Documents are spread evenly over shards by a hash of their id and each shard is
packed by itself, so no task sees more than about ``SHARD_DOCUMENTS`` of them; a shard
leaves at most a few sequences partly empty.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlytics.llm.bpe import BYTE_LEVEL_SPLIT, byte_letters, encoder

SHARD_DOCUMENTS = 20_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACED = PIECES + ", sequence_id long, offset long"
_LOADED: dict[str, tiktoken.Encoding] = {}


def byte_level_tokenizer(path: str) -> tiktoken.Encoding:
    """The byte-level vocabulary of a ``tokenizers`` JSON file, loaded once per process."""
    if path not in _LOADED:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letter = {c: b for b, c in enumerate(byte_letters())}
        ranks = {bytes(map(letter.__getitem__, t)): i for t, i in spec["model"]["vocab"].items()}
        specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        _LOADED[path] = tiktoken.Encoding(path, pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens=specials)
    return _LOADED[path]


def token_ids(text: str, tokenizer: str) -> np.ndarray:
    """Ids of a text.  Runs of blanks too long for the split pattern's engine go through the merge rounds instead."""
    try:
        return np.array(byte_level_tokenizer(tokenizer).encode(text, allowed_special="all"), "<u4")
    except ValueError:
        return np.frombuffer(next(iter(encoder(tokenizer).encode_batch([text]))), "<u4")


def cut(doc_id: int, ids: np.ndarray, room: int) -> Iterator[tuple]:
    """Pieces of one document: the remainder first, then full sequences."""
    start, end = 0, (len(ids) - 1) % room + 1
    piece = 0
    while start < len(ids):
        yield doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())
        start, end, piece = end, end + room, piece + 1


def token_pieces(documents: DataFrame, tokenizer: str, room: int = 1024, end_id: int = 2) -> DataFrame:
    """Pieces of every document of (doc_id, text); null texts are empty and give their end mark alone."""

    def tokenise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in PIECES.split(", ")]
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"]):
                rows += cut(doc_id, np.append(token_ids(text or "", tokenizer), np.uint32(end_id)), room)
            yield pd.DataFrame(rows, columns=columns)

    return documents.select("doc_id", "text").mapInPandas(tokenise, PIECES)


class Rooms:
    """Open sequences by remaining room, under a segment tree that tells where any are open."""

    def __init__(self, room: int):
        self.leaves = 1 << room.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(room + 1)]

    def add(self, room: int, sequence: int) -> None:
        self.open[room].append(sequence)
        at = room + self.leaves
        while at:
            self.count[at] += 1
            at >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the (room, sequence) with the least room of at least ``length``."""
        at = length + self.leaves
        if not self.count[at]:
            # Climb until a right-hand neighbour holds open sequences, then go down its left edge.
            while at > 1 and (at & 1 or not self.count[at + 1]):
                at >>= 1
            if at <= 1:
                return None
            at += 1
            while at < self.leaves:
                at = 2 * at if self.count[2 * at] else 2 * at + 1
        room = at - self.leaves
        while at:
            self.count[at] -= 1
            at >>= 1
        return room, self.open[room].pop()


def best_fit(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, packed longest first."""
    rooms, sequences, offsets, opened = Rooms(room), np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        if (found := rooms.take(length)) is None:
            found, opened = (room, opened), opened + 1
        free, sequence = found
        sequences[i], offsets[i] = sequence, room - free
        if free > length:
            rooms.add(free - length, sequence)
    return sequences, offsets


def pack(documents: DataFrame, tokenizer: str, room: int = 1024, end_id: int = 2) -> DataFrame:
    """Place every piece of every document: sequence id and gapless offset from 0.

    ``doc_id`` is expected unique; rows without one take no part.  Other columns of ``documents`` are not read.
    An empty table gives no pieces.
    """
    documents = documents.where("doc_id is not null")
    shards = max(1, -(-documents.count() // SHARD_DOCUMENTS))
    pieces = token_pieces(documents, tokenizer, room, end_id)

    def place(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece"], ignore_index=True)
        sequences, offsets = best_fit(rows["length"].to_numpy(), room)
        return rows.drop(columns="shard").assign(sequence_id=(key[0] << 40) + sequences, offset=offsets)

    shard = F.pmod(F.xxhash64("doc_id"), F.lit(shards)).alias("shard")
    return pieces.select(shard, "*").groupBy("shard").applyInPandas(place, PLACED)
