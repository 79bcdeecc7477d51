"""Pack tokenized documents into training windows by best-fit decreasing."""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trove.llm.encoding import Encoder, encoder, read_tokenizer
from trove.session import read_table

END_ID = 2
WINDOW = 4096
#: A window is done when at most one in so many of its places is empty.
GAPS = 100
#: Tokens that a task collects before it packs them.
PORTION = 4_000_000
PIECE = "struct<doc_id: {kind}, start: long, length: long, doc_tokens: long, offset: long>"


@dataclass
class Piece:
    """Consecutive ids of one document, four bytes each."""

    doc_id: object
    start: int
    doc_tokens: int
    ids: memoryview

    def __len__(self) -> int:
        return len(self.ids) // 4

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return (Piece(self.doc_id, self.start, self.doc_tokens, self.ids[:4 * at]),
                Piece(self.doc_id, self.start + at, self.doc_tokens, self.ids[4 * at:]))


class OpenWindows:
    """Windows that still have room, under a segment tree over the room they have."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.windows: list[list[list[Piece]]] = [[] for _ in range(window + 1)]

    def _add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, room: int, pieces: list[Piece]) -> None:
        self.windows[room].append(pieces)
        self._add(room, 1)

    def take_tightest(self, need: int) -> tuple[int, list[Piece]] | None:
        """Remove the window with the least room that is at least ``need``."""
        count, node = self.count, need + self.leaves
        if not count[node]:
            # climb until a subtree to the right holds a window, then go down its left side
            while node > 1 and (node & 1 or not count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return room, self.windows[room].pop()


def best_fit(pieces: list[Piece], window: int) -> list[list[Piece]]:
    """Put pieces of at most ``window`` ids into windows: longest first, each where it fits tightest."""
    opened = OpenWindows(window)
    for piece in sorted(pieces, key=len, reverse=True):
        room, inside = opened.take_tightest(len(piece)) or (window, [])
        inside.append(piece)
        opened.put(room - len(piece), inside)
    return [inside for same_room in opened.windows for inside in same_room]


def joined_up(pieces: list[Piece], window: int) -> Iterator[list[Piece]]:
    """Cut pieces freely into full windows, and what is left over into sequences of a power of two."""
    left = sum(map(len, pieces))
    queue = pieces[::-1]
    while left:
        size = window if left >= window else 1 << (left.bit_length() - 1)
        left -= size
        inside = []
        while size:
            piece = queue.pop()
            if len(piece) > size:
                piece, rest = piece.cut(size)
                queue.append(rest)
            size -= len(piece)
            inside.append(piece)
        yield inside


def pack_documents(docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Encode whole texts and pack them into sequences of at most ``window`` ids.

    Returns per sequence ``sequence_id``, ``token_ids`` (little-endian unsigned
    32-bit integers, joined) and ``pieces``: the ``doc_id`` of each piece, its
    ``start`` in the document, ``length``, the document's ``doc_tokens``, and its
    ``offset`` in the sequence.  ``tokenizer``: definition of a ``tokenizers`` file.

    A document longer than a window is first cut into full windows.  What is left
    of it, and shorter documents, stay whole and go where they fit tightest,
    longest first.  Windows with more than one empty place in ``GAPS`` are opened
    again and their content is cut freely: into full windows, and at the end of a
    task into sequences whose lengths are powers of two, which need no padding.
    So padding is below one id in ``GAPS``, however short the documents.

    Every document ends with ``end_id``; a null or empty text has only that.
    Repeated rows and rows without ``doc_id`` are packed like all others.  Each
    task packs the documents that it reads, so nothing is shuffled.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"sequence_id long, token_ids binary, pieces array<{PIECE.format(kind=kind)}>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(Encoder, tokenizer).encode, end_id.to_bytes(4, "little")
        number = TaskContext.get().partitionId() << 40
        piece_type = None

        def written(windows: list[list[Piece]]) -> Iterator[pa.RecordBatch]:
            nonlocal number
            for at in range(0, len(windows), 256):
                part = windows[at:at + 256]
                rows = []
                for inside in part:
                    offset, row = 0, []
                    for p in inside:
                        row.append({"doc_id": p.doc_id, "start": p.start, "length": len(p), "doc_tokens": p.doc_tokens, "offset": offset})
                        offset += len(p)
                    rows.append(row)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(number, number + len(part)), pa.int64()), pa.array([b"".join(p.ids for p in inside) for inside in part], pa.binary()),
                     pa.array(rows, pa.list_(piece_type))], names=["sequence_id", "token_ids", "pieces"])
                number += len(part)

        waiting: list[Piece] = []
        full: list[list[Piece]] = []
        held = 0
        for batch in batches:
            piece_type = piece_type or pa.struct([("doc_id", batch.schema.field(0).type), *((c, pa.int64()) for c in ("start", "length", "doc_tokens", "offset"))])
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                for doc_id, ids in zip(part.column(0).to_pylist(), encode([t or "" for t in part.column(1).to_pylist()])):
                    rest = Piece(doc_id, 0, len(ids) // 4 + 1, memoryview(ids + end))
                    held += len(rest)
                    while len(rest) > window:
                        first, rest = rest.cut(window)
                        full.append([first])
                    waiting.append(rest)
                if held > PORTION:
                    packed = best_fit(waiting, window)
                    done = [w for w in packed if (window - sum(map(len, w))) * GAPS <= window]
                    waiting = [p for w in packed if (window - sum(map(len, w))) * GAPS > window for p in w]
                    yield from written(full + done)
                    full, held = [], sum(map(len, waiting))
        packed = best_fit(waiting, window)
        loose = [p for w in packed if (window - sum(map(len, w))) * GAPS > window for p in w]
        yield from written(full + [w for w in packed if (window - sum(map(len, w))) * GAPS <= window] + list(joined_up(loose, window)))

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, schema)


def packed_pieces(sequences: DataFrame) -> DataFrame:
    """One row per piece of packed sequences, with the checksum of its ids."""
    pieces = sequences.select("sequence_id", "token_ids", F.explode("pieces").alias("piece"))
    ids = F.substring("token_ids", (F.col("piece.offset") * 4 + 1).cast("int"), (F.col("piece.length") * 4).cast("int"))
    return pieces.select("piece.doc_id", "piece.start", "piece.length", F.crc32(ids).alias("ids_crc32"), "piece.doc_tokens", "sequence_id", "piece.offset")


def pack_training_windows(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every part of every document of the whole table lies in training windows of 4,096 ids."""
    tokenizer = read_tokenizer(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packed_pieces(pack_documents(read_table(spark, folder, "documents"), tokenizer))
