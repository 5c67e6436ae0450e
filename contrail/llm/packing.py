"""Documents packed into token sequences of one length, with little padding."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.bpe import SLICE_BYTES, pair_index_encoder
from contrail.llm.storage import stored
from contrail.llm.tokens import encoded_texts

# Pieces packed together: enough for little padding, few enough for one task.
GROUP_PIECES = 20_000

PIECE_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids array<int>"
PACKED_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, keep_ids: bool = True) -> DataFrame:
    """The token ids of each document, then ``end_id``, cut into pieces of at most ``capacity``.

    One row a piece: ``doc_id``, ``start`` (ids of the document before it),
    ``length``, ``ids_crc32`` (of the ids as little-endian unsigned 32-bit
    numbers), ``doc_tokens`` and ``ids``, which is null unless ``keep_ids``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, encoded in encoded_texts(pair_index_encoder(tokenizer), batches, SLICE_BYTES):
            rows: list[tuple] = []
            for row, doc_id in enumerate(batch.column(0).to_pylist()):
                ids = np.append(encoded.text_ids(row), end_id).astype("<u4")
                for start in range(0, len(ids), capacity):
                    piece = ids[start : start + capacity]
                    rows.append((doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids), piece if keep_ids else None))
            columns = list(zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in columns[:5]] + [pa.array(columns[5], pa.list_(pa.int32()))],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"],
            )

    columns = F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
    return docs.select(*columns).mapInArrow(cut, PIECE_SCHEMA)


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset of each piece: the longest first, each into the first bin with room.

    A tournament tree holds the room of every bin at its leaves and the larger
    of two rooms above them, so the first bin that fits is found in as many
    steps as the tree is high.
    """
    leaves = 1 << max(0, (len(lengths) - 1).bit_length())
    room = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < length:
                node += 1
        bins[piece], offsets[piece] = node - leaves, capacity - room[node]
        room[node] -= length
        while node > 1:
            node //= 2
            left, right = room[2 * node], room[2 * node + 1]
            room[node] = left if left > right else right
    return bins, offsets


def pack_pieces(pieces: DataFrame, capacity: int, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Give each piece a ``sequence_id`` and its ``offset`` in that sequence.

    Pieces are dealt at random, by a hash of document and place, into groups of
    about ``group_pieces``, and each group is packed on its own: the number of
    groups grows with the input, their size doesn't. Sequence ids are unique,
    not consecutive.
    """
    groups = max(1, -(-pieces.count() // group_pieces))

    def packed(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "start", "ids_crc32"], kind="stable", ignore_index=True)
        bins, offsets = first_fit_decreasing(rows["length"].to_numpy(), capacity)
        return rows.assign(sequence_id=rows["part"] * (1 << 32) + bins, offset=offsets).drop(columns="part")

    # Rows that repeat a document, or have no id, spread over the groups by their place in the table.
    part = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32", "copy"), F.lit(groups))
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    return (
        pieces.select(*columns, F.monotonically_increasing_id().alias("copy"))
        .select(*columns, part.alias("part"))
        .groupBy("part")
        .applyInPandas(packed, PACKED_SCHEMA)
    )


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096) -> DataFrame:
    """Pack whole documents into sequences of at most ``capacity`` tokens.

    ``docs`` has ``doc_id`` (integer) and ``text``; other columns are ignored.
    Returns the rows of :func:`token_pieces` without ids, each with its
    ``sequence_id`` and ``offset``; every token lies in one piece and offsets
    leave no gaps. A null or empty text is one piece that holds ``end_id``.
    Rows that repeat a document are packed each for itself; an empty table
    gives an empty result.
    """
    pieces = token_pieces(docs, tokenizer, end_id, capacity, keep_ids=False).drop("ids")
    return pack_pieces(stored(pieces, "pieces"), capacity)
