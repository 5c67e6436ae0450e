"""Near-duplicate documents by SuperMinHash signatures, banding and exact checks.

Two documents are linked when the word shingles they share are at least
``similarity`` of all the shingles they have. Links group documents into
classes. The steps:

1. Each text becomes a set of shingle hashes and a SuperMinHash signature.
   Texts with equal sets count as one from here on, however many there are.
2. Signatures are cut into bands; texts that agree on a band are candidates.
   Each text is compared with the first of its band, not with all of them.
3. Candidates whose signatures agree enough are checked on their full sets.
4. Where a band still joins texts of different classes, every such pair is
   checked too, so that no link is lost to comparing with the first text only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.components import connected_components
from contrail.llm.storage import discard, stored
from contrail.llm.words import Words, hashed_words, mix, shingles

REGISTERS = 256
BAND_ROWS = 6
BANDS = REGISTERS // BAND_ROWS
# Signatures that agree on fewer registers than this below the wanted similarity
# are no candidates: five standard deviations at 0.8 over 256 registers.
SIGNATURE_SLACK = 0.13
# Texts in a block when many are compared with many.
BLOCK = 64

_RANK_BITS = np.uint64(40)
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_STEPS = np.arange(REGISTERS, dtype=np.uint64)
_STEP_CODES = _STEPS * _GOLDEN
_STEP_RANKS = _STEPS << _RANK_BITS
_BAND_CODES = np.random.default_rng(11).integers(1, 1 << 63, (BANDS, BAND_ROWS), dtype=np.uint64) | np.uint64(1)


def super_minhash(sets: list[np.ndarray]) -> np.ndarray:
    """The SuperMinHash signatures of sets of distinct 64-bit hashes, one row each.

    Every element visits the registers in an order of its own, one a step. What
    it leaves in a register is the number of the step, then random bits, and
    each register keeps its smallest value. Values of one element are thereby
    correlated: no two of its registers get the same rank. Once all registers
    of a set hold a value of an earlier step, later steps can change nothing
    and the set is done. An empty set keeps the largest value everywhere.
    """
    registers = np.full((len(sets), REGISTERS), np.iinfo(np.uint64).max, dtype=np.uint64)
    elements = np.concatenate([*sets, np.zeros(0, dtype=np.uint64)])
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    start = mix(elements + _GOLDEN)
    stride = (start >> np.uint64(32)) | np.uint64(1)
    for step in range(REGISTERS):
        at = ((start + stride * _STEPS[step]) & _STEPS[-1]).astype(np.int64) + owner * REGISTERS
        value = _STEP_RANKS[step] | (mix(elements ^ _STEP_CODES[step]) >> (np.uint64(64) - _RANK_BITS))
        np.minimum.at(registers.reshape(-1), at, value)
        left = (registers.max(axis=1) >= _STEP_RANKS[step] + _STEP_RANKS[1])[owner]
        if not left.all():
            elements, owner, start, stride = elements[left], owner[left], start[left], stride[left]
        if not len(elements):
            break
    return registers


def _shingle_sets(words: Words, width: int) -> list[np.ndarray]:
    return [np.unique(shingles(words.hashes[a:b], width)) for a, b in zip(words.bounds[:-1], words.bounds[1:])]


def _signatures(width: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch.column(1)):
                sets = _shingle_sets(words, width)
                registers = super_minhash(sets)
                grouped = registers[:, : BANDS * BAND_ROWS].reshape(-1, BANDS, BAND_ROWS)
                bands = mix((mix(grouped) * _BAND_CODES).sum(axis=2)).view(np.int64)
                sketches = registers.astype(np.uint8)
                digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(words.first_row, len(sets)),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(digests, pa.binary()),
                        pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * BANDS), pa.array(bands.ravel())),
                        pa.array([s.tobytes() for s in sketches], pa.binary()),
                    ],
                    names=["doc_id", "n_shingles", "digest", "bands", "sketch"],
                )

    return rows


def _sets(width: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch.column(1)):
                sets = pa.array([s.tobytes() for s in _shingle_sets(words, width)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(words.first_row, len(sets)), sets], names=["doc_id", "shingles"]
                )

    return rows


def _agreeing(least: float):
    """Keep candidate pairs whose signatures agree on a share of at least ``least`` registers."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                left, right = (
                    np.frombuffer(b"".join(batch.column(k).to_pylist()), dtype=np.uint8).reshape(-1, REGISTERS) for k in (2, 3)
                )
                keep = (left == right).mean(axis=1) >= least
                yield batch.select(["a", "b"]).filter(pa.array(keep))

    return rows


def _linked(percent: int):
    """Keep pairs with ``100 * shared >= percent * all`` shingles, counted on the full sets."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column(2), batch.column(3)):
                left, right = (np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in (left, right))
                shared = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(100 * shared >= percent * (len(left) + len(right) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return rows


def _linked_blocks(percent: int):
    """Links between texts of different classes in two blocks, each a list of ids, classes and shingle sets."""

    def unpacked(block: pa.Scalar) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        ids, classes, sets = block.values.flatten()
        return ids.to_numpy(), classes.to_numpy(), [np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in sets]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch.column(0), batch.column(1)):
                ids, classes, sets = unpacked(right)
                sizes = np.array([len(s) for s in sets])
                owner, elements = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)
                for own_id, own_class, own in zip(*unpacked(left)):
                    at = np.minimum(np.searchsorted(own, elements), len(own) - 1)
                    shared = np.bincount(owner[own[at] == elements], minlength=len(sets))
                    found = ids[(classes != own_class) & (100 * shared >= percent * (len(own) + sizes - shared))]
                    if len(found):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.minimum(found, own_id)), pa.array(np.maximum(found, own_id))], names=["a", "b"]
                        )

    return rows


def _with_both(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
    """``(a, b, column of a, column of b)``."""
    for end in ("a", "b"):
        pairs = pairs.join(table.select(F.col("id").alias(end), F.col(column).alias(f"{column}_{end}")), end)
    return pairs.select("a", "b", f"{column}_a", f"{column}_b")


def _shingles_of(ids: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """``(id, shingles)`` for the texts whose ``id`` is in ``ids``."""
    wanted = ids.select(F.col("id").alias("doc_id")).distinct()
    texts = docs.join(wanted.hint("shuffle_hash"), "doc_id", "left_semi").select("doc_id", "text")
    return stored(texts.mapInArrow(_sets(width), "id long, shingles binary"), "shingle-sets")


def _confirmed(candidates: DataFrame, signatures: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The candidate pairs ``(a, b)`` that are links, by signature first and then by full sets."""
    close = stored(
        _with_both(candidates, signatures, "sketch").mapInArrow(_agreeing(percent / 100 - SIGNATURE_SLACK), "a long, b long"),
        "candidates",
    )
    sets = _shingles_of(close.select(F.explode(F.array("a", "b")).alias("id")), docs, width)
    return _with_both(close, sets, "shingles").mapInArrow(_linked(percent), "a long, b long")


def _links_across(bands: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between texts of different classes in ``bands(band, id, component, main)``.

    Within a band, texts outside its ``main`` class are compared with all others.
    Both sides come in blocks of about ``BLOCK`` texts, so a row holds thousands
    of comparisons and only links leave a task.
    """
    sets = _shingles_of(bands.select("id"), docs, width)

    def blocks(side: DataFrame, name: str) -> DataFrame:
        sizes = side.groupBy("band").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
        return (
            side.join(sizes, "band")
            .join(sets, "id")
            .groupBy("band", F.pmod(F.xxhash64("id"), "blocks").alias("block"))
            .agg(F.collect_list(F.struct("id", "component", "shingles")).alias(name))
            .drop("block")
        )

    pairs = blocks(bands.where("component <> main"), "left").join(blocks(bands, "right"), "band")
    return pairs.drop("band").mapInArrow(_linked_blocks(percent), "a long, b long").distinct()


def near_duplicate_classes(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for each document.

    ``docs`` has ``doc_id`` (integer) and ``text``; other columns are ignored.
    ``width`` is the words in a shingle and ``percent`` the least similarity.
    ``component_id`` is the smallest ``doc_id`` reachable over links and ``kept``
    marks that document. A text with fewer words than ``width`` is one shingle.
    A null or blank text has no shingles and is linked with nothing. Rows with a
    null ``doc_id`` are left out; rows that repeat a ``doc_id`` give one row,
    for the greatest of their texts. An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where(
        "doc_id IS NOT NULL"
    )
    signed = stored(
        docs.mapInArrow(_signatures(width), "doc_id long, n_shingles long, digest binary, bands array<long>, sketch binary"),
        "signatures",
    )
    repeated = signed.groupBy("doc_id").count().where("count > 1").select("doc_id")
    if not repeated.isEmpty():
        docs = docs.groupBy("doc_id").agg(F.max("text").alias("text"))
        return near_duplicate_classes(docs, width, percent)

    # Copies: one class for each distinct set, led by its smallest id.
    copies = stored(
        signed.where("digest IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("id"), F.count("*").alias("copies")), "copies"
    )
    leaders = stored(
        signed.join(copies.select(F.col("id").alias("doc_id")), "doc_id", "left_semi").select(
            F.col("doc_id").alias("id"), "bands", "sketch"
        ),
        "leaders",
    )
    banded = leaders.select("id", F.explode("bands").alias("band"))
    first = banded.groupBy("band").agg(F.min("id").alias("a"), F.max("id").alias("last")).where("a < last").select("band", "a")
    shared = stored(banded.join(first, "band"), "shared-bands")
    star = shared.select("a", F.col("id").alias("b")).where("a < b").distinct()
    links = stored(_confirmed(star, leaders, docs, width, percent), "links")
    discard(leaders)
    classes = connected_components(links)

    # What the first text of a band didn't settle: texts that meet another class in a band.
    placed = shared.select("band", "id").join(classes, "id", "left").withColumn("component", F.coalesce("component", "id"))
    sizes = placed.groupBy("band", "component").agg(F.count("*").alias("n"))
    mixed = sizes.groupBy("band").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("classes"))
    mixed = stored(placed.join(mixed.where("classes > 1"), "band").select("band", "id", "component", "main"), "mixed-bands")
    more = stored(_links_across(mixed, docs, width, percent), "more-links")
    if not more.isEmpty():
        classes = connected_components(more.union(classes.select("component", "id")))

    groups = copies.select("digest", "id").join(classes, "id", "left").select("digest", F.coalesce("component", "id").alias("component_id"))
    # A copy is told from its leader by the digest only; unlinked single texts need no look-up.
    return (
        signed.select("doc_id", "n_shingles", "digest")
        .join(groups, "digest", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )
