"""Passages that several documents share, by runs of words that every such passage must have.

A passage has ``LEAST_WORDS`` words or more, and at least 0.8 of its five-word
shingles. A changed word costs several shingles, so some ``RUN_WORDS`` words in a
row are unchanged. Of every such run of a text one piece is chosen by its hash
alone, so two texts with the run choose the same piece: no passage escapes.

Runs of nothing but one word are common to texts that share nothing else. They
count for exact repeats; for changed passages, the word together with five
words nearby stands for them, since a passage goes on beyond the change.

Stretches of ``LEAST_WORDS`` words that repeat exactly are linked with the first
document that has them. All who link a piece with the same first document are one
class there, and aren't compared with each other. All others that have a piece in
common are compared by their shingles, whoever else has it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.storage import discard, stored
from contrail.llm.words import hashed_words, mix, shingles

SHINGLE_WORDS = 5
LEAST_WORDS = 50  # words of a passage
RUN_WORDS = 25  # one change leaves 41 of the 46 shingles of a shortest passage, so 21 in a row; longer ones have more
PIECE_WORDS = 15
BESIDE_WORDS = 32  # a passage that has no other run than one word goes on for five words within so many
PAIRS_AT_ONCE = 3000  # pairs of documents that a task compares together, about
SHINGLES_AT_ONCE = 1 << 19
PASSAGE_SCHEMA = "doc_id long, earlier_id long, start_word long, stop_word long"

_PLACE_BITS = 20
_PLACES = np.uint64((1 << _PLACE_BITS) - 1)


def chosen_pieces(pieces: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Places of the smallest of the pieces in each run of ``RUN_WORDS`` words that begins at ``starts``."""
    count = RUN_WORDS - PIECE_WORDS + 1
    smallest, width = (pieces & ~_PLACES) | (np.arange(len(pieces), dtype=np.uint64) & _PLACES), 1
    while width * 2 <= count:
        smallest = np.minimum(smallest[:-width], smallest[width:])
        width *= 2
    smallest = np.minimum(smallest[starts], smallest[starts + count - width])
    return np.unique(starts + ((smallest - starts.astype(np.uint64)) & _PLACES).astype(np.int64))


def ranked_pieces(hashes: np.ndarray) -> np.ndarray:
    """Hashes of the pieces; those that only repeat one word have the highest bit, so they are chosen last."""
    changes = np.append(0, np.cumsum(hashes[1:] != hashes[:-1]))
    repeats = changes[PIECE_WORDS - 1 :] == changes[: 1 - PIECE_WORDS]
    return (shingles(hashes, PIECE_WORDS) >> np.uint64(1)) | (repeats.astype(np.uint64) << np.uint64(63))


def pieces_beside_repeats(hashes: np.ndarray, text: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pieces and places that stand for ``RUN_WORDS`` times the same word: the word and five words before or after.

    The five words are looked for on both sides, as a change may lie between. A word
    that fills a whole passage stands beside itself. Each place is that of
    ``PIECE_WORDS`` words that such a passage has.
    """
    begins = np.flatnonzero(np.append(True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])))
    ends = np.append(begins[1:], len(hashes))
    long = (ends - begins >= RUN_WORDS) & (np.diff(bounds)[text[begins]] >= LEAST_WORDS)
    begins, ends = begins[long], ends[long]
    near = shingles(hashes, SHINGLE_WORDS)
    filled = begins[ends - begins >= LEAST_WORDS]
    found = [(hashes[filled], near[filled], filled + (LEAST_WORDS - PIECE_WORDS) // 2)]
    steps = np.arange(BESIDE_WORDS)
    for at, inward, back in (
        (ends[:, None] - SHINGLE_WORDS + 1 + steps, -1, PIECE_WORDS - SHINGLE_WORDS),
        (begins[:, None] - 1 - steps, 1, 0),
    ):
        own = text[begins][:, None]
        row, step = np.nonzero((at >= bounds[own]) & (at + SHINGLE_WORDS <= bounds[own + 1]))
        at = at[row, step]
        new = near[at] != near[at + inward]
        found.append((hashes[begins[row[new]]], near[at[new]], at[new] - back))
    word, beside, place = (np.concatenate(x) for x in zip(*found))
    return mix(mix(word) ^ beside) >> np.uint64(1), place


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = np.asarray(batch.column(0))
        for words in hashed_words(batch.column(1)):
            sizes = np.diff(words.bounds)
            text = np.repeat(np.arange(len(sizes)), sizes)
            starts = np.flatnonzero((text[: 1 - RUN_WORDS] == text[RUN_WORDS - 1 :]) & (sizes[text[: 1 - RUN_WORDS]] >= LEAST_WORDS))
            if not len(starts):
                continue
            pieces = ranked_pieces(words.hashes)
            places = chosen_pieces(pieces, starts)
            beside, beside_places = pieces_beside_repeats(words.hashes, text, words.bounds)
            pieces, places = np.append(pieces[places], beside), np.append(places, beside_places)
            owner = text[places]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(pieces.view(np.int64)),
                    pa.array(ids[words.first_row + owner]),
                    pa.array((places - words.bounds[owner]).astype(np.int32)),
                    pa.array(sizes[owner].astype(np.int32)),
                ],
                names=["piece", "doc_id", "place", "n_words"],
            )


def _around(place: np.ndarray, n_words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last start of the stretches of ``LEAST_WORDS`` words that hold a piece."""
    return np.maximum(0, place + PIECE_WORDS - LEAST_WORDS), np.minimum(place, n_words - LEAST_WORDS)


def _stretch_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A hash for each stretch of ``LEAST_WORDS`` words around the given pieces of a text."""
    for batch in batches:
        ids = np.asarray(batch.column(0))
        for words in hashed_words(batch.column(1)):
            stretches = shingles(words.hashes, LEAST_WORDS)
            for text, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
                if b - a < LEAST_WORDS:
                    continue
                row = words.first_row + text
                first, last = _around(np.asarray(batch.column(2)[row].values), b - a)
                edges = np.zeros(b - a + 1, dtype=np.int32)
                np.add.at(edges, np.minimum(first, b - a), 1)
                np.add.at(edges, np.maximum(np.minimum(first, b - a), last + 1), -1)
                starts = np.flatnonzero(np.cumsum(edges[: b - a - LEAST_WORDS + 1]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(stretches[a + starts].view(np.int64)), pa.array(np.full(len(starts), ids[row])), pa.array(starts.astype(np.int32))],
                    names=["stretch", "doc_id", "start"],
                )


def _in_order(stretches: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    start, earlier = (np.asarray(x) for x in stretches.values.flatten())
    order = np.argsort(start, kind="stable")
    return start[order].astype(np.int64), earlier[order]


def _joined_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Passages of stretches that start at neighbouring words and have the same earlier document."""
    for batch in batches:
        for doc, stretches in zip(*batch.columns):
            start, earlier = _in_order(stretches)
            begins = np.flatnonzero(np.append(True, (np.diff(start) > 1) | (np.diff(earlier) != 0)))
            stops = start[np.append(begins[1:], len(start)) - 1] + LEAST_WORDS
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(begins), doc.as_py())), pa.array(earlier[begins]), pa.array(start[begins]), pa.array(stops)],
                names=["doc_id", "earlier_id", "start_word", "stop_word"],
            )


def ends_of_repeats(piece: np.ndarray, owner: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Which pieces of a text to keep, so that one that goes on repeating a word doesn't have the same piece everywhere.

    Two such texts would meet at each pair of places. Of equal pieces of a class
    within ``RUN_WORDS`` places the first and the last are enough: a passage with one
    between them has one of these too, and the way from a text's place to the
    other's changes by less than ``LEAST_WORDS``.
    """
    order = np.lexsort((place, owner, piece))
    keys = np.column_stack([piece, owner, place // RUN_WORDS])[order]
    changes = (keys[1:] != keys[:-1]).any(axis=1)
    return order[np.append(True, changes)[: len(order)] | np.append(changes, True)[: len(order)]]


def _open_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces with a stretch around them that no earlier document has, and their class.

    The class is the first document that has some stretch around the piece. Pieces
    that only repeat one word are left to those beside them.
    """
    for batch in batches:
        for doc, pieces, stretches in zip(*batch.columns):
            piece, place, n_words = (np.asarray(x) for x in pieces.values.flatten())
            telling = piece >= 0
            piece, place, n_words = piece[telling], place[telling], n_words[telling]
            owner = np.full(len(piece), doc.as_py())
            if stretches.is_valid:
                start, earlier = _in_order(stretches)
                first, last = _around(place, n_words)
                low, high = np.searchsorted(start, first), np.searchsorted(start, last, side="right")
                left = high - low <= last - first
                piece, place, owner, low, high = piece[left], place[left], owner[left], low[left], high[left]
                for i in np.flatnonzero(low < high):
                    owner[i] = earlier[low[i] : high[i]].min()
            kept = ends_of_repeats(piece, owner, place)
            yield pa.RecordBatch.from_arrays(
                [pa.array(piece[kept]), pa.array(np.full(len(kept), doc.as_py())), pa.array(place[kept]), pa.array(owner[kept])],
                names=["piece", "doc_id", "place", "class"],
            )


def _spread(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows of ``sizes`` places from ``starts`` on: the row of each place, and the place."""
    row = np.repeat(np.arange(len(sizes)), sizes)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[row]


def shared_runs(held: np.ndarray, own: np.ndarray, other: np.ndarray, pair: np.ndarray, shift: np.ndarray) -> np.ndarray:
    """``(pair, start, stop)`` of the runs of shingles that both texts of a pair have at about the same place.

    ``own`` and ``other`` give the begin and end of each pair's texts in ``held``.
    The same place means one of the shifts: ``shift`` places further on in the
    other text of ``pair``, give or take ``LEAST_WORDS``.
    """

    def marked(at: np.ndarray, row: np.ndarray, place: np.ndarray) -> np.ndarray:
        return held[at] ^ mix((row << np.uint64(32)) + place // np.uint64(LEAST_WORDS))

    row, at = _spread(other[:, 0], other[:, 1] - other[:, 0])
    place = at - other[row, 0]
    near = np.concatenate([marked(at, row.astype(np.uint64), (place + d * LEAST_WORDS + (1 << 31)).astype(np.uint64)) for d in (-1, 0, 1)])
    sizes = own[:, 1] - own[:, 0]
    begins = np.cumsum(sizes + 1) - sizes  # a gap before each text keeps runs apart
    there = np.zeros(int((sizes + 1).sum()) + 1, dtype=np.int8)
    which, at = _spread(own[pair, 0], sizes[pair])
    row = pair[which]
    place = at - own[row, 0]
    same = np.isin(marked(at, row.astype(np.uint64), (place + shift[which] + (1 << 31)).astype(np.uint64)), near)
    there[(begins[row] + place)[same]] = 1
    edges = np.flatnonzero(np.diff(there)).reshape(-1, 2) + 1
    row = np.searchsorted(begins, edges[:, 0], side="right") - 1
    return np.column_stack([row, edges - begins[row][:, None]])


def shared_stretches(runs: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Stretches ``(pair, start, stop)`` of at least ``least`` shingles made of ``runs``, but for small changes.

    One changed word takes five shingles; stretches part where more are missing
    or where the whole would be less than 0.8 similar.
    """
    found, current, begun, ended, shared = [], -1, 0, 0, 0
    for pair, start, stop in [*runs.tolist(), (-1, 0, 0)]:
        joined, size = shared + stop - start, stop - begun
        if pair == current and start - ended <= 2 * SHINGLE_WORDS and joined >= 0.8 * (2 * size - joined):
            ended, shared = stop, joined
            continue
        if ended - begun >= least:
            found.append((current, begun, ended))
        current, begun, ended, shared = pair, start, stop, stop - start
    return found


def _compared(texts: pa.Table, pairs: pa.Table) -> pa.Table:
    """Passages around the common pieces of each pair of some texts."""
    ids, held, sizes = np.asarray(texts["doc_id"]), [np.zeros(0, dtype=np.uint64)], []
    for words in hashed_words(texts["text"]):
        for a, b in zip(words.bounds[:-1], words.bounds[1:]):
            held.append(shingles(words.hashes[a:b], SHINGLE_WORDS))
            sizes.append(len(held[-1]))
    held, ends, order = np.concatenate(held), np.cumsum(sizes, dtype=np.int64), np.argsort(ids)
    bounds = np.column_stack([ends - np.array(sizes, dtype=np.int64), ends])
    doc, earlier = (np.asarray(pairs[c]) for c in ("doc_id", "earlier_id"))
    own, other = (bounds[order[np.searchsorted(ids, x, sorter=order)]] for x in (doc, earlier))
    common = pairs["common"].combine_chunks()
    pair = np.repeat(np.arange(len(doc)), np.diff(np.asarray(common.offsets)))
    places, shifts = (np.asarray(x).astype(np.int64) for x in common.flatten().flatten())
    # Shifts that differ by less than a shingle count once.
    tried = np.unique(np.column_stack([pair, shifts // SHINGLE_WORDS]), axis=0)
    cost = np.bincount(tried[:, 0], minlength=len(doc)) * (own[:, 1] - own[:, 0]) + 3 * (other[:, 1] - other[:, 0])
    portion = np.cumsum(cost) // SHINGLES_AT_ONCE
    found = []
    for a, b in zip(*(np.searchsorted(portion, np.unique(portion), side=side) for side in ("left", "right"))):
        low, high = np.searchsorted(tried[:, 0], (a, b))
        runs = shared_runs(held, own[a:b], other[a:b], tried[low:high, 0] - a, tried[low:high, 1] * SHINGLE_WORDS)
        found += [(k + a, start, stop) for k, start, stop in shared_stretches(runs, LEAST_WORDS - SHINGLE_WORDS + 1)]
    k, start, stop = np.array(found, dtype=np.int64).reshape(-1, 3).T
    # A passage has one of the common pieces.
    at = np.sort((pair << 32) + places)
    having = np.searchsorted(at, (k << 32) + start) < np.searchsorted(at, (k << 32) + stop)
    k, start, stop = k[having], start[having], stop[having]
    return pa.table([doc[k], earlier[k], start, stop + SHINGLE_WORDS - 1], names=["doc_id", "earlier_id", "start_word", "stop_word"])


def _changed_passages(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Passages of ``pairs(doc_id, earlier_id, place, shift)``: documents with a piece in common, and where.

    Pairs are dealt into cells by both documents, so a text goes once to each cell
    that needs it and not once to each of its pairs.
    """
    pairs = stored(pairs.groupBy("doc_id", "earlier_id").agg(F.collect_set(F.struct("place", "shift")).alias("common")), "pairs")
    blocks = F.lit(math.ceil(math.sqrt(pairs.count() / PAIRS_AT_ONCE)) or 1)
    cells = pairs.select(
        (F.pmod(F.xxhash64("doc_id"), blocks) * blocks + F.pmod(F.xxhash64("earlier_id"), blocks)).alias("cell"), "doc_id", "earlier_id", "common"
    )
    wanted = stored(cells.select("cell", "doc_id").union(cells.select("cell", "earlier_id")).distinct(), "wanted-texts")
    texts = wanted.join(docs, "doc_id").select("cell", "doc_id", "text")
    passages = texts.groupBy("cell").cogroup(cells.groupBy("cell")).applyInArrow(_compared, PASSAGE_SCHEMA)
    passages = stored(passages, "changed-passages")
    discard(pairs, wanted)
    return passages


def _with_first(pieces: DataFrame) -> DataFrame:
    """Pieces that several documents have, with the first of these."""
    first = F.min(F.struct("doc_id", "class", "place")).alias("first")
    firsts = stored(pieces.groupBy("piece").agg(first, F.max("doc_id").alias("last")).where("first.doc_id < last").drop("last"), "firsts")
    led = stored(pieces.join(firsts, "piece"), "led-pieces")
    discard(firsts)
    return led


def _classes_joined(led: DataFrame, passages: DataFrame) -> DataFrame:
    """Pieces in a passage that the first document with the piece has too join its class."""
    ranges = passages.groupBy("doc_id", "earlier_id").agg(F.collect_list(F.struct("start_word", "stop_word")).alias("ranges"))
    ranges = ranges.select("doc_id", F.col("earlier_id").alias("first_id"), "ranges")
    found = F.exists("ranges", lambda r: (r["start_word"] <= F.col("place")) & (F.col("place") < r["stop_word"]))
    joined = F.when(found, F.col("first.class")).otherwise(F.col("class")).alias("class")
    led = led.withColumn("first_id", F.col("first.doc_id")).join(ranges, ["doc_id", "first_id"], "left")
    return stored(led.select("piece", "doc_id", "place", joined, "first_id"), "classed-pieces")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """``(doc_id, earlier_id, start_word, stop_word)`` for passages that a document with a smaller id has too.

    ``docs`` has ``doc_id`` (unique) and ``text``; other columns are ignored. A
    passage has ``LEAST_WORDS`` words or more and is at least 0.8 similar; its
    words are counted from 0, without ``stop_word``. Those of one document may overlap.
    Exact repeats name the first document that has them, so two later ones are
    linked through it; changed passages name every earlier document outside that
    class. Passages repeated only within one document don't count. Shorter and null
    texts have none, rows with a null id are left out, and an empty table gives an
    empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where(
        "doc_id IS NOT NULL"
    )
    pieces = stored(docs.mapInArrow(_pieces, "piece long, doc_id long, place int, n_words int"), "pieces")
    keys = pieces.groupBy("piece").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    # Spark splits a frequent key only if both sides of a join come from tables, not from a grouping by that key.
    keys = stored(keys.select("piece"), "shared-keys")
    shared = pieces.join(keys, "piece").groupBy("doc_id").agg(F.collect_list(F.struct("piece", "place", "n_words")).alias("pieces"))
    shared = stored(shared, "shared-pieces")
    discard(pieces, keys)

    around = docs.join(shared, "doc_id").select("doc_id", "text", F.col("pieces.place").alias("places"))
    stretches = stored(around.mapInArrow(_stretch_hashes, "stretch long, doc_id long, start int"), "stretches")
    first = stretches.groupBy("stretch").agg(F.min("doc_id").alias("earlier_id"), F.max("doc_id").alias("last")).where("earlier_id < last")
    first = stored(first.select("stretch", "earlier_id"), "first-stretches")
    repeats = stretches.join(first, "stretch").where("doc_id > earlier_id")
    repeats = stored(repeats.groupBy("doc_id").agg(F.collect_list(F.struct("start", "earlier_id")).alias("stretches")), "repeats")
    discard(stretches, first)

    left = shared.join(repeats, "doc_id", "left").select("doc_id", "pieces", "stretches")
    left = stored(left.mapInArrow(_open_pieces, "piece long, doc_id long, place int, class long"), "open-pieces")
    led = _with_first(left)
    with_first = led.where("doc_id > first.doc_id AND class <> first.class")
    with_first = with_first.selectExpr("doc_id", "first.doc_id AS earlier_id", "place", "first.place - place AS shift")
    changed = _changed_passages(docs, with_first)
    classed = _classes_joined(led, changed)
    others = classed.selectExpr("piece", "doc_id AS earlier_id", "class AS earlier_class", "place AS earlier_place")
    across = classed.join(others, "piece").where("doc_id > earlier_id AND class <> earlier_class AND earlier_id <> first_id")
    across = _changed_passages(docs, across.selectExpr("doc_id", "earlier_id", "place", "earlier_place - place AS shift"))
    exact = stored(repeats.mapInArrow(_joined_stretches, PASSAGE_SCHEMA), "exact")
    discard(shared, repeats, left, led, classed)
    return exact.union(changed).union(across).distinct()


def without_passages(docs: DataFrame, passages: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` with the words of ``passages(doc_id, start_word, stop_word)`` cut out of ``text``; other columns stay.

    ``key`` is the column of ``docs`` that ``doc_id`` means; it must be unique. A
    text that the cuts leave without a word goes, with its row.
    """

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for words in hashed_words(batch.column(1)):
                for text, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
                    row = words.first_row + text
                    data, at, parts = batch.column(1)[row].as_py().encode(), 0, []
                    for cut in sorted(batch.column(2)[row].as_py(), key=lambda c: c["start_word"]):
                        start = int(words.starts[a + cut["start_word"]])
                        parts.append(data[at : max(at, start)])
                        at = max(at, int(words.ends[a + cut["stop_word"] - 1]))
                    texts.append(b"".join([*parts, data[at:]]).decode())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["cut_id", "cut_text"])

    cuts = passages.groupBy("doc_id").agg(F.collect_set(F.struct("start_word", "stop_word")).alias("cuts"))
    texts = docs.select(F.col(key).alias("doc_id"), "text").join(cuts, "doc_id")
    changed = texts.mapInArrow(kept, "cut_id long, cut_text string").alias("changed")
    text = F.when(F.col("changed.cut_id").isNotNull(), F.col("changed.cut_text")).otherwise(F.col("docs.text")).alias("text")
    joined = docs.alias("docs").join(changed, F.col(f"docs.{key}") == F.col("changed.cut_id"), "left")
    left = F.col("changed.cut_id").isNull() | F.col("changed.cut_text").rlike(r"[^\x20\x09-\x0D]")
    return joined.where(left).select(*[text if c == "text" else F.col(f"docs.`{c}`") for c in docs.columns])
