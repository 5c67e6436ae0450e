"""Benchmark items in documents, found in a latent space and confirmed word by word.

Passages of ``BLOCK_WORDS`` words are TF-IDF vectors over the benchmark's own
words. A randomised range finder, summed over all passages of the corpus, gives
the subspace of its strongest directions. Passages near an item there are
candidates. A candidate is a leak if it has most of the item's words in order,
or many of them and the item's answer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.words import Words, hashed_words

ITEMS_AT_ONCE = 10_000  # items searched in one pass over the documents; more items take more passes
ITEM_BLOCK = 256
DIRECTIONS = 64
BLOCK_WORDS = 16  # a passage is two neighbouring blocks
LEAST_COSINE = 0.4
LEAST_IN_ORDER = 0.75  # share of an item's words found in order
LEAST_WITH_ANSWER = 0.55  # the same when the answer is there too
LEAST_OF_ANSWER = 0.8
TABLE_BITS = 20


class Vocabulary:
    """Numbers the words of the benchmark, given as hashes."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        self.size = len(self.hashes)
        # Most words of a text are none of these, which one look at a table of hash ends tells.
        self.maybe = np.zeros(1 << TABLE_BITS, dtype=bool)
        self.maybe[self._ends(self.hashes)] = True

    @staticmethod
    def _ends(hashes: np.ndarray) -> np.ndarray:
        return (hashes & np.uint64((1 << TABLE_BITS) - 1)).astype(np.int64)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``hashes`` that hold a word of the vocabulary, and its number."""
        at = np.flatnonzero(self.maybe[self._ends(hashes)])
        number = np.minimum(np.searchsorted(self.hashes, hashes[at]), self.size - 1)
        same = self.hashes[number] == hashes[at]
        return at[same], number[same]


def _blocks(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word its block, for each text its first block, and the first word of each block."""
    sizes = np.diff(words.bounds)
    first = np.concatenate([[0], np.cumsum(-(-sizes // BLOCK_WORDS))])
    inside = np.arange(len(words.hashes)) - np.repeat(words.bounds[:-1], sizes)
    block = np.repeat(first[:-1], sizes) + inside // BLOCK_WORDS
    return block, first, np.flatnonzero(inside % BLOCK_WORDS == 0)


def _sketched(vocabulary: Vocabulary):
    """Sums, for each word, of the random signs of the blocks that hold it, and their number."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((vocabulary.size, DIRECTIONS + 1))
        for batch in batches:
            for words in hashed_words(batch.column(0)):
                at, number = vocabulary.find(words.hashes)
                if not len(at):
                    continue
                block, _, starts = _blocks(words)
                seeds = int(words.hashes[:64].sum()) & (2**63 - 1)
                signs = np.random.default_rng(seeds).integers(0, 2, (len(starts), DIRECTIONS), dtype=np.int8).astype(np.float32) * 2 - 1
                order = np.argsort(number, kind="stable")
                number = number[order]
                begins = np.flatnonzero(np.diff(number, prepend=-1))
                total[number[begins], :-1] += np.add.reduceat(signs[block[at[order]]], begins, axis=0)
                total[number[begins], -1] += np.diff(begins, append=len(number))
        used = np.flatnonzero(total[:, -1])
        columns = [pa.array(used), pa.array(list(total[used]), pa.list_(pa.float64()))]
        yield pa.RecordBatch.from_arrays(columns, names=["word", "sums"])

    return rows


def in_order(item: list[int], text: list[int]) -> int:
    """Length of the longest common subsequence, with a bit for each word of ``item``."""
    places: dict[int, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    left = full
    for word in text:
        if here := places.get(word):
            met = left & here
            left = ((left + met) | (left - met)) & full
    return len(item) - left.bit_count()


def _answer_words(text: str, count: int) -> int:
    """Words of the item's last line or sentence, at least three and at most half of the item."""
    last = re.split(r"\n|(?<=[.?!])\s", text.strip())[-1]
    return max(min(len(last.split()), count // 2), min(3, count))


def _near(passages: np.ndarray, vectors: np.ndarray) -> Iterator[tuple[int, int, float]]:
    """Passages and items that are close, a few hundred items at a time to save memory."""
    for start in range(0, len(vectors), ITEM_BLOCK):
        cosines = passages @ vectors[start : start + ITEM_BLOCK].T
        at, items = np.nonzero(cosines >= LEAST_COSINE)
        yield from zip(at.tolist(), (start + items).tolist(), cosines[at, items].tolist())


def _found(vocabulary: Vocabulary, directions: np.ndarray, items: list[tuple[int, list[int], int]], vectors: np.ndarray):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch.column(1)):
                at, number = vocabulary.find(words.hashes)
                if not len(at):
                    continue
                block, first, starts = _blocks(words)
                sums = np.zeros((len(starts) + 1, directions.shape[1]), dtype=np.float32)
                begins = np.flatnonzero(np.diff(block[at], prepend=-1))
                sums[block[at[begins]]] = np.add.reduceat(directions[number], begins, axis=0)
                last = np.zeros(len(starts) + 1, dtype=bool)
                last[first[1:] - 1] = True
                passages = sums[:-1] + np.where(last[:-1, None], 0, sums[1:])
                passages /= np.maximum(np.linalg.norm(passages, axis=1, keepdims=True), 1e-9)
                hits: dict[tuple[int, int], tuple] = {}
                for passage, item, cosine in _near(passages, vectors):
                    text = int(np.searchsorted(first, passage, side="right")) - 1
                    item_id, item_words, answer = items[item]
                    size = len(item_words)
                    low = max(words.bounds[text], starts[passage] - size)
                    high = min(words.bounds[text + 1], starts[passage] + 2 * BLOCK_WORDS + size)
                    around = words.hashes[low:high].tolist()
                    share = in_order(item_words, around) / size
                    if share < LEAST_WITH_ANSWER:
                        continue
                    if share < LEAST_IN_ORDER and in_order(item_words[-answer:], around) < LEAST_OF_ANSWER * answer:
                        continue
                    key = (text, item_id)
                    if key not in hits or share > hits[key][0]:
                        hits[key] = share, cosine, int(starts[passage] - words.bounds[text])
                if hits:
                    ids = batch.column(0).take(pa.array([words.first_row + text for text, _ in hits]))
                    shares, cosines, places = zip(*hits.values())
                    yield pa.RecordBatch.from_arrays(
                        [ids, pa.array([i for _, i in hits], pa.int64()), pa.array(shares), pa.array(cosines), pa.array(places, pa.int64())],
                        names=["doc_id", "item_id", "share_in_order", "cosine", "near_word"],
                    )

    return rows


LEAK_SCHEMA = "doc_id long, item_id long, share_in_order double, cosine double, near_word long"


def _leaks_of(docs: DataFrame, items: list[tuple[int, str]]) -> DataFrame:
    texts = pa.array([text for _, text in items], pa.string())
    parts = [w.hashes[a:b] for w in hashed_words(texts) for a, b in zip(w.bounds[:-1], w.bounds[1:])]
    vocabulary = Vocabulary(np.concatenate(parts))
    sums = docs.select("text").mapInArrow(_sketched(vocabulary), "word long, sums array<double>").groupBy("word")
    # One row for each word of these items.
    totals = sums.agg(F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(DIRECTIONS + 1)]).alias("sums")).collect()
    sketch = np.zeros((vocabulary.size, DIRECTIONS + 1))
    for row in totals:
        sketch[row["word"]] = row["sums"]
    # Words of nearly every passage weigh little, those the corpus lacks the most.
    passages = max(sketch[:, -1].max(initial=0), 1) + 1
    weights = np.log(passages / (1 + sketch[:, -1])) + 1e-3
    # A little noise gives words that the corpus lacks a direction too.
    noise = np.random.default_rng(5).standard_normal((vocabulary.size, DIRECTIONS))
    basis, _ = np.linalg.qr(sketch[:, :-1] * weights[:, None] / np.sqrt(1 + sketch[:, -1:]) + 1e-3 * noise)
    directions = (basis * weights[:, None]).astype(np.float32)
    vectors = np.stack([directions[vocabulary.find(part)[1]].sum(axis=0) for part in parts])
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    described = [(i, part.tolist(), _answer_words(text, len(part))) for (i, text), part in zip(items, parts)]
    return docs.select("doc_id", "text").mapInArrow(_found(vocabulary, directions, described, vectors), LEAK_SCHEMA)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, share_in_order, cosine, near_word)`` for each document that holds an item of ``benchmark``.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``;
    other columns are ignored. ``near_word`` is where in the document, in words,
    the best passage begins. Items without words or id and null texts match
    nothing; repeated items and documents count each for itself. Without items
    or documents the result is empty.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    items = items.where(r"item_id IS NOT NULL AND text RLIKE '[^\\x20\\x09-\\x0D]'").distinct()
    passes = -(-items.count() // ITEMS_AT_ONCE)
    leaks = docs.sparkSession.createDataFrame([], LEAK_SCHEMA)
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()
        if part:
            leaks = leaks.union(_leaks_of(docs, sorted((row["item_id"], row["text"]) for row in part)))
    return leaks
