"""Byte-pair encoding of whole texts by an index of pairs, and decoding.

The new words of a slice are merged together. An index maps each pair to all
its positions in all these words; the ranks that occur are applied in ascending
order, each to all its positions at once, and only the lists of the pairs beside
a merge change. Words that were merged before are looked up.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from contrail.llm.tokens import EncodedTexts, WordTable, encoded_texts

SLICE_BYTES = 32 << 20  # the more text is merged together, the fewer steps an occurrence costs
NO_RANK = np.int32(2**31 - 1)
# A word of Latin letters, maybe after a space and before a full stop or comma.
_PLAIN = re.compile("( ?)([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")

DIGEST_SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


class MergeTable:
    """The merges of a vocabulary file: the rank of a pair of token ids and the id it becomes."""

    def __init__(self, model: dict):
        self.vocab: dict[str, int] = model["vocab"]
        self.suffix: str = model.get("end_of_word_suffix") or ""
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left, right = (np.array([self.vocab[m[i]] for m in merges], dtype=np.int64) for i in (0, 1))
        self.merged = np.array([self.vocab["".join(m)] for m in merges], dtype=np.int32)
        self.size = max(self.vocab.values()) + 2  # one more id stands for "no neighbour"
        keys = left * self.size + right
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.doubles = left == right
        # Where a merge can make a pair of a lower rank, that pair comes before the other places of the merge.
        first_use = np.full(self.size, NO_RANK)
        np.minimum.at(first_use, np.concatenate([left, right]), np.tile(np.arange(len(merges), dtype=np.int32), 2))
        self.one_by_one = first_use[self.merged] < np.arange(len(merges))

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], NO_RANK)


class PairIndex:
    """Every position of every pair in a row of words, as lists by rank."""

    def __init__(self, table: MergeTable, symbols: np.ndarray, lengths: np.ndarray):
        n = len(symbols)
        self.table = table
        self.symbols = np.append(symbols, table.size - 1).astype(np.int32)  # the last place is "no neighbour"
        self.word = np.repeat(np.arange(len(lengths)), lengths)
        self.next, self.before = np.arange(1, n + 2), np.arange(-1, n)
        ends = np.cumsum(lengths)
        filled = lengths > 0
        self.next[ends[filled] - 1] = n
        self.before[(ends - lengths)[filled]] = n
        self.next[n] = self.before[n] = n
        self.rank = np.full(n + 1, NO_RANK)
        self.alive = np.ones(n, dtype=bool)
        self.mark = np.zeros(n + 1, dtype=bool)
        self.places: dict[int, list[np.ndarray]] = {}
        self.active: list[int] = []
        self._list(np.arange(n))

    def _list(self, at: np.ndarray) -> None:
        """Enter the pairs that begin at these places."""
        ranks = self.table.rank(self.symbols[at], self.symbols[self.next[at]])
        self.rank[at] = ranks
        known = ranks != NO_RANK
        at, ranks = at[known], ranks[known]
        if not len(at):
            return
        order = np.argsort(ranks, kind="stable")
        at, ranks = at[order], ranks[order]
        cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        bounds = [0, *cuts.tolist(), len(at)]
        for rank, start, stop in zip(ranks[bounds[:-1]].tolist(), bounds, bounds[1:]):
            found = self.places.get(rank)
            if found is None:
                self.places[rank] = [at[start:stop]]
                heapq.heappush(self.active, rank)
            else:
                found.append(at[start:stop])

    def merge_all(self) -> None:
        while self.active:
            rank = heapq.heappop(self.active)
            lists = self.places.pop(rank)
            at = lists[0] if len(lists) == 1 else np.concatenate(lists)
            at = at[self.rank[at] == rank]
            if len(at):
                self._merge(rank, at)

    def _merge(self, rank: int, at: np.ndarray) -> None:
        if self.table.one_by_one[rank]:
            at = np.sort(at)
            _, first = np.unique(self.word[at], return_index=True)
            if len(first) < len(at):
                self.places[rank] = [np.delete(at, first)]
                heapq.heappush(self.active, rank)
                at = at[first]
        elif self.table.doubles[rank]:  # of places that overlap, every other one from the left
            at = np.sort(at)
            begins = np.append(True, self.next[at[:-1]] != at[1:])
            place = np.arange(len(at))
            at = at[(place - np.maximum.accumulate(np.where(begins, place, 0))) % 2 == 0]
        right = self.next[at]
        after = self.next[right]
        self.symbols[at] = self.table.merged[rank]
        self.next[at], self.before[after] = after, at
        self.alive[right] = False
        self.rank[right] = NO_RANK
        left = self.before[at]
        self.mark[at] = self.mark[-1] = True
        left = left[~self.mark[left]]
        self.mark[at] = False
        self._list(np.concatenate([at, left]))


class PairIndexEncoder(WordTable):
    """Token ids of words by merging all new words of a slice together."""

    def __init__(self, path: str):
        super().__init__(path)
        with open(path, encoding="utf-8") as file:
            self.merges = MergeTable(json.load(file)["model"])
        added = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.added = added
        self.special = re.compile("(" + "|".join(map(re.escape, added)) + ")" if added else r"(?!)")
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.alphabet = {c: "".join(p for p, _ in spell.pre_tokenize_str(chr(c))) for c in range(32, 256)}
        self.folds_case = self._pieces("A") == ["a"]
        self.keeps_space = len(self._pieces(" a")[0]) == 2
        # Most words are plain; where the short way gives the library's pieces, it saves its set-up for each word.
        self.short_way = all(self._plain_pieces(w) == self._pieces(w) for w in ("Ab", " Ab", "Éa,", " ßE.", " a"))
        self.symbol_ids: dict[str, int] = {}

    def _pieces(self, text: str) -> list[str]:
        """The library's own normalisation and split."""
        if self.tokenizer.normalizer is not None:
            text = self.tokenizer.normalizer.normalize_str(text)
        return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _plain_pieces(self, text: str) -> list[str] | None:
        match = _PLAIN.fullmatch(text)
        if not match:
            return None
        space, letters, stop = match.groups()
        if self.folds_case:
            letters = letters.lower()
        word = (space + letters if self.keeps_space else letters).translate(self.alphabet)
        return [word, stop] if stop else [word]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        pieces: dict[str, int] = {}  # a special token is a piece of its own, by its id below zero
        parts: list[int] = []
        counts = np.zeros(len(words), dtype=np.int64)
        for i, word in enumerate(words):
            found = self._plain_pieces(word) if self.short_way else None
            if found is None:
                found = []
                for k, text in enumerate(self.special.split(word)):
                    if k % 2:
                        parts.append(-1 - self.added[text])
                        counts[i] += 1
                    elif text:
                        own = self._pieces(text)
                        parts += [pieces.setdefault(piece, len(pieces)) for piece in own]
                        counts[i] += len(own)
                continue
            parts += [pieces.setdefault(piece, len(pieces)) for piece in found]
            counts[i] = len(found)
        ids, lengths = self._merged(list(pieces))
        return _gathered(ids, lengths, np.array(parts, dtype=np.int64), counts)

    def _merged(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of each piece, one after the other, and how many each has."""
        suffix, vocab = self.merges.suffix, self.merges.vocab
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        codes = np.frombuffer("".join(pieces).encode("utf-32-le"), dtype=np.uint32)
        kinds, index = np.unique(codes, return_inverse=True)
        inner = np.array([vocab[chr(c)] for c in kinds], dtype=np.int32)
        symbols = inner[index] if len(index) else np.zeros(0, dtype=np.int32)
        if suffix:
            last = np.cumsum(lengths) - 1
            final = np.array([vocab[chr(c) + suffix] for c in kinds], dtype=np.int32)
            symbols[last] = final[index[last]]
        merged = PairIndex(self.merges, symbols, lengths)
        merged.merge_all()
        return merged.symbols[:-1][merged.alive], np.bincount(merged.word[merged.alive], minlength=len(pieces))


def _gathered(ids: np.ndarray, lengths: np.ndarray, parts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of words made of ``parts``: pieces by number, or special tokens as -1 less their id."""
    special = np.unique(parts[parts < 0])
    starts = np.concatenate([np.cumsum(lengths) - lengths, len(ids) + np.arange(len(special))])
    lengths = np.concatenate([lengths, np.ones(len(special), dtype=np.int64)])
    ids = np.concatenate([ids, -1 - special])
    parts = np.where(parts < 0, len(lengths) - len(special) + np.searchsorted(special, parts), parts)
    own = lengths[parts]
    ends = np.cumsum(own)
    taken = ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[parts] - (ends - own), own)]
    upto = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])]
    return taken, np.diff(upto)


@lru_cache(maxsize=2)
def pair_index_encoder(path: str) -> PairIndexEncoder:
    """The worker's encoder for a vocabulary file; its words go when a task ends."""
    return PairIndexEncoder(path)


class Decoder:
    """Texts of token ids, special tokens included, as the library's ``decode`` gives them."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        size = tokenizer.get_vocab_size(with_added_tokens=True)
        # Without a decoder in the file, tokens are joined by single spaces.
        self.tokens = None if tokenizer.decoder else np.array([tokenizer.id_to_token(i) or "" for i in range(size)], dtype=object)

    def decode(self, ids: np.ndarray) -> str:
        if self.tokens is None:
            return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)
        return " ".join(self.tokens[ids].tolist())


def encoded_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``(doc_id, ids, decoded)`` for each row of ``docs``: its token ids, and the text they decode to.

    ``tokenizer`` is the path of a byte-level BPE vocabulary file of the
    ``tokenizers`` library that executors can read. ``docs`` has ``doc_id``
    (integer) and ``text``; other columns are ignored. Nothing is added,
    truncated or padded; names of special tokens inside a text are those
    tokens. A null text counts as empty and has no ids. Every row gives a row,
    repeated and null ids included; an empty table gives none.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts, decoder in _slices(batches, tokenizer):
            ids = [texts.text_ids(row) for row in range(len(doc_ids))]
            columns = [doc_ids, pa.array(ids, pa.list_(pa.int32())), pa.array([decoder.decode(x) for x in ids], pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "ids", "decoded"])

    return _texts(docs).mapInArrow(encoded, "doc_id long, ids array<int>, decoded string")


def encoding_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Like :func:`encoded_documents`, with counts and SHA-256 digests in place of ids and texts.

    Ids are digested as little-endian unsigned 32-bit numbers, decoded texts as
    UTF-8, inside the tasks, so neither leaves them.
    """

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts, decoder in _slices(batches, tokenizer):
            rows = []
            for row in range(len(doc_ids)):
                ids = texts.text_ids(row)
                decoded = decoder.decode(ids).encode()
                rows.append((len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(), hashlib.sha256(decoded).hexdigest()))
            counts, id_digests, text_digests = zip(*rows)
            columns = [doc_ids, pa.array(counts, pa.int64()), pa.array(id_digests), pa.array(text_digests)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return _texts(docs).mapInArrow(digested, DIGEST_SCHEMA)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def _slices(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[tuple[pa.Array, EncodedTexts, Decoder]]:
    encoder = pair_index_encoder(tokenizer)
    decoder = Decoder(encoder.tokenizer)
    for rows, texts in encoded_texts(encoder, batches, SLICE_BYTES):
        yield rows.column(0), texts, decoder
