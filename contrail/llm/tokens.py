"""Token counts and token ids of whole texts, encoded in batches of distinct words.

A byte-pair tokenizer never merges across the start of a white-space run, so a
text may be cut there and its tokens are those of the parts, in order. Words
repeat, so the new words of a slice are encoded in one batch and looked up from
then on. This also bounds the memory a very long text needs.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from contrail.llm.words import text_slices

SLICE_BYTES = 8 << 20  # texts encoded together
BATCH_WORDS = 8192  # words in one call of the library, whose answers take much memory
CACHED_WORDS = 200_000  # distinct words a task remembers before it starts anew


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


# One space in front and no white space at the end, so a line of such words is cut again at its spaces.
_SPACED_WORD = re.compile(r" [^ ]*[\S\x1c-\x1f]")
BYTE_LEVEL_SPACE = "Ġ"  # how byte-level vocabularies write a space


def _space_tokens(tokenizer: Tokenizer) -> np.ndarray | None:
    """Which ids begin with a space; None if these don't show where the words of a line begin."""
    split, added = tokenizer.pre_tokenizer, tokenizer.get_added_tokens_decoder()
    byte_level = isinstance(split, pre_tokenizers.ByteLevel) and not split.add_prefix_space and tokenizer.normalizer is None
    if not byte_level or any(t.lstrip or t.rstrip or " " in t.content for t in added.values()):
        return None
    vocab = tokenizer.get_vocab(with_added_tokens=True)
    if BYTE_LEVEL_SPACE not in vocab:
        return None
    begins = np.zeros(max(vocab.values()) + 1, dtype=bool)
    begins[[i for token, i in vocab.items() if token.startswith(BYTE_LEVEL_SPACE) and i not in added]] = True
    return begins


class WordTable:
    """Token ids of words, remembered while a task runs."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.space_tokens = _space_tokens(self.tokenizer)
        self.clear()

    def clear(self) -> None:
        self.codes: dict[str, int] = {}
        self.ids = np.zeros(0, dtype=np.int32)
        self.ends = np.zeros(1, dtype=np.int64)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``words``, one after the other, and how many each has.

        The library's set-up for a text costs more than merging a word, so words
        that begin with a space are encoded as one line where that can be undone.
        """
        ids, lengths = [], []
        for start in range(0, len(words), BATCH_WORDS):
            texts, are_lines = [], []
            for spaced, group in groupby(words[start : start + BATCH_WORDS], self._joins):
                own = ["".join(group)] if spaced else list(group)
                texts += own
                are_lines += [spaced] * len(own)
            for encoding, is_line in zip(self.tokenizer.encode_batch_fast(texts, add_special_tokens=False), are_lines):
                found = np.array(encoding.ids, dtype=np.int32)
                ids.append(found)
                lengths.append(np.diff(np.flatnonzero(self.space_tokens[found]), append=len(found)) if is_line else [len(found)])
        return np.concatenate(ids), np.concatenate(lengths)

    def _joins(self, word: str) -> bool:
        return self.space_tokens is not None and _SPACED_WORD.fullmatch(word) is not None

    def make_room(self) -> None:
        """Start anew once there are too many words. Codes given out before mean nothing afterwards."""
        if len(self.codes) > CACHED_WORDS:
            self.clear()

    def lookup(self, words: list[str]) -> np.ndarray:
        """A code for each of ``words``; the ids of code ``c`` lie at ``ends[c]:ends[c + 1]``."""
        codes = self.codes
        new = [word for word in dict.fromkeys(words) if word not in codes]
        if new:
            ids, lengths = self.encode_words(new)
            codes.update(zip(new, range(len(codes), len(codes) + len(new))))
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])
        return np.fromiter(map(codes.__getitem__, words), np.int64, len(words))


@lru_cache(maxsize=2)
def word_table(path: str) -> WordTable:
    """The worker's table for a vocabulary file; its words go when a task ends."""
    return WordTable(path)


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The parts of each text between single spaces, and where each text's parts begin."""
    parts = pc.split_pattern(texts, " ")
    return parts.flatten(), np.asarray(parts.offsets).astype(np.int64) - parts.offsets[0].as_py()


# White space right before a space: cutting there could part a run that belongs together.
_SPACE_RUN = r"[\s\x0b\x{85}\p{Z}] "
# Tokenizers don't count the separators 1C to 1F as white space, unlike Python.
_SAFE_PART = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")


class EncodedTexts:
    """Tokens of the texts of one slice: a code for each part, and where each text's parts begin."""

    def __init__(self, encoder: WordTable, texts: pa.Array):
        encoder.make_room()  # only here: the codes of a slice must all belong to one table
        parts, self.bounds = _split(texts)
        encoded = parts.dictionary_encode()
        begins = np.zeros(len(parts), dtype=bool)
        begins[self.bounds[:-1]] = True
        # A part that doesn't begin its text has its space in front.
        index = encoded.indices.to_numpy()
        inner = np.unique(index[~begins])
        first, first_index = np.unique(index[begins], return_inverse=True)
        words = encoded.dictionary
        size = len(words)
        table = np.zeros(size, dtype=np.int64)
        inner_words, first_words = (words.take(pa.array(at)).to_numpy(zero_copy_only=False).tolist() for at in (inner, first))
        names = [" " + w for w in inner_words] + first_words
        codes = encoder.lookup(names)
        table[inner] = codes[: len(inner)]
        self.codes = table[index]
        self.codes[begins] = codes[len(inner) :][first_index]
        spaced = np.flatnonzero(pc.match_substring_regex(texts, _SPACE_RUN).to_numpy(zero_copy_only=False))
        if len(spaced):
            self._replace(encoder, spaced, texts.take(pa.array(spaced)).to_pylist())
        self.ends = encoder.ends
        self.lengths = self.ends[self.codes + 1] - self.ends[self.codes]
        self.ids = encoder.ids

    def _replace(self, encoder: WordTable, rows: np.ndarray, texts: list[str]) -> None:
        """Encode anew texts with runs of white space, cut only where a run begins."""
        parts = [_SAFE_PART.findall(text) for text in texts]
        own = np.split(encoder.lookup(list(chain.from_iterable(parts))), np.cumsum([len(p) for p in parts])[:-1])
        pieces, done = [], 0
        counts = np.diff(self.bounds)
        for row, codes in zip(rows.tolist(), own):
            pieces += [self.codes[done : self.bounds[row]], codes]
            done, counts[row] = self.bounds[row + 1], len(codes)
        self.codes = np.concatenate([*pieces, self.codes[done:]])
        self.bounds = np.concatenate([[0], np.cumsum(counts)])

    def counts(self) -> np.ndarray:
        """Tokens of each text."""
        sums = np.concatenate([[0], np.cumsum(self.lengths)])
        return sums[self.bounds[1:]] - sums[self.bounds[:-1]]

    def text_ids(self, row: int) -> np.ndarray:
        """Token ids of one text."""
        codes, lengths = (x[self.bounds[row] : self.bounds[row + 1]] for x in (self.codes, self.lengths))
        ends = np.cumsum(lengths)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.ends[codes] - (ends - lengths), lengths)
        return self.ids[at]


def encoded_texts(
    encoder: WordTable, batches: Iterator[pa.RecordBatch], slice_bytes: int | None = None
) -> Iterator[tuple[pa.RecordBatch, EncodedTexts]]:
    """Rows whose texts have about ``slice_bytes`` together, and the tokens of their second column.

    A null text counts as empty. What the encoder remembers is freed at the end.
    """
    try:
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "").cast(pa.large_string())
            for row, _, offsets in text_slices(texts, slice_bytes or SLICE_BYTES):
                size = len(offsets) - 1
                yield batch.slice(row, size), EncodedTexts(encoder, texts.slice(row, size))
    finally:
        encoder.clear()
        pa.default_memory_pool().release_unused()
