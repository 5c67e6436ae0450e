"""Token ids, counts and packing against the tokenizer library itself."""

import hashlib
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import AddedToken, Tokenizer

from contrail.llm import tokens
from contrail.llm.bpe import MergeTable, PairIndex, PairIndexEncoder, encoded_documents, encoding_digests
from contrail.llm.packing import first_fit_decreasing, pack_documents
from contrail.llm.token_counts import token_counts
from contrail.llm.tokens import WordTable, encoded_texts, tokenizer_path

PARTS = ["a", "Word", " ", "  ", "\n", "\t", "é", "ß", ".", ",", "1", "'s", "!!", "<|endoftext|>", "\x85", "\x1f", "\xa0", "日本", "Σ"]


def ids_of(encoder, texts, rows=1000):
    batches = pa.table({"doc_id": range(len(texts)), "text": texts}).to_batches(rows)
    return [e.text_ids(i).tolist() for batch, e in encoded_texts(encoder, batches) for i in range(len(batch))]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("encoder", [WordTable, PairIndexEncoder])
def test_ids_equal_the_library_s(name, encoder):
    rng = random.Random(1)
    texts = [None, ""] + ["".join(rng.choice(PARTS) for _ in range(rng.randrange(12))) for _ in range(3000)]
    texts += ["".join(chr(rng.choice([rng.randrange(32, 600), rng.randrange(0x2000, 0xD000)])) for _ in range(20)) for _ in range(200)]
    library = Tokenizer.from_file(tokenizer_path(name))
    assert ids_of(encoder(tokenizer_path(name)), texts) == [library.encode(t or "", add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("encoder", [WordTable, PairIndexEncoder])
def test_ids_stay_right_when_the_table_is_full(monkeypatch, encoder):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 20)
    monkeypatch.setattr(tokens, "SLICE_BYTES", 400)
    path = tokenizer_path("word_bpe_49k.json")
    texts = [f"plain{i} text{i} and  double{i}  spaces{i}" if i % 3 else f"only{i} single{i} spaces{i}" for i in range(90)]
    library = Tokenizer.from_file(path)
    assert ids_of(encoder(path), texts) == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_new_words_are_encoded_as_few_texts():
    encoder = WordTable(tokenizer_path("byte_bpe_50k.json"))
    library, given = encoder.tokenizer, []

    class Noted:
        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return library.encode_batch_fast(texts, **options)

    encoder.tokenizer = Noted()
    text = " ".join(f"word{i}, Ġ{i}" for i in range(500)) + " end\n"
    assert ids_of(encoder, [text]) == [library.encode(text, add_special_tokens=False).ids]
    assert len(given) < 10


@pytest.mark.parametrize("token", [AddedToken("<gap>", lstrip=True), AddedToken("<gap>", rstrip=True), AddedToken(" <gap>"), AddedToken("<gap>")])
def test_words_stay_apart_around_special_tokens(token, tmp_path):
    library = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    library.add_special_tokens([token])
    library.save(str(tmp_path / "own.json"))
    texts = ["a <gap>", "to be", "be <gap>", "x<gap>y or", "<gap>"]
    assert ids_of(WordTable(str(tmp_path / "own.json")), texts) == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_counts_keep_every_row(spark):
    docs = spark.createDataFrame([(1, "to be"), (1, "to be"), (None, None), (2, "é")], "doc_id long, text string")
    rows = [tuple(r) for r in token_counts(docs, tokenizer_path("byte_bpe_50k.json")).collect()]
    assert sorted(rows, key=str) == sorted([(1, 5, 2), (1, 5, 2), (None, 0, 0), (2, 2, 1)], key=str)
    assert token_counts(docs.limit(0), tokenizer_path("byte_bpe_50k.json")).count() == 0


def test_each_piece_goes_into_the_first_bin_with_room():
    lengths = np.random.default_rng(2).integers(1, 40, 300)
    bins, offsets = first_fit_decreasing(lengths, 40)
    room = []
    for piece in np.argsort(-lengths, kind="stable"):
        at = next((i for i, r in enumerate(room) if r >= lengths[piece]), len(room))
        room[at:] = room[at:] or [40]
        assert (bins[piece], offsets[piece]) == (at, 40 - room[at])
        room[at] -= lengths[piece]


def test_packed_pieces_hold_every_id_once(spark):
    rows = [(i, "the cat sat " * (7 * i)) for i in range(30)] + [(50, None), (3, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    path = tokenizer_path("word_bpe_49k.json")
    packed = pack_documents(docs, path, end_id=2, capacity=64).toPandas()
    library = Tokenizer.from_file(path)
    ids = {n: np.array(library.encode(t or "", add_special_tokens=False).ids + [2], "<u4") for n, t in rows if (n, t) != (3, "again")}
    assert packed.length.sum() == sum(map(len, ids.values())) + len(library.encode("again", add_special_tokens=False).ids) + 1
    for p in packed[packed.doc_id != 3].itertuples():
        assert zlib.crc32(ids[p.doc_id][p.start : p.start + p.length].tobytes()) == p.ids_crc32
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert list(sequence.offset) == [0, *np.cumsum(sequence.length)[:-1]] and sequence.length.sum() <= 64
    assert pack_documents(docs.limit(0), path, 2).count() == 0


@pytest.mark.parametrize("merges", [["a a", "aa aa", "aa a"], ["b c", "a bc", "bc b", "a b", "ab c", "abc a"], ["ab a", "a b", "b a", "ab ab"]])
def test_pairs_merge_as_in_one_word_at_a_time(merges, tmp_path):
    """Made-up vocabularies whose merges overlap, or make pairs that rank before them."""
    pairs = [tuple(m.split()) for m in merges]
    vocab = {t: i for i, t in enumerate(dict.fromkeys([*"abc", *("".join(p) for p in pairs)]))}
    rows = MergeTable({"vocab": vocab, "merges": merges})
    rng = random.Random(3)
    words = ["".join(rng.choice("aabbc") for _ in range(rng.randrange(1, 12))) for _ in range(400)]
    index = PairIndex(rows, np.array([vocab[c] for w in words for c in w]), np.array([len(w) for w in words]))
    index.merge_all()
    found = np.split(index.symbols[:-1][index.alive], np.cumsum(np.bincount(index.word[index.alive], minlength=len(words)))[:-1])
    for word, ids in zip(words, found):
        parts = list(word)
        while ranked := [(pairs.index(p), i) for i, p in enumerate(zip(parts, parts[1:])) if p in pairs]:
            at = min(ranked)[1]
            parts[at : at + 2] = ["".join(parts[at : at + 2])]
        assert [vocab[p] for p in parts] == ids.tolist(), word


def test_documents_are_encoded_and_decoded_whole(spark):
    texts = {1: "The cat's <|endoftext|> hat, 42 日本", 2: None, 3: " \t ", 4: "mat " * 30_000 + "x" * 50_000}
    docs = spark.createDataFrame([(i, t, "x") for i, t in [*texts.items(), (1, texts[1]), (None, "a")]], "doc_id long, text string, ids string")
    path = tokenizer_path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = encoded_documents(docs, path).collect()
    assert len(rows) == 6
    digests = {r.doc_id: r for r in encoding_digests(docs, path).collect()}
    for row in rows:
        ids = library.encode(texts.get(row.doc_id, "a") or "", add_special_tokens=False).ids
        assert row.ids == ids and row.decoded == library.decode(ids, skip_special_tokens=False)
        digest = digests[row.doc_id]
        assert digest.n_tokens == len(ids) and digest.decoded_sha256 == hashlib.sha256(row.decoded.encode()).hexdigest()
        assert digest.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
    assert encoded_documents(docs.limit(0), path).count() == 0
