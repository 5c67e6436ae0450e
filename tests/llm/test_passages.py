"""Passages that documents share, against every stretch of fifty words of small made-up texts."""

import random

import numpy as np
import pytest

from contrail.llm import repeated_passages as passages_module
from contrail.llm.repeated_passages import LEAST_WORDS, ends_of_repeats, repeated_passages

DOCS = "doc_id long, text string"


def _words(rng, count):
    return [f"w{rng.randrange(50_000)}" for _ in range(count)]


def _covered(passages):
    return {(p["doc_id"], word) for p in passages.collect() for word in range(p["start_word"], p["stop_word"])}


def _repeated_words(rows):
    """Words of exact repeats, found by looking at each stretch of each text."""
    first, found = {}, set()
    for doc_id, text in sorted(rows):
        words = text.lower().split()
        for start in range(len(words) - LEAST_WORDS + 1):
            if first.setdefault(tuple(words[start : start + LEAST_WORDS]), doc_id) != doc_id:
                found |= {(doc_id, word) for word in range(start, start + LEAST_WORDS)}
    return found


def test_exact_repeats_equal_those_of_all_stretches(spark):
    rng = random.Random(3)
    passages = [_words(rng, count) for count in (49, 50, 51, 80, 300)]
    line = _words(rng, 20)  # too short to count, but in every text
    rows = []
    for doc_id in range(60):
        words = _words(rng, rng.randrange(30))
        for passage in rng.sample(passages, rng.randrange(3)):
            words += line + passage + _words(rng, rng.randrange(1, 90))
        rows.append((doc_id, " ".join(w.upper() if rng.random() < 0.1 else w for w in words)))
    found, wanted = _covered(repeated_passages(spark.createDataFrame(rows, DOCS))), _repeated_words(rows)
    assert wanted <= found
    # A passage of 49 words has the common line before it; nothing else may come on top but words that happen to follow alike.
    assert len(found) <= 1.01 * len(wanted)


@pytest.mark.parametrize("holders", ["apart", "shuffled"])
def test_changed_passages_whose_word_runs_others_have(spark, holders):
    """Unrelated earlier documents hold every five-word run of a passage that two later ones share but for two words."""
    rng = random.Random(5)
    rows, pairs = [], []
    for base in range(0, 30_000, 1000):
        passage = _words(rng, 100)
        runs = [passage[i : i + 5] for i in range(96)]
        if holders == "apart":
            rows += [(base + i, " ".join(_words(rng, 60) + run + _words(rng, 60))) for i, run in enumerate(runs)]
        else:
            rng.shuffle(runs)
            rows.append((base, " ".join(" ".join(run) for run in runs)))
        changed = [*passage[:33], "other", *passage[34:66], "other", *passage[67:]]
        rows += [(base + 900, " ".join(_words(rng, 80) + passage)), (base + 901, " ".join(changed + _words(rng, 80)))]
        pairs.append((base + 901, base + 900))
    found = {(p["doc_id"], p["earlier_id"]) for p in repeated_passages(spark.createDataFrame(rows, DOCS)).collect()}
    assert found <= set(pairs)
    assert len(found) >= 0.9 * len(pairs)


def test_no_short_changed_passage_is_lost(spark):
    """Fifty words with one changed, of which earlier documents hold thirty in a row on either side."""
    rng = random.Random(11)
    rows, pairs = [], set()
    for base in range(0, 4000, 100):
        passage = _words(rng, 50)
        changed = [*passage[:25], "other", *passage[26:]]
        rows += [(base + i, " ".join(_words(rng, 40) + part + _words(rng, 40))) for i, part in enumerate((passage[:30], passage[20:]))]
        rows += [(base + 10 + i, " ".join(_words(rng, 40) + text + _words(rng, 40))) for i, text in enumerate((passage, changed))]
        pairs.add((base + 11, base + 10))
    found = {(p["doc_id"], p["earlier_id"]) for p in repeated_passages(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == pairs


def test_a_repeated_word_gives_few_pieces():
    place = np.arange(5, 1005)
    kept = np.sort(place[ends_of_repeats(np.full(1000, 7), np.full(1000, 1), place)])
    assert len(kept) <= 82 and kept[0] == 5 and kept[-1] == 1004 and np.diff(kept).max() < 25
    apart = ends_of_repeats(np.array([7, 7, 8, 7]), np.array([1, 2, 1, 1]), np.array([3, 4, 5, 6]))
    assert sorted(apart) == [0, 1, 2, 3]


def test_changed_passage_beside_a_repeated_word(spark):
    """Later texts share a repeated word and what follows, but for one word; an earlier one only repeats the word."""
    rng = random.Random(13)
    tail = _words(rng, 24)
    changed = [*tail[:4], "other", *tail[5:]]
    texts = [["so"] * 40 + _words(rng, 60), _words(rng, 20) + ["so"] * 45 + tail, _words(rng, 333) + ["so"] * 45 + changed]
    found = repeated_passages(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], DOCS)).collect()
    assert (2, 1) in {(p["doc_id"], p["earlier_id"]) for p in found}


def test_texts_that_only_repeat_the_same_word_are_not_compared(spark, monkeypatch):
    rng = random.Random(17)
    compare, pairs = passages_module._changed_passages, []

    def counted(docs, candidates):
        pairs.append(candidates.count())
        return compare(docs, candidates)

    monkeypatch.setattr(passages_module, "_changed_passages", counted)
    rows = [(i, " ".join(_words(rng, 60) + ["so"] * (20 + i) + _words(rng, 60))) for i in range(29)]
    assert repeated_passages(spark.createDataFrame(rows, DOCS)).collect() == []
    assert pairs == [0, 0]


@pytest.mark.parametrize("turned", [False, True])
def test_changed_passages_with_no_other_run_than_one_word(spark, turned):
    """The change is where the repeated word ends, or amid it; an earlier text only repeats the word."""
    rng = random.Random(19)
    rows, pairs = [], set()
    for base, (before, after) in enumerate([(30, 0), (26, 0), (45, 0), (30, 8), (25, 19), (60, 0)]):
        word, tail = f"so{base}", _words(rng, max(5, 49 - before - after))
        passages = [[word] * before + [change] + [word] * after + tail for change in ("one", "other", word)]
        texts = [_words(rng, 60) + [word] * 28 + _words(rng, 60), *(_words(rng, 60) + p + _words(rng, 60) for p in passages)]
        rows += [(10 * base + i, " ".join(text[::-1] if turned else text)) for i, text in enumerate(texts)]
        pairs |= {(10 * base + 2, 10 * base + 1), (10 * base + 3, 10 * base + 1)}
    rows += [(100, " ".join(_words(rng, 60) + ["la"] * 60 + _words(rng, 60))), (101, " ".join(["la"] * 30 + ["other"] + ["la"] * 25))]
    found = {(p["doc_id"], p["earlier_id"]) for p in repeated_passages(spark.createDataFrame(rows, DOCS)).collect()}
    assert pairs | {(101, 100)} <= found
