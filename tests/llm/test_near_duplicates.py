"""Near-duplicate classes against a comparison of all pairs."""

import random
import re

from contrail.llm.near_duplicates import near_duplicate_classes


def _shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def _classes(rows, width, percent):
    sets = {i: _shingles(t, width) for i, t in rows}
    leader = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if sets[a] and sets[b] and 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared) and leader[a] < leader[b]:
                    leader[b], changed = leader[a], True
    return {i: (len(sets[i]), leader[i], leader[i] == i) for i in sets}


def test_classes_equal_those_of_all_pairs(spark):
    rng = random.Random(4)
    base = [f"w{rng.randrange(400)}" for _ in range(60)]
    rows = [(0, None), (1, ""), (2, " \n"), (3, "one"), (4, "ONE"), (5, "one two"), (6, "x " * 3000)]
    for i in range(10, 90):  # chains of near copies: each changes one more word
        base[rng.randrange(60)] = f"w{rng.randrange(400)}"
        rows.append((i, " ".join(base)))
    rows += [(100, rows[20][1]), (101, rows[20][1].upper())]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS component_id", "1 AS id")
    for width in (2, 5):
        found = {r[0]: tuple(r[1:4]) for r in near_duplicate_classes(docs, width, 80).collect()}
        assert found == _classes(rows, width, 80)


def test_repeated_and_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b c"), (2, None)], "doc_id long, text string")
    assert sorted(tuple(r) for r in near_duplicate_classes(docs).collect()) == [(1, 1, 1, True), (2, 0, 2, True)]
    assert near_duplicate_classes(docs.limit(0)).count() == 0
