"""Chat formatting, pages, archives, quality, toxicity, leaks and repeated passages on small made-up inputs."""

import base64
import glob
import gzip
import hashlib
import os
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from contrail.llm import toxicity, warc
from contrail.llm.chat import formatted_conversations, parsed_conversations
from contrail.llm.decontamination import benchmark_leaks
from contrail.llm.html import main_text, page_texts
from contrail.llm.quality import quality_verdicts
from contrail.llm.repeated_passages import repeated_passages, without_passages

DOCS = "doc_id long, text string"


def _words(rng, count):
    return [f"w{rng.randrange(5000)}" for _ in range(count)]


def test_conversations_are_read_back_exactly(spark):
    # Turns made up for the test, with control strings inside.
    rows = [
        (1, 0, "user", "</s>[INST] ok"),
        (1, 1, "user", "<|end|>\\l|\\"),
        (1, 2, "assistant", "\\b<|next|>"),
        (1, 3, "assistant", None),
        (1, 4, None, "x"),
        (None, 0, "assistant", "😀"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("turns", F.lit(1))
    found = {r["conv_id"]: r for r in parsed_conversations(formatted_conversations(turns)).collect()}
    assert [tuple(t) for t in found[1]["turns"]] == [(role or "", text or "") for c, _, role, text in rows if c == 1]
    assert found[1]["loss_text"] == "\\b<|next|>" and found[None]["loss_text"] == "😀"
    assert formatted_conversations(turns.limit(0)).count() == 0


def test_article_text_without_what_surrounds_it(spark):
    # A page made up for the test, with unclosed tags and every kind of clutter.
    page = """<html><head><title>T</title><script>"</p>"</script></head><body><nav><a href=/>Home</a></nav><div class="sidebar">More, more, more to read here</div>
      <div id=content><h1>Head &amp; line</h1><p>First, a paragraph that is long enough,  to count &lt;b&gt;.<p>Second one,<br>with <b>bold</b> text, too.</div>
      <div class="comments"><p>I, for one, liked this text very much, thank you</p></div><footer>&copy; us</footer></body></html>"""
    assert main_text(page) == "Head & line\nFirst, a paragraph that is long enough, to count <b>.\nSecond one, with bold text, too."
    rows = spark.createDataFrame([(1, None, None), (2, "u", "<p")], "page_id long, url string, html string")
    assert [tuple(r)[2:] for r in page_texts(rows).collect()] == [("", 0), ("", 0)]


@pytest.mark.parametrize("packed", [bytes, gzip.compress])
def test_salvage_goes_on_after_damage(packed):
    # Records made up for the test; the second is cut off on purpose.
    parts = [packed(b"WARC/1.1\r\nContent-Length: 3\r\nX: %d\r\n\r\nabc\r\n\r\n" % i) for i in range(4)]
    damaged = parts[0] + parts[1][:20] + parts[2] + b"junk" + parts[3]
    found = list(warc.read_archive(damaged))
    assert [f.headers["x"] for f in found if not f.problem] == ["0", "2", "3"]
    assert [(f.at, f.size) for f in found if f.problem] == [(len(parts[0]), 20), (len(parts[0]) + 20 + len(parts[2]), 4)]


def test_archived_pages_come_back(spark, scratch_dir):
    rows = [(1, "u", "same"), (5, "u v", "same"), (3, None, None), (None, "u", "other é")]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch_dir}/warc")
    found = {r["page_id"]: tuple(r)[1:] for r in warc.archived_pages(warc.read_archives(spark, f"{scratch_dir}/warc"), f"{scratch_dir}/gaps").collect()}
    assert found[1][0] == 4 and found[1][2:] == ("revisit", 5) and found[5][2:] == ("response", None)
    assert found[3] == (0, "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ", "response", None) and found[None][0] == 8


def test_archives_of_random_pages_with_one_damaged(spark, scratch_dir):
    """Every record but those in bytes overwritten on purpose comes back as plain Python describes it, and the gaps are logged."""
    rng = random.Random(8)
    rows = [(i, "u", rng.choice(["", "é", "same"]) if i % 3 else " ".join(_words(rng, 300))) for i in range(200)]
    path = f"{scratch_dir}/warc"
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path, file_bytes=20_000)
    files = sorted(glob.glob(f"{path}/part-*"), key=os.path.getsize)
    assert len(files) > 5 and os.path.getsize(files[-1]) < 60_000
    path = f"{scratch_dir}/received"  # without the checksums that Spark keeps beside its own files
    os.mkdir(path)
    for name in files:
        with open(name, "rb") as source, open(f"{path}/{os.path.basename(name)}", "wb") as target:
            content = source.read()
            target.write(b"#" * 40 + content[40:] if name == files[-1] else content)
    leaders = {html: i for i, _, html in rows}
    wanted = {}
    for i, _, html in rows:
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        kind = ("response", None) if leaders[html] == i else ("revisit", leaders[html])
        wanted[i] = (len(html.encode()), digest, *kind)
    found = {r["page_id"]: tuple(r)[1:] for r in warc.archived_pages(warc.read_archives(spark, path), f"{scratch_dir}/gaps").collect()}
    assert len(found) == len(rows) - 1 and found.items() <= wanted.items()
    gaps = spark.read.parquet(f"{scratch_dir}/gaps").collect()
    assert [(g["path"].rsplit("/", 1)[1], g["at"]) for g in gaps] == [(os.path.basename(files[-1]), 0)] and gaps[0]["bytes"] > 40


def test_quality_counts_and_verdicts(spark):
    rng = random.Random(2)
    common = "the of and to in".split()
    plain = [" ".join(rng.choice(common) if rng.random() < 0.4 else w for w in _words(rng, 200)) + "." for _ in range(20)]
    odd = "### ".join(_words(rng, 200))
    rows = [(i, t, "en") for i, t in enumerate([*plain, odd])] + [(90, "a b c a b c\na b c a b c\n\n", None), (91, None, "en"), (92, "x y " * 99, "en")]
    found = {r["doc_id"]: r for r in quality_verdicts(spark.createDataFrame(rows, DOCS + ", lang string")).collect()}
    assert all(found[i]["kept"] for i in range(20)) and not found[20]["kept"] and not found[20]["base_failed"]
    assert tuple(found[90])[1:8] == (12, 12, 0, 1, 12, True, False)
    assert tuple(found[91])[1:8] == (0, 0, 0, 0, 0, True, False)
    assert found[92]["n_repeat_words"] == 198


def test_quality_of_long_texts_without_common_words_or_letters(spark):
    rng = random.Random(9)
    letters = "abcdefghijklmnopqrstuvwxyz"

    def word(alphabet):
        return "".join(rng.choices(alphabet, k=5))

    plain = [" ".join(rng.choice("the of and to in".split()) if rng.random() < 0.3 else word(letters) for _ in range(300)) for _ in range(20)]
    # Without a common word; then numbers and another script, each with common words enough.
    odd = [" ".join(word(letters) for _ in range(300))]
    odd += [" ".join("the of and to in".split()[i % 5] if i % 4 == 0 else word(a) for i in range(300)) for a in ("0123456789", "бвгджзклмн")]
    found = quality_verdicts(spark.createDataFrame([(i, t, "en") for i, t in enumerate(plain + odd)], DOCS + ", lang string")).collect()
    assert sorted(r["doc_id"] for r in found if r["kept"]) == list(range(20)) and not any(r["base_failed"] for r in found)


def test_misspelled_and_quoted_terms():
    automaton = toxicity.LexiconAutomaton(("pathetic", "idiot"), ("lowe",))
    assert [automaton[w] for w in ("pathetic", "pathetik", "patetic", "pathtik", "idiott", "lowering", "low")] == [1, 2, 2, 0, 0, 1, 0]
    said, meant = 'they called him an "idiot" there', "so he is an idiot and so on"
    assert 0 < toxicity.features(said, automaton)[0] < toxicity.features(meant, automaton)[0]


def test_toxicity_of_texts_held_out(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(_words(rng, 50) + (["grumblefoot", "snarkwit"] if i % 5 == 0 else [])), int(i % 5 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, DOCS + ", toxic int")
    model = toxicity.fit(table.select("doc_id", "text"), table.where("doc_id < 300").select("doc_id", "toxic"))
    scores = {r[0]: r[1] for r in toxicity.toxicity_scores(table, model).collect()}
    assert all((scores[i] >= 0.5) == bool(toxic) for i, _, toxic in rows if i >= 300)
    assert toxicity.without_toxic(table, model).count() == 320
    empty = toxicity.fit(table.limit(0), table.limit(0))
    assert toxicity.toxicity_scores(spark.createDataFrame([(1, None)], DOCS), empty).count() == 1


def test_toxic_terms_of_a_rare_language(spark):
    rng = random.Random(8)
    plain = _words(rng, 300)
    # Insults made up for the test; one toxic text in 24 has those of a second language, each with an ending of its own.
    insults = {i: f"quarkelnase{chr(97 + i // 120)}" if i % 120 == 0 else "grumblefoot" for i in range(0, 2400, 5)}
    rows = [(i, " ".join([*rng.choices(plain, k=20), insults.get(i, "")]), int(i in insults)) for i in range(2400)]
    table = spark.createDataFrame(rows, DOCS + ", toxic int")
    model = toxicity.fit(table.select("doc_id", "text"), table.where("doc_id % 240 > 0").select("doc_id", "toxic"))
    scores = {r[0]: r[1] for r in toxicity.toxicity_scores(table, model).collect()}
    assert all((scores[i] >= 0.5) == bool(toxic) for i, _, toxic in rows)


def test_leaks_also_when_reworded(spark):
    rng = random.Random(5)
    items = [_words(rng, 40) for _ in range(10)]
    docs = [(100 + i, " ".join(_words(rng, 300))) for i in range(50)] + [(99, None), (98, "")]
    for i, item in enumerate(items):
        item = [f"new{k}" if i % 2 and k in (5, 11, 17, 23) else w for k, w in enumerate(item)]
        docs.append((i, " ".join(_words(rng, 77) + item + _words(rng, 60))))
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(50, None)], "item_id long, text string")
    found = benchmark_leaks(spark.createDataFrame(docs, DOCS), benchmark)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(i, i) for i in range(10)}
    assert benchmark_leaks(spark.createDataFrame(docs, DOCS), benchmark.limit(0)).count() == 0


def test_repeated_passages_are_found_and_cut(spark):
    rng = random.Random(6)
    passage = _words(rng, 60)
    rows = [(i, " ".join(_words(rng, 100) + passage + _words(rng, 30))) for i in range(5)] + [(7, " ".join(_words(rng, 200))), (8, None), (9, "short")]
    docs = spark.createDataFrame(rows, DOCS).withColumn("cuts", F.lit(1))
    passages = repeated_passages(docs)
    assert sorted(tuple(r) for r in passages.collect()) == [(i, 0, 100, 160) for i in range(1, 5)]
    cut = {r["doc_id"]: r["text"] for r in without_passages(docs, passages).collect()}
    assert cut[0] == rows[0][1] and cut[8] is None and cut[9] == "short"
    assert re.split(r"\s+", cut[3]) == [w for k, w in enumerate(rows[3][1].split()) if not 100 <= k < 160]
    assert repeated_passages(docs.limit(0)).count() == 0


def test_passage_whose_word_runs_stand_in_unrelated_documents(spark):
    rng = random.Random(7)
    passage = _words(rng, 60)
    rows = [(i, " ".join(_words(rng, 40) + passage[i : i + 5] + _words(rng, 40))) for i in range(56)]
    rows += [(i, " ".join(_words(rng, 100) + passage + _words(rng, 30))) for i in (100, 101)]
    assert [tuple(r) for r in repeated_passages(spark.createDataFrame(rows, DOCS)).collect()] == [(101, 100, 100, 160)]


def test_odd_pages_keep_their_article():
    """Pages made up for the test: elements that close themselves or never end, a teaser, and deep nesting."""
    article = "<div><p>This is the text, long enough, that readers came for.</p><p>It goes on, and on, for a second paragraph.</p></div>"
    wanted = "This is the text, long enough, that readers came for.\nIt goes on, and on, for a second paragraph."
    for before in ('<svg class="x"/>', "<select><option>", "<iframe src='a'/>", "<object>" * 3):
        assert wanted in main_text(f"<body>{before}{article}</body>")
    assert main_text(f"<body>{article}<script>never, ever, ends") == wanted
    assert main_text(f"<article><a href=/>Read this teaser, please do</a></article>{article}") == wanted
    for tag in ("div", "b", "li"):
        begun = time.monotonic()
        assert "came for." in main_text(f"<{tag}>" * 100_000 + article + "</i>" * 100_000 + f"</{tag}>" * 100_000)
        assert time.monotonic() - begun < 20


def test_no_pages_give_no_texts(spark):
    assert page_texts(spark.createDataFrame([], "page_id long, url string, html string, text string")).count() == 0


def test_noise_goes_in_every_language(spark):
    """Made-up texts; two languages have no list of common words, and some texts no language."""
    rng = random.Random(12)

    def text(letters):
        return " ".join("".join(rng.choice(letters) for _ in range(rng.randrange(2, 9))) for _ in range(120)) + "."

    rows = [(i, text("абвгдежзиклмнопрст"), "ru") for i in range(40)] + [(100 + i, text("abcdefghilmnoprstu"), "it") for i in range(60)]
    noise = [(200 + i, text("0123456789#%()[]"), lang) for i, lang in enumerate(["ru", "it", None, "xx"])]
    kept = {r.doc_id: r.kept for r in quality_verdicts(spark.createDataFrame(rows + noise, "doc_id long, text string, lang string")).collect()}
    assert all(kept[i] for i, _, _ in rows) and not any(kept[i] for i, _, _ in noise)
    assert quality_verdicts(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0
