"""Quality rules: how far a text's characters and common words are from its language.

Everything here is DataFrame expressions. Arrays of a document stay in its row,
so no words are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.storage import stored

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"

# Common words by language.
COMMON_WORDS = {
    "en": "the of and to in is was that for it with as on be at by this from or are an not have which".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an".split(),
    "fr": "de la le et les des en un une du que est pour qui dans par plus sur au ce il se pas avec".split(),
    "es": "de la que el en y los se del las un por con una su para es al lo como más no o".split(),
}

# Character classes by their members. Symbols make another class, and all characters of no class, the small Latin letters, the last.
CHARACTER_CLASSES = {"space": " ", "line": "\n", "stop": ".,"}
# Classes too large to list, as patterns for what is left without a-z and spaces.
_LATIN = r"\x{0}-\x{36F}\x{1E00}-\x{1EFF}"
CHARACTER_PATTERNS = {
    "capital": rf"[\p{{Lu}}&&[{_LATIN}]]",
    "digit": r"\p{N}",
    "other script": rf"[\p{{L}}\p{{M}}&&[^{_LATIN}]]",
    "punctuation": rf"[^\p{{L}}\p{{M}}\p{{N}} \n.,{SYMBOLS.replace('&', chr(92) + '&')}]",
}

# A text with fewer words fails.
LEAST_WORDS = 50
# A language needs so many texts for histograms of its own; the rest are compared with those of all texts, as are
# languages beyond the most frequent ones.
LEAST_TEXTS, MOST_LANGUAGES = 20, 1000
# The greatest Jensen-Shannon distance (0 to 1) from the language's own histogram of characters.
MOST_CHARACTER_DISTANCE = 0.25
# The greatest distance from the language's common words, as a share of the distance that a text without
# any has. Chance moves the shares of a short text more, by one over the root of its words.
MOST_WORD_SHARE, CHANCE_SHARE, MOST_SHARE = 0.6, 3.0, 0.98


def _count_of(text: Column, characters: str) -> Column:
    """How often the ASCII ``characters`` occur in a text; plain replacement is far faster than a pattern."""
    return sum((F.octet_length(text) - F.octet_length(F.replace(text, F.lit(c), F.lit(""))) for c in characters), F.lit(0)).cast("long")


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with counts of words, symbols and repeats, as columns.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with
    a word that equal an earlier line) and ``n_repeat_words`` (words that lie in
    a three-word window found twice or more in the text). ``words`` holds the
    words themselves. A null text has none.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.trim(line, F.lit(SPACES)) != "")
    docs = docs.withColumn("words", F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")).withColumn("lines", lines)
    docs = docs.withColumn("n_words", F.size("words").cast("long"))
    words = F.col("words")
    windows = F.transform(
        F.when(F.size(words) >= 3, F.sequence(F.lit(0), F.size(words) - 3)).otherwise(F.array().cast("array<int>")),
        lambda i: F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i")),
    )
    docs = docs.withColumn("windows", F.sort_array(windows))
    # Equal windows are neighbours once sorted.
    sorted_windows = F.col("windows")
    docs = docs.withColumn(
        "repeats",
        F.sort_array(
            F.transform(
                F.filter(
                    sorted_windows,
                    lambda w, k: (w["h"] == F.get(sorted_windows, k + 1)["h"]) | ((k > 0) & (w["h"] == F.get(sorted_windows, F.greatest(k - 1, F.lit(0)))["h"])),
                ),
                lambda w: w["i"],
            )
        ),
    )
    repeats = F.col("repeats")
    covered = F.aggregate(
        F.transform(repeats, lambda at, k: F.coalesce(F.least(F.get(repeats, k + 1) - at, F.lit(3)), F.lit(3)).cast("long")),
        F.lit(0).cast("long"),
        lambda total, n: total + n,
    )
    return (
        docs.withColumn("word_chars", F.length(text) - _count_of(text, SPACES))
        .withColumn("n_symbols", _count_of(text, SYMBOLS))
        .withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"))
        .withColumn("n_repeat_words", covered)
        .drop("lines", "windows", "repeats")
    )


def _only(words: str, names: list[str]) -> Column:
    return F.filter(words, lambda w: w.isin(names))


def with_histograms(docs: DataFrame) -> DataFrame:
    """Add ``characters`` and ``common``: counts by character class, and by common word of the text's ``lang``.

    The last count is of all other characters or words. ``common`` is null where
    the language has no list of common words.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    counts = [_count_of(text, members).cast("double") for members in CHARACTER_CLASSES.values()] + [F.col("n_symbols").cast("double")]
    docs = docs.withColumn("rest", F.regexp_replace(text, "[a-z ]+", ""))
    counts += [(F.length("rest") - F.length(F.regexp_replace("rest", f"{pattern}+", ""))).cast("double") for pattern in CHARACTER_PATTERNS.values()]
    docs = docs.withColumn("classes", F.array(*counts))
    other = F.length(text) - F.aggregate("classes", F.lit(0.0), lambda total, n: total + n)
    found = common = F.lit(None)
    for lang, names in COMMON_WORDS.items():
        found = F.when(F.col("lang") == lang, _only("words", names)).otherwise(found)
        common = F.when(F.col("lang") == lang, F.array(*map(F.lit, names))).otherwise(common)
    docs = docs.withColumn("characters", F.concat("classes", F.array(other))).withColumn("found", found).withColumn("names", common)
    each = F.transform("names", lambda name: F.size(F.filter("found", lambda w: w == name)).cast("double"))
    docs = docs.withColumn("common", F.concat(each, F.array((F.size("words") - F.size("found")).cast("double"))))
    return docs.drop("rest", "classes", "found", "names")


def jensen_shannon(left: Column, right: Column) -> Column:
    """The Jensen-Shannon distance, 0 to 1, of two distributions of equal length."""

    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(left, right, lambda p, q: (part(p, q) + part(q, p)) / 2)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda total, x: total + x), F.lit(0.0)))


def _shares(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0.0), lambda total, n: total + n)
    return F.when(total > 0, F.transform(counts, lambda n: n / total))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept)`` a row.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; other columns are ignored.
    ``base_failed`` marks a text with fewer than ``LEAST_WORDS`` words or with
    over half of them in repeated windows. The others make up the reference
    histograms of their language, and are kept when their own are near, of
    characters and of common words; a long text without common words is not. Of
    a language without a list of common words, only the characters count. A text
    without a language, or of a rare one, is compared with all texts. A null text has no words. Repeated rows are judged each for
    itself; an empty table gives an empty result.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    judged = with_histograms(measured(docs.select("doc_id", "text", "lang"))).select(
        "doc_id", "lang", *counts, _shares(F.col("characters")).alias("characters"), _shares(F.col("common")).alias("common")
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = stored(judged.withColumn("base_failed", failed), "measures")

    def mean(column: str, size: int) -> Column:
        return F.array(*[F.avg(F.get(column, F.lit(i))) for i in range(size)]).alias(f"usual_{column}")

    words = len(next(iter(COMMON_WORDS.values()))) + 1
    size = len(CHARACTER_CLASSES) + len(CHARACTER_PATTERNS) + 2
    sound = judged.where(~F.col("base_failed"))
    usual = (
        sound.where(F.col("lang").isNotNull())
        .groupBy("lang")
        .agg(mean("characters", size), mean("common", words), F.count("*").alias("texts"))
        .where(F.col("texts") >= LEAST_TEXTS)
        .orderBy(F.desc("texts"), "lang")
        .limit(MOST_LANGUAGES)
        .drop("texts")
    )
    overall = F.lit(sound.agg(mean("characters", size)).first()[0]).cast("array<double>")
    without = F.array(*[F.lit(0.0)] * (words - 1), F.lit(1.0))
    usual = usual.withColumn("without_common", jensen_shannon(without, F.col("usual_common")))
    # MOST_LANGUAGES rows at most.
    judged = judged.join(F.broadcast(usual), "lang", "left")
    characters = jensen_shannon(F.col("characters"), F.coalesce("usual_characters", overall))
    common = jensen_shannon(F.col("common"), F.col("usual_common"))
    most = F.col("without_common") * F.least(F.lit(MOST_SHARE), MOST_WORD_SHARE + CHANCE_SHARE / F.sqrt("n_words"))
    return judged.withColumn("character_distance", characters).withColumn("word_distance", common).select(
        "doc_id",
        *counts,
        "base_failed",
        (
            ~F.col("base_failed")
            & (F.coalesce("character_distance", F.lit(0.0)) <= MOST_CHARACTER_DISTANCE)
            & F.coalesce(F.col("word_distance") <= most, F.lit(True))
        ).alias("kept"),
        "character_distance",
        "word_distance",
    )
