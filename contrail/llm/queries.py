"""Corpus jobs over a folder of raw tables, each ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import toxicity
from contrail.llm.bpe import encoding_digests
from contrail.llm.chat import formatted_conversations, parsed_conversations
from contrail.llm.decontamination import benchmark_leaks
from contrail.llm.html import page_texts
from contrail.llm.near_duplicates import near_duplicate_classes
from contrail.llm.packing import pack_documents
from contrail.llm.quality import quality_verdicts
from contrail.llm.repeated_passages import repeated_passages
from contrail.llm.token_counts import token_counts
from contrail.llm.tokens import tokenizer_path
from contrail.llm.warc import archived_pages, read_archives, write_archives
from contrail.llm.whitening import complete_vectors, fit_whitening, identity_error, whitened_vectors
from contrail.session import run_folder


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's near-duplicate class over two-word shingles, and whether it leads the class."""
    return near_duplicate_classes(_table(spark, data_dir, "documents"), width=2, percent=80)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of padded 4096-token training sequences."""
    return pack_documents(_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"), end_id=2, capacity=4096)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's size in bytes and tokens, and whether it exceeds a context of 1024 tokens."""
    counts = token_counts(_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)


def document_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's token count, with digests of its ids and of the text they decode to."""
    return encoding_digests(_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's word, line and symbol counts, and whether the quality rules keep it."""
    return quality_verdicts(_table(spark, data_dir, "documents"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_texts(_table(spark, data_dir, "pages"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Counts and digests of conversations as read back from their formatted text and loss spans."""
    read_back = parsed_conversations(formatted_conversations(turns))
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return read_back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


COMPONENT_SCHEMA = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)


def whitened_components(embeddings: DataFrame, components: int = 16) -> DataFrame:
    """The first whitened components of every complete vector, one a row, beside figures of the whole fit.

    ``embeddings`` has ``vec_id`` and ``embedding``, of whole numbers. ``n`` counts
    the distinct vectors. ``deviation`` is the squared distance from their mean,
    times n squared; it is exact, and null where it is too large for a long.
    ``explained`` is the component's share of the variance, and
    ``identity_error`` tells how far the whitened covariance is from the
    identity. Without a complete vector, or any variance, there are no rows.
    """
    vectors = complete_vectors(embeddings)
    model, distinct = fit_whitening(vectors)
    if model is None or not len(model.variances):
        return embeddings.sparkSession.createDataFrame([], COMPONENT_SCHEMA)
    n = F.lit(model.count).cast("long")
    sums = F.array(*[F.lit(model.count * int(o) + int(s)).cast("long") for o, s in zip(model.origin, model.sums)])
    differences = F.zip_with("embedding", sums, lambda x, s: F.try_subtract(F.try_multiply(n, x.cast("long")), s))
    deviation = F.aggregate(differences, F.lit(0).cast("long"), lambda total, y: F.try_add(total, F.try_multiply(y, y)))
    explained = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances[:components]])
    rows = whitened_vectors(vectors, model).select(
        "vec_id", deviation.alias("deviation"), F.posexplode(F.slice("whitened", 1, components)).alias("place", "whitened")
    )
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(identity_error(distinct, model, components)).alias("identity_error"),
    )


def page_archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every web page, read the archives back and describe each record found; damage is logged in a table."""
    path = run_folder(spark, "page-archives")
    write_archives(_table(spark, data_dir, "pages"), path)
    return archived_pages(read_archives(spark, path), run_folder(spark, "archive-gaps"))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training: one in five by a checksum of its id."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity, by a model that never saw the labels of the held-out fifth."""
    docs = _table(spark, data_dir, "documents")
    model = toxicity.fit(docs, _table(spark, data_dir, "labels").where(~held_out(F.col("doc_id"))))
    return toxicity.toxicity_scores(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, also when paraphrased, with the item."""
    return benchmark_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def repeated_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of fifty words or more that an earlier document has too."""
    return repeated_passages(_table(spark, data_dir, "documents"))
