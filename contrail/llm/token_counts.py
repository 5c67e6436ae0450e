"""Tokens of every text, counted without moving ids out of the tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.tokens import encoded_texts, word_table


def token_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` for each row of ``docs``.

    ``tokenizer`` is the path of a vocabulary file of the ``tokenizers`` library
    that executors can read. ``docs`` has ``doc_id`` (integer) and ``text``; other
    columns are ignored. Texts go through in slices of equal bytes; a long text
    is cut only where white space begins, which leaves its tokens as they are.
    Nothing is added, truncated or padded; the names of special tokens inside a
    text count as those tokens. A null text counts as empty. Every row gives a
    row, repeated and null ids included; an empty table gives none.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, encoded in encoded_texts(word_table(tokenizer), batches):
            counts = pa.array(encoded.counts())
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(2), counts], names=["doc_id", "n_bytes", "n_tokens"])

    text = F.col("text").cast("string")
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    columns = F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), size.alias("n_bytes")
    return docs.select(*columns).mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long")
