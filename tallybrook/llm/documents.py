"""Shared helpers for reading document text, building document keys and joining operator results back to documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybrook.llm.bloom import BloomFilter
from tallybrook.llm.ragged import Ragged, lengths_to_offsets
from tallybrook.llm.runtime import RESULTS_WORKSPACE
from tallybrook.operators.lookup import LookupTable
from tallybrook.session import get_size_conf_bytes


def clean_text(column: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), clean_text().alias("text")
    )


def with_document_key(docs: DataFrame) -> DataFrame:
    """Return a ``document`` key and the original columns, nested in a ``row`` struct to avoid name collisions.

    The key combines the id with a hash of the text. It distinguishes rows with null or duplicate ids,
    and sorts by id, nulls first.
    """
    # Match the type the key has after materialization, so joins need no cast and can reuse an existing partitioning.
    document_key = F.struct("doc_id", F.xxhash64(clean_text())).cast(
        "struct<doc_id: bigint, text_hash: bigint>"
    )
    return docs.select(document_key.alias("document"), F.struct("*").alias("row"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    return with_document_key(docs).select(
        "document", clean_text("row.text").alias("text")
    )


def with_facts(df: DataFrame, lookup: LookupTable, how: str = "inner") -> DataFrame:
    """Join ``df`` to a ``lookup`` with one small row per ``document``. Avoids a sort and, if possible, a shuffle."""
    return df.join(
        lookup.table.hint("broadcast" if lookup.is_small else "shuffle_hash"),
        "document",
        how,
    )


def filter_kept_documents(docs: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all columns, for each ``document`` marked ``kept`` in any of its decisions.

    ``decisions_df`` must have one row per input row. It is used to detect duplicate rows, so the texts are sorted only
    if duplicates exist. When a shuffle is needed, a Bloom filter lets rows that are neither dropped nor duplicated
    bypass it, unless broadcast joins are disabled.
    """
    status_df = decisions_df.groupBy("document").agg(
        F.bool_or("kept").alias("stays"), F.count("*").alias("copies")
    )
    affected_keys_df = RESULTS_WORKSPACE.table(
        status_df.where("copies > 1 OR NOT stays")
    )
    dropped_keys = LookupTable.of(
        affected_keys_df.where("NOT stays").select("document")
    )
    has_duplicates = not affected_keys_df.where("stays").isEmpty()

    def deduplicate_and_filter(df: DataFrame) -> DataFrame:
        return with_facts(
            df.dropDuplicates(["document"]) if has_duplicates else df,
            dropped_keys,
            "left_anti",
        ).select("row.*")

    broadcast_enabled = (
        get_size_conf_bytes(
            docs.sparkSession, "spark.sql.autoBroadcastJoinThreshold", "10m"
        )
        > 0
    )
    if not broadcast_enabled or (dropped_keys.is_small and not has_duplicates):
        return deduplicate_and_filter(with_document_key(docs))
    candidates_df, unaffected_df = BloomFilter.of(
        affected_keys_df, F.col("document.doc_id")
    ).split(with_document_key(docs), F.col("row.doc_id"))
    return unaffected_df.select("row.*").union(deduplicate_and_filter(candidates_df))


def split_words(strings: pa.Array) -> tuple[Ragged, pa.Array]:
    """Split each string on whitespace and return the dictionary-encoded words as (indices, dictionary)."""
    tokens = pc.utf8_split_whitespace(strings)
    encoded = pc.dictionary_encode(tokens.flatten())
    word_ids = Ragged(
        encoded.indices.to_numpy().astype(np.int64),
        lengths_to_offsets(tokens.value_lengths().to_numpy()),
    )
    return (
        word_ids.where(word_ids.values != pc.index(encoded.dictionary, "").as_py()),
        encoded.dictionary,
    )
