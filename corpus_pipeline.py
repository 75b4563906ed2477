"""Pipeline that turns raw documents into packed training sequences.

Quality filtering runs first to reduce the input to later stages. Deduplication runs before PII masking, because
duplicates would skew the co-occurrence counts, and because masking would make distinct texts look alike.

Stages depend only on ``doc_id`` and the full ``text``. A null text is treated as empty, a null id sorts first, and rows
that share an id are distinguished by their text. Identical rows are duplicates: the two dedup stages keep one, and the
other stages process them identically. All other columns, regardless of name or value, pass through every stage except
the last. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybrook.llm.digest_index import DigestIndex
from tallybrook.llm.jaccard_join import ChosenPathJoin
from tallybrook.llm.packing import split_into_pieces, pack_pieces
from tallybrook.llm.quality import QualityClassifier
from tallybrook.llm.queries import (
    BYTE_TOKENIZER,
    MIN_QUALITY,
    PACKED_END_ID,
    SEQUENCE_TOKENS,
    read,
)
from tallybrook.llm.runtime import RESULTS_WORKSPACE, workspace
from tallybrook.llm.sanitising import Sanitiser
from tallybrook.llm.tokenizing import resolve_tokenizer_path
from tallybrook.storage import new_scratch_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on the ``labels`` table. Without labels, all rows are kept."""
    return QualityClassifier.fit(docs, read(spark, sf_dir, "labels")).accepted(
        docs, MIN_QUALITY
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id. Null and empty texts are equal."""
    return DigestIndex(spark, new_scratch_path(spark, "digests")).new_documents(
        docs, batch="corpus"
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts without words are always kept."""
    return ChosenPathJoin().representatives(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask identifiers and the words that reveal them, and recompute ``n_chars`` if present. No rows are dropped."""
    masked_df = Sanitiser().apply(docs)
    return (
        masked_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else masked_df
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's pieces with their token ids and sequence positions. Null text yields only the end id."""
    pieces_df = split_into_pieces(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER), PACKED_END_ID, SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")), SEQUENCE_TOKENS
    ).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("pii", mask_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to shared storage."""
    docs = read(spark, sf_dir)
    with workspace(spark, "pipeline") as scratch:
        for _, stage in STAGES[:-1]:
            docs = scratch.table(stage(spark, docs, sf_dir))
        _, last_stage = STAGES[-1]
        return RESULTS_WORKSPACE.table(last_stage(spark, docs, sf_dir))
