"""Queries that run each operator with production settings on a full table in a data directory.

Large outputs are reported as digests, which is enough to audit a run or compare two runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybrook.llm.bpe import BpeCodec
from tallybrook.llm.digest_index import DigestIndex
from tallybrook.llm.identifiers import IDENTIFIER_TYPES, format_spans
from tallybrook.llm.jaccard_join import ChosenPathJoin
from tallybrook.llm.language import LanguageIdentifier
from tallybrook.llm.line_dedup import LineDedup
from tallybrook.llm.neighbours import ProjectedSearch
from tallybrook.llm.packing import split_into_pieces, pack_pieces
from tallybrook.llm.quality import QualityClassifier
from tallybrook.llm.sanitising import Sanitiser
from tallybrook.llm.token_files import read_token_files, write_token_files
from tallybrook.llm.tokenizing import resolve_tokenizer_path
from tallybrook.sources.tables import table_path
from tallybrook.storage import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 1024
PACKED_END_ID = 2
FILE_END_ID = 0
MIN_QUALITY = 0.3
QUERY_STRIDE = 50


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    pieces = split_into_pieces(
        read(spark, data_dir),
        resolve_tokenizer_path(BYTE_TOKENIZER),
        PACKED_END_ID,
        SEQUENCE_TOKENS,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding among all embeddings."""
    vectors = read(spark, data_dir, "embeddings")
    return ProjectedSearch(k=5).search(
        vectors, vectors.where(F.col("vec_id") % QUERY_STRIDE == 0)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` fold (one of four) from training."""
    docs = read(spark, data_dir)
    held_out = _in_fold(2, folds=4)
    languages = LanguageIdentifier.fit(docs.where(~held_out)).identify(docs)
    return languages.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read(spark, data_dir)
    encoded = BpeCodec.compile(docs, resolve_tokenizer_path(WORD_TOKENIZER)).encode(
        docs, and_decode=True
    )
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (five-word shingles, Jaccard threshold 0.8)."""
    return ChosenPathJoin().classes(read(spark, data_dir))


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line, and report the removed line numbers."""
    return LineDedup().apply(read(spark, data_dir).select("doc_id", "text"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts by kind, a digest of their spans, and all spans to be masked."""

    def count_identifiers(kind: str) -> Column:
        return (
            F.size(F.filter("identifiers", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    detections = Sanitiser().find(read(spark, data_dir))
    return detections.select(
        "doc_id",
        *[
            count_identifiers(identifier_type.name)
            for identifier_type in IDENTIFIER_TYPES
        ],
        F.sha2(format_spans(F.col("identifiers")), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to token files, then read each document back and checksum its token ids."""
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        read(spark, data_dir),
        output_dir,
        resolve_tokenizer_path(BYTE_TOKENIZER),
        FILE_END_ID,
    )
    return (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, excluding the labels of the ``held_out`` fold (one of five) from training."""
    docs = read(spark, data_dir)
    held_out = _in_fold(0, folds=5)
    scores = QualityClassifier.fit(
        docs, read(spark, data_dir, "labels").where(~held_out)
    ).score(docs)
    predicted = (F.col("score") >= MIN_QUALITY).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the corpus into a new digest index and return the canonical document for each text."""
    return DigestIndex(spark, new_scratch_path(spark, "digests")).admit(
        read(spark, data_dir), batch="corpus"
    )


def _in_fold(fold: int, folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)
