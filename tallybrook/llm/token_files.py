"""Store a corpus as flat files of token ids that a training data loader can memory-map.

Each shard consists of three files: ``NAME.tokens`` holds the token ids as little-endian unsigned integers,
``NAME.offsets`` holds the 64-bit start offset of each document plus the final end offset, and ``NAME.arrow`` holds
the document ids. The ``manifest`` Parquet table lists each shard with its token id width and the number of tokens
and documents that precede it. It is written last and references only files from successful task attempts.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import feather, fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallybrook.llm.documents import select_keyed_texts
from tallybrook.llm.ragged import Ragged, lengths_to_offsets
from tallybrook.llm.runtime import Batches, slice_batches, map_batches, runs
from tallybrook.llm.tokenizing import ID_TYPE, library_encoder, load_tokenizer
from tallybrook.storage import HadoopDirectory

_OFFSET_TYPE = np.dtype("<u8")


def write_token_files(
    docs: DataFrame,
    directory: str,
    tokenizer_path: str,
    eos_id: int,
    shard_tokens: int = 1 << 26,
) -> None:
    """Write each document's token ids, followed by ``eos_id``, to a new ``directory`` in ascending ``doc_id`` order.

    Each range partition is encoded and streamed to its shards by one task; only the shard sizes are gathered, to
    compute the prefix sums. A null or empty text is written as just ``eos_id``. Null document ids sort first, rows
    with the same id are ordered by text hash, and duplicate rows are kept. Empty input produces an empty manifest.
    """
    target = HadoopDirectory(docs.sparkSession, directory)
    if target.names():
        raise FileExistsError(f"{directory} is not empty.")
    target.create()
    uri = target.uri()
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    id_bytes = (
        2
        if max(eos_id, *load_tokenizer(definition).get_vocab().values()) < 1 << 16
        else 4
    )

    def encode_batches(batches: Batches) -> Iterator[tuple[int, pa.Array, Ragged]]:
        token_count = 0
        for batch in slice_batches(batches):
            token_ids = (
                library_encoder(definition).encode(batch["text"]).ending_in(eos_id)
            )
            yield token_count // shard_tokens, batch["doc_id"], token_ids
            token_count += len(token_ids.values)

    def write_shards(batches: Batches) -> Batches:
        for shard_index, slices in groupby(encode_batches(batches), key=itemgetter(0)):
            name = f"{TaskContext.get().partitionId():08d}-{shard_index:08d}-{uuid.uuid4().hex[:12]}"
            doc_count, token_count = _write_shard(
                uri, name, (part[1:] for part in slices), id_bytes
            )
            yield pa.record_batch(
                {"shard": [name], "documents": [doc_count], "tokens": [token_count]}
            )

    sorted_docs = select_keyed_texts(docs).select("document.*", "text")
    sorted_docs = sorted_docs.repartitionByRange(
        "doc_id", "text_hash"
    ).sortWithinPartitions("doc_id", "text_hash")
    cumulative_window = Window.orderBy("shard")
    manifest = map_batches(
        sorted_docs, write_shards, "shard STRING, documents BIGINT, tokens BIGINT"
    ).withColumns(
        {
            "documents_before": F.sum("documents").over(cumulative_window)
            - F.col("documents"),
            "tokens_before": F.sum("tokens").over(cumulative_window) - F.col("tokens"),
            "id_bytes": F.lit(id_bytes),
        }
    )
    manifest.write.parquet(f"{target.path}/manifest")


def read_token_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` (little-endian uint32 values)."""
    source = HadoopDirectory(spark, directory)
    uri = source.uri()
    manifest = spark.read.parquet(f"{source.path}/manifest")

    def read_shards(batches: Batches) -> Batches:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            doc_ids, shard = open_shard(uri, entry["shard"], entry["id_bytes"])
            for start, end in runs(shard.offsets, 1 << 20):
                bounds = shard.offsets[start : end + 1]
                token_ids = Ragged(
                    shard.values[bounds[0] : bounds[-1]].astype(ID_TYPE),
                    bounds - bounds[0],
                )
                columns = [
                    doc_ids[start:end],
                    entry["tokens_before"] + bounds[:-1],
                    token_ids.lengths,
                    token_ids.to_binary(),
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    shards = manifest.repartition(max(1, manifest.count()))
    return map_batches(
        shards, read_shards, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
    )


def open_shard(directory: str, name: str, id_bytes: int) -> tuple[pa.Array, Ragged]:
    """Return a shard's document ids and token ids. Local files are memory-mapped; remote files are downloaded."""
    file_system, path = _resolve_file_system(directory)

    def read_file(suffix: str) -> pa.Buffer:
        with file_system.open_input_file(f"{path}/{name}.{suffix}") as file:
            return file.read_buffer()

    doc_ids = feather.read_table(pa.BufferReader(read_file("arrow")))[
        "doc_id"
    ].combine_chunks()
    offsets = np.frombuffer(read_file("offsets"), _OFFSET_TYPE).view("<i8")
    return doc_ids, Ragged(np.frombuffer(read_file("tokens"), f"<u{id_bytes}"), offsets)


def _write_shard(
    directory: str, name: str, slices: Iterable[tuple[pa.Array, Ragged]], id_bytes: int
) -> tuple[int, int]:
    file_system, path = _resolve_file_system(directory)
    doc_ids, lengths = [], []
    with file_system.open_output_stream(f"{path}/{name}.tokens") as file:
        for slice_doc_ids, token_ids in slices:
            file.write(token_ids.values.astype(f"<u{id_bytes}"))
            doc_ids += slice_doc_ids.to_pylist()
            lengths.append(token_ids.lengths)
    offsets = lengths_to_offsets(np.concatenate(lengths))
    with file_system.open_output_stream(f"{path}/{name}.offsets") as file:
        file.write(offsets.astype(_OFFSET_TYPE))
    with file_system.open_output_stream(f"{path}/{name}.arrow") as file:
        feather.write_feather(
            pa.table({"doc_id": pa.array(doc_ids, pa.int64())}),
            file,
            compression="uncompressed",
        )
    return len(doc_ids), int(offsets[-1])


def _resolve_file_system(directory: str) -> tuple[fs.FileSystem, str]:
    file_system, path = fs.FileSystem.from_uri(directory.replace("s3a://", "s3://", 1))
    return (
        fs.LocalFileSystem(use_mmap=True)
        if isinstance(file_system, fs.LocalFileSystem)
        else file_system
    ), path
