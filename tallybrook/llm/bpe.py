"""Byte-pair encoding and decoding, with the corpus's frequent words precompiled into a transducer.

The tokenizer file provides the vocabulary, merges, normalizer and pre-tokenizer. Frequent words are looked up in the
lexicon and all others fall back to pairwise merging, so the lexicon affects only performance, never the token ids.
"""

from __future__ import annotations

import heapq
import json
import re
import uuid
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybrook.llm.documents import texts
from tallybrook.llm.ragged import Ragged, lengths_to_offsets
from tallybrook.llm.runtime import Batches, slice_batches, map_batches, workspace
from tallybrook.llm.tokenizing import (
    ID_TYPE,
    ChunkEncoder,
    split_into_chunks,
    supports_chunking,
    load_tokenizer,
)
from tallybrook.llm.transducer import MAX_WORD_BYTES, Transducer, compile_transducer
from tallybrook.storage import HadoopDirectory, shared_root

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


class Vocabulary:
    """Vocabulary, merge rules and text processing rules parsed from a BPE tokenizer's JSON definition."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        model = config["model"]
        added_tokens = config["added_tokens"]
        unsupported = [
            option for option in _UNSUPPORTED_MODEL_OPTIONS if model.get(option)
        ]
        unsupported += [
            option
            for option in _UNSUPPORTED_TOKEN_OPTIONS
            if any(token[option] for token in added_tokens)
        ]
        if model["type"] != "BPE" or unsupported:
            raise ValueError(
                f"Only plain BPE is supported, not {model['type']} with {unsupported}."
            )
        self.may_cut = supports_chunking(config)
        self._ids = vocab = model["vocab"]
        self._word_end = model.get("end_of_word_suffix") or ""
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = {
            (vocab[left], vocab[right]): (rank, vocab[left + right])
            for rank, (left, right) in enumerate(pairs)
        }
        self._special = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        id_to_token = {
            token_id: token for token, token_id in (vocab | self._special).items()
        }
        self._tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)],
            pa.large_string(),
        )
        tokenizer = load_tokenizer(
            json.dumps(
                config
                | {"model": model | {"vocab": {}, "merges": []}, "added_tokens": []}
            )
        )
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._decoder = tokenizer.decoder

    def split(self, text: str) -> list[str | int]:
        """Normalize and pre-tokenize ``text`` into words, replacing each special token with its id."""
        words: list[str | int] = []
        for part in self._special_pattern.split(text):
            if part in self._special:
                words.append(self._special[part])
            elif part := (
                self._normalizer.normalize_str(part) if self._normalizer else part
            ):
                words += (
                    [word for word, _ in self._splitter.pre_tokenize_str(part)]
                    if self._splitter
                    else [part]
                )
        return words

    def merge(self, word: str) -> list[int]:
        """Apply BPE merges to ``word`` in O(n log n), lowest rank first and leftmost first on ties."""
        characters = [*word[:-1], word[-1] + self._word_end]
        symbols = [
            None,
            *(self._ids[symbol] for symbol in characters if symbol in self._ids),
            None,
        ]
        prev_index = list(range(-1, len(symbols)))
        next_index = list(range(1, len(symbols) + 1))
        get_rule = self._merges.get
        heap = sorted(
            (rule, left)
            for left, pair in enumerate(pairwise(symbols))
            if (rule := get_rule(pair))
        )
        while heap:
            rule, left = heapq.heappop(heap)
            right = next_index[left]
            if rule is get_rule((symbols[left], symbols[right])):
                symbols[left], symbols[right] = rule[1], None
                next_index[left] = next_index[right]
                prev_index[next_index[left]] = left
                for start in (prev_index[left], left):
                    if rule := get_rule((symbols[start], symbols[next_index[start]])):
                        heapq.heappush(heap, (rule, start))
        return [symbol for symbol in symbols if symbol is not None]

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each row of token ids to text, skipping out-of-vocabulary ids."""
        ids = ids.where(ids.values < len(self._tokens))
        tokens = pa.LargeListArray.from_arrays(
            ids.offsets, self._tokens.take(ids.values).fill_null("")
        )
        if self._decoder:
            return pa.array(
                [self._decoder.decode(row) for row in tokens.to_pylist()], pa.string()
            )
        return pc.binary_join(tokens, pa.scalar(" ", pa.large_string())).cast(
            pa.string()
        )


@dataclass(frozen=True)
class BpeCodec:
    """BPE codec that matches the tokenizers library when it adds no special tokens, truncation or padding.

    Token ids are serialized as little-endian unsigned 32-bit integers. Rows are processed independently, including
    duplicate rows and rows that share an id. A null text is treated as empty, and an empty text produces no token ids.
    """

    definition: str
    lexicon_file: str

    @classmethod
    def compile(
        cls, docs: DataFrame, tokenizer_path: str, lexicon_size: int = 100_000
    ) -> BpeCodec:
        """Build a lexicon of up to ``lexicon_size`` frequent words from all ``docs`` and distribute it to executors."""
        spark = docs.sparkSession
        definition = Path(tokenizer_path).read_text(encoding="utf-8")
        vocabulary = _load_vocabulary(definition)
        parts = (
            part
            for chunk in _get_frequent_chunks(docs, lexicon_size)
            for part in vocabulary.split(chunk)
        )
        words = dict.fromkeys(
            part
            for part in parts
            if isinstance(part, str) and len(part.encode()) <= MAX_WORD_BYTES
        )
        lexicon = compile_transducer(
            {word: vocabulary.merge(word) for word in list(words)[:lexicon_size]}
        )
        file_name = f"lexicon-{uuid.uuid4().hex}.bin"
        spark.sparkContext.addFile(
            HadoopDirectory(spark, shared_root(spark)).write(file_name, lexicon)
        )
        return cls(definition, file_name)

    def encode(self, docs: DataFrame, and_decode: bool = False) -> DataFrame:
        """Encode ``docs`` to ``doc_id`` and ``ids``. ``and_decode`` adds a ``decoded`` column in the same pass."""

        def encode_batches(batches: Batches) -> Batches:
            for batch in slice_batches(batches, size=1 << 21):
                ids = _build_encoder(self).encode(batch["text"])
                decoded = (
                    {"decoded": _load_vocabulary(self.definition).decode(ids)}
                    if and_decode
                    else {}
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "ids": ids.to_binary(), **decoded}
                )

        return map_batches(
            texts(docs),
            encode_batches,
            "doc_id BIGINT, ids BINARY" + (", decoded STRING" if and_decode else ""),
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode ``ids`` to ``text``, keeping ``doc_id``. Special tokens are included, and null ``ids`` are empty."""

        def decode_batches(batches: Batches) -> Batches:
            for batch in slice_batches(batches, "ids"):
                text = _load_vocabulary(self.definition).decode(
                    Ragged.of_binary(batch["ids"], ID_TYPE)
                )
                yield pa.record_batch({"doc_id": batch["doc_id"], "text": text})

        return map_batches(
            encoded_df.select(F.col("doc_id").cast("long"), "ids"),
            decode_batches,
            "doc_id BIGINT, text STRING",
        )


def _get_frequent_chunks(docs: DataFrame, limit: int) -> list[str]:
    """Return the top ``limit`` word-sized chunks that occur at least twice, in descending order of frequency."""

    def count_chunks(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            counts = pa.record_batch(
                pc.value_counts(split_into_chunks(batch["text"])[0]).flatten(),
                ["chunk", "uses"],
            )
            yield counts.filter(
                pc.less_equal(pc.binary_length(counts["chunk"]), MAX_WORD_BYTES)
            )

    partial_counts_df = map_batches(
        texts(docs).select("text"), count_chunks, "chunk STRING, uses BIGINT"
    )
    with workspace(docs.sparkSession, "lexicon") as scratch:
        totals_df = scratch.table(
            partial_counts_df.groupBy("chunk")
            .agg(F.sum("uses").alias("uses"))
            .where("uses > 1")
        )
        # Compute the frequency threshold first, so that partitions do not each send a full top-k list to one node.
        histogram = (
            totals_df.groupBy("uses")
            .count()
            .orderBy(F.desc("uses"))
            .limit(limit)
            .toArrow()
        )
        cutoff_index = np.searchsorted(np.cumsum(histogram["count"].to_numpy()), limit)
        min_frequency = (
            histogram["uses"][cutoff_index].as_py()
            if cutoff_index < len(histogram)
            else 0
        )
        frequent_df = (
            totals_df.where(F.col("uses") >= min_frequency)
            .orderBy(F.desc("uses"), "chunk")
            .limit(limit)
        )
        return frequent_df.toArrow()["chunk"].to_pylist()


@lru_cache(maxsize=1)
def _load_vocabulary(definition: str) -> Vocabulary:
    return Vocabulary(definition)


@lru_cache(maxsize=1)
def _build_encoder(codec: BpeCodec) -> ChunkEncoder:
    vocabulary = _load_vocabulary(codec.definition)
    lexicon = Transducer(SparkFiles.get(codec.lexicon_file))

    def encode_chunks(chunks: list[str]) -> Ragged:
        parts_per_chunk = [vocabulary.split(chunk) for chunk in chunks]
        parts = [part for chunk_parts in parts_per_chunk for part in chunk_parts]
        words = pa.array(
            [part if isinstance(part, str) else None for part in parts],
            pa.large_string(),
        )
        in_lexicon, lexicon_ids = lexicon.look_up(Ragged.of_binary(words))
        missing_parts = (
            parts[position] for position in np.flatnonzero(~in_lexicon).tolist()
        )
        fallback_ids = [
            vocabulary.merge(part) if isinstance(part, str) else [part]
            for part in missing_parts
        ]
        row_indices = np.where(
            in_lexicon, np.arange(len(parts)), len(parts) + np.cumsum(~in_lexicon) - 1
        )
        ids = lexicon_ids.followed_by(Ragged.of_lists(fallback_ids, ID_TYPE)).take(
            row_indices
        )
        return ids.grouped(
            lengths_to_offsets([len(chunk_parts) for chunk_parts in parts_per_chunk])
        )

    return ChunkEncoder(encode_chunks, vocabulary.may_cut)
