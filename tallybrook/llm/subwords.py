"""A text classifier that averages learned embeddings of hashed words and character n-grams (Joulin et al., 2017).

It is trained with stochastic gradient descent on a bounded sample and applied to full texts on the executors.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybrook.llm.documents import split_words, texts
from tallybrook.llm.ragged import Ragged, lengths_to_offsets, ranges, to_string_list
from tallybrook.llm.runtime import runs

_SLICE_BYTES = 1 << 20
# 2^32 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Placeholder for a word that repeats the previous one. Words never contain whitespace, so none shares its features.
_REPEAT_MARKERS = "\t\n\v\f\r"


@dataclass(frozen=True)
class FeatureConfig:
    """Feature hashing settings.

    Each word and its space-padded n-grams of 1 to ``longest`` characters are hashed to ``bits`` bits. Averaging
    ignores word order, so ``mark_repeats`` maps all consecutive repeats of a word to the same features.
    """

    longest: int = 4
    bits: int = 18
    lowercase: bool = False
    mark_repeats: bool = False

    def slices(self, strings: pa.Array) -> Iterator[tuple[Ragged, Ragged]]:
        """Yield the words of each text and the features of each distinct word, one slice of texts at a time."""
        for start, end in runs(Ragged.of_binary(strings).offsets, _SLICE_BYTES):
            words, vocabulary = split_words(
                pc.utf8_lower(strings[start:end])
                if self.lowercase
                else strings[start:end]
            )
            if self.mark_repeats:
                is_repeat = (np.diff(words.values, prepend=-1) == 0) & (
                    ranges(0, words.lengths) > 0
                )
                words = Ragged(
                    np.where(is_repeat, len(vocabulary), words.values), words.offsets
                )
            yield words, self._of_words([*to_string_list(vocabulary), _REPEAT_MARKERS])

    def bags(self, strings: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's distinct features and their relative frequencies."""
        for words, features in self.slices(strings):
            for row in words.rows():
                buckets, counts = np.unique(
                    features.take(row).values, return_counts=True
                )
                yield buckets.astype(np.int32), (counts / counts.sum()).astype(
                    np.float32
                )

    def _of_words(self, words: list[str]) -> Ragged:
        code_points = np.frombuffer(f" {'  '.join(words)} ".encode("utf-32-le"), "<u4")
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
        starts = lengths_to_offsets(lengths)[:-1]
        positions = ranges(0, lengths)
        remaining = np.repeat(lengths, lengths) - positions
        hashes = np.zeros((len(code_points), self.longest + 1), np.uint32)
        is_valid = np.zeros(hashes.shape, bool)
        ngram_hash = np.ones(len(code_points), np.uint32)
        for size in range(1, self.longest + 1):
            ngram_hash = (
                ngram_hash ^ (ngram_hash >> 15) ^ np.roll(code_points, 1 - size)
            ) * _HASH_MULTIPLIER
            hashes[:, size], is_valid[:, size] = ngram_hash, remaining >= size
        is_valid[:, 1] = code_points != ord(" ")
        char_hash = (hashes[:, 1] + positions.astype(np.uint32)) * _HASH_MULTIPLIER
        hashes[starts, 0] = np.add.reduceat(
            (char_hash ^ (char_hash >> 15)) * _HASH_MULTIPLIER, starts, dtype=np.uint32
        )
        is_valid[starts, 0] = True
        counts = (
            lengths
            - 1
            + sum(
                np.maximum(lengths - size + 1, 0) for size in range(2, self.longest + 1)
            )
        )
        return Ragged(
            (hashes[is_valid] >> (32 - self.bits)).astype(np.int64),
            lengths_to_offsets(counts),
        )


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and training hyperparameters.

    The sample holds at most ``max_rows`` untruncated texts, and sampling stops for a label once it reaches its quota
    of ``max_characters``. All labels get equal quotas so that rare ones are learned; the true class priors are
    restored after training.
    """

    max_rows: int = 4000
    max_characters: int = 12_000_000
    dimensions: int = 16
    updates: int = 16_000
    learning_rate: float = 0.2
    seed: int = 0


@dataclass(frozen=True)
class TrainingSample:
    """Labelled texts, with each label's document count in the full corpus."""

    texts: pa.Array
    labels: list[Hashable]
    totals: dict[Hashable, int]

    @classmethod
    def draw(
        cls, docs: DataFrame, labels: DataFrame, config: TrainingConfig
    ) -> TrainingSample:
        """Sample ``doc_id`` and ``label`` by a hash of the id, then fetch only those texts. Nulls are ignored."""
        labelled = (
            labels.select("doc_id", "label")
            .dropna()
            .join(docs.select("doc_id"), "doc_id", "semi")
            .distinct()
        )
        totals = dict(
            labelled.groupBy("label").count().limit(config.max_rows + 1).collect()
        )
        if len(totals) > config.max_rows:
            raise ValueError(
                f"A sample of {config.max_rows} rows cannot hold every label."
            )
        if not totals:
            return cls(pa.array([], pa.string()), [], totals)
        row_quota = config.max_rows // len(totals)
        char_quota = config.max_characters // len(totals)
        sample_key = F.xxhash64(F.lit(config.seed), "doc_id") / 2.0**64 + 0.5
        # Pre-filter to twice the required fraction so that the ranking window processes a bounded number of rows.
        fractions = F.create_map(
            *[
                F.lit(item)
                for label, total in totals.items()
                for item in (label, 2 * row_quota / total)
            ]
        )
        label_window = Window.partitionBy("label").orderBy(sample_key, "doc_id")
        ranked = labelled.where(sample_key <= fractions[F.col("label")]).withColumn(
            "turn", F.row_number().over(label_window)
        )
        sampled = texts(docs).join(
            F.broadcast(ranked.where(F.col("turn") <= row_quota)), "doc_id"
        )
        chars_before = F.sum(F.length("text")).over(
            Window.partitionBy("label").orderBy("turn")
        ) - F.length("text")
        examples = (
            sampled.groupBy("label", "turn")
            .agg(F.max("text").alias("text"))
            .withColumn("taken", chars_before)
        )
        table = examples.where(F.col("taken") < char_quota).toArrow()
        table = table.sort_by([("label", "ascending"), ("turn", "ascending")])
        return cls(table["text"].combine_chunks(), table["label"].to_pylist(), totals)

    def take(self, indices: np.ndarray) -> TrainingSample:
        return TrainingSample(
            self.texts.take(indices),
            [self.labels[index] for index in indices],
            self.totals,
        )


@dataclass(frozen=True)
class SubwordModel:
    """A linear classifier over averaged feature embeddings.

    ``vectors`` has one column per feature. A text's logits are the mean of its columns times ``output``, plus ``bias``.
    """

    features: FeatureConfig
    classes: Sequence[Hashable]
    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        sample: TrainingSample,
        classes: Sequence[Hashable],
        features: FeatureConfig,
        config: TrainingConfig,
    ) -> SubwordModel:
        """Train a model on ``sample``. With no examples, all classes are equally likely."""
        rng = np.random.default_rng(config.seed)
        bags = list(features.bags(sample.texts))
        targets = np.array([classes.index(label) for label in sample.labels], np.int64)
        embeddings = np.zeros((1 << features.bits, config.dimensions), np.float32)
        output = rng.normal(
            0, config.dimensions**-0.5, (config.dimensions, len(classes))
        ).astype(np.float32)
        for step, example in enumerate(
            rng.integers(len(bags), size=config.updates) if bags else ()
        ):
            (buckets, weights), learning_rate = bags[example], config.learning_rate * (
                1 - step / config.updates
            )
            vectors = embeddings.take(buckets, axis=0)
            average = weights @ vectors
            error = softmax(average @ output)
            error[targets[example]] -= 1
            # Normalise by the sum of squared weights so that the average moves equally far for short and long texts.
            embeddings[buckets] = vectors - np.outer(
                weights / (weights @ weights), learning_rate * (output @ error)
            )
            output -= np.outer(average, learning_rate * error)
        totals = np.array([sample.totals.get(label, 0) for label in classes])
        bias = np.log((totals + 1) / (np.bincount(targets, minlength=len(classes)) + 1))
        if len(classes) < config.dimensions:
            # The model is linear, so folding the output layer into the embeddings leaves fewer dimensions to average.
            embeddings = embeddings @ output
            output = np.eye(len(classes))
        return cls(features, classes, np.ascontiguousarray(embeddings.T), output, bias)

    def logits(self, strings: pa.Array) -> np.ndarray:
        """Return logits with one row per text and one column per class. A text with no words gets only the bias."""
        averages = [np.zeros((0, len(self.vectors)))]
        for words, features in self.features.slices(strings):
            sums = np.stack(
                [words.sums(features.sums(dimension)) for dimension in self.vectors],
                axis=1,
            )
            averages.append(sums / np.maximum(words.sums(features.lengths), 1)[:, None])
        return np.concatenate(averages) @ self.output + self.bias


def softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)
