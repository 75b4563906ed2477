"""Score document quality with a binary classifier trained on labelled documents."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybrook.llm.documents import clean_text
from tallybrook.llm.runtime import ship_library
from tallybrook.llm.subwords import (
    FeatureConfig,
    TrainingSample,
    SubwordModel,
    TrainingConfig,
    softmax,
)

# All-caps text and repetition signal low quality, so the features preserve case and mark repeats.
_FEATURES = FeatureConfig(mark_repeats=True)


@dataclass(frozen=True)
class QualityClassifier:
    """Binary quality classifier backed by a subword model.

    Scores depend only on the text, so every row is scored, regardless of its id or any duplicates.
    Null text is treated as empty. A text with no words gets the model's prior. If there were no training
    labels, every score is 0.5.
    """

    model: SubwordModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = TrainingConfig(),
    ) -> QualityClassifier:
        """Train on the documents whose ``quality`` in ``labels`` is 0 or 1."""
        targets = labels.where(F.col("quality").isin(0, 1)).select(
            "doc_id", F.col("quality").cast("int").alias("label")
        )
        return cls(
            SubwordModel.fit(
                TrainingSample.draw(docs, targets, config), [0, 1], _FEATURES, config
            )
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability of label 1."""
        return docs.select("doc_id", self._score_of(docs).alias("score"))

    def accepted(self, docs: DataFrame, min_score: float) -> DataFrame:
        """Filter to rows scoring at least ``min_score``. Preserves all columns and does not shuffle."""
        return docs.where(self._score_of(docs) >= min_score)

    def _score_of(self, docs: DataFrame) -> Column:
        ship_library(docs.sparkSession)

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            return pa.array(softmax(self.model.logits(texts))[:, 1])

        return quality_score(clean_text())
