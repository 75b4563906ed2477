"""Document language identification, with calibrated probabilities for rejecting low-confidence predictions."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybrook.llm.documents import texts
from tallybrook.llm.ragged import ranges
from tallybrook.llm.runtime import Batches, map_batches
from tallybrook.llm.subwords import (
    FeatureConfig,
    TrainingSample,
    SubwordModel,
    TrainingConfig,
    softmax,
)

UNDETERMINED = "und"

_FEATURES = FeatureConfig(lowercase=True)
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.25, 16, 49)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A subword language classifier calibrated by temperature scaling (Guo et al., 2017)."""

    model: SubwordModel
    temperature: float

    @classmethod
    def fit(
        cls, docs: DataFrame, config: TrainingConfig = TrainingConfig()
    ) -> LanguageIdentifier:
        """Train on ``text`` and non-null ``lang``, holding out a fifth of each language's sample for calibration."""
        sample = TrainingSample.draw(
            docs,
            docs.select("doc_id", F.col("lang").cast("string").alias("label")),
            config,
        )
        rank_in_label = ranges(1, np.unique(sample.labels, return_counts=True)[1])
        is_holdout = rank_in_label % _CALIBRATION_STRIDE == 0
        languages = sorted(sample.totals) or [UNDETERMINED]
        model = SubwordModel.fit(
            sample.take(np.flatnonzero(~is_holdout)), languages, _FEATURES, config
        )
        return cls(
            model, _fit_temperature(model, sample.take(np.flatnonzero(is_holdout)))
        )

    def identify(self, docs: DataFrame, min_score: float = 0.9) -> DataFrame:
        """Return ``doc_id``, the most likely language ``lang_pred``, its probability ``score``, and ``rejected``.

        A prediction is rejected if its score is below ``min_score``. A text that is null or has no letters gets ``und``
        with score 0, as does every text if the training set was empty. Ties are broken by language name.
        Rows are scored independently, regardless of their ids or of duplicates.
        """

        def predict(batches: Batches) -> Batches:
            for batch in batches:
                probs = softmax(self.model.logits(batch["text"]) / self.temperature)
                has_letter = pc.match_substring_regex(batch["text"], r"\pL")
                language = pc.if_else(
                    has_letter,
                    pa.array(self.model.classes).take(probs.argmax(1)),
                    UNDETERMINED,
                )
                score = pc.if_else(pc.equal(language, UNDETERMINED), 0.0, probs.max(1))
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "lang_pred": language, "score": score}
                )

        predictions = map_batches(
            texts(docs), predict, "doc_id BIGINT, lang_pred STRING, score DOUBLE"
        )
        return predictions.withColumn("rejected", F.col("score") < min_score)


def _fit_temperature(model: SubwordModel, holdout: TrainingSample) -> float:
    if not holdout.labels:
        return 1.0
    logits = model.logits(holdout.texts)
    # Platt's label smoothing prevents overconfident predictions when the holdout set has no errors.
    smoothing = 1 / (len(holdout.labels) + 2)
    targets = np.equal.outer(holdout.labels, model.classes) * (
        1 - smoothing
    ) + smoothing / len(model.classes)
    losses = [
        -(targets * np.log(softmax(logits / temperature) + 1e-300)).sum()
        for temperature in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])
