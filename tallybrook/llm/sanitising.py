"""Mask personal data (PII) and the terms that disclose it (C-sanitisation; Sánchez and Batet, 2016).

The protected entities are the identifiers found in the texts. A term's disclosure ratio for an entity is

    PMI(entity, term) / IC(entity) = log(p(entity, term) / (p(entity) p(term))) / -log p(entity),

the fraction of the entity's information content that the term reveals. It is 1 if the term only occurs with the entity.
Probabilities are relative document frequencies over the whole corpus. Only native DataFrame expressions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybrook.frames import with_columns_evaluated_once
from tallybrook.llm.documents import (
    with_document_key,
    select_keyed_texts,
    clean_text,
    with_facts,
)
from tallybrook.llm.expressions import (
    to_code_points,
    slice_code_points,
    let,
    running,
    sorted_contains,
)
from tallybrook.llm.identifiers import (
    IDENTIFIER_TYPES,
    IdentifierType,
    identifier_spans,
)
from tallybrook.llm.runtime import RESULTS_WORKSPACE, Workspace, workspace
from tallybrook.operators.lookup import LookupTable

GENERALISED, REMOVED = "generalised", "removed"

_WORD_TYPE = IdentifierType("word", r"[\p{L}\p{M}\p{N}]++")


@dataclass(frozen=True)
class Sanitiser:
    """Replaces identifiers with placeholders such as ``[EMAIL]`` and masks the terms that disclose them.

    A term is a lower-cased word. It co-occurs with an entity if both appear anywhere in the same document, and is
    risky in every document containing an entity for which its disclosure ratio exceeds ``max_disclosure``. If they
    co-occur in only one distinct text, which may be coincidence, the threshold is raised halfway to 1, so a term that
    occurs nowhere else still exceeds it. A risky term is generalised to its first ``stem_length`` characters plus
    ``*``, or replaced with ``[REMOVED]`` if the term is no longer than ``stem_length`` or its stem is also risky.

    Documents without identifiers, including null and empty texts, are left unchanged and have no spans. Duplicate
    rows are all counted and get the same result. Rows with a null or non-unique id are distinguished by their text.
    """

    max_disclosure: float = 0.9
    stem_length: int = 3

    def find(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``identifiers`` (identifier spans) and ``spans`` (identifier and risky term spans)."""
        return self._marked(docs).select("document.doc_id", "identifiers", "spans")

    def apply(self, docs: DataFrame) -> DataFrame:
        """Sanitise the ``text`` column, preserving all rows and other columns."""
        masked_text = let(to_code_points(clean_text("row.text")), self._masked)
        row = F.col("row").withField(
            "text",
            F.when(F.size("spans") > 0, masked_text).otherwise(F.col("row.text")),
        )
        return self._marked(docs).select(F.inline(F.array(row)))

    def _marked(self, docs: DataFrame) -> DataFrame:
        df = with_facts(with_document_key(docs), self._risky_terms(docs), "left")
        df = with_columns_evaluated_once(
            df, {"identifiers": let(clean_text("row.text"), identifier_spans)}
        )
        spans = F.when(F.isnull("risky"), F.col("identifiers")).otherwise(
            self._all_spans(clean_text("row.text"))
        )
        return with_columns_evaluated_once(df, {"spans": spans})

    def _risky_terms(self, docs: DataFrame) -> LookupTable:
        """Build a lookup from ``document`` to its sorted ``risky`` terms and stems, omitting documents with none."""
        keyed_texts = select_keyed_texts(docs)
        num_docs = docs.count()
        with workspace(docs.sparkSession, "sanitise") as scratch:
            candidates = scratch.table(self._candidates(keyed_texts, num_docs, scratch))
            pair_counts = candidates.groupBy(
                "cohort", "with_entity", "term", "with_term"
            ).agg(
                F.count("*").alias("with_both"),
                F.count_distinct("document.text_hash").alias("texts"),
            )
            threshold = F.when(F.col("texts") > 1, self.max_disclosure).otherwise(
                (1 + self.max_disclosure) / 2
            )
            risky_pairs = scratch.lookup(
                pair_counts.where(
                    _disclosure_ratio("with_both", num_docs) > threshold
                ).select("cohort", "term")
            )
            risky = risky_pairs.join(candidates, ["cohort", "term"], "left_semi")
            return RESULTS_WORKSPACE.lookup(
                risky.groupBy("document").agg(
                    F.sort_array(F.collect_set("term")).alias("risky")
                )
            )

    def _candidates(
        self, keyed_texts: DataFrame, num_docs: int, scratch: Workspace
    ) -> DataFrame:
        """Return each row's candidate (``cohort``, ``term``) pairs with the document frequency of each side.

        A pair's co-occurrence count cannot exceed the entity's frequency. Pairs are pruned only if they stay within
        ``max_disclosure`` even at that upper bound, so pruning causes no false negatives.
        """
        text = F.col("text")
        terms = self._terms(text)
        pii_docs = with_columns_evaluated_once(
            keyed_texts, {"entities": let(text, _hash_entities)}
        ).where(F.size("entities") > 0)
        row_no = F.monotonically_increasing_id().alias("row_no")
        pii_docs = scratch.table(
            pii_docs.select("document", row_no, "entities", terms.alias("terms"))
        )
        cohorts = _build_cohorts(pii_docs, scratch)

        max_entity_freq = cohorts.agg(F.max("with_entity")).first()[0] or 1
        may_disclose = F.col("with_term") <= F.ceil(
            max_entity_freq * F.pow(num_docs / max_entity_freq, 1 - self.max_disclosure)
        )
        doc_freqs = (
            keyed_texts.select(F.explode(terms).alias("term"))
            .groupBy("term")
            .agg(F.count("*").alias("with_term"))
        )
        doc_terms = pii_docs.select(
            "document", "row_no", F.explode("terms").alias("term")
        )
        rare_terms = scratch.lookup(doc_freqs.where(may_disclose)).join(
            doc_terms, ["term"]
        )
        return rare_terms.join(cohorts, "row_no").where(
            _disclosure_ratio("with_entity", num_docs) > self.max_disclosure
        )

    def _terms(self, text: Column) -> Column:
        """Extract the distinct terms in ``text`` and their stems."""
        matches = F.array_distinct(
            F.regexp_extract_all(text, F.lit(_WORD_TYPE.pattern), 0)
        )
        words = F.transform(matches, lambda word: F.lower(word))
        return let(
            words, lambda terms: F.array_union(terms, F.transform(terms, self._stem))
        )

    def _stem(self, term: Column) -> Column:
        return F.concat(F.substring(term, 1, self.stem_length), F.lit("*"))

    def _all_spans(self, text: Column) -> Column:
        def is_risky(term: Column) -> Column:
            return sorted_contains(F.col("risky"), term)

        def with_mask_kind(span: Column) -> Column:
            has_safe_stem = (F.length(span.value) > self.stem_length) & ~is_risky(
                self._stem(F.lower(span.value))
            )
            return span.withField(
                "kind", F.when(has_safe_stem, GENERALISED).otherwise(REMOVED)
            )

        def drop_covered_terms(spans: Column) -> Column:
            def filter_spans(max_ends: Column) -> Column:
                return F.filter(
                    spans,
                    lambda span, i: (span["rank"] < len(IDENTIFIER_TYPES))
                    | (span.end > max_ends[i]),
                )

            return let(_running_max_end(spans), filter_spans)

        risky_spans = F.filter(
            _WORD_TYPE.spans(text, len(IDENTIFIER_TYPES)),
            lambda span: is_risky(F.lower(span.value)),
        )
        return let(
            F.sort_array(
                F.concat("identifiers", F.transform(risky_spans, with_mask_kind))
            ),
            drop_covered_terms,
        )

    def _masked(self, code_points: Column) -> Column:
        def build_masked_text(max_ends: Column) -> Column:
            def render_span(span: Column, i: Column) -> Column:
                # A stem must not leak the start of an identifier that overlaps the word.
                use_stem = (
                    (span.kind == GENERALISED)
                    & (span.start >= max_ends[i])
                    & _ends_before_next_span(span, i + 1)
                )
                label = F.upper(
                    F.when(span.kind == GENERALISED, REMOVED).otherwise(span.kind)
                )
                mask = F.when(use_stem, self._stem(span.value)).otherwise(
                    F.concat(F.lit("["), label, F.lit("]"))
                )
                return F.when(
                    span.end > max_ends[i],
                    F.concat(
                        slice_code_points(code_points, max_ends[i], span.start), mask
                    ),
                )

            suffix = slice_code_points(
                code_points,
                F.element_at(max_ends, -1),
                F.shiftright(F.length(code_points), 2),
            )
            return F.concat(F.array_join(F.transform("spans", render_span), ""), suffix)

        return let(_running_max_end(F.col("spans")), build_masked_text)


def _hash_entities(text: Column) -> Column:
    """Hash each distinct identifier in ``text``."""
    hashes = F.transform(
        identifier_spans(text), lambda span: F.xxhash64(span.kind, F.lower(span.value))
    )
    return F.array_distinct(hashes)


def _build_cohorts(pii_docs: DataFrame, scratch: Workspace) -> DataFrame:
    """Map each ``row_no`` to the ``cohort`` of each of its entities and its document frequency, ``with_entity``.

    A cohort groups the entities that occur in exactly the same texts. They share the same risky terms and are scored
    once, which avoids a cross product of entities and words for a document that lists thousands of addresses.
    """
    mentions = pii_docs.select(
        "row_no", "document.text_hash", F.explode("entities").alias("entity")
    )
    cohort = F.xxhash64(F.count("*"), F.sum(F.col("text_hash").cast("decimal(38, 0)")))
    entities = scratch.lookup(
        mentions.groupBy("entity").agg(
            cohort.alias("cohort"), F.count("*").alias("with_entity")
        )
    )
    return scratch.table(
        entities.join(mentions, ["entity"])
        .select("row_no", "cohort", "with_entity")
        .distinct()
    )


def _disclosure_ratio(cooccurrence_col: str, num_docs: int) -> Column:
    """Compute PMI(entity, term) / IC(entity) from the co-occurrence counts in ``cooccurrence_col``."""
    information = F.log(F.lit(num_docs) / F.col("with_entity"))
    return F.try_divide(
        information + F.log(F.col(cooccurrence_col) / F.col("with_term")), information
    )


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset of the spans preceding each span, followed by the overall maximum."""
    return F.array_prepend(running(spans["end"], F.greatest), 0)


def _ends_before_next_span(span: Column, next_index: Column) -> Column:
    return F.coalesce(F.get("spans", next_index)["start"] >= span.end, F.lit(True))
