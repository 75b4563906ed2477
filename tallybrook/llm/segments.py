"""Blocking for edit-distance similarity joins on lines (Pass-Join; Li, Deng, Wang and Feng, 2011).

Each line is indexed by ``edits + 1`` segments, so any line within ``edits`` edits contains one of them unchanged at a
nearby position, and the two lines share a bucket. Each line probes the indexes for its own and slightly shorter
lengths, using only the substrings at those positions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybrook.frames import union_all
from tallybrook.llm.expressions import let
from tallybrook.llm.runtime import Workspace

# Shorter segments are not selective enough to be useful as keys.
_MIN_USEFUL_WIDTH = 3


@dataclass(frozen=True)
class SegmentIndex:
    edits: int

    def keys(self, text: Column, parent: Column | None = None) -> Column:
        """Return the bucket keys of the text's own segments, followed by those of its other probe substrings."""
        return F.array_distinct(
            self._probes(
                text, F.lit(0) if parent is None else parent, lambda key, remainder: key
            )
        )

    def members(
        self, df: DataFrame, keys: Column, scratch: Workspace, all_indexed: bool = False
    ) -> DataFrame:
        """Explode ``keys`` into ``bucket``, keeping buckets with at least two lines, at least one of them indexed."""
        entries = df.select(
            *df.drop("bucket", "keys").columns,
            F.posexplode(keys).alias("position", "bucket"),
        )
        is_shared = (F.count("*") > 1) & (
            F.lit(all_indexed) | (F.min("position") <= self.edits)
        )
        buckets = scratch.lookup(
            entries.groupBy("bucket")
            .agg(is_shared.alias("is_shared"))
            .where("is_shared")
        )
        return scratch.table(
            buckets.join(entries.drop("position"), ["bucket"], "left_semi")
        )

    def uncrowded(
        self, members: DataFrame, max_size: int, scratch: Workspace
    ) -> DataFrame:
        """Split each ``bucket`` with more than ``max_size`` lines, keeping similar lines in a common bucket.

        Templated lines skew the buckets for their fixed text. Similar lines stay similar when the shared text is
        removed, so the remainder is partitioned again. Remainders too short for that are keyed by deletion variants.
        """
        members, final_parts = (
            members.withColumns({"rest": F.col("line"), "parent": F.lit(0)}),
            [],
        )
        while (
            oversized := scratch.lookup(
                members.groupBy("bucket").count().where(F.col("count") > max_size)
            )
        ).size:
            final_parts.append(oversized.join(members, ["bucket"], "left_anti"))
            stripped = scratch.table(
                self._without_shared_text(
                    oversized.join(members, ["bucket"], "left_semi"), scratch
                )
            )
            remainder, parent = F.col("rest"), F.col("parent")
            final_parts.append(
                self.members(
                    stripped.where("is_short"),
                    self._deletions(remainder, parent),
                    scratch,
                    all_indexed=True,
                )
            )
            members = self.members(
                stripped.where("NOT is_short"), self.keys(remainder, parent), scratch
            )
        return union_all(
            part.select("bucket", "node", "line") for part in [*final_parts, members]
        )

    def _probes(
        self,
        text: Column,
        parent: Column,
        make_entry: Callable[[Column, Column], Column],
    ) -> Column:
        """Return ``make_entry(key, remainder)`` for each probe substring; ``remainder`` is the text without it."""
        edits = self.edits
        # The shift of segment i is bounded both by the edits possible before it and by those possible after it.
        shifts = [
            (i, shift)
            for i in range(edits + 1)
            for shift in range(-min(i, edits - i), min(i, edits - i) + 1)
        ]
        shifts.sort(key=lambda pair: pair[1] != 0)

        def probe(length: Column, index_length: Column, i: int, shift: int) -> Column:
            width = (index_length / (edits + 1)).cast("int")
            start = F.greatest(
                (i * width if 2 * i <= edits else length - (edits + 1 - i) * width)
                + shift,
                F.lit(0),
            )
            key = F.xxhash64(
                parent, index_length, F.lit(i), F.substring(text, start + 1, width)
            )
            return make_entry(key, F.overlay(text, F.lit(""), start + 1, width))

        def probes_for_length(length: Column) -> Column:
            index_lengths = F.array_distinct(
                F.transform(
                    F.sequence(length, F.greatest(length - edits, F.lit(0))),
                    _length_bucket,
                )
            )
            return F.flatten(
                F.transform(
                    index_lengths,
                    lambda n: F.array(*[probe(length, n, *pair) for pair in shifts]),
                )
            )

        return let(F.length(text), probes_for_length)

    def _without_shared_text(self, members: DataFrame, scratch: Workspace) -> DataFrame:
        """Remove the bucket's segment from each ``rest``, then strip the bucket's common prefix and suffix."""
        remainders = self._probes(
            F.col("rest"),
            F.col("parent"),
            lambda key, remainder: F.when(key == F.col("bucket"), remainder),
        )
        stripped = members.withColumn(
            "rest", F.explode(F.array_distinct(F.array_compact(remainders)))
        ).drop("is_short")
        length = F.length("rest")
        prefix_len = _common_prefix_length(F.col("rest"))
        suffix_len = F.least(
            _common_prefix_length(F.reverse("rest")), F.min(length) - prefix_len
        )
        is_short = F.max(length) - prefix_len - suffix_len < _MIN_USEFUL_WIDTH * (
            self.edits + 1
        )
        affixes = scratch.lookup(
            stripped.groupBy("bucket")
            .agg(prefix_len, suffix_len, is_short)
            .toDF("bucket", "head", "tail", "is_short")
        )
        trimmed = F.substring(
            "rest", F.col("head") + 1, length - F.col("head") - F.col("tail")
        ).alias("rest")
        return affixes.join(stripped, ["bucket"]).select(
            F.col("bucket").alias("parent"), "node", "line", trimmed, "is_short"
        )

    def _deletions(self, text: Column, parent: Column) -> Column:
        def single_deletions(value: Column) -> Column:
            # The last position is past the end of the string, so it yields the string unchanged.
            return F.transform(
                F.sequence(F.lit(1), F.length(value) + 1),
                lambda pos: F.overlay(value, F.lit(""), pos, 1),
            )

        variants = F.array(text)
        for _ in range(self.edits):
            variants = F.array_distinct(
                F.flatten(F.transform(variants, single_deletions))
            )
        return F.transform(variants, lambda variant: F.xxhash64(parent, variant))


def _length_bucket(length: Column) -> Column:
    """Round ``length`` down to its four most significant bits, so that most lines probe only one index."""
    return length - length % F.pow(
        2, F.greatest(F.length(F.bin(length)) - 4, F.lit(0))
    ).cast("int")


def _common_prefix_length(text: Column) -> Column:
    """Compute the length of a group's longest common prefix by comparing its minimum and maximum strings."""
    matches = F.zip_with(
        F.split(F.min(text), ""),
        F.split(F.max(text), ""),
        lambda a, b: a.eqNullSafe(b) & (a != ""),
    )
    return (F.array_position(F.array_append(matches, False), False) - 1).cast("int")
