"""Remove exact and near-duplicate lines across a corpus.

Exact duplicates are collapsed first. The distinct lines are then bucketed by segment, which shuffles only hashes.
Only lines that share a bucket are fetched and compared.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybrook.llm.documents import (
    with_document_key,
    select_keyed_texts,
    clean_text,
    with_facts,
)
from tallybrook.llm.edit_distance import is_within_edit_distance
from tallybrook.llm.expressions import between, let
from tallybrook.llm.linking import (
    LINK_SCHEMA,
    resolve_link_components,
    map_tiles,
    find_spanning_links,
    tiled,
)
from tallybrook.llm.ragged import to_string_list
from tallybrook.llm.runtime import RESULTS_WORKSPACE, Workspace, workspace
from tallybrook.llm.segments import SegmentIndex

_HISTOGRAM_BINS = 32
# Up to this many blocks, tiling a bucket replicates its lines no more than partitioning it again would.
_BLOCKS_PER_BUCKET = 8


@dataclass(frozen=True)
class LineDedup:
    """Keeps the first line, by ``doc_id`` and position, in each connected component of linked lines.

    Two lines are linked if their edit distance is at most ``max_edits``, and at most one per ``characters_per_edit``
    characters of the shorter line, since otherwise all short lines would match. ``block_lines`` is the number of
    lines per comparison block; larger buckets are tiled or partitioned again.

    Lines are split on LF. Blank lines are always kept, so null and empty texts are unchanged. Null ids sort first.
    Rows that share an id are distinguished by their text; duplicate rows count as one document and get the same result.
    """

    max_edits: int = 2
    characters_per_edit: int = 10
    block_lines: int = 1024

    def repeats(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, 0-based ``line_no``, ``keep_id`` and ``keep_line_no`` for each duplicate line."""
        duplicates = self._repeats(docs).select(
            "document.doc_id", "line_no", "keep.document.doc_id", "keep.line_no"
        )
        return duplicates.toDF("doc_id", "line_no", "keep_id", "keep_line_no")

    def apply(self, docs: DataFrame) -> DataFrame:
        """Remove duplicate lines and list their line numbers in ``removed_lines``, keeping all rows and columns."""
        removed = (
            self._repeats(docs)
            .groupBy("document")
            .agg(F.sort_array(F.collect_set("line_no")).alias("removed"))
        )

        def drop_removed_lines(lines: Column) -> Column:
            starts = F.array_prepend("removed", -1)
            ends = F.array_append("removed", F.size(lines))
            return F.flatten(
                F.zip_with(
                    starts,
                    ends,
                    lambda prev_removed, next_removed: between(
                        lines, prev_removed + 1, next_removed
                    ),
                )
            )

        text = F.array_join(
            let(F.split(clean_text("row.text"), "\n"), drop_removed_lines), "\n"
        )
        row = F.col("row").withField(
            "text", F.when(F.isnull("removed"), F.col("row.text")).otherwise(text)
        )
        row = row.withField("removed_lines", F.coalesce("removed", F.array()))
        return with_facts(
            with_document_key(docs), RESULTS_WORKSPACE.lookup(removed), "left"
        ).select(F.inline(F.array(row)))

    def _repeats(self, docs: DataFrame) -> DataFrame:
        position = F.struct("document", "line_no")
        lines = select_keyed_texts(docs).select(
            "document", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
        )
        allows_edits = F.substring("line", self.characters_per_edit, 1) != ""
        segment_keys = F.when(
            allows_edits, SegmentIndex(self.max_edits).keys(F.col("line"))
        )
        hash_columns = {"node": F.unhex(F.md5("line")), "keys": segment_keys}
        with workspace(docs.sparkSession, "lines") as ws:
            occurrences = ws.table(
                lines.where(F.col("line").rlike(r"(?U)\S"))
                .withColumns(hash_columns)
                .drop("line")
            )
            distinct_lines = ws.table(
                occurrences.groupBy("node").agg(
                    F.min(position).alias("first"),
                    F.count("*").alias("copies"),
                    F.first("keys").alias("keys"),
                )
            )
            components = resolve_link_components(
                self._links(docs, distinct_lines, ws), ws
            )
            linked = ws.table(
                distinct_lines.select("node", "first").join(components, "node")
            )
            representatives = ws.lookup(
                linked.groupBy("root").agg(F.min("first").alias("keep"))
            )
            near_duplicates = representatives.join(linked, ["root"]).select(
                "node", "keep"
            )
            exact_duplicates = distinct_lines.where("copies > 1").select(
                "node", "first"
            )
            canonical_positions = ws.lookup(
                near_duplicates.union(exact_duplicates)
                .groupBy("node")
                .agg(F.min("keep").alias("keep"))
            )
            duplicates = canonical_positions.join(
                occurrences.drop("keys"), ["node"]
            ).where(position != F.col("keep"))
            return RESULTS_WORKSPACE.table(duplicates.drop("node"))

    def _links(
        self, docs: DataFrame, distinct_lines: DataFrame, ws: Workspace
    ) -> DataFrame:
        index = SegmentIndex(self.max_edits)
        members = index.members(
            distinct_lines.select("node", "keys"), F.col("keys"), ws
        )
        candidates_by_doc = distinct_lines.join(
            members.select("node"), "node", "left_semi"
        ).groupBy("first.document")
        candidates_by_doc = candidates_by_doc.agg(
            F.collect_list(F.struct("node", "first.line_no")).alias("wanted")
        )

        def extract_candidate_lines(lines: Column) -> Column:
            return F.transform(
                "wanted",
                lambda candidate: F.struct(
                    candidate["node"], lines[candidate["line_no"]]
                ),
            )

        line_columns = F.inline(
            let(F.split("text", "\n"), extract_candidate_lines)
        ).alias("node", "line")
        lines = (
            with_facts(select_keyed_texts(docs), ws.lookup(candidates_by_doc))
            .select(line_columns)
            .distinct()
        )
        members = index.uncrowded(
            ws.table(members.join(lines, "node")),
            _BLOCKS_PER_BUCKET * self.block_lines,
            ws,
        )
        members = members.withColumns(
            {"length": F.length("line"), "is_core": F.lit(False)}
        )
        load = F.greatest(F.col("length") / 1024, F.lit(1)) / self.block_lines
        return map_tiles(tiled(members, load, ws), self._compare, LINK_SCHEMA, "length")

    def _compare(
        self, members: pa.RecordBatch, tile_offsets: np.ndarray
    ) -> pa.RecordBatch:
        lines = to_string_list(members["line"])
        lengths = members["length"].to_numpy().astype(np.int64)
        allowed_edits = np.minimum(lengths // self.characters_per_edit, self.max_edits)
        sort_keys = np.repeat(tile_offsets[:-1] << 32, np.diff(tile_offsets)) + lengths
        code_points = np.frombuffer("".join(lines).encode("utf-32-le"), "<u4")
        bins = (
            np.repeat(np.arange(len(lines), dtype=np.uint32) * _HISTOGRAM_BINS, lengths)
            + code_points % _HISTOGRAM_BINS
        )
        histograms = (
            np.bincount(bins, minlength=len(lines) * _HISTOGRAM_BINS)
            .astype(np.int32)
            .reshape(len(lines), -1)
        )

        def is_match(shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
            # An edit changes at most two character counts, so comparing histograms cheaply prunes most pairs.
            mask = (
                np.abs(histograms[shorter] - histograms[longer]).sum(axis=1)
                <= 2 * allowed_edits[shorter]
            )
            pairs = zip(shorter[mask], longer[mask], strict=True)
            mask[np.flatnonzero(mask)] = [
                is_within_edit_distance(lines[a], lines[b], int(allowed_edits[a]))
                for a, b in pairs
            ]
            return mask

        return find_spanning_links(
            members["node"],
            np.searchsorted(sort_keys, sort_keys + allowed_edits, "right"),
            is_match,
        )
