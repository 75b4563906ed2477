from itertools import accumulate, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallybrook.llm.packing import (
    assemble_sequences,
    best_two_fit,
    split_into_pieces,
    pack_pieces,
)
from tallybrook.llm.queries import BYTE_TOKENIZER
from tallybrook.llm.tokenizing import resolve_tokenizer_path
from tallybrook.storage import HadoopDirectory
from tests.helpers import assert_rows, to_multiset, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    generate_text,
    unpack_token_ids,
)


def pack_into_bins(lengths, capacity):
    return [
        [lengths[index] for index in bin_indices]
        for bin_indices in best_two_fit(np.array(lengths, int), capacity).rows()
    ]


def test_two_items_replace_the_smallest_when_they_fit_more_tightly():
    # Greedy packing alone gives [5, 4], [4, 3, 2] and [2].
    assert pack_into_bins([5, 4, 4, 3, 2, 2], 10) == [[5, 3, 2], [4, 4, 2]]


def test_equal_length_pair_requires_two_distinct_items():
    assert pack_into_bins([6, 5, 3], 12) == [[6, 5], [3]]
    assert pack_into_bins([6, 5, 3, 3], 12) == [[6, 3, 3], [5]]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=60))
def test_every_item_is_packed_once_and_no_bins_can_be_merged(lengths):
    assert sorted(best_two_fit(np.array(lengths, int), 30).values) == list(
        range(len(lengths))
    )
    loads = sorted(map(sum, pack_into_bins(lengths, 30)))
    assert all(load <= 30 for load in loads)
    assert len(loads) < 2 or loads[0] + loads[1] > 30


def test_rejects_oversized_item():
    with pytest.raises(ValueError, match="1 to 10"):
        pack_into_bins([11], 10)


def test_edge_case_rows_are_split_packed_and_assembled_without_loss(spark):
    rows = (
        EDGE_CASE_ROWS
        + [(100 + n, generate_text(n, n % 25)) for n in range(400)]
        + [(99, " a" * 63)]
    )
    pieces_df = split_into_pieces(
        documents(spark, rows),
        resolve_tokenizer_path(BYTE_TOKENIZER),
        end_id=2,
        capacity=64,
    )
    packed_df = pack_pieces(pieces_df, 64, pool_size=150)
    packed_rows = sorted(
        packed_df.collect(), key=lambda row: (row.sequence_id, row.offset)
    )

    expected = []
    for doc_id, text in rows:
        token_ids = [*reference_token_ids(BYTE_TOKENIZER, text), 2]
        for piece_index, end in enumerate(
            range((len(token_ids) - 1) % 64 + 1, len(token_ids) + 1, 64)
        ):
            expected.append(
                (
                    doc_id,
                    piece_index,
                    max(end - 64, 0),
                    tuple(token_ids[max(end - 64, 0) : end]),
                )
            )
    assert to_multiset(
        (row.doc_id, row.piece, row.start, tuple(unpack_token_ids(row.ids)))
        for row in packed_rows
    ) == to_multiset(expected)

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for sequence_id, pieces in groupby(packed_rows, key=lambda row: row.sequence_id):
        pieces = list(pieces)
        *offsets, total_length = accumulate((row.length for row in pieces), initial=0)
        assert (
            [row.offset for row in pieces] == offsets == sequences[sequence_id].offsets
        )
        assert sequences[sequence_id].ids == b"".join(row.ids for row in pieces)
        assert total_length <= 64
    assert len(sequences) <= sum(row.length for row in packed_rows) / 64 + 15


def test_staged_pieces_use_less_disk_than_plain_parquet(spark, tmp_path):
    docs_df = documents(spark, [(n, generate_text(n, 1000)) for n in range(100)])
    pieces_df = split_into_pieces(
        docs_df, resolve_tokenizer_path(BYTE_TOKENIZER), end_id=2, capacity=1024
    )
    pieces_df.write.parquet(baseline_path := str(tmp_path / "plain"))
    packed_df = pack_pieces(pieces_df, 1024)
    assert_rows(packed_df.select(pieces_df.columns), collect_rows(pieces_df))
    assert (
        0
        < sum(HadoopDirectory(spark, file).size() for file in packed_df.inputFiles())
        < 0.8 * HadoopDirectory(spark, baseline_path).size()
    )


def test_empty_input_returns_no_sequences(spark):
    assert (
        pack_pieces(
            split_into_pieces(
                documents(spark, []), resolve_tokenizer_path(BYTE_TOKENIZER), 2, 64
            ),
            64,
        ).count()
        == 0
    )
