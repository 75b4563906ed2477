"""Small test corpora. All texts, addresses and numbers are synthetic."""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable, Sequence
from functools import cache
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallybrook.llm.tokenizing import resolve_tokenizer_path
from tests.helpers import create_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    document row node root bucket digest kept score label length ids offset sequence_id line keys spans risky removed
    count size rank shard with.dot
""".split()


def generate_text(
    seed: int, num_words: int = 80, alphabet: str = "aeioubdfgklmnprst"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def mutate_text(text: str, num_changes: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, generate_text(4)),
    (4, generate_text(4)),
    (5, generate_text(5)),
    (5, generate_text(55)),
    (None, generate_text(6)),
    (None, None),
    (7, generate_text(7, 30_000)),
    (-8, "Ünïcödé 😀 İstanbul ΟΔΟΣ é x y 漢字 it's <|endoftext|> 12345\r\n\n  end  "),
    (2**62, "x" * 20_000),
]


def documents(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id BIGINT, text STRING",
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns named to expose column name collisions."""
    extra_columns = [F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return create_df(spark, schema, rows).repartition(3).select("*", *extra_columns)


def assert_extra_columns_preserved(result_df: DataFrame) -> None:
    distinct_rows = (
        result_df.select(*[f"`{name}`" for name in CONFLICTING_COLUMN_NAMES])
        .distinct()
        .collect()
    )
    assert [tuple(row) for row in distinct_rows] == [
        ("extra",) * len(CONFLICTING_COLUMN_NAMES)
    ]


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


def brute_force_connected_components(
    items: Sequence, is_linked: Callable
) -> tuple[list[int], list[int]]:
    """Return each item's component ID (the smallest index in its connected component) and its degree."""
    component_ids, degrees = list(range(len(items))), [0] * len(items)
    for a, b in combinations(range(len(items)), 2):
        if is_linked(items[a], items[b]):
            degrees[a] += 1
            degrees[b] += 1
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = (
                [low if label == high else label for label in component_ids]
                if low != high
                else component_ids
            )
    return component_ids, degrees
