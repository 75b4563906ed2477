"""Encoding texts with a public tokenizer file, each distinct word only once.

Running text repeats its words, and a tokenizer spends its time on them again and again. So texts are cut into
chunks at places where the tokenizer would cut too, and only the chunks that a process has not met yet are encoded.
"""

from __future__ import annotations

import codecs
import json
import os
import re
import string
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallybrook.llm.ragged import Ragged, to_string_list

# The type of the ids in every binary column of this package.
ID_TYPE = np.dtype("<u4")

_BLANKS, _MARKS = " \n", ",.;:!?"
# The first bytes of UTF-8 characters beyond ASCII that may be white space.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# The split pattern of the word-level vocabularies, which drop white space.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Latin, Greek and Cyrillic letters, on which all versions of Unicode agree.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ſΑ-ΡΣ-ωЀ-џ]+")
# Byte-level vocabularies spell a visible Latin-1 byte as itself, and the other bytes as U+0100 and up.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
]
_BYTE_SYMBOLS = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)


def _build_byte_mask(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


_IS_LETTER = _build_byte_mask(string.ascii_letters.encode())
_IS_BLANK = _build_byte_mask(_BLANKS.encode())
_IS_BREAK = _build_byte_mask((_BLANKS + _MARKS).encode())
_IS_NON_SPACE = ~_build_byte_mask(bytes(range(33)) + _UNICODE_SPACE_LEAD_BYTES)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def supports_chunking(config: dict) -> bool:
    """Whether a tokenizer is known to give the same ids for a text as for its chunks."""
    normalizers = _get_component_steps(config["normalizer"], "normalizers")
    first = next(
        iter(_get_component_steps(config["pre_tokenizer"], "pretokenizers")), {}
    )
    by_bytes = (
        first.get("type") == "ByteLevel"
        and first["use_regex"]
        and not first["add_prefix_space"]
    )
    by_words = (
        first.get("pattern") == {"Regex": _WORD_PATTERN}
        and first["invert"]
        and first["behavior"] == "Removed"
    )
    squeezing = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
    return (
        (by_bytes or by_words)
        and all(
            step["type"] in ("NFC", "Lowercase") or (by_words and step == squeezing)
            for step in normalizers
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or set(token["content"]) & set(_BLANKS + _MARKS)
            for token in config["added_tokens"]
        )
    )


def _get_component_steps(component: dict | None, sequence_key: str) -> list[dict]:
    return component.get(sequence_key, [component]) if component else []


def split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The chunks of all texts, and the offsets of each text's chunks among them.

    A chunk starts at the last blank before a word, after a line break before a word, and at a mark after a letter.
    """
    raw = Ragged.of_binary(texts)
    starts = np.zeros(len(raw.values) + 1, bool)
    starts[raw.offsets] = True
    breaks = np.flatnonzero(_IS_BREAK[raw.values])
    is_blank = _IS_BLANK[raw.values[breaks]]
    blanks = breaks[is_blank & ~starts[breaks + 1]]
    marks = breaks[~is_blank]
    blanks = blanks[_IS_NON_SPACE[raw.values[blanks + 1]]]
    starts[blanks] = True
    starts[blanks[raw.values[blanks] == ord("\n")] + 1] = True
    starts[marks[_IS_LETTER[raw.values[marks - 1]]]] = True
    bounds = np.flatnonzero(starts)
    return Ragged(raw.values, bounds).to_binary().view(pa.string()), np.searchsorted(
        bounds, raw.offsets
    )


class ChunkEncoder:
    """Encodes texts through ``encode_chunks``, remembering the most used chunks up to ``capacity`` bytes."""

    def __init__(
        self,
        encode_chunks: Callable[[list[str]], Ragged],
        may_cut: bool,
        capacity: int = 1 << 24,
    ):
        self._encode_chunks = encode_chunks
        self._may_cut = may_cut
        self._capacity = capacity
        self._chunks = pa.array([], pa.string())
        self._ids = Ragged.of_lists([], ID_TYPE)
        self._uses = np.zeros(0, np.int32)

    def encode(self, texts: pa.Array) -> Ragged:
        if not self._may_cut:
            return self._encode_chunks(to_string_list(texts))
        chunks, offsets = split_into_chunks(texts)
        coded = pc.dictionary_encode(chunks)
        entries = self._entries(coded.dictionary)
        ids = self._ids.take(entries)
        if self._chunks.nbytes > self._capacity:
            self._forget_rare()
        return ids.take(coded.indices.to_numpy()).grouped(offsets)

    def _entries(self, distinct: pa.Array) -> np.ndarray:
        """Where each chunk is remembered, after adding the new ones."""
        asked_as = (
            pc.index_in(self._chunks, value_set=distinct).fill_null(-1).to_numpy()
        )
        known = np.flatnonzero(asked_as >= 0)
        self._uses[known] += 1
        entries = np.full(len(distinct), -1)
        entries[asked_as[known]] = known
        new = distinct.filter(entries < 0)
        entries[entries < 0] = len(self._chunks) + np.arange(len(new))
        self._ids = self._ids.followed_by(self._encode_chunks(to_string_list(new)))
        self._chunks = pa.concat_arrays([self._chunks, new])
        self._uses = np.concatenate([self._uses, np.ones(len(new), np.int32)])
        return entries

    def _forget_rare(self) -> None:
        ranked = np.argsort(self._uses, kind="stable")[::-1]
        sizes = np.cumsum(Ragged.of_binary(self._chunks).lengths[ranked])
        kept = np.sort(
            ranked[sizes <= sizes[-1] * 0.75 * self._capacity / self._chunks.nbytes]
        )
        self._chunks, self._ids, self._uses = (
            self._chunks.take(kept),
            self._ids.take(kept),
            self._uses[kept],
        )


def load_tokenizer(definition: str) -> Tokenizer:
    """The tokenizer that the JSON text defines, without truncation or padding."""
    # A task has one core, whatever the machine has.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=1)
def library_encoder(definition: str) -> ChunkEncoder:
    """This process's encoder for a tokenizer. It gives the ids of ``encode(text, add_special_tokens=False)``."""
    config = json.loads(definition)
    tokenizer = load_tokenizer(definition)
    may_cut = supports_chunking(config)
    tokenize_word = tokenizer.model.tokenize
    words_pass_unchanged = (
        may_cut
        and config["pre_tokenizer"]["type"] == "ByteLevel"
        and not config["normalizer"]
        and not any(
            _PLAIN_WORD.fullmatch(token["content"]) for token in config["added_tokens"]
        )
    )

    def encode_chunk(chunk: str) -> list[int]:
        # Splitting costs the tokenizer more than merging, and would find nothing to split in a plain word.
        if words_pass_unchanged and _PLAIN_WORD.fullmatch(chunk):
            return [
                token.id
                for token in tokenize_word(
                    codecs.charmap_decode(chunk.encode(), None, _BYTE_SYMBOLS)[0]
                )
            ]
        return tokenizer.encode(chunk, add_special_tokens=False).ids

    return ChunkEncoder(
        lambda chunks: Ragged.of_lists(list(map(encode_chunk, chunks)), ID_TYPE),
        may_cut,
    )
