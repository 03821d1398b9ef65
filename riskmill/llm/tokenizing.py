"""Tokenize texts with a tokenizer library, encoding each distinct pre-token only once.

Tokenizers don't merge across the space before a word. Texts are split there with array operations,
and each worker caches the token ids of the resulting pre-tokens, keyed by a 64-bit hash.
"""

import os
import re
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

from riskmill.llm.arrays import (
    from_binary,
    hash_bytes,
    mix64,
    sizes_to_offsets,
    concat_ranges,
)
from riskmill.llm.hash_table import HashTable
from riskmill.llm.storage import open_input_stream
from riskmill.llm.vocabularies import (
    IdLists,
    JsonVocabulary,
    SentencePieceVocabulary,
    Vocabulary,
)

CACHED_PRE_TOKENS = 1_900_000
CACHED_IDS = 12_000_000

_ENCODE_AT_ONCE = 600
# UTF-8 lead bytes of all non-ASCII whitespace and of sentencepiece's whitespace marker.
_WIDE_SPACE_LEAD = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])
# Probe texts that must encode to the same ids with and without splitting.
_PROBES = (" Two  words, it's 12 34.\nNext \n\n line\t x ", "é ü  ß\r\n中 文 ▁ x\n y")


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer backed by a tokenizers (.json) or sentencepiece (.model) vocabulary file.

    No BOS or EOS tokens are added, and nothing is truncated or padded. Special token strings
    inside a text get the library's default handling.
    """

    content: bytes = field(repr=False)
    kind: type[Vocabulary]
    size: int
    separators: bytes

    @classmethod
    def load(cls, file: str, folder: str | None = None) -> "Tokenizer":
        """Load ``file``, resolving a bare name against ``folder`` (default: ``TOKENIZER_DIR``)."""
        path = (
            file if "/" in file else f"{folder or os.environ['TOKENIZER_DIR']}/{file}"
        )
        if not (is_json := path.endswith(".json")) and not path.endswith(".model"):
            raise ValueError(f"a tokenizer must be a .json or .model file, not {path}")
        with open_input_stream(path) as stream:
            return _load_validated_tokenizer(
                stream.read(), JsonVocabulary if is_json else SentencePieceVocabulary
            )

    @property
    def id_type(self) -> str:
        """The smallest little-endian dtype, uint16 or uint32, that fits every token id."""
        return "<u2" if self.size <= 1 << 16 else "<u4"

    def require_id(self, token_id: int) -> None:
        """Raise ``ValueError`` if ``token_id`` is not in the vocabulary."""
        if not 0 <= token_id < self.size:
            raise ValueError(f"{token_id} is no id in a vocabulary of {self.size}")

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of ``texts`` and their per-text offsets.

        Null texts are treated as empty. If given, ``end_id`` is appended to each text.
        """
        ids, offsets = self.cache().ids_of(PreTokens(texts, self.separators))
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def cache(self) -> "PreTokenCache":
        """Return the per-process cache, which is reused across tasks."""
        return _get_process_cache(self.content, self.kind)


class PreTokens:
    """Texts split into pre-tokens wherever a single separator lies between two words.

    Each separator starts the next pre-token. ``keys`` holds the hash of each pre-token, and
    ``offsets`` gives the range of pre-tokens for each text.
    """

    def __init__(self, texts: pa.Array, separators: bytes):
        data, text_starts = from_binary(texts)
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        for separator in separators:
            is_boundary[2:-2] |= data[2:-1] == separator
        candidates = np.flatnonzero(is_boundary)
        before_space = (data[candidates + 1] <= 0x20) | _WIDE_SPACE_LEAD[
            data[candidates + 1]
        ]
        is_boundary[candidates[before_space | _may_follow_space(data, candidates)]] = (
            False
        )
        is_boundary[text_starts[text_starts > 0] - 1] = False
        is_boundary[text_starts] = True

        self._data = data
        self._bounds = np.flatnonzero(is_boundary)
        self.offsets = np.searchsorted(self._bounds, text_starts)
        self.keys = hash_bytes(data, self._bounds[:-1], np.diff(self._bounds))
        self.opens_text = np.zeros(len(self.keys), dtype=bool)
        self.opens_text[self.offsets[self.offsets < len(self.keys)]] = True
        self.keys[self.opens_text] = mix64(self.keys[self.opens_text])

    def may_end_in_space(self, indices: np.ndarray) -> np.ndarray:
        """Return a mask of the pre-tokens at ``indices`` that may end in whitespace.

        Only the last pre-token of a text can have trailing whitespace.
        """
        return _may_follow_space(self._data, self._bounds[indices + 1])

    def spelt(self, indices: np.ndarray) -> list[str]:
        """Decode the pre-tokens at ``indices`` to strings."""
        buffer = self._data.data
        spans = zip(self._bounds[indices].tolist(), self._bounds[indices + 1].tolist())
        return [str(buffer[start:end], "utf-8", "replace") for start, end in spans]


def _may_follow_space(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    last, second_last, third_last = (
        data.take(at - lag, mode="clip") for lag in (1, 2, 3)
    )
    return (last <= 0x20) | _WIDE_SPACE_LEAD[second_last] | _WIDE_SPACE_LEAD[third_last]


class PreTokenCache:
    """A cache of token ids keyed by pre-token hash, cleared when full."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._clear()

    def _clear(self) -> None:
        self._places = HashTable(np.int64)
        self._ids = np.zeros(1 << 16, dtype=np.uint32)
        self._used = 0

    def lengths_of(self, pre_tokens: PreTokens, indices: np.ndarray) -> np.ndarray:
        """Return the token count of each pre-token at ``indices``."""
        return self._locate(pre_tokens, indices)[1]

    def ids_of(self, pre_tokens: PreTokens) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts and their per-text offsets."""
        starts, lengths = self._locate(pre_tokens, np.arange(len(pre_tokens.keys)))
        return (
            self._ids[concat_ranges(starts, lengths)],
            sizes_to_offsets(lengths)[pre_tokens.offsets],
        )

    def _locate(
        self, pre_tokens: PreTokens, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        if len(self._places) > CACHED_PRE_TOKENS or self._used > CACHED_IDS:
            self._clear()
        keys = pre_tokens.keys[indices]
        spans, misses = self._places.get(keys)
        new_keys, first_indices, inverse = np.unique(
            keys[misses], return_index=True, return_inverse=True
        )
        new_indices = indices[misses[first_indices]]
        new_spans = np.zeros(len(new_keys), dtype=np.int64)
        is_first = pre_tokens.opens_text[new_indices]
        may_end_in_space = pre_tokens.may_end_in_space(new_indices)
        for mask, encode, batch_size in (
            (is_first, self._vocabulary.encode_texts, _ENCODE_AT_ONCE),
            (
                ~is_first & ~may_end_in_space,
                self._vocabulary.encode_inner,
                _ENCODE_AT_ONCE,
            ),
            # Encode individually: trailing whitespace would merge with the next separator.
            (~is_first & may_end_in_space, self._vocabulary.encode_inner, 1),
        ):
            pending = np.flatnonzero(mask)
            for start in range(0, len(pending), batch_size):
                batch = pending[start : start + batch_size]
                new_spans[batch] = self._keep(
                    encode(pre_tokens.spelt(new_indices[batch]))
                )
        self._places.add(new_keys, new_spans)
        spans[misses] = new_spans[inverse]
        return spans >> 32, spans & 0xFFFFFFFF

    def _keep(self, id_lists: IdLists) -> np.ndarray:
        """Append ids to the buffer and return each pre-token's (start, length) packed as int64."""
        lengths = np.fromiter(map(len, id_lists), np.int64)
        offsets = self._used + sizes_to_offsets(lengths)
        if offsets[-1] > len(self._ids):
            self._ids = np.pad(self._ids, (0, offsets[-1] * 5 // 4 - len(self._ids)))
        self._ids[self._used : offsets[-1]] = np.fromiter(
            chain.from_iterable(id_lists), np.uint32
        )
        self._used = offsets[-1]
        return offsets[:-1] << 32 | lengths


@lru_cache(maxsize=1)
def _get_process_cache(content: bytes, kind: type[Vocabulary]) -> PreTokenCache:
    return PreTokenCache(kind(content))


@lru_cache(maxsize=4)
def _load_validated_tokenizer(content: bytes, kind: type[Vocabulary]) -> Tokenizer:
    """Build a tokenizer that splits only on safe separators, or not at all if none is safe.

    A separator is safe if splitting on it preserves the encoding of the probe texts and of every
    vocabulary entry that contains a separator.
    """
    vocabulary = kind(content)
    entries = vocabulary.entries()
    entries_with_separator = [
        entry for entry in entries if re.search("[ \n]", entry[1:])
    ]
    probes = [
        *_PROBES,
        *(
            f"it{pad}{entry}{pad}is"
            for entry in entries_with_separator
            for pad in ("", " ")
        ),
    ]
    expected_ids = list(chain.from_iterable(vocabulary.encode_texts(probes)))

    def is_safe_separator(separator: int) -> bool:
        pre_tokens = PreTokens(pa.array(probes), bytes([separator]))
        return PreTokenCache(vocabulary).ids_of(pre_tokens)[0].tolist() == expected_ids

    return Tokenizer(
        content, kind, len(entries), bytes(filter(is_safe_separator, b" \n"))
    )
