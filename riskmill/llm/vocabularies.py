"""A common interface to the tokenizers and sentencepiece libraries.

A vocabulary encodes both whole texts and inner pre-tokens. An inner pre-token comes from inside a
text and includes its leading space or newline.
"""

import os
import re
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import sentencepiece
import tokenizers

from riskmill.llm.arrays import sizes_to_offsets

# Prepended to inner pre-tokens so the library doesn't treat them as the start of a text.
_DUMMY_PREFIX = "a"
# The Latin, Greek and Cyrillic letters, none of which combines with a neighbour when normalised.
_LETTERS = [letter for letter in map(chr, range(0x530)) if letter.isalpha()]
_TRAILING_PUNCTUATION = ".,;:!?"

IdLists = list[list[int]]


class JsonVocabulary:
    """A vocabulary loaded from a tokenizers .json file."""

    def __init__(self, content: bytes):
        # Spark allocates one core per task, so the library must not start a thread per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = tokenizers.Tokenizer.from_buffer(content)
        self._library.no_truncation()
        self._library.no_padding()
        self._plain_words = _PlainWordEncoder(self._library)

    def encode_texts(self, texts: Sequence[str]) -> IdLists:
        """Return the token ids of each text."""
        encodings = self._library.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def encode_inner(self, pre_tokens: Sequence[str]) -> IdLists:
        """Return the token ids of each inner pre-token. Only the last may end in whitespace."""
        fast_path_ids = list(map(self._plain_words.encode, pre_tokens))
        fallback_ids = iter(
            self._encode_joined(
                [t for t, ids in zip(pre_tokens, fast_path_ids) if ids is None]
            )
        )
        return [next(fallback_ids) if ids is None else ids for ids in fast_path_ids]

    def _encode_joined(self, pre_tokens: Sequence[str]) -> IdLists:
        """Encode pre-tokens as one concatenated text, at half the cost of encoding each one."""
        encoding = self._library.encode(
            _DUMMY_PREFIX + "".join(pre_tokens), add_special_tokens=False
        )
        ids = encoding.ids
        bounds = len(_DUMMY_PREFIX) + sizes_to_offsets(list(map(len, pre_tokens)))
        offsets = np.searchsorted([end for _, end in encoding.offsets], bounds, "right")
        return [ids[start:stop] for start, stop in pairwise(offsets.tolist())]

    def entries(self) -> list[str]:
        """Return the text of every token, indexed by id."""
        vocab_size = max(self._library.get_vocab().values()) + 1
        return self._library.decode_batch(
            [[i] for i in range(vocab_size)], skip_special_tokens=False
        )


class _PlainWordEncoder:
    """A fast path that passes plain words directly to the library's subword model.

    A plain word is a space followed by letters and an optional punctuation mark. Normalising and
    pre-tokenizing it takes twice as long as applying the merges, so their output is precomputed
    per letter. Letters that would be split off from the word are excluded.
    """

    def __init__(self, tokenizer: tokenizers.Tokenizer):
        self._library = tokenizer
        self._tokenize = tokenizer.model.tokenize
        self._letters: dict[int, str] = {}
        self._marks: dict[str, list[int]] = {"": []}
        probe = self._split("a aa")
        self._prefix = probe[-1].removesuffix("aa")
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        has_wordlike_token = any(
            re.fullmatch(rf" ?[^\W\d]*[{_TRAILING_PUNCTUATION}]?", text)
            for text in added_tokens
        )
        if len(probe) == 2 and not has_wordlike_token:
            self._learn(probe)
        letters = "".join(map(chr, self._letters))
        punctuation = "|".join(map(re.escape, self._marks))
        self._match = re.compile(
            f" ([{letters}]+)({punctuation})" if letters else "(?!)"
        ).fullmatch

    def encode(self, pre_token: str) -> list[int] | None:
        """Return the token ids of an inner pre-token, or None if it is not a plain word."""
        if (match := self._match(pre_token)) is None:
            return None
        tokens = self._tokenize(self._prefix + match[1].translate(self._letters))
        return [token.id for token in tokens] + self._marks[match[2]]

    def _learn(self, probe: list[str]) -> None:
        for letter in _LETTERS:
            parts = self._split(f"a {letter} a{letter}a")[1:]
            normalised = parts[0].removeprefix(self._prefix)
            if parts == [self._prefix + normalised, f"{self._prefix}a{normalised}a"]:
                self._letters[ord(letter)] = normalised
        for punctuation in _TRAILING_PUNCTUATION:
            *words, last = self._split(f"a aa{punctuation}")
            if words == probe:
                self._marks[punctuation] = [token.id for token in self._tokenize(last)]

    def _split(self, text: str) -> list[str]:
        normaliser = self._library.normalizer
        pre_tokenizer = self._library.pre_tokenizer
        text = text if normaliser is None else normaliser.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [part for part, _ in pre_tokenizer.pre_tokenize_str(text)]
        )


class SentencePieceVocabulary:
    """A vocabulary loaded from a sentencepiece .model file."""

    def __init__(self, content: bytes):
        self._library = sentencepiece.SentencePieceProcessor(model_proto=content)
        self._lead_in_ids = len(self._library.encode(_DUMMY_PREFIX))

    def encode_texts(self, texts: Sequence[str]) -> IdLists:
        """Return the token ids of each text."""
        return self._library.encode(list(texts), num_threads=1)

    def encode_inner(self, pre_tokens: Sequence[str]) -> IdLists:
        """Return the token ids of each inner pre-token."""
        encoded = self.encode_texts([_DUMMY_PREFIX + text for text in pre_tokens])
        return [ids[self._lead_in_ids :] for ids in encoded]

    def entries(self) -> list[str]:
        """Return the text of every token, indexed by id."""
        pieces = self._library.id_to_piece(list(range(self._library.get_piece_size())))
        return [piece.replace("▁", " ") for piece in pieces]


Vocabulary = JsonVocabulary | SentencePieceVocabulary
