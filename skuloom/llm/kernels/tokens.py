"""Tokenize batches of full texts using a ``tokenizers`` JSON definition."""

from __future__ import annotations

import json
import os
from functools import cached_property
from itertools import chain, islice
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from skuloom.llm.kernels.ragged import lengths_to_offsets
from skuloom.llm.kernels.texts import (
    NOT_SPACE,
    as_bytes,
    binary_column,
    byte_class_mask,
)

ID_TYPE = np.dtype("<u4")

_MAX_CACHED_WORDS = 400_000
_MAX_CACHED_WORD_BYTES = 32
_WORDS_PER_CALL = 256

_IS_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))
# The last two UTF-8 bytes of each non-ASCII whitespace character.
_SPACE_ENDINGS = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Check for plain byte-level BPE, whose tokens cover the text exactly and split where whitespace begins."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        config["normalizer"] is None
        and pre_tokenizer.items()
        >= {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
        and model.get("type") == "BPE"
        and not any(model.get(option) for option in unsupported_options)
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or token["content"].split() != [token["content"]]
            for token in config["added_tokens"]
        )
    )


def _word_offsets(
    data: np.ndarray, text_offsets: np.ndarray, is_punctuation: np.ndarray
) -> np.ndarray:
    """Return word offsets, splitting where whitespace starts with an ASCII byte or punctuation follows an ASCII letter."""
    is_non_space = byte_class_mask(data, NOT_SPACE)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_non_space[:-1] & ~is_non_space[1:]
    non_ascii = np.flatnonzero(is_boundary[1:] & (data >= 0x80))
    is_boundary[non_ascii + 1] = ~np.isin(
        data[non_ascii - 1].astype(np.int32) << 8 | data[non_ascii], _SPACE_ENDINGS
    )
    punctuation_positions = np.flatnonzero(byte_class_mask(data, is_punctuation))
    is_boundary[punctuation_positions] = _IS_LETTER[data[punctuation_positions - 1]]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class Encoder:
    """Produces the same ids and offsets as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation.

    Plain byte-level BPE encodes a word independently of its context. For such tokenizers, each
    distinct word is encoded once, and a bounded number are cached for the lifetime of the instance.
    Broadcast the encoder so that Python workers reuse it and its cache across tasks.
    """

    def __init__(self, definition: str, special_as_text: bool = False):
        self._definition = definition
        self._special_as_text = special_as_text
        self._by_word = _is_plain_byte_level_bpe(config := json.loads(definition))
        added_token_chars = "".join(
            token["content"] for token in config["added_tokens"]
        )
        self._is_mark = np.isin(
            np.arange(256),
            [ord(char) for char in punctuation if char not in added_token_chars],
        )
        self._remembered: dict[bytes, bytes] = {}

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.post_processor = None
        tokenizer.encode_special_tokens = self._special_as_text
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """The byte length of each token in a byte-level vocabulary, indexed by token id."""
        vocabulary = self._tokenizer.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            sizes[token_id] = len(token.content.encode())
        return sizes

    def _encode_new(self, words: list[bytes]) -> list[bytes]:
        """Return the packed token ids of each word, bypassing the cache."""
        decoded = list(map(bytes.decode, words))
        encode = self._tokenizer.encode_batch_fast
        chunks = (
            decoded[i : i + _WORDS_PER_CALL]
            for i in range(0, len(words), _WORDS_PER_CALL)
        )
        encoded = (
            encode([chunk], is_pretokenized=True, add_special_tokens=False)[0].ids
            for chunk in chunks
        )
        ids = np.fromiter(chain.from_iterable(encoded), ID_TYPE)
        offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]),
            lengths_to_offsets(list(map(len, words))),
        )
        return binary_column(ids.view(np.uint8), offsets * ID_TYPE.itemsize).to_pylist()

    def _encode_words(self, words: list[bytes]) -> pa.Array:
        packed = list(map(self._remembered.get, words))
        cache_misses = [i for i, ids in enumerate(packed) if ids is None]
        for i, ids in zip(
            cache_misses, self._encode_new([words[i] for i in cache_misses])
        ):
            packed[i] = ids
        cacheable = (
            (words[i], packed[i])
            for i in cache_misses
            if len(words[i]) <= _MAX_CACHED_WORD_BYTES
        )
        self._remembered.update(
            islice(cacheable, _MAX_CACHED_WORDS - len(self._remembered))
        )
        return pa.array(packed, pa.large_binary())

    def _encodings(self, texts: pa.Array):
        return (
            self._tokenizer.encode(text or "", add_special_tokens=False)
            for text in texts.to_pylist()
        )

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array, along with each text's offset into it."""
        if not self._by_word:
            ids_per_text = [
                np.array(encoding.ids, ID_TYPE) for encoding in self._encodings(texts)
            ]
            return np.concatenate(ids_per_text), lengths_to_offsets(
                list(map(len, ids_per_text))
            )
        data, text_offsets = as_bytes(texts)
        word_offsets = _word_offsets(data, text_offsets, self._is_mark)
        words = binary_column(data, word_offsets).dictionary_encode()
        packed, offsets = as_bytes(
            self._encode_words(words.dictionary.to_pylist()).take(words.indices)
        )
        return (
            packed.view(ID_TYPE),
            offsets[np.searchsorted(word_offsets, text_offsets)] // ID_TYPE.itemsize,
        )

    def spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token starts and ends, in code points of the concatenated texts, and each text's first token index.

        A token that covers only part of a multi-byte character spans the whole character.
        """
        if not self._by_word:
            text_spans = [
                np.array(encoding.offsets, np.int64).reshape(-1, 2)
                for encoding in self._encodings(texts)
            ]
            spans = np.concatenate(
                [
                    relative + shift
                    for relative, shift in zip(text_spans, character_offsets(texts))
                ]
            )
            return (
                spans[:, 0],
                spans[:, 1],
                lengths_to_offsets(list(map(len, text_spans))),
            )
        ids, offsets = self.ids(texts)
        byte_offsets = lengths_to_offsets(self._token_bytes[ids])
        cumulative_chars = np.cumsum(as_bytes(texts)[0] & 0xC0 != 0x80, dtype=np.int32)
        return (
            cumulative_chars[byte_offsets[:-1]] - 1,
            cumulative_chars[byte_offsets[1:] - 1],
            offsets,
        )


def character_offsets(texts: pa.Array) -> np.ndarray:
    """Return each text's offset into the concatenated texts, in code points."""
    return lengths_to_offsets(pc.utf8_length(texts).fill_null(0).to_numpy())
