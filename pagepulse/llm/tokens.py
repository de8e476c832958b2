"""Batch tokenization of texts within a Spark task."""

import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from pagepulse.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    chunk_ranges,
)

_WORDS_PER_CALL = 512
_BYTES_PER_CALL = 1 << 17
# The word cache is cleared once it exceeds this many token ids.
_MAX_CACHED_IDS = 1 << 22


class Encoder:
    """Produces exactly the token ids of a ``tokenizers`` definition, without adding special tokens.

    Byte-level BPE never merges across a space that follows a non-whitespace character. For such
    tokenizers, texts are split at those spaces and each word is encoded only on a cache miss.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget_words()
        self._token_bytes = None
        if _splits_at_spaces(json.loads(tokenizer_json)):
            vocabulary = self._tokenizer.get_vocab()
            self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
            self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts into a flat array of token ids and the offsets of each text."""
        if self._token_bytes is None:
            return self._encode_each(texts)
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data == 0x20)
        is_boundary[spaces[_starts_word(data, spaces)]] = True
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        cache_indices = self._learn_words(to_binary_array(data, word_offsets))
        ids_by_word = self._ids_of_words.take(cache_indices)
        return (
            ids_by_word.flatten().to_numpy(),
            ids_by_word.offsets.to_numpy()[word_offsets.searchsorted(offsets)],
        )

    def _forget_words(self) -> None:
        self._words = pa.array([], pa.binary())
        self._ids_of_words = pa.array([], pa.large_list(pa.uint32()))

    def _learn_words(self, words: pa.Array) -> pa.Array:
        """Encode and cache any new words, and return each word's index in the cache."""
        if len(self._ids_of_words.values) > _MAX_CACHED_IDS:
            self._forget_words()
        num_cached = len(self._words)
        dict_array = pa.concat_arrays([self._words, words]).dictionary_encode()
        ids, offsets = self._encode_words(dict_array.dictionary[num_cached:])
        new_entries = pa.LargeListArray.from_arrays(offsets, ids)
        self._words = dict_array.dictionary
        self._ids_of_words = pa.concat_arrays([self._ids_of_words, new_entries])
        return dict_array.indices[num_cached:]

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in concatenated chunks, then recover word offsets from token byte lengths."""
        data, offsets = flatten_bytes(words)
        is_chunk_start = np.append(~_starts_word(data, offsets[:-1]), True)
        is_chunk_start[::_WORDS_PER_CALL] = True
        ids, _ = self._encode_each(
            to_binary_array(data, offsets[is_chunk_start]).cast(pa.string())
        )
        return ids, lengths_to_offsets(self._token_bytes[ids]).searchsorted(offsets)

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.empty(0, np.uint32)], []
        for start, end in chunk_ranges(
            np.diff(flatten_bytes(texts)[1]), _BYTES_PER_CALL
        ):
            batch = texts[start:end].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids.append(
                np.fromiter(
                    chain.from_iterable(encoding.ids for encoding in encodings),
                    np.uint32,
                )
            )
            lengths.extend(map(len, encodings))
        return np.concatenate(ids), lengths_to_offsets(np.array(lengths, np.int64))


def _splits_at_spaces(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(
            token["content"].isascii()
            and " " not in token["content"]
            and not (token["lstrip"] or token["rstrip"])
            for token in config["added_tokens"]
        )
    )


def _starts_word(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return whether each position is a space following a character known to be non-whitespace."""
    last, second_last, third_last = (
        data.take(positions - lag, mode="clip") for lag in (1, 2, 3)
    )
    # In UTF-8, non-ASCII whitespace has a lead byte of C2, E1, E2 or E3.
    is_non_whitespace = (
        (last > 0x20)
        & (second_last != 0xC2)
        & ((third_last < 0xE1) | (third_last > 0xE3))
    )
    return (data[positions] == 0x20) & is_non_whitespace
