"""Encode text as token ids using a ``tokenizers`` JSON definition."""

import itertools
import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from reelwise.llm import arrays
from reelwise.llm.words import Texts

MAX_CACHE_BYTES = 20 * 2**20

_WORDS_PER_CALL = 200
_TOKEN_ID_DTYPE = np.dtype("<u4")


class Encoder:
    """Batch encoder that matches the library's full-text output, without adding special tokens.

    Byte-level BPE never merges a word with the whitespace after it. For such tokenizers, each
    distinct word is encoded only once, with its leading space, which is several times faster.
    All other tokenizers fall back to encoding the full texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.largest_id = max(vocabulary.values())
        self._splits_at_spaces = _splits_at_spaces(json.loads(definition), vocabulary)
        self._token_bytes = np.zeros(self.largest_id + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())
        self._words = pa.array([], pa.binary())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, column: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text, which must be valid UTF-8. Nulls give empty arrays."""
        if not self._splits_at_spaces:
            return [self._ids_of(text or "") for text in column.to_pylist()]
        texts = Texts.of(column)
        is_safe = _find_safe_split_points(texts.data)
        is_split = is_safe.copy()
        is_split[texts.bounds] = True
        splits = np.flatnonzero(is_split)
        words = arrays.to_binary_array(texts.data, np.diff(splits)).dictionary_encode()
        word_indices = words.indices.to_numpy()
        is_batchable = np.zeros(len(words.dictionary), bool)
        is_batchable[word_indices[is_safe[splits[:-1]] & is_safe[splits[1:]]]] = True
        ids_per_word = self._ids_of_words(words.dictionary, is_batchable).take(
            words.indices
        )
        text_ends = ids_per_word.offsets.to_numpy()[
            np.searchsorted(splits, texts.bounds[1:-1])
        ]
        return np.split(ids_per_word.values.to_numpy(), text_ends)

    def _ids_of_words(self, words: pa.Array, is_batchable: np.ndarray) -> pa.Array:
        """Return each word's token ids, caching the first words seen, which tend to be frequent."""
        matches = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        slots = np.full(len(words), -1)
        slots[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        batched, unbatched = (
            np.flatnonzero((slots < 0) & mask) for mask in (is_batchable, ~is_batchable)
        )
        misses = np.concatenate([batched, unbatched])
        slots[misses] = len(self._words) + np.arange(len(misses))
        # Only words with a safe split point on both sides can be concatenated without merging.
        batched_ids = self._strung(words.take(batched), _WORDS_PER_CALL)
        word_ids = pa.concat_arrays(
            [self._word_ids, batched_ids, self._strung(words.take(unbatched), 1)]
        )
        if self._words.nbytes + self._word_ids.nbytes < MAX_CACHE_BYTES:
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, words.take(misses)]),
                word_ids,
            )
        return word_ids.take(slots)

    def _strung(self, column: pa.Array, batch_size: int) -> pa.Array:
        """Encode words in concatenated batches, then split the ids per word by byte offset."""
        words = Texts.of(column)
        content = words.data.tobytes()
        splits = [*words.bounds[::batch_size].tolist(), None]
        batches = (
            content[start:end].decode() for start, end in itertools.pairwise(splits)
        )
        ids = np.concatenate(list(map(self._ids_of, batches)))
        offsets = np.searchsorted(
            arrays.lengths_to_offsets(self._token_bytes[ids]), words.bounds
        )
        return arrays.to_list_array(ids, np.diff(offsets))

    def _ids_of(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, _TOKEN_ID_DTYPE
        )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the encoder for a tokenizer's JSON, cached across tasks in each worker process."""
    return Encoder(definition)


def _splits_at_spaces(definition: dict, vocabulary: dict[str, int]) -> bool:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        not definition["normalizer"]
        and (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(model.get, unsupported_options))
        and vocabulary.keys() >= set(ByteLevel.alphabet())
        and all(map(_ignores_spaces, definition["added_tokens"]))
    )


def _ignores_spaces(token: dict) -> bool:
    is_context_sensitive = token["lstrip"] or token["rstrip"] or token["single_word"]
    return not is_context_sensitive and token["content"].split() == [token["content"]]


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces and line feeds that follow a known non-whitespace character.

    In UTF-8, all non-ASCII whitespace starts with one of the lead bytes C2, E1, E2 and E3.
    """
    is_safe = np.zeros(len(data) + 1, bool)
    is_safe[1:-1] = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
        data[:-1] > ord(" ")
    )
    is_safe[2:] &= data[:-1] != 0xC2
    is_safe[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    return is_safe
