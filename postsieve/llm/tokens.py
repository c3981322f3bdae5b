"""Tokenize text with a ``tokenizers`` file, encoding each distinct word in a block only once."""

import json
import string
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from postsieve.llm.batches import (
    binary_column,
    lengths_to_offsets,
    as_byte_array,
    byte_lengths,
    split_by_weight,
)

# Byte classes. Bytes that may be part of non-ASCII whitespace are classified as _UNSURE.
_UNSURE, _SPACE, _BREAK, _ALPHANUMERIC, _PUNCTUATION, _OTHER_VISIBLE = range(6)
_BYTE_CLASSES = np.full(256, _UNSURE, np.uint8)
_BYTE_CLASSES[ord(" ")] = _SPACE
_BYTE_CLASSES[list(b"\t\n\r")] = _BREAK
_BYTE_CLASSES[list((string.ascii_letters + string.digits).encode())] = _ALPHANUMERIC
_BYTE_CLASSES[list(string.punctuation.encode())] = _PUNCTUATION
_BYTE_CLASSES[[*range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = _OTHER_VISIBLE

_WORD_CACHE_SIZE = 2**20
_WORDS_PER_CALL = 128
_BYTES_PER_CALL = 2**16


class Encoder:
    """Caching encoder that returns the same token IDs as ``Tokenizer.encode(text, add_special_tokens=False)``.

    Plain byte-level BPE never merges across pre-tokenization boundaries, so texts are split there and the token IDs
    of each word are cached. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = _is_plain_byte_bpe(json.loads(tokenizer_json))
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, token_id in vocabulary.items():
            self._token_bytes[token_id] = len(
                token.encode() if token in self._added else token
            )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets that delimit each text."""
        if not self._by_words:
            encoded = list(self._encoded(texts))
            return np.fromiter(
                chain.from_iterable(encoded), np.uint32
            ), lengths_to_offsets([len(ids) for ids in encoded])
        data = as_byte_array(texts)
        offsets = lengths_to_offsets(byte_lengths(texts))
        splits = self._cuts(texts, data, offsets)
        words = binary_column(data, splits).dictionary_encode()
        cache_indices = self._entries(words.dictionary)
        ids = self._ids.take(cache_indices[words.indices.to_numpy()])
        return ids.values.to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(splits, offsets)
        ].astype(np.int64)

    def _cuts(
        self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the offsets at which texts can be split without changing their tokenization.

        It is safe to split before the last character of a whitespace run, after that character unless it is a space,
        and between an alphanumeric character and punctuation.
        """
        byte_class = _BYTE_CLASSES[data]
        next_class = np.roll(byte_class, -1)
        next_class[offsets[offsets > 0] - 1] = _UNSURE
        next_is_visible = next_class >= _ALPHANUMERIC
        is_line_end = (byte_class == _BREAK) & next_is_visible
        split_mask = np.append(
            is_line_end | (byte_class == _SPACE) & next_is_visible, False
        )
        split_mask[1:] |= is_line_end | (byte_class == _ALPHANUMERIC) & (
            next_class == _PUNCTUATION
        )
        for token in self._added:
            for row in np.flatnonzero(
                pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
            ):
                split_mask[offsets[row] : offsets[row + 1]] = False
        split_mask[offsets] = True
        return np.flatnonzero(split_mask)

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of the given distinct words, encoding and caching any misses."""
        if (
            len(self._words) > _WORD_CACHE_SIZE
            or self._words.nbytes > 32 * _WORD_CACHE_SIZE
        ):
            self._forget()
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            uncached_words = words.take(misses)
            self._words = pa.concat_arrays([self._words, uncached_words])
            self._ids = pa.concat_arrays([self._ids, self._word_ids(uncached_words)])
        return cache_indices

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        """Return token IDs per word. Words starting at a safe split point are encoded together with preceding words."""
        data = as_byte_array(words)
        lengths = byte_lengths(words)
        offsets = lengths_to_offsets(lengths)
        first_class, second_class = (
            _BYTE_CLASSES[data.take(offsets[:-1] + i, mode="clip")] for i in (0, 1)
        )
        can_concat = (
            (lengths > 1) & (first_class == _SPACE) & (second_class >= _ALPHANUMERIC)
        )
        can_concat[::_WORDS_PER_CALL] = False
        chunks = binary_column(data, offsets[np.append(~can_concat, True)])
        ids = np.fromiter(chain.from_iterable(self._encoded(chunks)), np.uint32)
        return pa.ListArray.from_arrays(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets), ids
        )

    def _encoded(self, texts: pa.Array):
        for chunk in split_by_weight(byte_lengths(texts), _BYTES_PER_CALL):
            batch = texts[chunk].cast(pa.string()).to_pylist()
            yield from (
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.uint32())
        )


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    return (
        model.get("type") == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in added_tokens
        )
    )
