"""Encode texts with a pretrained tokenizer, caching the token ids of each word."""

import json
from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from skyledger.llm.arrays import to_binary_array, lengths_to_offsets, concat_ranges
from skyledger.llm.words import span_hashes

# UTF-8 leading bytes, ASCII and multi-byte, that never start a whitespace character.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
_WORDS_PER_CALL = 256
_BYTES_PER_SLOT = 4


class _GrowableLists:
    """An append-only ragged array, backed by value and offset buffers that double when full."""

    def __init__(self, dtype):
        self.count = 0
        self._values = np.zeros(0, dtype)
        self._offsets = np.zeros(1, np.uint32)

    @property
    def size(self) -> int:
        return self._offsets[self.count]

    def add(self, values: np.ndarray, offsets: np.ndarray) -> None:
        base_offset = self.size
        self._values = _write_with_resize(self._values, base_offset, values)
        self._offsets = _write_with_resize(
            self._offsets, self.count, base_offset + offsets
        )
        self.count += len(offsets) - 1

    def take(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = self._offsets[indices].astype(np.int64)
        lengths = self._offsets[indices + 1] - starts
        return self._values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)


class TokenEncoder:
    """A caching encoder that matches ``Tokenizer.encode(text, add_special_tokens=False)``.

    Byte-level BPE never merges across the whitespace before a word. For such tokenizers, the
    encoder splits texts there and caches the ids for up to ``max_bytes`` of words, which is several
    times faster. Other tokenizers encode whole texts. When wrapped in a ``PackageBroadcast``, the
    encoder keeps its cache across tasks.
    """

    def __init__(self, tokenizer_json: str, max_bytes: int = 12_000_000):
        self._definition = tokenizer_json
        self._max_bytes = max_bytes
        self._tokenizer = None
        config = json.loads(tokenizer_json)
        self._by_word = _is_byte_level_bpe(config)
        if self._by_word:
            added_tokens = {
                token["content"].encode(): token["id"]
                for token in config["added_tokens"]
            }
            vocab = config["model"]["vocab"] | added_tokens
            self._token_bytes = np.zeros(max(vocab.values()) + 1, np.int64)
            self._token_bytes[list(vocab.values())] = list(map(len, vocab))
            self._opens_word = np.isin(np.arange(256), _VISIBLE_BYTES)
            self._opens_word[[content[0] for content in added_tokens]] = False

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated uint32 token ids of all texts, and each text's offsets."""
        if self._tokenizer is None:
            self._load()
        if not self._by_word:
            return self._encode_each(texts)
        if self._words.size > self._max_bytes:
            self._forget()
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        is_boundary = self._word_starts(data)
        # Trailing whitespace in one text does not belong to the next text's first word.
        is_boundary[text_offsets[1:] - 1] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids, offsets = self._ids.take(self._numbers(words.dictionary)[words.indices])
        return ids.astype("<u4"), offsets[np.searchsorted(word_offsets, text_offsets)]

    def _load(self) -> None:
        self._tokenizer = Tokenizer.from_str(self._definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        if self._by_word:
            self._forget()

    def _forget(self) -> None:
        """Reset the cache to only the empty word at index 0, which every hash slot points to."""
        self._slots = np.zeros(self._max_bytes // _BYTES_PER_SLOT, np.int32)
        self._words = _GrowableLists(np.uint8)
        self._ids = _GrowableLists(np.min_scalar_type(len(self._token_bytes)))
        for lists in (self._words, self._ids):
            lists.add(np.zeros(0), lengths_to_offsets([0]))

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask, of length ``len(data) + 1``, of spaces and newlines that precede a word."""
        is_start = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
        is_start[spaces] = self._opens_word[data[spaces + 1]]
        return is_start

    def _numbers(self, words: pa.BinaryArray) -> np.ndarray:
        """Return the cache indices of distinct words. A miss is encoded and overwrites its slot."""
        data, offsets = _unpack_buffers(words)
        slots = span_hashes(np.pad(data, (0, 8)), offsets[:-1], np.diff(offsets)) % len(
            self._slots
        )
        indices = self._slots[slots]
        misses = pc.indices_nonzero(
            pc.not_equal(to_binary_array(*self._words.take(indices)), words)
        )
        if len(misses):
            next_index = self._words.count
            self._learn(*_unpack_buffers(words.take(misses)))
            indices[misses] = self._slots[slots[misses]] = next_index + np.arange(
                len(misses)
            )
        return indices

    def _learn(self, data: np.ndarray, offsets: np.ndarray) -> None:
        """Encode and cache new words in batches, using token lengths to split the ids by word."""
        joinable = self._word_starts(data)[offsets]
        joinable[:-1] &= np.diff(offsets) > 1
        joinable[::_WORDS_PER_CALL] = False
        bounds = offsets[~joinable].tolist()
        ids, _ = self._encode_each(
            [data[start:end].tobytes() for start, end in zip(bounds, bounds[1:])]
        )
        self._ids.add(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )
        self._words.add(data, offsets)

    def _encode_each(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        decoded = (text.decode(errors="replace") for text in texts)
        id_lists = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in decoded
        ]
        return np.fromiter(chain.from_iterable(id_lists), "<u4"), lengths_to_offsets(
            list(map(len, id_lists))
        )


def _write_with_resize(array: np.ndarray, start: int, values: np.ndarray) -> np.ndarray:
    if start + len(values) > len(array):
        array, old_array = np.empty(2 * (start + len(values)), array.dtype), array
        array[:start] = old_array[:start]
    array[start : start + len(values)] = values
    return array


def _unpack_buffers(words: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers of a newly built (unsliced) Arrow array."""
    _, offsets, data = words.buffers()
    offsets = np.frombuffer(offsets, np.int32)[: len(words) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[: offsets[-1]], offsets


def _is_byte_level_bpe(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and "merges" in config["model"]
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["model"].get("end_of_word_suffix")
        and not config["model"].get("continuing_subword_prefix")
        and not any(
            token["rstrip"]
            or token["single_word"]
            or any(map(str.isspace, token["content"]))
            for token in config["added_tokens"]
        )
    )
