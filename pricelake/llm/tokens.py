"""Text tokenisation with a word cache, so that each distinct word is tokenised only once."""

import functools
import itertools
import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from pricelake.llm.texts import (
    Texts,
    sizes_to_offsets,
    is_space,
    to_list_array,
    offsets_to_segment_ids,
    segment_sums,
)

# Each slice scans the whole word cache once, so use large slices to amortise the cost.
ENCODING_SLICE_BYTES = 6 << 20

_MAX_REMEMBERED_BYTES = 40 << 20
_WORDS_PER_INPUT, _INPUTS_PER_CALL = 128, 32

# The last two UTF-8 bytes of each non-ASCII character that Unicode has classified as whitespace.
_WIDE_SPACE_ENDINGS = [
    int.from_bytes(char.encode()[-2:])
    for char in [*filter(str.isspace, map(chr, range(0x80, 0x3001))), "\u180e"]
]


@dataclass(frozen=True)
class Vocabulary:
    """A `tokenizers` file accessible to every executor, and the end-of-document token id.

    Set `by_words` if the tokenizer always splits where whitespace follows a word, as byte-level
    and word-level BPE do. This produces the same ids several times faster.
    With `special_as_text`, special token strings in the input are encoded as ordinary text.
    """

    path: str
    end_id: int
    by_words: bool = False
    special_as_text: bool = False

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and their offsets."""
        encoder = _get_encoder(self.path, self.special_as_text)
        ids, offsets = (
            encoder.by_words(texts) if self.by_words else encoder.whole(texts)
        )
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


def _find_word_offsets(texts: Texts) -> np.ndarray:
    """Return word offsets, splitting texts where ASCII whitespace follows non-whitespace."""
    data = texts.data
    splits = np.flatnonzero(is_space(data[1:]) & (data[:-1] > 0x20)) + 1
    multibyte_splits = splits[data[splits - 1] >= 0x80]
    suffixes = (
        data[multibyte_splits - 2].astype(np.int32) << 8 | data[multibyte_splits - 1]
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[splits] = True
    is_boundary[multibyte_splits[np.isin(suffixes, _WIDE_SPACE_ENDINGS)]] = False
    is_boundary[texts.bounds] = True
    return np.flatnonzero(is_boundary)


def _flatten(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    offsets = sizes_to_offsets(np.fromiter(map(len, lists), np.int64, len(lists)))
    return (
        np.fromiter(itertools.chain.from_iterable(lists), np.int32, offsets[-1]),
        offsets,
    )


class _Encoder:
    """A tokenizer with a size-limited LFU word cache that counts each word once per slice."""

    def __init__(self, path: str, special_as_text: bool):
        # Each task has one core, so tokenizer parallelism would only cause thread contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = special_as_text
        self.words = pa.array([], pa.large_string())
        self.ids = pa.array([], pa.list_(pa.int32()))
        self.uses = np.zeros(0, np.int32)

    def whole(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        encode = functools.partial(self.tokenizer.encode, add_special_tokens=False)
        return _flatten([encode(text).ids for text in texts.to_arrow().to_pylist()])

    def by_words(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        offsets = _find_word_offsets(texts)
        words = Texts(texts.data, offsets).to_arrow().dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        sizes = segment_sums(
            ids.value_lengths().to_numpy(), np.searchsorted(offsets, texts.bounds)
        )
        return ids.flatten().to_numpy(), sizes_to_offsets(sizes)

    def _ids_of(self, distinct_words: pa.Array) -> pa.ListArray:
        # Build the hash table on the slice's words (the smaller side) and probe it with the cache.
        match_indices = pc.index_in(self.words, distinct_words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(match_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[match_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self.words) + np.arange(len(misses))

        self._learn(distinct_words.take(misses))
        self.uses[cache_indices] += 1
        ids = self.ids.take(cache_indices)
        while self.words.nbytes + self.ids.nbytes > _MAX_REMEMBERED_BYTES:
            retained = np.sort(
                np.argsort(self.uses, kind="stable")[len(self.uses) // 4 + 1 :]
            )
            self.words, self.ids = self.words.take(retained), self.ids.take(retained)
            self.uses = self.uses[retained]
        return ids

    def _learn(self, words: pa.Array) -> None:
        batch_size = _WORDS_PER_INPUT * _INPUTS_PER_CALL
        ids = [
            self._tokenize(words[i : i + batch_size])
            for i in range(0, len(words), batch_size)
        ]
        self.words = pa.concat_arrays([self.words, words])
        self.ids = pa.concat_arrays([self.ids, *ids])
        self.uses = np.pad(self.uses, (0, len(words)))

    def _tokenize(self, words: pa.Array) -> pa.ListArray:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        starts = range(0, len(word_list), _WORDS_PER_INPUT)
        encodings = self.tokenizer.encode_batch(
            [word_list[start : start + _WORDS_PER_INPUT] for start in starts],
            is_pretokenized=True,
            add_special_tokens=False,
        )
        ids, offsets = _flatten([encoding.ids for encoding in encodings])
        word_ids, _ = _flatten([encoding.word_ids for encoding in encodings])
        sizes = np.bincount(
            offsets_to_segment_ids(offsets) * _WORDS_PER_INPUT + word_ids,
            minlength=len(words),
        )
        return to_list_array(ids, sizes_to_offsets(sizes))


@functools.lru_cache(maxsize=1)
def _get_encoder(path: str, special_as_text: bool) -> _Encoder:
    """Return the cached encoder for this Python worker, which Spark reuses across tasks."""
    return _Encoder(path, special_as_text)
