"""Tokenization with public vocabularies, cached to avoid re-encoding repeated words."""

import os
import re
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from equipoise.llm.arrays import (
    to_binary_array,
    to_string_list,
    lengths_to_offsets,
    from_binary_array,
)

_CACHE_BYTES = 48 << 20
_PIECES_PER_BATCH = 4096

_WHITESPACE_BYTES = b" \n"
# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# Latin, Greek and Cyrillic letters, none of which combines with its neighbours.
_LETTERS = [letter for letter in map(chr, range(0x530)) if letter.isalpha()]
_PROBE_TEXT = (
    "It's a probe, of  Cuts.\nNext:\n\nline. \n é,b.c 12 ü\u00a0 x camelCase ΟΔΟΣ Éa.\n"
)

EncodeFn = Callable[[list[str]], list[list[int]]]


def read_vocabulary_file(name: str) -> bytes:
    """Read a vocabulary file from a path, or from ``TOKENIZER_DIR`` if given only a file name.

    The content is broadcast to tasks, so executors do not need a copy of the file.
    """
    is_basename = Path(name).name == name
    return Path(os.environ["TOKENIZER_DIR"] if is_basename else "", name).read_bytes()


class CachedEncoder:
    """Encodes distinct strings as lists of integers, using a size-bounded cache."""

    def __init__(self, encode: EncodeFn, capacity: int = _CACHE_BYTES):
        self._encode, self._capacity = encode, capacity
        self._known = pa.array([], pa.string())
        self._answers = pa.array([], pa.list_(pa.int32()))

    def __call__(self, keys: pa.Array) -> pa.ListArray:
        keys = keys.cast(pa.string())
        # Use the cache as the probe side so the hash table is built on the smaller side.
        input_indices = (
            pc.index_in(self._known, value_set=keys).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(keys), -1)
        cache_indices[input_indices[hits]] = hits

        is_miss = cache_indices < 0
        misses = keys.filter(is_miss)
        cache_indices[is_miss] = len(self._known) + np.arange(len(misses))
        batches = (
            misses.slice(i, _PIECES_PER_BATCH)
            for i in range(0, len(misses), _PIECES_PER_BATCH)
        )
        self._known = pa.concat_arrays([self._known, misses])
        self._answers = pa.concat_arrays([self._answers, *map(self._encoded, batches)])

        encoded = self._answers.take(cache_indices)
        if self._known.nbytes + self._answers.nbytes > self._capacity:
            # Frequent strings tend to be cached early, so evict the newer half.
            half = len(self._known) // 2
            self._known, self._answers = self._known[:half], self._answers[:half]
        return encoded

    def _encoded(self, pieces: pa.Array) -> pa.ListArray:
        encoded = self._encode(to_string_list(pieces))
        offsets = lengths_to_offsets(np.fromiter(map(len, encoded), np.int64))
        values = np.fromiter(chain.from_iterable(encoded), np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


class TextEncoder:
    """Encodes texts to the same ids as a ``tokenizers`` definition, without adding special tokens.

    Texts are split at word boundaries that standard pre-tokenizers never merge across, and the
    pieces are looked up in a cache. If splitting changes the encoding of a probe text, the encoder
    falls back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: bytes):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode(texts: list[str]) -> list[list[int]]:
            return [
                row.ids
                for row in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            ]

        self.size = tokenizer.get_vocab_size()
        self._lookup = CachedEncoder(_make_piece_encoder(tokenizer, encode))
        self._cuts_words = True
        added_tokens = [*map(str, tokenizer.get_added_tokens_decoder().values())]
        # Added tokens are extracted first, so whitespace before one is not a word boundary.
        self._no_word_leads = bytes(
            {*_UNICODE_SPACE_LEAD_BYTES, *(t.encode()[0] for t in added_tokens)}
        )
        probe = " ".join([_PROBE_TEXT, *added_tokens])
        if [self(pa.array([probe]), 0)[0][:-1].tolist()] != encode([probe]):
            self._lookup = CachedEncoder(encode)
            self._cuts_words = False

    def id_type(self, end_id: int) -> np.dtype:
        """Return the narrowest little-endian dtype (uint16 or uint32) that fits every token id."""
        return np.dtype("<u2" if max(self.size - 1, end_id) < 1 << 16 else "<u4")

    def __call__(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids, with ``end_id`` after each text, and text offsets."""
        data, text_offsets = from_binary_array(texts, np.uint8)
        if self._cuts_words:
            is_boundary = _find_word_boundaries(data, self._no_word_leads)
        else:
            is_boundary = np.zeros(len(data) + 1, bool)
        # Trailing whitespace is not a word boundary, regardless of how the next text starts.
        is_boundary[text_offsets[1:] - 1] = False
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)

        pieces = (
            to_binary_array(data, piece_offsets).view(pa.string()).dictionary_encode()
        )
        encoded = self._lookup(pieces.dictionary).take(pieces.indices)
        offsets = encoded.offsets.to_numpy()[
            np.searchsorted(piece_offsets, text_offsets)
        ]
        ids = encoded.flatten().to_numpy().astype(self.id_type(end_id))
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


def _make_piece_encoder(tokenizer: Tokenizer, encode: EncodeFn) -> EncodeFn:
    """Wrap ``encode`` with a fast path that passes plain words directly to the tokenizer's model.

    Normalisation and pre-tokenization cost three times as much as merging, and for a string of
    letters they only remap individual characters. That mapping is precomputed from the tokenizer.
    """

    def pre_tokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    if not tokenizer.pre_tokenizer:
        return encode
    probes = {
        char: pre_tokenize(f"{char}a")
        for char in [*_LETTERS, *_WHITESPACE_BYTES.decode()]
    }
    char_map = {
        char: pieces[0][:-1] for char, pieces in probes.items() if len(pieces) == 1
    }
    letters = "".join(filter(str.isalpha, char_map))
    translation_table = str.maketrans(char_map)
    is_plain_word = re.compile(f"[{''.join(char_map)}]?[{letters}]+").fullmatch
    tokenize = tokenizer.model.tokenize

    def encode_pieces(pieces: list[str]) -> list[list[int]]:
        return [
            (
                [token.id for token in tokenize(piece.translate(translation_table))]
                if is_plain_word(piece)
                else encode([piece])[0]
            )
            for piece in pieces
        ]

    return encode_pieces


def _find_word_boundaries(data: np.ndarray, excluded_leads: bytes) -> np.ndarray:
    """Return a boolean mask of word boundaries in UTF-8 bytes.

    Marks the last whitespace byte before a word, and punctuation from ``!`` to ``/`` that follows
    a Latin-1 letter.
    """

    def is_in(values: np.ndarray, byte_set: bytes) -> np.ndarray:
        return np.logical_or.reduce([values == byte for byte in byte_set])

    current, next_ = data[:-1], data[1:]
    mask = np.zeros(len(data) + 1, bool)
    mask[:-2] = (
        is_in(current, _WHITESPACE_BYTES)
        & (next_ > ord(" "))
        & ~is_in(next_, excluded_leads)
    )
    punct_indices = np.flatnonzero(data[2:] - ord("!") <= ord("/") - ord("!")) + 2
    prev_byte = data[punct_indices - 1]
    lead_byte = data[punct_indices - 2]
    is_accented = (lead_byte == 0xC3) & ~is_in(prev_byte, "×÷".encode())
    mask[punct_indices[((prev_byte | 0x20) - ord("a") < 26) | is_accented]] = True
    return mask
