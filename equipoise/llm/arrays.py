"""Ragged array helpers that store the words, terms or tokens of many texts in one flat array."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: ``codes`` index ``distinct``, and ``owners`` index the texts."""

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    lengths: np.ndarray

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values`` (one value per distinct word) over the words of each text."""
        return segment_sums(word_values[self.codes], self.lengths)


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the non-empty words."""
    tokens = pc.ascii_split_whitespace(texts)
    return dictionary_encode_words(
        tokens, pc.binary_length(tokens.flatten()).to_numpy() > 0
    )


def dictionary_encode_words(tokens: pa.ListArray, mask: np.ndarray) -> EncodedWords:
    """Dictionary-encode each text's tokens, keeping only those selected by ``mask``."""
    flat = tokens.flatten()
    lengths = tokens.value_lengths().to_numpy()
    if not mask.all():
        flat = flat.filter(mask)
        lengths = segment_sums(mask, lengths)
    encoded = flat.dictionary_encode()
    return EncodedWords(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_segment_ids(lengths),
        lengths,
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum the integers in each consecutive segment. Empty segments sum to zero."""
    return np.diff(lengths_to_offsets(values)[lengths_to_offsets(lengths)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges given by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def count_pairs(segment_ids: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct (segment id, 32-bit item) pairs and their counts."""
    pairs, counts = np.unique(segment_ids << 32 | items, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Wrap ``values`` as a zero-copy binary array, split into rows at element ``offsets``."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary_array(
    array: pa.Array, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary or string column into a flat array of values and its row offsets."""
    array = array.cast(pa.large_binary())
    _, offsets_buffer, data = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    values = np.frombuffer(data[offsets[0] : offsets[-1]], dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_string_list(strings: pa.Array) -> list[str]:
    """Convert a string column to a list, several times faster than ``to_pylist``."""
    return strings.to_numpy(zero_copy_only=False).tolist()
