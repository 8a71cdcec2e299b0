"""Cached word-level encoding produces the same token IDs as encoding whole texts."""

import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from equipoise.llm.tasks import CHUNK_BYTES, iter_chunks
from equipoise.llm.tokenizing import CachedEncoder, TextEncoder, read_vocabulary_file

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,'$×aZs1é\u0301\u00a0\u2003\u3000\x85\x1c中Σ",
    "  ",
    "'ll",
    "<|endoftext|>",
]
TEXT = (
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join) | st.text()
)


@pytest.fixture(
    scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json", "prefixed"]
)
def encoders(request):
    if request.param == "prefixed":
        # A prefix space makes splitting texts unsafe, which the encoder must detect.
        tokenizer_config = json.loads(read_vocabulary_file("byte_bpe_50k.json"))
        tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
        definition = json.dumps(tokenizer_config).encode()
    else:
        definition = read_vocabulary_file(request.param)
    return TextEncoder(definition), Tokenizer.from_buffer(definition)


@settings(deadline=None, max_examples=200)
@given(texts=st.lists(TEXT, min_size=1))
def test_splitting_texts_preserves_token_ids(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder(pa.array(["skipped", *texts])[1:], 7)
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]


def test_trailing_whitespace_is_not_split_at_text_boundary(encoders):
    encoder, tokenizer = encoders
    texts = ["", "\n\n", ".", "a  ", "", "b\n\n", "c"]
    ids, offsets = encoder(pa.array(texts), 7)
    actual = [ids[start : end - 1].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_whitespace_before_special_token_is_not_split(encoders):
    encoder, tokenizer = encoders
    for token in tokenizer.get_added_tokens_decoder().values():
        text = f"\n\n{token}a   {token} b \n{token}"
        ids, _ = encoder(pa.array([text]), 7)
        assert ids[:-1].tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_alphabetic_characters_match_reference_tokenizer(encoders):
    encoder, tokenizer = encoders
    text = " ".join(f"{c}{c}x{c}\n{c}" for c in map(chr, range(0x600)) if c.isalpha())
    ids, _ = encoder(pa.array([text]), 7)
    assert ids[:-1].tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_cache_eviction_preserves_results():
    cache_misses = []

    def encode(words):
        cache_misses.extend(words)
        return [list(word.encode()) for word in words]

    cached_encoder = CachedEncoder(encode, capacity=600)
    for start in [0, 0, 5, 20, 40, 60, 20]:
        words = [str(number) for number in range(start, start + 15)]
        assert cached_encoder(pa.array(words)).to_pylist() == [
            list(word.encode()) for word in words
        ]
    assert cache_misses.count("0") == 1 and cache_misses.count("34") == 2


def test_chunks_split_on_row_boundaries_and_preserve_all_rows():
    sizes = [0, CHUNK_BYTES // 2, 3 * CHUNK_BYTES, 0, CHUNK_BYTES, 1]
    batch = pa.record_batch({"text": ["x" * size for size in sizes]})
    chunks = list(iter_chunks([batch, batch[:0]]))
    assert len(chunks) == 3 and pa.concat_batches(chunks) == batch
