"""Tests that word-by-word encoding produces the same token IDs as encoding whole texts."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pricelake.llm import tokens
from pricelake.llm.queries import resolve_tokenizer_path
from pricelake.llm.texts import Texts
from tests.llm.corpora import generate_text

WHITESPACE_CHARS = " \n\t\r\x0b\x1c\x00\x85\xa0\u180e\u2003\u2028\u3000"
TEXT_FRAGMENTS = [*WHITESPACE_CHARS, *"\u0301aéèΣİ7.'😀한", "'s", "<|endoftext|>"]


def encode_to_lists(vocabulary: tokens.Vocabulary, texts: list[str]) -> list[list[int]]:
    ids, offsets = vocabulary.encode(Texts.of(pa.array(texts, pa.string())))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("special_as_text", [False, True])
def test_encoding_matches_reference_tokenizer(name, special_as_text):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    tokenizer.encode_special_tokens = special_as_text

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join)),
        st.booleans(),
    )
    def assert_ids_match(texts, by_words):
        vocabulary = tokens.Vocabulary(
            resolve_tokenizer_path(name), 1, by_words, special_as_text
        )
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
        ]
        assert encode_to_lists(vocabulary, texts) == expected

    assert_ids_match()


def test_word_cache_eviction_bounds_memory_without_changing_ids(
    vocabulary, ids_of, monkeypatch
):
    monkeypatch.setattr(tokens, "_MAX_REMEMBERED_BYTES", 5000)
    for seed in range(4):
        texts = [generate_text(seed, 9000), "x" * 9000]
        assert encode_to_lists(vocabulary, texts) == [*map(ids_of, texts)]
        assert tokens._get_encoder(vocabulary.path, False).words.nbytes <= 5000


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(RuntimeError, match="TOKENIZER_DIR"):
        resolve_tokenizer_path("any.json")
