import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from punctua.llm.tokens import Encoder, Vocabulary
from tests.llm.support import EDGE_CASE_TEXTS

TEXT_FRAGMENTS = [
    " ",
    " ",
    " ",
    "\n",
    "\t",
    "\u00a0",
    "\u2003",
    "\u3000",
    "\u0085",
    "\u1680",
    "'",
    "s",
    "ll",
]
TEXT_FRAGMENTS += [
    "the",
    "é",
    "7",
    "!",
    ".",
    ",",
    "Z",
    "[",
    "語",
    "😀",
    "<|endoftext|>",
]
TEXT_STRATEGY = st.one_of(
    st.none(),
    st.text(),
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
)


@pytest.fixture(scope="module")
def forgetful_encoder(vocabulary):
    return Encoder(vocabulary, memo_words=20)


@settings(max_examples=500, deadline=None)
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=6))
def test_per_word_encoding_matches_reference_tokenizer(
    forgetful_encoder, token_ids, texts
):
    encoded = forgetful_encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
    assert [ids.tolist() for ids in encoded] == list(map(token_ids, texts))


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    vocabulary = Vocabulary.from_file("word_bpe_49k.json", end_id=49407)
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    expected = [
        [*tokenizer.encode(t or "", add_special_tokens=False).ids, 49407]
        for t in EDGE_CASE_TEXTS
    ]
    assert [
        ids.tolist() for ids in Encoder(vocabulary).encode(pa.array(EDGE_CASE_TEXTS))
    ] == expected
