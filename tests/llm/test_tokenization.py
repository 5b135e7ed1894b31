from functools import cache
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from quoteyard.llm.settings import PACKING_TOKENIZER, STORE_TOKENIZER
from quoteyard.llm.tokenization import Encoder, Vocabulary

FRAGMENTS = [*" \n\t\r\x1c\x85\xa0 \u3000\u0301.,'sΣİ中😀a7", "  ", "'ll"]
FRAGMENTS += ["<|endoftext|>", " word", " Été", "!", "$"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(
    max_size=25
)


@cache
def pair(name):
    vocabulary = Vocabulary.named(name, 2)
    return Encoder(vocabulary), Tokenizer.from_file(vocabulary.path)


def encode_texts(encoder, texts):
    tokens = encoder.encode(pa.array(["skipped", *texts])[1:])
    return [tokens.ids[start:end].tolist() for start, end in pairwise(tokens.bounds)]


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, STORE_TOKENIZER])
@settings(deadline=None, max_examples=500)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_cached_word_encoding_matches_full_text_encoding(name, texts):
    encoder, tokenizer = pair(name)
    assert encoder.cuts_words
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
    ]
    assert encode_texts(encoder, texts) == expected


def test_sentences_end_after_punctuation_and_before_newline():
    tokens = pair(STORE_TOKENIZER)[0].encode(
        pa.array(["Go on. Now", "", "one two\nthree"])
    )
    assert tokens.bounds.tolist() == [0, 5, 6, 11]
    assert tokens.sentence_ends.tolist() == [3, 8]


def test_falls_back_to_full_text_encoding_when_word_splitting_is_unsupported(tmp_path):
    tokenizer = Tokenizer.from_file(Vocabulary.named(STORE_TOKENIZER, 2).path)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "prefixing.json"))
    encoder = Encoder(Vocabulary.named("prefixing.json", 2, str(tmp_path)))
    assert encode_texts(encoder, ["one\ntwo"]) == [
        [*tokenizer.encode("one\ntwo").ids, 2]
    ]


def test_special_tokens_can_be_encoded_as_plain_text():
    path = Vocabulary.named(STORE_TOKENIZER, 2).path
    (ids,) = encode_texts(
        Encoder(Vocabulary(path, 2, specials_as_text=True)), ["<|endoftext|>"]
    )
    assert len(ids) > 2
