"""All words and invalid UTF-8 sequences are synthetic."""

from random import Random
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import AddedToken, Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from quayside.llm import tokens
from quayside.llm.tokens import Encoder

TEXT_FRAGMENTS = [
    *" \n\t\xa0.,'1é<\U0001f620",
    " ",
    "the",
    "ing",
    "'s",
    "'",
    "re",
    "<|endoftext|>",
    "<mask>",
    "«é»",
]


def make_random_texts(fragments: list[bytes], count: int = 2000) -> list[bytes]:
    rng, fragments = Random(21), [*map(str.encode, TEXT_FRAGMENTS), *fragments]
    return [b"".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(count)]


def assert_token_ids_match_reference(
    encoder: Encoder, tokenizer_json: str, texts: list[bytes]
) -> None:
    batches = (
        pa.array(texts[start : start + 500], pa.binary())
        for start in range(0, len(texts), 500)
    )
    decoded = [text.decode(errors="replace") for text in texts]
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        decoded, add_special_tokens=False
    )
    assert [ids.tolist() for batch in batches for ids in encoder.encode(batch)] == [
        encoding.ids for encoding in expected
    ]


def test_rare_words_are_tokenized_in_batches_and_cached(tokenizer):
    rng, encoder = Random(20), Encoder(tokenizer)
    texts = [
        b"".join(b" " + bytes(rng.choices(b"aehinorst", k=9)) for _ in range(20))
        for _ in range(500)
    ]
    encoder._tokenizer = tokenizer_spy = Mock(wraps=encoder._tokenizer)
    assert_token_ids_match_reference(encoder, tokenizer, texts * 3)
    inputs = [
        text
        for call in tokenizer_spy.encode_batch_fast.call_args_list
        for text in call.args[0]
    ]
    assert 0 < len(inputs) < len(texts) and sum(map(len, inputs)) < 1.05 * sum(
        map(len, texts)
    )


def test_token_ids_are_correct_after_cache_collisions_and_eviction(
    tokenizer, monkeypatch
):
    monkeypatch.setattr(tokens, "SLOT_BITS", 4)
    monkeypatch.setattr(tokens, "REMEMBERED_FRAGMENTS", 1500)
    assert_token_ids_match_reference(
        Encoder(tokenizer), tokenizer, make_random_texts([])
    )


def test_long_cached_fragment_is_not_copied_on_each_slot_collision(
    tokenizer, monkeypatch
):
    monkeypatch.setattr(
        tokens, "_slots", lambda fragments: np.zeros(len(fragments), int)
    )
    monkeypatch.setattr(
        tokens.pc, "not_equal", not_equal_spy := Mock(wraps=tokens.pc.not_equal)
    )
    assert_token_ids_match_reference(
        Encoder(tokenizer), tokenizer, [b"x" * 5000, *[b""] * 499, b" the" * 1000]
    )
    assert max(call.args[0].nbytes for call in not_equal_spy.call_args_list) < 20_000


def test_invalid_utf8_does_not_misalign_token_ids_of_other_words(tokenizer):
    invalid_utf8 = [
        b"\xff",
        b"\xc3",
        b"\xe2\x80",
        b"\x80",
        b"\xed\xa0\x80",
        b"\xc0\xaf",
    ]
    assert_token_ids_match_reference(
        Encoder(tokenizer), tokenizer, make_random_texts(invalid_utf8)
    )


@pytest.mark.parametrize(
    "added",
    [
        AddedToken("<mask>", lstrip=True),
        AddedToken("<mask>", single_word=True),
        AddedToken("«é»"),
    ],
)
def test_token_ids_match_reference_with_added_tokens(tokenizer, added):
    extended = Tokenizer.from_str(tokenizer)
    extended.add_tokens([added])
    assert_token_ids_match_reference(
        Encoder(extended.to_str()), extended.to_str(), make_random_texts([])
    )


def test_token_ids_match_reference_with_incomplete_byte_vocabulary():
    partial_bpe = Tokenizer(BPE({"t": 0, "h": 1, "e": 2, "th": 3}, [("t", "h")]))
    partial_bpe.pre_tokenizer = ByteLevel(add_prefix_space=False)
    assert_token_ids_match_reference(
        Encoder(partial_bpe.to_str()), partial_bpe.to_str(), make_random_texts([])
    )
