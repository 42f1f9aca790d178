"""All prompts and answers are synthetic."""

import os
from collections import defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quayside.llm.packing import (
    SequenceLimits,
    pack_bins,
    pack_examples,
    build_training_sequences,
)
from quayside.llm.tokens import Encoder, read_tokenizer
from quayside.session import create_small_df
from tests.llm.texts import EDGE_CASE_ROWS, make_prose
from tests.support import collect_rows


@pytest.fixture(scope="module")
def plain_ids(tokenizer):
    reference_tokenizer = Tokenizer.from_str(tokenizer)
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


def validate_sequences(segments, limits: SequenceLimits) -> list[list]:
    """Group segments by sequence, asserting that each sequence is contiguous and within the limits."""
    sequences = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == sum(
            previous.length for previous in sequences[segment.sequence_id]
        )
        sequences[segment.sequence_id].append(segment)
    for sequence in sequences.values():
        assert (
            sum(segment.length for segment in sequence) <= limits.tokens
            and len(sequence) <= limits.segments
        )
        assert sum(segment.loss_tokens for segment in sequence) <= limits.loss_tokens
    return list(sequences.values())


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(file):
    tokenizer_json = read_tokenizer(str(Path(os.environ["TOKENIZER_DIR"], file)))
    rng = Random(14)
    fragments = [
        " ",
        " ",
        "\n",
        "\t",
        "\r",
        "\xa0",
        "\N{EM SPACE}",
        "\N{IDEOGRAPHIC SPACE}",
        "\x85",
        "\x1c",
        "\0",
    ]
    fragments += [
        "the",
        "'s",
        "'",
        "1",
        ".",
        ",",
        "é",
        "\U0001f620",
        "<|endoftext|>",
        "<",
        "«",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(4000)]
    encoded = Encoder(tokenizer_json).encode(
        pa.array(["skipped", *texts], pa.binary())[1:]
    )
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    assert [ids.tolist() for ids in encoded] == [encoding.ids for encoding in expected]


def test_items_with_complementary_sizes_share_a_bin():
    item_sizes = np.array([(5, 1, 4), (5, 1, 4), (5, 1, 1), (5, 1, 1), (5, 1, 0)])
    assert list(pack_bins(item_sizes, np.array([10, 9, 5]))) == [[0, 2], [1, 3], [4]]


def test_packs_every_token_exactly_once_with_high_utilization(
    corpus, tokenizer, plain_ids
):
    rng = Random(15)
    docs = [
        *((n, make_prose(rng, int(rng.expovariate(1 / 200)) + 1)) for n in range(800)),
        *EDGE_CASE_ROWS,
    ]
    df = (
        corpus(docs)
        .withColumns({"prompt": F.lit("unused"), "partition": F.lit("x")})
        .repartition(2, "doc_id")
    )
    segments = pack_examples(df, tokenizer, pool_pieces=300).coalesce(1).collect()
    expected = [
        (doc_id, start, len(ids), ids[start : start + 2048])
        for doc_id, ids in ((doc_id, [*plain_ids(text), 1]) for doc_id, text in docs)
        for start in range(0, len(ids), 2048)
    ]
    actual = [
        (row.doc_id, row.start, row.doc_tokens, np.frombuffer(row.ids, "<u4").tolist())
        for row in segments
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert (
        sum(segment.length for segment in segments)
        / (2048 * len(validate_sequences(segments, SequenceLimits())))
        > 0.98
    )


def test_instruction_examples_respect_token_segment_and_loss_limits(
    spark, tokenizer, plain_ids
):
    rng = Random(16)
    limits = SequenceLimits(tokens=256, segments=4, loss_tokens=100)
    pairs = [
        (n, make_prose(rng, rng.randint(1, 60)), make_prose(rng, rng.randint(1, 50)))
        for n in range(300)
    ]
    pairs += [(300, None, None), (301, make_prose(rng, 400), "Yes.")]
    examples = create_small_df(
        spark, pairs, "doc_id long, question string, text string"
    )
    segments = pack_examples(examples, tokenizer, limits, prompt="question").collect()
    validate_sequences(segments, limits)
    for doc_id, question, answer in pairs:
        doc_segments, n_answer = [
            segment for segment in segments if segment.doc_id == doc_id
        ], len(plain_ids(answer)) + 1
        assert sum(segment.loss_tokens for segment in doc_segments) == n_answer
        assert (len(doc_segments) == 1) == (
            n_answer <= 100 and len(plain_ids(question)) + n_answer <= 256
        )


def test_training_sequences_contain_packed_segments_and_mask_prompts_and_padding(
    spark, tokenizer
):
    rng = Random(17)
    limits = SequenceLimits(tokens=256, segments=4, loss_tokens=200)
    pairs = [
        (n, make_prose(rng, rng.randint(1, 60)), make_prose(rng, rng.randint(1, 50)))
        for n in range(100)
    ]
    pairs += [(doc_id, None, text) for doc_id, text in EDGE_CASE_ROWS]
    examples = create_small_df(
        spark, pairs, "doc_id long, question string, text string"
    ).coalesce(2)
    packed = validate_sequences(
        pack_examples(examples, tokenizer, limits, "question").collect(), limits
    )
    padded = build_training_sequences(
        examples, tokenizer, limits, "question", pad_id=-1
    ).collect()
    by_id = {row.sequence_id: row for row in padded}
    assert len(padded) == len(packed)
    for segments in packed:
        ids = [
            id_
            for segment in segments
            for id_ in np.frombuffer(segment.ids, "<u4").tolist()
        ]
        mask = [
            i >= segment.length - segment.loss_tokens
            for segment in segments
            for i in range(segment.length)
        ]
        padding = 0 if len(ids) in (1, 2, 4, 8, 16, 32, 64, 128) else 256 - len(ids)
        metadata = [segment.doc_id for segment in segments], [
            segment.length for segment in segments
        ]
        assert by_id[segments[0].sequence_id][1:] == (
            *metadata,
            ids + [-1] * padding,
            mask + [False] * padding,
        )


@pytest.mark.parametrize(
    ("text", "length"), [("one two three", 4), ("one two three four", 2048)]
)
def test_sequence_with_power_of_two_length_is_not_padded(
    corpus, tokenizer, text, length
):
    assert collect_rows(
        build_training_sequences(corpus([(1, text)]), tokenizer).select(
            F.size("input_ids")
        )
    ) == [(length,)]


def test_packing_is_independent_of_row_order_within_partition(corpus, tokenizer):
    docs = [(n, "All of one length.") for n in range(50)]
    forward, backward = (
        pack_examples(corpus(rows).coalesce(1), tokenizer, SequenceLimits(32))
        for rows in (docs, docs[::-1])
    )
    assert collect_rows(forward) == collect_rows(backward)


def test_handles_empty_input_and_rejects_invalid_limits(corpus, tokenizer):
    assert (
        pack_examples(corpus([]), tokenizer).isEmpty()
        and build_training_sequences(corpus([]), tokenizer).isEmpty()
    )
    with pytest.raises(ValueError, match="at least 1"):
        SequenceLimits(loss_tokens=0)
