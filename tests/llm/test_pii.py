"""All addresses, numbers and keys in these tests are synthetic."""

import re
from random import Random

from pyspark.sql import functions as F

from quayside.llm.pii import BootstrapConfig, find_personal_data, redact_personal_data
from quayside.session import create_small_df
from tests.llm.texts import EDGE_CASE_ROWS
from tests.support import assert_rows_equal

RULES_ONLY = BootstrapConfig(passes=0)


def digits(value: str) -> list[int]:
    return [int(char) for char in value if char in "0123456789"]


def is_card(value: str) -> bool:
    luhn_terms = (
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(digits(value)))
    )
    return 12 <= len(digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(digits(value)) <= 15,
    ),
}


def reference_spans(text: str | None) -> list[dict]:
    spans = [
        {"kind": kind, "start": match.start(), "end": match.end()}
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span["start"])


def test_rule_based_detection_matches_reference_regexes(corpus):
    fragments = [
        "a@b.c",
        "x",
        "_",
        "@",
        ".",
        "-",
        " ",
        "\n",
        "\U0001f620",
        "é",
        "+1 (555) 010-9999",
        "+",
        "1",
        "0",
        "256",
    ]
    fragments += [
        "10.0.0.255",
        "4111 1111 1111 1111",
        "4111111111111112",
        "0000000000000000000001.2.3.4",
        "٣",
    ]
    rng = Random(8)
    docs = [
        *(
            (n, "".join(rng.choices(fragments, k=rng.randrange(30))))
            for n in range(600)
        ),
        *EDGE_CASE_ROWS,
    ]
    result = find_personal_data(
        corpus(docs).withColumns({"spans": F.lit(1), "spans_key": F.lit(2)}), RULES_ONLY
    )
    assert_rows_equal(
        result.select("doc_id", "spans_key", "spans"),
        [(id_, 2, reference_spans(text)) for id_, text in docs],
    )


def test_handles_long_character_runs_and_thousands_of_matches(corpus):
    docs = [
        (1, "7" * 200_000),
        (2, "a" * 200_000 + " b@c" + ".d" * 50_000),
        (3, "é 10.0.0.1 " * 10_000),
    ]
    expected = [
        (1, docs[0][1]),
        (2, "a" * 200_000 + " [EMAIL]"),
        (3, "é [IP] " * 10_000),
    ]
    assert_rows_equal(redact_personal_data(corpus(docs), RULES_ONLY), expected)


def test_bootstrapping_learns_new_patterns_from_discovered_identifiers(corpus):
    seeds = [f"Contact: user{i}@example.org" for i in range(30)]
    first_pass_texts = [f"Contact: member-{i}0417x" for i in range(1, 9)]
    second_pass_text = "Seen at the gate was member-90417x."
    negatives = [
        "Contact: 2020-01-31",
        "The model RTX-4090-ti is out.",
        "The model user1@example.org is out.",
    ]
    docs = corpus(
        enumerate(
            [
                second_pass_text,
                *negatives,
                *first_pass_texts,
                *seeds * 3,
                *(f"{text}.uk" for text in seeds),
            ]
        )
    )

    def find_identifiers(passes):
        spans = find_personal_data(
            docs, BootstrapConfig(passes, min_confidence=0.65)
        ).select("text", F.inline("spans"))
        return {
            row.text[row.start : row.end]
            for row in spans.filter("kind = 'identifier'").collect()
        }

    assert find_identifiers(1) == {f"member-{i}0417x" for i in range(1, 9)}
    assert find_identifiers(2) == {f"member-{i}0417x" for i in range(1, 10)}


def test_credentials_seed_detection_of_values_with_same_format(corpus):
    tokens = [Random(seed).randbytes(20).hex() for seed in range(9)]
    redactions = {
        f'API_TOKEN = "{token}"': 'API_TOKEN = "[IDENTIFIER]"' for token in tokens[:8]
    }
    redactions |= {
        f"Pasted {tokens[8]} by mistake.": "Pasted [IDENTIFIER] by mistake.",
        "Password: correct7horse": "Password: [IDENTIFIER]",
        "Try correct7horse again.": "Try [IDENTIFIER] again.",
        f"Use AKIA{'MADEUP00' * 2} there.": "Use [IDENTIFIER] there.",
        f"No digit in AKIA{'INVENTED' * 2}.": "No digit in [IDENTIFIER].",
    }
    unchanged = [
        "The model RTX-4090-ti is out.",
        "token: 2020-01-31",
        "Betoken: chapter-12",
        "A secret 1990s-era bar",
    ]
    expected = redactions | dict(zip(unchanged, unchanged))
    assert_rows_equal(
        redact_personal_data(corpus(enumerate(expected))),
        list(enumerate(expected.values())),
    )


def test_known_identifiers_seed_detection_of_unseen_identifiers(spark, corpus):
    texts = [
        *(f"Booked for guest G-{'7' * (6 + i)}." for i in range(10)),
        "password=correct7horse",
    ]
    known = create_small_df(
        spark,
        [*((f"G-{'7' * (6 + i)}",) for i in (*range(9), 0)), (None,)],
        "value string",
    )
    config = BootstrapConfig(passes=1, key_formats=(), field_labels=())
    expected = ["Booked for guest [IDENTIFIER]."] * 10 + texts[10:]
    assert_rows_equal(
        redact_personal_data(corpus(enumerate(texts)), config, known),
        list(enumerate(expected)),
    )


def test_redacts_labelled_values_regardless_of_format(spark, corpus):
    # These credentials are fake test values.
    redactions = {
        "password: hunter2": "password: [IDENTIFIER]",
        "passphrase = correcthorsebattery": "passphrase = [IDENTIFIER]",
        "account number: 123456789012": "account number: [IDENTIFIER]",
        "Paid into 123456789012.": "Paid into [IDENTIFIER].",
        "Listed as 123456789013.": "Listed as [IDENTIFIER].",
        '{"passphrase": "correct horse", "a": "b"}': '{"passphrase": "[IDENTIFIER]", "a": "b"}',
        "Note: passwd=long1234word!x#y, then go.": "Note: passwd=[IDENTIFIER], then go.",
        "SSN: 123 45 6789 on file": "SSN: [IDENTIFIER] on file",
        "secret: x!a@b.org#y": "secret: [IDENTIFIER][EMAIL][IDENTIFIER]",
        "password: a@b.org": "password: [EMAIL]",
        "Password: open. Keep it open.": "Password: [IDENTIFIER]. Keep it open.",
        "password: 1990-05-17": "password: [IDENTIFIER]",
    }
    unchanged = [
        "It rained on 1990-05-17.",
        "Status: open",
        'password: "", next',
        "Part 123456789014",
    ]
    expected = redactions | dict(zip(unchanged, unchanged))
    known = create_small_df(spark, [("123456789013",)], "value string")
    assert_rows_equal(
        redact_personal_data(corpus(enumerate(expected)), known=known),
        list(enumerate(expected.values())),
    )


def test_high_confidence_pattern_detects_short_field_values(corpus):
    texts = [
        "Contact: bob",
        "Weather: fine",
        *(f"Contact: user{i}@example.org" for i in range(9)),
    ]
    redacted = redact_personal_data(
        corpus(enumerate(texts)), BootstrapConfig(passes=1)
    ).filter("doc_id < 2")
    assert_rows_equal(redacted, [(0, "Contact: [IDENTIFIER]"), (1, "Weather: fine")])


def test_redaction_replaces_only_matched_spans(corpus):
    redactions = {
        "\ufeff\U0001f620 a@b.org\ufeff, 10.0.0.1": "\ufeff\U0001f620 [EMAIL]\ufeff, [IP]",
        "Call +4222 2222 2222 2 now, 100%s": "Call [PHONE] now, 100%s",
    }
    docs = corpus([*enumerate(redactions), *EDGE_CASE_ROWS]).withColumns(
        {"n_chars": F.lit(0), "spans": F.lit("mine")}
    )
    expected = [*enumerate(redactions.values()), *EDGE_CASE_ROWS]
    lengths = [None if text is None else len(text) for _, text in expected]
    assert_rows_equal(
        redact_personal_data(docs),
        [(*row, length, "mine") for row, length in zip(expected, lengths)],
    )


def test_handles_empty_input(corpus):
    assert find_personal_data(corpus([])).isEmpty()
