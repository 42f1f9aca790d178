"""All texts are synthetic, and some are intentionally low quality."""

import re
from collections import Counter
from random import Random

from pyspark.sql import functions as F

from quayside.llm.line_rules import apply_line_rules, clean_documents
from tests.llm.texts import EDGE_CASE_ROWS, make_prose
from tests.support import assert_rows_equal, collect_rows

MEASURES = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
CLEAN_TEXT = make_prose(Random(6), 60)


def reference_measures(text: str | None) -> tuple:
    split_words = re.compile(r"[^\x20\x09-\x0D]+").findall
    words = split_words(text or "")
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeats = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    symbols, failed = sum(char in "#*$%&|<>" for char in text or ""), len(
        words
    ) < 50 or 2 * repeats > len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        repeats,
        failed,
    )


def test_measures_match_reference_implementation(corpus):
    rng = Random(7)
    fragments = [
        "a",
        "b",
        "é\U0001f620",
        "<",
        "|",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\u00a0",
        "\x1c",
    ]
    docs = [
        *(
            (n, "".join(rng.choices(fragments, k=rng.randrange(400))))
            for n in range(300)
        ),
        *EDGE_CASE_ROWS,
    ]
    docs.append((999, "again and " * 40_000))
    result = apply_line_rules(
        corpus(docs).withColumns({"n_words": F.lit("x"), "fields": F.lit(1)})
    )
    assert_rows_equal(
        result.select("doc_id", "fields", *MEASURES),
        [(id_, 1, *reference_measures(text)) for id_, text in docs],
    )


def test_each_rule_removes_only_failing_lines(corpus):
    failing = {
        "Home | News | Sport | Weather.": (1, 0, 0, 0),
        "Sign in": (1, 0, 0, 0),
        "This site uses cookies to improve your visit.": (0, 1, 0, 0),
        "a line that never ends": (0, 0, 1, 0),
        "BUY!! IT!! NOW!!": (0, 0, 1, 0),
        "so### many$$$ marks.": (0, 0, 1, 0),
        CLEAN_TEXT: (0, 0, 0, 1),
    }
    passing = [
        "She went home.",
        'He said: "Fine!"',
        "It costs $5 & more than 3% of the rest.",
        "这是一个句子。",
        " ",
    ]
    texts = [f"{CLEAN_TEXT}\n\n{line}\n\nThe end." for line in (*failing, *passing)]
    count_cols = [
        "n_navigation_lines",
        "n_boilerplate_lines",
        "n_punctuation_lines",
        "n_dup_lines",
    ]
    expected = [
        (f"{CLEAN_TEXT}\n\n\nThe end.", *violations) for violations in failing.values()
    ]
    expected += [(text, 0, 0, 0, 0) for text in texts[len(failing) :]]
    result = apply_line_rules(corpus(enumerate(texts))).select(
        "doc_id", "cleaned_text", *count_cols
    )
    assert_rows_equal(result, [(doc_id, *row) for doc_id, row in enumerate(expected)])


def test_drops_documents_when_removed_fraction_exceeds_limit(corpus):
    valid_text = CLEAN_TEXT.rjust(600, "x")
    at_limit, over_limit = (f"{valid_text}\n{'y' * size}" for size in (399, 400))
    docs = corpus(
        [
            (1, at_limit),
            (1, at_limit),
            (2, over_limit),
            (3, "Too short."),
            (4, None),
            (5, ""),
        ]
    )
    cleaned = clean_documents(
        docs.withColumns(
            {"n_chars": F.lit(0), "kept": F.lit(False), "report": F.lit("r")}
        )
    )
    assert collect_rows(cleaned) == [(1, valid_text, 600, False, "r")] * 2


def test_avoids_python_udfs_and_shuffles_and_handles_empty_input(corpus):
    plan = (
        clean_documents(corpus(EDGE_CASE_ROWS))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Python|Arrow|Exchange", plan)
    assert apply_line_rules(corpus([])).isEmpty()
