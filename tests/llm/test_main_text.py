"""All pages are synthetic, and some are intentionally malformed."""

from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.llm.corpus import read_table
from quayside.llm.main_text import (
    PRIOR_WEIGHTS,
    extract_main_text,
    fit_block_classifier,
    main_text,
)
from quayside.llm.mincut import min_cut_source_side
from quayside.session import create_small_df
from tests.llm.texts import make_prose
from tests.support import assert_rows_equal, sample_archive

ONE, TWO, OTHER = (make_prose(Random(seed), 45) for seed in range(3))
BODY = f"<h1>Title</h1><p>{ONE}</p><p>So.</p><p>{TWO}</p>"
TEXT = f"Title {ONE} So. {TWO}"
MENU = "<ul>" + '<li><a href="/">Link</a>' * 5 + "</ul>"
COMMENTS = f'<div class="c"><b>Ann</b><p>{OTHER}</p></div>' * 3

PAGES = {
    "landmarks": (
        f"<head><title>T</title><style>p{{}}</style><script>x='</p>'</script></head><header><h1>Site</h1></header>"
        f"<nav>{MENU}</nav><main><article>{BODY}</article><aside><p>{OTHER}</aside></main><footer>{OTHER}</footer>",
        TEXT,
    ),
    "class names": (
        f'<div class="cookieNotice"><p>{OTHER}</div><div class="page has-sidebar"><div id="content">{BODY}</div>'
        f'<div class="sidebar">{OTHER}</div></div><div id="comments">{COMMENTS * 3}</div>',
        TEXT,
    ),
    "no hints": (
        f'<div class="a">{MENU}</div><div class="b">{BODY}</div><div class="d"><h3>3 answers</h3>{COMMENTS}</div>'
        f'<div class="e">{MENU}<p>We use cookies.</p></div><div>© Example</div>',
        TEXT,
    ),
    "a short article known only by the title": (
        f"<title>A few words of news</title><div><p>A few words of news today.<p>That is all there is to say.</div>"
        f"<div>{COMMENTS}</div>",
        "A few words of news today. That is all there is to say.",
    ),
    "comments known only by their heading": (
        f"<main><div>{BODY}</div><div><h3>Comments (3)</h3>{COMMENTS}</div></main>",
        TEXT,
    ),
    "a byline between headline and text": (
        f'<div class="t"><h1>Title</h1></div><div><a href="/">By Ann</a></div><div class="u"><p>{ONE}<p>So.<p>{TWO}'
        f"</div><div>{COMMENTS}</div>",
        TEXT,
    ),
    "table layout": (f"<table><tr><td>{MENU}<td>{BODY}<tr><td>© Example</table>", TEXT),
    "form around the page": (
        f"<form>{MENU}<div>{BODY}</div><button>Send</button></form>",
        TEXT,
    ),
    "furniture inside the article": (
        f'<article><header><h1>Title</h1></header><p>{ONE}<div class="ad">{OTHER}</div><p>So.<p hidden>{OTHER}<p>{TWO}'
        f'<form><p>{OTHER}</p></form><section class="comments"><article>{OTHER}</article></section>{MENU}</article>',
        TEXT,
    ),
    "teasers": (
        f"<article>{BODY}</article><div><article><h2>More</h2><p>Short.</article></div>",
        TEXT,
    ),
    "lists, tables and a lone link": (
        f'<article><p>{ONE}<p><a href="/">A link</a><h2>Part</h2><ul><li>x<li>y</ul><table><tr><td>1<td>2</table>'
        f"<pre>a\n  b</pre><p>{TWO}</article>",
        f"{ONE} A link Part x y 1 2 a b {TWO}",
    ),
    "references and inline tags": (
        "<article><p>\n A&amp;B&nbsp;&#x1F620; &lt;p&gt; un<b>bro</i>ken<br>line"
        "<!-- no --> <![x]>end.</p>Tail.</article>",
        "A&B \U0001f620 <p> unbroken line end. Tail.",
    ),
    "only furniture": (
        f"<nav>{MENU}</nav><article></article><footer>{OTHER}</footer>",
        "",
    ),
    "no markup": (ONE, ONE),
}


def test_min_cut_matches_brute_force():
    rng = Random(13)
    for _ in range(300):
        scores = [rng.randint(-6, 6) for _ in range(rng.randint(2, 8))]
        edges = [
            (*rng.sample(range(len(scores)), 2), rng.randint(0, 5))
            for _ in range(rng.randrange(14))
        ]

        def cut_cost(labels):
            unary_cost = sum(
                abs(score)
                for score, label in zip(scores, labels)
                if (score > 0) != label
            )
            return unary_cost + sum(
                capacity for u, v, capacity in edges if labels[u] != labels[v]
            ), sum(labels)

        assert tuple(min_cut_source_side(scores, edges)) == min(
            product([False, True], repeat=len(scores)), key=cut_cost
        )


@pytest.fixture(scope="module", params=["prior", "fitted"])
def weights(request, spark):
    if request.param == "prior":
        return np.array(list(PRIOR_WEIGHTS.values()))
    return fit_block_classifier(read_table(spark, sample_archive("sf0.01"), "pages"))


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_main_text_from_each_layout(weights, layout):
    html, expected = PAGES[layout]
    assert main_text(html.encode(), weights) == expected


def test_handles_edge_case_long_and_deeply_nested_pages(spark):
    long_page = "<article>" + f"<p>{ONE}" * 20_000, " ".join([ONE] * 20_000)
    cases = [
        (None, ""),
        ("", ""),
        ("<", ""),
        long_page,
        ("<div><b>" * 20_000 + BODY, TEXT),
        *[PAGES["no hints"]] * 2,
    ]
    pages = create_small_df(
        spark,
        [(None if html is None else 1, html) for html, _ in cases],
        "page_id long, html string",
    )
    pages = pages.withColumns({"text": F.lit(0), "label": F.lit("mine")})
    extracted = extract_main_text(pages, fit_block_classifier(pages))
    assert_rows_equal(
        extracted.filter("NOT html <=> '<'").select("html", "text"),
        [case for case in cases if case[0] != "<"],
    )
    assert extracted.count() == len(cases)
    assert fit_block_classifier(pages.limit(0)).tolist() == list(PRIOR_WEIGHTS.values())
