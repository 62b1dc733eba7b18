"""Test that main text extraction recovers the articles embedded in synthetic HTML pages."""

import html
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermart.llm.extraction import (
    MAX_HOST_LIST,
    BoilerplateThresholds,
    extract_main_text,
    extract_host_texts,
)
from ordermart.llm.markup import read_blocks
from ordermart.llm.suffix_array import count_sharing_pages, build_suffix_array
from ordermart.operators.frames import create_literal_df
from tests.llm.corpora import Writer

PAGES_SCHEMA = "page_id long, url string, html string"
SEMANTIC_HTML = """<!DOCTYPE html><html><head><title>{headline}</title><script>var s = "</p>";</script></head><body>
<header><h1>The Site</h1><nav><a href="/">Home</a></nav></header><div class="cookie-notice">We use cookies.</div>
<main><article><header><h1>{headline}</h1></header>{paragraphs}<div class="ad">{noise}</div>
<p>Sign up to get each new story by mail.</p><footer>Tags</footer></article>
<section id="comments"><article><p>{noise}</p></article></section></main><aside>{noise}</aside>"""
# In this template, the boilerplate notices can only be detected by their repetition across pages.
NON_SEMANTIC_HTML = """<html><body><div class="c1"><a href="/">Home</a> <a href="/a">All stories</a></div>
<div class="c2">By staying on this site you agree to all of its terms.</div>
<div class="c3"><h1>{headline}</h1><div class="c4">{paragraphs}<p>Tell your friends about this story today.</p></div>
<div class="c5"><h3>What readers say</h3><div class="c6"><p>{noise}</p></div></div></div>
<div class="c7">Page made in {number} ms for the Example Company, all rights reserved.</div></body></html>"""
NESTED_HTML = """<form><div class="content-sidebar-wrap"><div id="header"><h1>The Site</h1></div><main><article>
<h1>{headline}</h1><div class="k1">{paragraphs}</div><div class="k2"><h2>{number} answers</h2><div><p>{noise}</p></div>
</div></article></main><div>{short}</div></div></form>"""
FLAT_HTML = """<body><p>Welcome to the oldest page of the valley.<h2>{headline}</h2>{paragraphs}
<p>Written and kept up by the friends of the valley."""
TABLE_HTML = """<table><tr><td><a href="/">Home</a><br>Opening hours are from nine to five on weekdays.
<td><b>{headline}</b><br>{lines}<td>{short}<tr><td>Printed on recycled electrons by the Example Company.</table>"""


def page(template: str, lines: list[str], generator: Writer) -> str:
    escaped = [html.escape(line).replace(" ", "\n  ", 1) for line in lines]
    return template.format(
        headline=escaped[0],
        paragraphs="".join(f"<p>{line}</p>" for line in escaped[1:]),
        lines="<br>".join(escaped[1:]),
        noise=generator.line(150),
        short=generator.line(),
        number=generator.random.randrange(999),
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=12), min_size=1, max_size=4),
    st.integers(1, 4),
)
def test_suffix_array_and_shared_ngram_counts_match_brute_force(pages, length):
    tokens = [
        token
        for page_id, page_tokens in enumerate(pages)
        for token in [*page_tokens, 3 + page_id]
    ]
    page_ids = [
        page_id
        for page_id, page_tokens in enumerate(pages)
        for _ in range(len(page_tokens) + 1)
    ]
    positions = range(len(tokens))
    assert build_suffix_array(np.array(tokens)).tolist() == sorted(
        positions, key=lambda start: tokens[start:]
    )
    page_counts = [
        len(
            {
                page_ids[j]
                for j in positions
                if tokens[j : j + length] == tokens[i : i + length]
            }
        )
        for i in positions
    ]
    expected = [max(page_counts[max(i - length + 1, 0) : i + 1]) for i in positions]
    assert (
        count_sharing_pages(np.array(tokens), np.array(page_ids), length).tolist()
        == expected
    )


def test_extracts_full_articles_from_every_layout(spark):
    generator, rows, expected = Writer(), [], []
    quotation = generator.line(30)
    for host, template in enumerate(
        [SEMANTIC_HTML, NON_SEMANTIC_HTML, NESTED_HTML, FLAT_HTML, TABLE_HTML]
    ):
        for i in range(40):
            lines = [
                generator.line(5),
                *generator.text(6).split("\n"),
                f"{generator.line()} <R&D> {generator.line()}",
            ]
            if i % 4 == 0 and template != FLAT_HTML:
                lines.insert(3, quotation)
            for _ in range(3 if i == 1 and template != FLAT_HTML else 1):
                rows.append(
                    (
                        len(rows),
                        f"https://Host{host}.example:80/{i}",
                        page(template, lines, generator),
                    )
                )
                expected.append((*rows[-1][:2], "\n".join(lines)))
    edge_case_rows = [
        (None, None, "<p>No id, no url"),
        (900, "not a url", None),
        (901, "http://alone.example", ""),
        rows[0],
    ]
    expected += [
        (None, None, "No id, no url"),
        (900, "not a url", ""),
        (901, "http://alone.example", ""),
        expected[0],
    ]
    extracted = extract_main_text(
        create_literal_df(spark, rows + edge_case_rows, PAGES_SCHEMA), group_pages=25
    )
    assert Counter(map(tuple, extracted.collect())) == Counter(expected)


def test_removes_boilerplate_when_most_host_pages_are_duplicates(spark):
    generator = Writer()
    articles = [generator.text().split("\n") for _ in range(21)]
    html_pages = [page(SEMANTIC_HTML, lines, generator) for lines in articles]
    rows = [
        (page_id, f"http://a.example/{page_id}", html_pages[min(page_id, 20)])
        for page_id in range(3_000)
    ]
    extracted = sorted(
        extract_main_text(create_literal_df(spark, rows, PAGES_SCHEMA)).collect()
    )
    assert [row.text for row in extracted] == [
        "\n".join(articles[min(page_id, 20)]) for page_id in range(3_000)
    ]


@pytest.mark.parametrize("sizes", [{"group_pages": 16}, {"group_bytes": 3_000}])
def test_grouped_extraction_matches_single_suffix_array_per_host(spark, sizes):
    generator, rows, expected = Writer(), [], []
    for host, template in enumerate(
        [SEMANTIC_HTML, NON_SEMANTIC_HTML, FLAT_HTML, SEMANTIC_HTML]
    ):
        notice = generator.line(12 if host < 3 else 2 * MAX_HOST_LIST)
        articles = [
            generator.text().split("\n") + [notice] * (i < 76 - host % 3)
            for i in range(100)
        ]
        articles += [[*articles[-1], generator.line()] for _ in range(30)]
        html_pages = [page(template, lines, generator) for lines in articles]
        rows += [
            (len(rows) + i, f"http://host{host}.example", markup)
            for i, markup in enumerate(html_pages)
        ]
        expected += extract_host_texts(
            list(map(read_blocks, html_pages)), BoilerplateThresholds()
        )
    extracted = extract_main_text(
        create_literal_df(spark, rows, PAGES_SCHEMA), **sizes
    ).collect()
    assert [row.text for row in sorted(extracted)] == expected


@pytest.mark.parametrize("template", [SEMANTIC_HTML, NON_SEMANTIC_HTML])
def test_preserves_article_when_most_host_pages_are_near_duplicates(template):
    generator = Writer()
    original = [generator.line(5), *generator.text(12).split("\n")]
    articles = [[*original, generator.line()] for _ in range(20)] + [
        generator.text().split("\n") for _ in range(4)
    ]
    texts = extract_host_texts(
        [read_blocks(page(template, lines, generator)) for lines in articles],
        BoilerplateThresholds(),
    )
    assert texts == ["\n".join(lines) for lines in articles]


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<article><p><b>open<br><p>caf&eacute; &#x1F642; &amp;lt; a<i>b</i>c</div>",
            "open\ncafé 🙂 &lt; abc",
        ),
        (
            "<p>1 < 2<!-- <p>no --> and <a href='x'>a link</a> in a sentence<![if x]>",
            "1 < 2 and a link in a sentence",
        ),
        (
            "<p hidden>no</p><p style='display: none'>no<p>yes<form><p>no</form><style>p{}</style>",
            "yes",
        ),
        ("<ul><li>one<li>two</ul>", "one\ntwo"),
        ("<div>" * 5_000 + "deep", "deep"),
        ("<p>" + "long " * 200_000, " ".join(["long"] * 200_000)),
    ],
    ids=range(6),
)
def test_extracts_single_page_using_markup_only(markup, text):
    assert extract_host_texts([read_blocks(markup)], BoilerplateThresholds()) == [text]
