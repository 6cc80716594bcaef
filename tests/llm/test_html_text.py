"""Tests that HTML extraction returns the full article without boilerplate across page layouts."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartcast.llm.html_text import composite_density, extract_main_text, with_main_text
from cartcast.runtime import create_small_dataframe
from tests.llm.corpus import get_physical_plan, generate_text


def generate_sentence(seed, n_words):
    return " ".join(generate_text(seed, n_words).split())


TITLE = "A short title"
BLOCKS = [
    generate_sentence(1, 60),
    "Brief.",
    generate_sentence(2, 120),
    generate_sentence(3, 45),
]
PARAGRAPHS = [f"<p>{block}</p>" for block in BLOCKS]
BODY = "".join(PARAGRAPHS)
LINKS = (
    "<ul>"
    + "".join(
        f'<li><a href="/{i}">{generate_sentence(i, 2)}</a></li>' for i in range(8)
    )
    + "</ul>"
)
NOISE = generate_sentence(9, 14)
COMMENTS = "".join(
    f"<article><p>{generate_sentence(20 + i, 150)}</p></article>" for i in range(6)
)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><h1>{TITLE}</h1>{BODY}</article>"
    f'<section id="comments">{COMMENTS}</section></main><aside><p>{generate_sentence(8, 400)}</aside><footer>{NOISE}</footer>',
    "unnamed comments": f"<nav>{LINKS}</nav><main><article><h1>{TITLE}</h1>{BODY}</article><div>{COMMENTS}</div>",
    "marked-up body": f'<nav>{LINKS}</nav><article><h1>{TITLE}</h1><div itemprop="articleBody">{BODY}</div></article>',
    "highlighted code": f'<h1>{TITLE}</h1>{PARAGRAPHS[0]}<pre><span class="comment">{BLOCKS[1]}</span></pre>{PARAGRAPHS[2]}{PARAGRAPHS[3]}',
    "unnamed boxes": f"<div>{LINKS}</div><div>{NOISE}</div><div><div><h1>{TITLE}</h1>{BODY}</div><div><h3>More</h3>"
    f"{LINKS}</div></div><div><p>{NOISE}</p></div>",
    "headline above the text": f"<div>{LINKS}</div><div><h1>{TITLE}</h1><div>{BODY}</div><div>{LINKS}</div></div>"
    f"<div>{NOISE}</div>",
    "no headline tag": f"<div>{LINKS}</div><div><h2>{TITLE}</h2>{BODY}</div><div>{NOISE}</div>",
    "table": f"<table><tr><td>{LINKS}<td><h1>{TITLE}</h1>{BODY}<tr><td>{NOISE}</table>",
    "line breaks": f"<div>{LINKS}</div><div>{'<br><br>'.join([TITLE, *BLOCKS])}</div><div>{NOISE}</div>",
    "split by an advert": f'<div>{LINKS}</div><div class="x"><h2>{TITLE}</h2>{PARAGRAPHS[0]}{PARAGRAPHS[1]}{PARAGRAPHS[2]}</div>'
    f'<div><a href="/buy">{NOISE}</a></div><div class="x">{PARAGRAPHS[3]}</div><div>{NOISE}</div>',
    "sections with inserts": f"<nav>{LINKS}</nav><article><header><h1>{TITLE}</h1></header><section>{PARAGRAPHS[0]}{PARAGRAPHS[1]}"
    f'</section><div class="adSlot">{NOISE}</div><form><p>{NOISE}</p><input></form><section>{PARAGRAPHS[2]}</section>'
    f"<p hidden>{NOISE}</p><script>var a = '<p>{NOISE}';</script>{PARAGRAPHS[3]}<div>{LINKS}</div></article>",
    "wrapped in a form": f'<form><div class="page has-sidebar"><div class="sidebar"><p>{generate_sentence(8, 400)}</p></div>'
    f"<div><h1>{TITLE}</h1>{BODY}</div></div></form>",
    "unclosed": f"<title>Tab</title><nav>{LINKS}</nav><article><h1>{TITLE}</h1><p><b>{'<br><p>'.join(BLOCKS)}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert extract_main_text(
        f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}"
    ) == "\n".join([TITLE, *BLOCKS])


def test_density_matches_published_formula_and_penalises_links():
    base = math.log(200 / 150 * 50 + 0.1 * 200 + math.e)
    assert composite_density(200, 8, 50, 2, 0.1) == pytest.approx(
        25 * math.log(4 * 4) / math.log(base)
    )
    assert (
        composite_density(200, 8, 0, 0, 0.1)
        > 10 * composite_density(200, 8, 200, 4, 0.1)
        > 0
    )


def test_entities_are_decoded_and_inline_markup_does_not_split_words():
    html = '<p> A&amp;B\n\t&lt;i&gt; <b>bo</b>ld <a href="/">link</a>&#33;&nbsp;&#x1F642; &amp;amp;'
    assert (
        extract_main_text(f"{html}<!-- no --></p><p> </p><p>z")
        == "A&B <i> bold link! 🙂 &amp;\nz"
    )


def test_handles_deeply_nested_long_and_malformed_markup():
    assert extract_main_text("<div><b>" * 20_000 + "deep") == "deep"
    assert (
        extract_main_text("<article>" + "<p>many words here" * 30_000).count("\n")
        == 29_999
    )
    assert extract_main_text("<p>ok</p><![odd[ x ]]>" + "<a " * 20_000) == "ok"
    assert extract_main_text(f"<p>&#{'9' * 5000};") == "\ufffd"


HTML_FRAGMENTS = [
    "<p>",
    "</p>",
    "<a href>",
    "</a>",
    "<nav>",
    "<li>",
    "<td>",
    "<h1>",
    "<",
    "<!",
    "&#",
    "x",
    " ",
]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_yields_normalised_non_empty_lines(fragments):
    lines = extract_main_text("".join(fragments)).splitlines()
    assert all(line == " ".join(line.split()) != "" for line in lines)


def test_returns_one_row_per_page_without_shuffle(spark):
    htmls = [None, "", f"<nav>{LINKS}</nav>", LINKS, "plain 🙂", "<p>twice", "<p>twice"]
    pages_df = create_small_dataframe(
        spark,
        [(None, html, "old") for html in htmls],
        "page_id long, html string, text string",
    )
    result_df = with_main_text(pages_df)
    expected = [*[("", 0)] * 4, ("plain 🙂", 7), *[("twice", 5)] * 2]
    assert [(row.text, row.n_chars) for row in result_df.collect()] == expected
    assert (
        "Exchange" not in get_physical_plan(result_df)
        and with_main_text(pages_df.limit(0)).collect() == []
    )
