"""Tests for main-text extraction on synthetic pages with known article text."""

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodmill.llm import queries
from moodmill.llm.html_extraction import (
    TokenWeights,
    find_max_subarray,
    extract_main_text,
    fit_token_weights,
)
from tests.handmade import make_df, read_rows, collect_sorted_rows
from tests.llm.handmade import prose, table

FIRST = prose(1, 60)
SECOND = prose(2, 40)
OTHER = prose(3, 150)
MENU = "<ul>" + "<li><a href='/x'>Go there</a></li>" * 5 + "</ul>"
PAGES = {
    "furniture around and inside": (
        f"<header><h1>Site</h1></header><nav>{MENU}</nav><div id=cookieNotice><p>{OTHER}</div>"
        f"<main><article><header><h1>Title</h1></header><p>{FIRST}<div class='x ad-slot'>Buy</div>"
        f"<form><label>Mail</label></form><p>End</p><section class=comments><article><p>{OTHER}"
        f"</article></section></article><div><p>{OTHER}</div></main><aside>{OTHER}</aside>",
        f"Title {FIRST} End",
    ),
    "no landmark": (
        f"<div>{MENU}</div><div><p>{FIRST}</p><div class=advert><a>Buy</a> <a>it</a></div>"
        f"<p>{SECOND} <a href=x>linked</a> end</p></div><div>{MENU}Imprint</div>",
        f"{FIRST} {SECOND} linked end",
    ),
    "a layout class is not furniture": (
        f"<form><div class='has-sidebar'><div class='post tag-ads'><p>{FIRST}</p></div>"
        f"<div class=sidebar>{OTHER}</div></div></form>",
        FIRST,
    ),
    "references, white space and inline tags": (
        "<article><p> a&amp;b &lt;p&gt;\n\t&#233;&#x1F600;&nbsp;un<b>break</b>able<br>1 < 2</p>",
        "a&b <p> é😀 unbreakable 1 < 2",
    ),
    "unshown parts": (
        "<title>No</title><ARTICLE><p title='a > b'>one<!-- <p>no --> <script>x='</p>no'</script>"
        "<style>p{}</style><span hidden>no</span><i style='display: none'>no</i>two</i></p>",
        "one two",
    ),
    "lists and tables": (
        "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table></article>",
        "a b c d e",
    ),
    "only furniture": (f"<nav>{MENU}</nav><footer>{OTHER}</footer>", ""),
    "no markup": ("just  text", "just text"),
    "cut off": (f"<p>{FIRST} &#{'9' * 5_000};<a href='", f"{FIRST} �"),
}


@pytest.fixture(scope="module")
def learned(spark, sample_dir):
    return fit_token_weights(queries.read_input(spark, sample_dir, "pages"))


@pytest.mark.parametrize("case", PAGES)
def test_extracts_main_text(learned, case):
    page, expected = PAGES[case]
    assert learned.main_text(page) == expected
    assert TokenWeights().main_text(page) == expected


@settings(deadline=None)
@given(st.lists(st.integers(-9, 9), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    bounds = range(len(scores) + 1)
    assert sum(scores[find_max_subarray(scores)]) == max(
        sum(scores[i:j]) for i in bounds for j in bounds
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from("""< > / = ' " &# ; <!-- --> <p <a </p> <script> x""".split())
    )
)
def test_handles_malformed_html(fragments):
    text = TokenWeights().main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_extracts_articles_from_sample_pages(spark, sample_dir, learned):
    pages = read_rows(sample_dir, "pages")
    expected = []
    for page in pages:
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        text = " ".join(html.unescape(re.sub("<.*?>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_rows(queries.page_texts(spark, sample_dir)) == sorted(
        expected
    )
    without_article_tags = [
        learned.main_text(page["html"].replace("article>", "div>")) for page in pages
    ]
    assert without_article_tags == [text for _, _, text, _ in expected]


def test_learns_layout_without_semantic_markup_from_labels(spark):
    rng, pages = random.Random(4), []
    for seed in range(60):
        lines = [prose(rng.random(), rng.randint(2, 9)) for _ in range(4)]
        body = "".join(f"<p>{line}</p>" for line in lines)
        pages.append(
            (f"<td>{prose(seed, 30)}</td>{body}<div>{OTHER}</div>", " ".join(lines))
        )
    weights = fit_token_weights(
        make_df(spark, "html string, article string", pages[:40]), "article"
    )
    assert all(weights.main_text(page) == text for page, text in pages[40:])
    assert all(TokenWeights().main_text(page) != text for page, text in pages[40:])


def test_handles_null_duplicate_and_very_long_pages(spark):
    nested_html = "<article>" + "<div><p>some words " * 30_000
    pages_df = table(
        spark,
        "pages",
        [(None, None, "a"), (1, "u", None), (1, "u", ""), (2, "u", nested_html)],
    )
    assert collect_sorted_rows(
        extract_main_text(pages_df, fit_token_weights(pages_df))
    ) == [
        (None, None, "a"),
        *[(1, "u", "")] * 2,
        (2, "u", " ".join(["some words"] * 30_000)),
    ]
