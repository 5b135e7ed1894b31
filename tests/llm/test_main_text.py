"""Tests for main text extraction. All pages in this file are synthetic."""

import html
import random
import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from quoteyard.llm import queries
from quoteyard.llm.main_text import (
    MainTextExtractor,
    find_max_subarray,
    fit_extractor,
    auto_label_articles,
)
from quoteyard.llm.page_tokens import read_page
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, prose
from tests.support import frame, get_physical_plan, values

LAYOUTS = {
    "elements": "<header><h1>Site</h1></header><nav>{menu}</nav><main><article>{story}</article>"
    "<section><h2>Voices</h2><p>{long}</section></main><aside><p>{long}</aside><footer>{short}",
    "classes": '<div class="page has-sidebar"><div id="topNav">{menu}</div><div class="post">'
    '{story}</div><div class="comment-list"><p>{long}</div><p class=cookie_notice>{short}</div>',
    "bare": "<div>{menu}</div><div>{short}</div><div><div>{story}</div></div><div>{short}</div>",
    "in a form": "<form id=all><div>{menu}</div><div>{story}</div><div>{short}</div></form>",
}
BOILERPLATE_HTML = '<div class="ad">Buy</div><script>"</p>"</script><form><label>Mail<input></label></form>'
HTML_FRAGMENTS = (
    "<p> </p> <li> <b> </b> <div> </div> <nav> <article> <h1> <tr> <td> < & x".split()
)


def make_page(seed, layout):
    rng = random.Random(seed)
    blocks = [" ".join(prose((seed, n), rng.randint(4, 70)).split()) for n in range(6)]
    article_template = (
        "<h1>{}</h1><p>{}<p><b>{}</p>{insets}<ul><li>{}<li>{}</ul><p>{}</p>"
    )
    menu = "".join(f'<li><a href="/{n}">{prose(n, 2)}</a>' for n in range(5))
    boilerplate = {
        "short": prose(-seed, 9),
        "long": prose(-seed, 400),
        "menu": f"<ul>{menu}</ul>",
    }
    page = LAYOUTS[layout].format(
        story=article_template.format(*blocks, insets=BOILERPLATE_HTML), **boilerplate
    )
    return {
        "html": f"<!DOCTYPE html><title>Title</title><body>{page}",
        "text": "\n\n".join(blocks),
    }


def pages(html_texts):
    rows = [
        {"page_id": n, "url": None, "html": text} for n, text in enumerate(html_texts)
    ]
    df = frame("page_id bigint, url string, html string", rows)
    return df.selectExpr(
        "*", *[f"'other' AS {name}" for name in ("text", *CONFLICTING_COLUMN_NAMES)]
    )


def make_labelled_df(rows):
    return frame("html string, text string", rows)


@pytest.fixture(scope="module")
def extractor():
    training_pages = [make_page(n, "elements")["html"] for n in range(30)]
    return fit_extractor(
        auto_label_articles(pages([*training_pages, None, "<article>"]))
    )


@given(st.lists(st.integers(-5, 5)))
def test_max_subarray_matches_brute_force(scores):
    sums = [sum(scores[i:j]) for j in range(len(scores) + 1) for i in range(j + 1)]
    assert sum(scores[position] for position in find_max_subarray(scores)) == max(sums)


def test_only_words_have_positive_weights(extractor):
    assert extractor.tallies
    assert all(
        (extractor.weight(feature) > 0) == feature.is_word
        for feature in extractor.tallies
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_articles_from_held_out_pages_including_unseen_layouts(
    extractor, layout
):
    rows = [make_page(n, layout) for n in range(100, 160)]
    extracted = extractor.texts_of(row["html"] for row in rows)
    assert sum(text == row["text"] for text, row in zip(extracted, rows)) >= 0.9 * len(
        rows
    )


def test_training_on_labelled_pages_changes_extraction():
    def make_example(seed):
        article = prose(seed, 20)
        return {
            "html": f"<p>{article}</p><ul><li>{prose(-seed, 5)}</li></ul>",
            "text": article,
        }

    fitted = fit_extractor(
        make_labelled_df([*map(make_example, range(50)), {"html": None, "text": "x"}])
    )
    assert fitted.texts_of([make_example(99)["html"]]) == [make_example(99)["text"]]
    assert MainTextExtractor().texts_of([make_example(99)["html"]]) != [
        make_example(99)["text"]
    ]


@pytest.mark.parametrize(
    ("inside", "text"),
    [
        ("<p> a&amp;b&nbsp;\n&#x1F600; &lt;p&gt; 1 < 2<br>c", "a&b 😀 <p> 1 < 2 c"),
        (
            "<P title='>'>un<EM>bro</EM>ken <a href=x/>link</a>.<!-- <p>no -->",
            "unbroken link.",
        ),
        (
            "<header><h1>Head</h1></header>one<hr>two<footer>Tags</footer>",
            "Head\n\none\n\ntwo",
        ),
        (
            "<p>one<p hidden>no<p>two<svg/> <span class=ad>no</span>three",
            "one\n\ntwo three",
        ),
        (
            "<h1>Head</h1><table><tr><td>a<td>b</table><article>Reply</article>",
            "Head\n\na\n\nb",
        ),
        ("<p>cut <b>off <a href='", "cut off"),
    ],
)
def test_extracts_expected_text_from_markup(extractor, inside, text):
    assert extractor.texts_of([f"<div>Notice</div><article>{inside}"]) == [text]


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_parses_malformed_html(fragments):
    tokens, blocks = read_page("".join(fragments))
    assert all(token.block is None or token.block < len(blocks) for token in tokens)


@pytest.mark.parametrize("unit", ["<div>x ", "<a ", "</b>", "<!--", "&#9", "<p><b>x"])
def test_pathological_pages_take_linear_time(unit):
    def measure_cpu_seconds(repeats):
        start_time = time.process_time()
        MainTextExtractor().texts_of([unit * repeats])
        return time.process_time() - start_time

    assert measure_cpu_seconds(40_000) < 40 * measure_cpu_seconds(4_000) + 0.5


def test_extracts_edge_case_pages_without_shuffle(extractor):
    long_text = " ".join(prose("long", 200_000).split())
    cases = [
        (None, ""),
        ("", ""),
        ("<nav>Home</nav>", ""),
        (f"<p>{long_text}", long_text),
        *[("a", "a")] * 2,
    ]
    extracted = extractor.extract(pages(page for page, _ in cases))
    assert values(extracted) == [(n, None, text) for n, (_, text) in enumerate(cases)]
    assert "Exchange" not in get_physical_plan(extracted)


def test_empty_input():
    assert fit_extractor(auto_label_articles(pages([]))).extract(pages([])).count() == 0


def test_extracts_articles_from_sample_pages(spark, data_dir):
    def extract_article(page):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        return "\n\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    sample_pages = values(spark.read.parquet(f"{data_dir}/pages.parquet"))
    expected = [
        (n, url, extract_article(page), len(extract_article(page)))
        for n, url, page in sample_pages
    ]
    assert values(queries.main_texts(spark, data_dir)) == expected
