import html
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import queries
from holdfast.llm.page_outline import parse_outline
from holdfast.llm.site_templates import (
    TemplateRule,
    extract_main_text,
    find_templates,
    extract_page_text,
)

HTML_FRAGMENTS = "<p> </p> <div> </div> <li> <td> <h1> <article> <nav> <script> </script> <svg/> <!-- --> <![x < > & &#0; a b"


def extract_without_template(page):
    return extract_page_text(parse_outline(page), {}, TemplateRule())[0]


def make_non_semantic_page(title, paragraphs, extra_html=""):
    """Build a page with no semantic markup to distinguish the article from boilerplate."""
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return (
        f"<body>Welcome to our site<div class=x{len(title)}><p>Home</p><p>About us</p></div>"
        f"<div><h2>{title}</h2>{body}<p>Tell a friend.</p></div>{extra_html}<div>All rights reserved, for ever.</div></body>"
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p> A\n <b>bo</b>ld&nbsp;&amp; &#233;&lt;p&gt;<br>x<p>Next",
            "A bold & é<p> x\n\nNext",
        ),
        (
            "<title>T</title><script>'<p>x</p>'</script><style>p{}</style><!-- c --><p>A <button>b</button>c",
            "A c",
        ),
        (
            "<header>Site</header><article><header><h1>T</h1></header><p>A</article><p>Other",
            "T\n\nA",
        ),
        (
            "<main><p>A<aside>B</aside><div class='adSlot'>C</div><form>D</form><p hidden>E</main>",
            "A",
        ),
        (
            "<div><p>A<ul><li>B<li>C</ul></div><div id=comments><article>Long comment</article></div>",
            "A\n\nB\n\nC",
        ),
        (
            "<form><div class='has-sidebar'><h1>T</h1><p>A</p></div><nav>B</nav></form>",
            "T\n\nA",
        ),
        (
            "<div class=a><h1>T</h1><p>Long text</div><div class=a>More</div><div class=b>Hi</div>",
            "T\n\nLong text\n\nMore",
        ),
        (
            "<div><a href=/>Home</a> <a href=/a>About</a></div><div><p>A<p><a href=/b>B</a></div>",
            "A\n\nB",
        ),
        (
            "<table><tr><td>A<td>B<tr><td>C</table><![if x]>D<a href='never closed",
            "A\n\nB\n\nC\n\nD",
        ),
        ("plain text, 1 < 2 &amp", "plain text, 1 < 2 &"),
        ("<p>A<!-- never <b>closed</b>", "A"),
        ("<nav>Only a menu</nav>", ""),
    ],
)
def test_extracts_single_page_text_from_markup(page, text):
    assert extract_without_template(page) == text


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert extract_without_template("<div>" * 20_000 + "deep") == "deep"
    assert extract_without_template("<p>word" * 20_000 + "<a " * 50_000) == "\n\n".join(
        ["word"] * 20_000
    )


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS.split()), max_size=25).map("".join))
def test_malformed_html_yields_whitespace_normalized_blocks(page):
    assert all(
        block == " ".join(block.split())
        for block in extract_without_template(page).split("\n\n")
    )


def test_removes_boilerplate_but_keeps_duplicate_articles_and_shared_lines(
    frame, with_clashes, at_any_size
):
    def make_article(article_id):
        quote = ["A line that some articles quote."] * (article_id % 4 == 0)
        return f"Story {article_id}", [
            f"The first paragraph of story {article_id} is a long one.",
            f"More on {article_id}.",
            *quote,
        ]

    def make_case(page_id, host, article_id, extra_html=""):
        title, paragraphs = make_article(article_id)
        return (
            page_id,
            f"http://{host}/{page_id}",
            make_non_semantic_page(title, paragraphs, extra_html),
        ), [title, *paragraphs]

    cases = [
        make_case(n, "Big.org", n, f"<div>Rotating offer {n % 5}</div>")
        for n in range(20)
    ]
    cases += [
        make_case(n, "big.org", 1, f"<footer>Visitor {n}</footer>")
        for n in range(20, 120)
    ]
    cases += [
        cases[0],
        make_case(None, "big.org", 2),
        ((200, "http://big.org/", None), []),
        ((201, None, ""), []),
    ]
    all_blocks = [
        "Welcome to our site",
        "Home",
        "About us",
        "T",
        "Text",
        "Tell a friend.",
        "All rights reserved, for ever.",
    ]
    cases += [
        ((202, url, make_non_semantic_page("T", ["Text"])), all_blocks)
        for url in ("http://small.org/", None)
    ]

    pages_df = with_clashes(
        frame("page_id bigint, url string, html string", [row for row, _ in cases])
    )
    actual = extract_main_text(pages_df).collect()
    assert Counter(row[:3] for row in actual) == Counter(
        (*row[:2], "\n\n".join(blocks)) for row, blocks in cases
    )
    assert {row.template_blocks for row in actual if row.page_id in range(20)} == {6}


def test_removes_frequent_banner_regardless_of_host_size(frame, at_any_size):
    # The pages are synthetic. The banner and the note each appear on under 2% of the large host's pages.
    def make_case(page_id, host, extra_text, is_kept):
        paragraphs = [
            f"The first paragraph of story {page_id} is a long one.",
            f"More on {page_id}.",
        ]
        markup = (
            f"<div><p>{paragraphs[0]}<p>{paragraphs[1]}</div><div>{extra_text}</div>"
        )
        return (page_id, f"http://{host}/{page_id}", markup), "\n\n".join(
            paragraphs + [extra_text] * is_kept
        )

    cases = [make_case(n, "big.example", "Section banner", False) for n in range(100)]
    cases += [
        make_case(n, "big.example", "A shared note", True) for n in range(100, 199)
    ]
    cases += [make_case(n, "big.example", "", False) for n in range(199, 5100)]
    cases += [cases[0], make_case(0, "other.example", "Section banner", True)]

    actual = extract_main_text(
        frame("page_id bigint, url string, html string", [row for row, _ in cases])
    ).collect()
    assert sum(row.template_blocks for row in actual) == 101
    assert Counter(row[:3] for row in actual) == Counter(
        (*row[:2], text) for row, text in cases
    )


def test_templates_from_previous_crawl_apply_to_new_pages(frame, at_any_size):
    def make_crawl_df(page_ids):
        rows = [
            (
                n,
                f"http://big.example/{n}",
                make_non_semantic_page(f"Story {n}", [f"The text of {n}."]),
            )
            for n in page_ids
        ]
        return frame("page_id bigint, url string, html string", rows)

    [actual] = extract_main_text(
        make_crawl_df([9]), templates=find_templates(make_crawl_df(range(3)))
    ).collect()
    assert actual.text == "Story 9\n\nThe text of 9."


def test_empty_input_returns_no_pages(frame):
    assert extract_main_text(
        frame("page_id bigint, url string, html string", [])
    ).isEmpty()


def test_extracts_exact_article_text_from_stored_pages(spark, small_dir, stored):
    rows_by_page_id = {
        row.page_id: row for row in queries.page_main_text(spark, small_dir).collect()
    }
    for page in stored("pages"):
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        texts = [
            " ".join(html.unescape(re.sub("<[^>]*>", " ", block)).split())
            for block in blocks
        ]
        row = rows_by_page_id[page["page_id"]]
        assert row.text == "\n\n".join(filter(None, texts)) and row.n_chars == len(
            row.text
        )
