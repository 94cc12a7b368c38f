import html
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stratavec.llm import jobs
from stratavec.llm.extraction import (
    DEFAULT_WEIGHTS,
    extract_main_text,
    fit_block_weights,
    classify_blocks,
)
from stratavec.llm.html_blocks import split_blocks
from stratavec.llm.min_cut import find_min_cut_source_side
from tests.llm.support import generate_text, collect_records, read_records, table
from tests.support import collect_by_key, physical_plan

# All pages in this module are synthetic test data.
TITLE = "Rain returns"
FIRST = f"{generate_text(1, 60)}."
SECOND = f"{generate_text(2, 45)}."
THIRD = "It stopped."
BODY = f"<p>{FIRST}</p><p>{SECOND}</p><p>{THIRD}</p>"
ARTICLE = f"<h1>{TITLE}</h1>{BODY}"
MENU = (
    "<ul>"
    + "".join(f"<li><a href='/{index}'>Section {index}</a>" for index in range(6))
    + "</ul>"
)
COMMENT_HTML = f"<p>{generate_text(3, 70)}.</p>"
HTML_FRAGMENTS = '< > </ <p> </p> </a> <li> <td> <h1> <svg> </svg> <b> </b> <div> </div> x & " = <article> <header>'.split()
HTML_FRAGMENTS += ["<form>", "<script>", "<!--", "<br>", "<a href>", " "]

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU}</nav><main><article>{ARTICLE}</article>"
    f"<aside>{COMMENT_HTML}</aside></main><footer>{COMMENT_HTML}</footer>",
    "named": f"<div id=topNav>{MENU}</div><div class='cookie-box'>{COMMENT_HTML}</div><div class=post>{ARTICLE}</div>"
    f"<div id=sidebar><div class=content>{COMMENT_HTML}</div></div>",
    "nameless": f"<div>{MENU}</div><div>We use cookies.</div><div>{ARTICLE}</div><div><p>About us.</p>{MENU}</div>"
    "<div>© Example</div>",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE}<tr><td>Contact us</table>",
    "long comments": f"<article>{ARTICLE}<section id=comments>{f'<article>{COMMENT_HTML}</article>' * 20}</section>"
    "</article>",
    "nameless comments": f"<div>{ARTICLE}</div><div>{f'<div><div>Reader says:</div>{COMMENT_HTML}</div>' * 6}</div>",
    "interrupted": f"<article><header><h1><a href=/>{TITLE}</a></h1><p class=byline>By Someone</p></header>"
    f"<p>{FIRST}<div class=ad>{COMMENT_HTML}</div><p>{SECOND}<form>{COMMENT_HTML}<button>Go</button></form>"
    f"<p>{THIRD}{MENU}</article>",
    "wrapped": f"<form><div class='content-sidebar-wrap'><div class='entry tag-social'>{ARTICLE}</div>"
    f"{MENU}</div></form>",
    "headline apart": f"<div>{MENU}</div><h1>{TITLE}</h1><div>{FIRST}<br><br>{SECOND}<br>{THIRD}</div>",
    "sections": f"<div>{MENU}</div><div class=k1><h1>{TITLE}</h1><div class=z><p>{FIRST}</div><div class=q><p>{SECOND}"
    f"</div><p>{THIRD}</div><div class=w><h3>More</h3><p>{generate_text(4, 20)}.</p>{MENU}</div>",
    "remarks in main": f"<main><article>{ARTICLE}</article><section>{f'<article>{COMMENT_HTML}</article>' * 3}</section>",
    "remarks without article": f"<main><div>{ARTICLE}</div><div>{f'<div><b>Ann</b>{COMMENT_HTML}</div>' * 4}</div></main>",
    "main beside a sidebar": f"<div class=sidebar-layout><main>{ARTICLE}</main></div><footer>{COMMENT_HTML * 9}</footer>",
    "linked logo": f"<div><h1><a href=/>Site</a></h1>{MENU}</div><div>{ARTICLE.replace('h1', 'h2')}</div>",
    "marked teasers": f"<div>{ARTICLE}</div><div><article><a href=/>Next</a><p>{generate_text(5, 15)}.</article></div>",
    "hidden": f"<article>{ARTICLE}<p hidden>a</p><p style='display: none'>b</p><noscript><p>c</p></noscript></article>",
    "comments flag": f"<article class='post comments-open'><h2>{TITLE}</h2>{BODY}</article><footer>{COMMENT_HTML}</footer>",
    "sidebar flag": f"<div class=sidebar-right><div class=post><h2>{TITLE}</h2>{BODY}</div><aside>{COMMENT_HTML}</aside>",
    "captioned comments": f"<article>{ARTICLE}<section><h3>2 Comments</h3>{f'<div><b>Ann</b>{COMMENT_HTML}</div>' * 2}",
    "captioned long comments": f"<div>{MENU}</div><div>{ARTICLE}<div><h3>Comments</h3>{COMMENT_HTML * 3}</div></div>",
    "captioned teasers": f"<article>{ARTICLE}<div><h3>Related articles</h3><div><a href=/>Other</a>{COMMENT_HTML}</div>",
    "captioned advert": f"<article><h1>{TITLE}</h1><div><span>Advertisement</span>{COMMENT_HTML}</div>{BODY}</article>",
    "caption before the text": f"<div>{MENU}</div><div><p>Advertisement</p><h2>{TITLE}</h2>{BODY}</div>",
    "labelled comments": f"<article>{ARTICLE}<section aria-label='Reader comments'>{COMMENT_HTML}</section>"
    f"<div itemprop=comment>{COMMENT_HTML}</div></article>",
    "names run together": f"<div>{ARTICLE}<div id=commentarea>{COMMENT_HTML * 2}</div></div><div id=sitefooter>{COMMENT_HTML}",
    "nested comments": f"<article>{ARTICLE}<section>{f'<article>{COMMENT_HTML}</article>' * 3}</section></article>",
    "nested body": f"<article><h1>{TITLE}</h1><article class=commentary>{BODY}</article></article>",
    "headline above main": f"<nav>{MENU}</nav><h1>{TITLE}</h1><main>{BODY}</main>",
    "site name above main": f"<h1>Site</h1><main><h2>{TITLE}</h2>{BODY}</main>",
    "long site name": f"<div><h1>The long name of this site</h1>{MENU}</div><div>{ARTICLE}</div>",
    "wrapped paragraphs": f"<div>{MENU}</div><div><h1>{TITLE}</h1>"
    + BODY.replace("<p>", "<div><div><p>").replace("</p>", "</div></div>"),
    "unclosed header": f"<header>{MENU}<article>{ARTICLE}</article><footer>Contact</footer>",
    "header flag": f"<div class=fixed-header>{MENU}<div>{ARTICLE}</div></div>",
    "header of a post": f"<div>{MENU}</div><div class=post><header><h1>{TITLE}</h1></header>{BODY}</div>",
    "fields without a form": f"<article>{ARTICLE}<div><label>Your address</label><input><button>Go</button></div>",
}


def main_text(page, **options):
    return " ".join(
        text for text, _, is_content in classify_blocks(page, **options) if is_content
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 6)), max_size=14
    ),
)
def test_min_cut_finds_minimum_cost_labelling(unary_scores, edges):
    def cost(labels):
        unary = sum(
            abs(value)
            for value, label in zip(unary_scores, labels)
            if label != (value > 0)
        )
        return unary + sum(
            capacity for left, right, capacity in edges if labels[left] != labels[right]
        ), sum(labels)

    assert cost(find_min_cut_source_side(unary_scores, edges)) == min(
        map(cost, product([False, True], repeat=7))
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert main_text(LAYOUTS[layout]) == f"{TITLE} {FIRST} {SECOND} {THIRD}"


@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_preserves_lists_quotes_tables_and_code(tag):
    body = f"<p>{FIRST}<h2>Steps</h2><ol><li>One<li>See <a href=/>two</a></ol><blockquote><p>Said</blockquote>"
    body += "<table><tr><th>n<td>3</table><pre>x  =  1 <span class=comment>#</span></pre><p>End"
    assert (
        main_text(f"<div>{MENU}</div><{tag}>{body}</{tag}>")
        == f"{FIRST} Steps One See two Said n 3 x = 1 # End"
    )


@pytest.mark.parametrize("frame", ["article", "main", "div"])
@pytest.mark.parametrize(
    "heading",
    [
        "Discussion",
        "Related work",
        "Side effects",
        "Legal background",
        "Social impact",
        "Search strategy",
    ],
)
def test_preserves_sections_with_boilerplate_like_names(frame, heading):
    section = f"<section id={heading.lower().replace(' ', '-')}><h2>{heading}</h2><p>{SECOND}</p></section>"
    page = (
        f"<nav>{MENU}</nav><{frame}><h1>{TITLE}</h1><p>{FIRST}</p>{section}</{frame}>"
    )
    assert main_text(page) == f"{TITLE} {FIRST} {heading} {SECOND}"


@pytest.mark.parametrize(
    "box",
    [
        f"<section id=discussion><h2>Discussion</h2>{f'<div><b>Ann</b>{COMMENT_HTML}</div>' * 3}</section>",
        f"<section id=discussion><h2>Discussion</h2><div class=comment>{COMMENT_HTML}</div></section>",
        f"<section id=related-links><h2>Related links</h2>{MENU}</section>",
        f"<section id=comments><h2>Your views</h2>{COMMENT_HTML}</section>",
        f"<div class=sidebar><h3>About us</h3>{COMMENT_HTML}</div>",
        f"<div id=newsletter><h3>Newsletter</h3>{COMMENT_HTML}</div>",
        f"<section id=related><h3>More stories</h3>{COMMENT_HTML}</section>",
        f"<div class=toc>{MENU}</div>",
        "<p>© 2024 Example Media</p>",
        "<p>Copyright 2024 Example Media. Do not copy.</p>",
    ],
    ids=range(10),
)
def test_removes_boilerplate_between_paragraphs(box):
    assert (
        main_text(f"<article><h1>{TITLE}</h1><p>{FIRST}</p>{box}<p>{SECOND}")
        == f"{TITLE} {FIRST} {SECOND}"
    )


def test_preserves_code_comments_and_linked_references():
    listing = "<pre><code><span class=hljs-comment># add up all the rain</span> sum(rain)</code></pre>"
    citations = (
        "<ul>"
        + "".join(
            f"<li><a href=/{year}>Survey of {year}</a>" for year in (2001, 2002, 2003)
        )
        + "</ul>"
    )
    page = f"<article><h1>{TITLE}</h1><p>{FIRST}{listing}{citations}<p>{SECOND}<h2>References</h2>{citations}</article>"
    surveys = "Survey of 2001 Survey of 2002 Survey of 2003"
    assert (
        main_text(page)
        == f"{TITLE} {FIRST} # add up all the rain sum(rain) {surveys} {SECOND} References {surveys}"
    )


def test_boilerplate_only_page_yields_empty_text():
    assert main_text(f"<header><h1>Site</h1></header><nav>{MENU}</nav>") == ""
    assert (
        main_text(f"<nav>{MENU}</nav><div><h2>Comments</h2>{COMMENT_HTML * 3}</div>")
        == ""
    )


def test_smoothing_keeps_low_scoring_block_between_content_blocks():
    page = f"<article><p>{FIRST}</p><p><a href=/r>The report</a></p><p>{SECOND}</p>{MENU}</article>"
    assert main_text(page) == f"{FIRST} The report {SECOND}"
    assert main_text(page, smoothness=0) == f"{FIRST} {SECOND}"


@pytest.mark.parametrize(
    "page, texts",
    [
        (
            "<p>a&amp;b &lt;i&gt; &#233;&#x1F600; &amp;lt; &nope;",
            ["a&b <i> é😀 &lt; &nope;"],
        ),
        (
            "<p> un<b>bro</b>ken\n\t line<br>next <p>1 < 2",
            ["unbroken line next", "1 < 2"],
        ),
        (
            '<title>t</title><script>"</p><p>x"</script><style>p{}</style>a<!-- <p>b -->c',
            ["ac"],
        ),
        ("<P title='a>b'>x<b><DIV>y</b>z</DIV></i></div>w", ["x", "yz", "w"]),
        ("<p>a <svg><path d=m/><text>x</text></svg>b<span hidden>c</p>d", ["a b", "d"]),
        ("<![CDATA[x]]><?php y ?>a<!-- open", ["a"]),
        (f"&#{'9' * 5000};", ["�"]),
    ],
    ids=[
        "references",
        "space",
        "scripts",
        "misnested",
        "unseen",
        "declarations",
        "huge reference",
    ],
)
def test_split_blocks_handles_malformed_html(page, texts):
    assert [block.text for block in split_blocks(page)[1]] == texts


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_yields_normalized_non_empty_blocks(fragments):
    assert all(
        text == " ".join(text.split()) != ""
        for text, _, _ in classify_blocks("".join(fragments))
    )


def test_handles_edge_case_rows(spark):
    long_page = f"<nav>{MENU}</nav><article>{'<div>' * 5000}{'<p>Once more.' * 30_000}</article>"
    rows = [
        (1, None),
        (2, ""),
        (3, f"<nav>{MENU}</nav>"),
        (4, "Bare text"),
        (4, "Bare text"),
        (None, long_page),
    ]
    pages = table(
        spark,
        [(*row, 0, "x") for row in rows],
        "page_id bigint, html string, TEXT int, row string",
    )
    extracted = extract_main_text(pages)
    assert extracted.columns == ["page_id", "html", "row", "text", "blocks"]
    texts = [row["text"] for row in collect_records(extracted)]
    assert texts == [
        "",
        "",
        "",
        "Bare text",
        "Bare text",
        " ".join(["Once more."] * 30_000),
    ]
    assert collect_records(extract_main_text(pages.limit(0))) == []


def test_training_adapts_to_link_only_content(spark):
    def make_example(seed):
        items = [generate_text(10 * seed + index, 8) for index in range(5)]
        return (
            f"<nav>{MENU}</nav><main>{''.join(f'<p><a href=/>{item}</a>' for item in items)}</main>",
            " ".join(items),
        )

    examples = table(
        spark,
        [*map(make_example, range(20)), (None, "x"), ("", "")],
        "html string, text string",
    )
    held_out_page, expected = make_example(99)
    assert (
        main_text(held_out_page)
        != expected
        == main_text(held_out_page, weights=fit_block_weights(examples))
    )
    assert fit_block_weights(examples.limit(0)) == DEFAULT_WEIGHTS


def test_extracts_sample_articles_without_shuffle(spark, data_dir):
    def get_article_text(page):
        inner_html = re.search("<article>(.*)</article>", page, re.S)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    result = jobs.extract_page_texts(spark, data_dir)
    texts = {
        row["page_id"]: (row["url"], get_article_text(row["html"]))
        for row in read_records(data_dir, "pages")
    }
    assert collect_by_key(result) == {
        page_id: (url, text, len(text)) for page_id, (url, text) in texts.items()
    }
    assert "Exchange" not in physical_plan(result)
