"""Tests for HTML main text extraction. All pages here, including malformed ones, are synthetic."""

from __future__ import annotations

import html
import re
from random import Random

from starloom.llm import queries
from starloom.llm.html_text import extract_main_text
from starloom.plans.summary import PlanSummary
from tests.llm.corpus import documents, generate_text, read_sample_column
from tests.support import get_data_dir, collect_sorted_rows

A, B, C, ASIDE = (generate_text(seed, 40) for seed in range(4))
NAV_MENU_HTML = "<ul>" + "<li><a href='/x'>A section of the site</a>" * 9 + "</ul>"
LINK_BAR_HTML = "<div>" + " | ".join(["<a href=/>Go</a>"] * 6) + "</div>"
NOTICE = f"<div class=n>{ASIDE}</div>"
IMPRINT = "<div class=f>All rights kept.</div>"
AUTHOR_LINK_COMMENT_HTML = f"<div class=z><a href=/u>reader</a> {ASIDE}</div>"
LABELLED_COMMENT_HTML = f"<div class=z><div>A reader wrote</div><p>{ASIDE * 9}</div>"
TEASER_HTML = f"<article><h3><a href=/>Elsewhere</a></h3><p>{B}<p>{C}</article>"

PAGES = {
    "semantic markup": (
        f"""<html><head><title>Site</title><style>p {{}}</style><script>a = "</p>{ASIDE}"</script>
        <body><header><h1>Site</h1>{ASIDE}</header><nav>{NAV_MENU_HTML}</nav><!-- <p>{ASIDE} -->
        <main><article><header><h1>Title</h1><p>By somebody</header><p>{A}<p>No.
        <div class="ad-slot">{ASIDE}</div><section><h2>More</h2><p>{B}</p></section>
        <p>End.</article>
        <section id="comments"><article><p>{ASIDE * 9}</article></section></main>
        <aside>{ASIDE}</aside><form><p>{ASIDE}<input></form><footer>{ASIDE}""",
        f"Title {A} No. More {B} End.",
    ),
    "nothing but anonymous containers": (
        f"""<div class=a><div>Site</div>{NAV_MENU_HTML}</div><div class=b>We store crumbs. Agree?</div>
        <div class=c><h1>Title</h1><p>{A}</p><p>Yes.</p><p>{B}</p></div>
        <div class=d><h3>Elsewhere</h3><p>{ASIDE}</p></div>
        <div class=e><div><b>Reader</b><p>{ASIDE}</p></div>
        <div><b>Other</b><p>{ASIDE}</p></div></div>
        <div>All rights kept.</div>""",
        f"Title {A} Yes. {B}",
    ),
    "an article in parts, after its headline": (
        f"""<div><h1>Title</h1><div class=p><p>{A}<p>{B}</div><div class=q><p>Buy<p>now</div>
        <div class=p><p>{C}<p>End.</div><div class=r><p>Reader<p>{ASIDE}</div></div>""",
        f"Title {A} {B} {C} End.",
    ),
    "columns without any class": (
        f"<div><p>About<p>{ASIDE}</div><div><h1>Title</h1><p>{A}</div><div><p>{C}<p>{ASIDE}</div>",
        f"Title {A}",
    ),
    "every paragraph in a wrapper of its own": (
        f"""<div><h1>Title</h1><div class=x1><p>{A}</div><div><a href=/>Buy this now</a></div>
        <div class=x2><p>Yes.</div><div><h2>Part</h2><p>{B}</div><p>{C}</div><p>{ASIDE}""",
        f"Title {A} Yes. Part {B} {C}",
    ),
    "sections of the main content": (
        f"<main><h1>Title</h1><p>{A}<section><h2>B</h2><p>{B}</section><section><p>C.</main>{C}",
        f"Title {A} B {B} C.",
    ),
    "an article marked by its name": (
        f"""<div><p>{ASIDE}<p>{ASIDE}</div><div class=post-title><h1>Title</h1></div>
        <div class=postBody><p>{A}<div><p>A caption</div><p>End.</div>""",
        f"Title {A} A caption End.",
    ),
    "a wrapper named after the sidebar": (
        f"<div id=content-sidebar><article><h1>Title</h1>{A}</article><div id=sidebar>{ASIDE}",
        f"Title {A}",
    ),
    "a table layout": (
        f"<table><tr><td>{NAV_MENU_HTML}<td>{A}<br><br>{B}<td><p>Buy now<p>Cheap</table>Imprint",
        f"{A} {B}",
    ),
    "columns of one block each": (
        f"<table><tr><td>{LINK_BAR_HTML}<tr><td>{ASIDE}<td>{A} {B}<tr><td>Imprint</table>",
        f"{A} {B}",
    ),
    "text directly on the page": (
        f"<body>{LINK_BAR_HTML}{NOTICE}<h1>Title</h1><p>{A}<p>{B}</p>{IMPRINT}",
        f"Title {A} {B}",
    ),
    "one block between notices": (
        f"<div>{LINK_BAR_HTML}{NOTICE}<div>{A} {B}</div>{IMPRINT}",
        f"{A} {B}",
    ),
    "a notice above the headline": (
        f"<main>{NOTICE}<h1>Title</h1><p>{A}</main>",
        f"Title {A}",
    ),
    "a lesser headline above its text": (
        f"{LINK_BAR_HTML}<div><h2>Title</h2><div class=b><p>{A}<p>{B}</div></div>{IMPRINT}",
        f"Title {A} {B}",
    ),
    "parts of different kinds": (
        f"""{LINK_BAR_HTML}<div><h1>Title</h1><div class=b><p>{A}<p>Yes.</div><div class=c><p>{B}<p>{C}</div>
        <section><h2>Last</h2><p>End.</section></div>{IMPRINT}""",
        f"Title {A} Yes. {B} {C} Last End.",
    ),
    "comments that are each longer than the article": (
        f"<div><h1>Title</h1><p>{A}</div><div class=y>{LABELLED_COMMENT_HTML * 3}</div>",
        f"Title {A}",
    ),
    "a dense run of signed comments": (
        f"<article><h1>Title</h1><p>Brief.</article><div>{AUTHOR_LINK_COMMENT_HTML * 12}</div>",
        "Title Brief.",
    ),
    "titled comments inside the article": (
        f"<article><h1>Title</h1><p>{A}<section><h2>2 Comments</h2><p>{ASIDE}</section></article>",
        f"Title {A}",
    ),
    "teasers that are marked as articles": (
        f"<div><h1>Title</h1><p>{A}</div>{TEASER_HTML * 3}",
        f"Title {A}",
    ),
    "an interview, which is no thread": (
        f"<article><h1>Title</h1><p>{A}<div><b>Q:</b> {B}</div><div><b>A:</b> {C}</div></article>",
        f"Title {A} Q: {B} A: {C}",
    ),
    "the name of the site as the only headline": (
        f"<div><h1>Site</h1><p>A motto</div>{LINK_BAR_HTML}<div class=a><h2>Title</h2><p>{A}<p>{B}</div>",
        f"Title {A} {B}",
    ),
    "linked titles and sentences of an article": (
        f"""<article><p>{A}<h2><a href=#b>Part</a></h2><p><a href=/>It was said</a>.
        <p><a href=/>Read on</a>{NAV_MENU_HTML}<p>{B}</article>""",
        f"{A} Part It was said. {B}",
    ),
    "a page that is all thread": (
        f"<div><h1>Title</h1>{AUTHOR_LINK_COMMENT_HTML * 2}</div>",
        f"Title reader {ASIDE} reader {ASIDE}",
    ),
    "paragraphs as containers": (
        f"{NAV_MENU_HTML}<div><div>{A}</div><div>{B}</div></div>Bye",
        f"{A} {B}",
    ),
    "lists, quotes and tables inside the text": (
        f"<div><p>{A}<ul><li>one<li>two</ul><table><tr><td>3<td>4</table><blockquote>{B}</div>",
        f"{A} one two 3 4 {B}",
    ),
    "a page wrapped in a form": (
        f"<body class=has-sidebar><form><p>Search<article><p>{A}</article></form>",
        A,
    ),
    "references, white space and inline markup": (
        "<P title='a>b'>x&lt;b&gt; &amp;amp;\n\t<b>bo</b>ld&nbsp;&#x1D11E;"
        " 1 < 2 <a href=/>link</a></P>",
        "x<b> &amp; bold 𝄞 1 < 2 link",
    ),
    "hidden text": (f"<p>{A}<p hidden>x<p style='display: none'>y", A),
    "a tiny article": (
        f"<nav>{NAV_MENU_HTML}</nav><article>Hi.</article><footer>{ASIDE}",
        "Hi.",
    ),
    "cut off inside a tag": (f"</div></p><p>{A}<a href='/x", A),
    "only furniture": (f"{NAV_MENU_HTML}<footer>{ASIDE}</footer>", ""),
    "an endless reference": (f"a&#{'9' * 5000};", "a�"),
    "very long": (f"<p>{A}</p>" * 10_000, " ".join([A] * 10_000)),
    "very deep": ("<div><b>" * 50_000 + A, A),
    "tags that never end": (A + "<a <!-- <script " * 50_000, A),
    "empty": ("", ""),
    "null": (None, ""),
}


def test_extracts_main_text_from_handwritten_pages(spark):
    pages_df = documents(spark, [page for page, _ in PAGES.values()])
    actual = collect_sorted_rows(pages_df.select("doc_id", extract_main_text("text")))
    mismatches = {
        name: text[:300]
        for name, (_, text) in zip(PAGES, actual)
        if text != PAGES[name][1]
    }
    assert not mismatches


def test_random_markup_yields_only_source_tokens_in_order(spark):
    rng = Random(0)
    tags = "div p article main section header h1 a li td form nav span br body".split()

    def generate_fragment(number: int) -> str:
        tag = rng.choice(tags)
        css_class = rng.choice(["", "post", "ad", "header"])
        return rng.choice([f"<{tag} class='{css_class}'>", f"</{tag}>", f" {number} "])

    pages_df = documents(
        spark, ["".join(map(generate_fragment, range(60))) for _ in range(2000)]
    )
    actual = [
        list(map(int, text.split()))
        for (text,) in collect_sorted_rows(pages_df.select(extract_main_text("text")))
    ]
    assert any(actual) and all(numbers == sorted(set(numbers)) for numbers in actual)


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(documents(spark, []).select(extract_main_text("text")))
        == []
    )


def test_extracts_exact_article_text_from_sample_pages(spark):
    def extract_article_text(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = zip(
        *(
            read_sample_column("pages", name, "sf0.01")
            for name in ("page_id", "url", "html")
        )
    )
    expected = [
        (page_id, url, extract_article_text(page), len(extract_article_text(page)))
        for page_id, url, page in pages
    ]
    result = queries.page_texts(spark, get_data_dir("sf0.01"))
    plan = PlanSummary.of(result)
    assert (plan.shuffles, plan.steps["ArrowEvalPython"]) == (0, 1)
    assert collect_sorted_rows(result) == sorted(expected)
