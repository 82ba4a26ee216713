"""Tests for main-text extraction on synthetic HTML pages, including deliberately malformed ones."""

import random
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spanloom.llm.extraction import extract_main_text, parse_main_text
from tests.helpers import as_tuples, read_rows

A, B, C = (
    f"{n} paragraph runs on, with commas, for long enough to count as a piece of real prose."
    for n in "ABC"
)
NOISE = "Noise that is wordy, and long, and full of commas, so that it would win, if only it were part of the article."
LINKS = (
    "<ul>" + "<li><a href='/x'>Another story that you might like</a></li>" * 6 + "</ul>"
)

PAGES = {
    "semantic markup": (
        f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><header><h1>Title</h1></header><p>{A}</p>"
        f"<div class='ad-slot'>{NOISE}</div><aside>{NOISE}</aside><p>{B}</p><form><p>{NOISE}</p></form></article>"
        f"<section id='comments'>{f'<article><p>{NOISE}</p></article>' * 9}</section></main><footer>{NOISE}</footer>",
        ["Title", A, B],
    ),
    "plain divs": (
        f"<div>{LINKS}</div><div><div><h2>Title</h2><p>{A}</p><p>{B}</p><div>{LINKS}</div><p>Short.</p></div>"
        f"<div><p>About us</p>{LINKS}</div></div><div>(c) nobody</div>",
        ["Title", A, B, "Short."],
    ),
    "siblings": (
        f"<div><h1>Title</h1><div><p>{A}</p><p>{B}</p></div><div>{LINKS}</div><div><p>{C}</p></div><p>End.</p></div>",
        ["Title", A, B, C, "End."],
    ),
    "sections of an article": (
        f"<article><h1>Title</h1><section>{f'<p>{A}</p>' * 9}</section><section><p>Last</p></section></article>"
        f"<p>{NOISE}",
        ["Title", *[A] * 9, "Last"],
    ),
    "headline above the body": (
        "<div class='post'><div class='post-header'><h1>Title</h1></div>"
        f"<div class='post-body'>{f'<p>{A}</p>' * 9}</div>"
        f"</div><div class='commentList'>{NOISE}</div>",
        ["Title", *[A] * 9],
    ),
    "unmarked discussion": (
        f"<main><article><h1>Title</h1><p>{A}</p></article><div>{f'<p>{NOISE}</p>' * 12}</div></main>",
        ["Title", A],
    ),
    "names that only look like furniture": (
        "<article class='tag-ads'><h2 id='cookies'>Cookies</h2><pre>x <span class='comment'># why</span></pre>",
        ["Cookies", "x # why"],
    ),
    "layout table": (
        f"<table><tr><td>{LINKS}<td>{A}<br>\n<br>{B}<br>more</table>",
        [A, f"{B} more"],
    ),
    "wrapper with a misleading name": (
        f"<a href='#x'>Skip</a><form><div class='sidebar-layout'><div id='content'><p>{A}</p></div>"
        f"<div class='sidebar'>{NOISE}</div></div></form>",
        [A],
    ),
    "lists, quotes and tables": (
        f"<article><p>{A}<ul><li>one<li>two <a href=x>linked</a> item</ul><blockquote>said</blockquote>after"
        "<table><tr><th>x<td>y</table><pre>a\n  b</pre></article>",
        [A, "one", "two linked item", "said", "after", "x", "y", "a b"],
    ),
    "references and inline markup": (
        "<p title='a > b'>R&amp;D &lt;b&gt; caf&eacute;&#33;&#x1F600;&nbsp; un<b>bro</b>ken &amp;amp; 1 < 2</p>",
        ["R&D <b> café!😀 unbroken &amp; 1 < 2"],
    ),
    "things that never show": (
        f"<title>{NOISE}</title><style>p{{}}</style><p>kept<script>if (a<b) x='</p><p>no'</SCRIPT> too<!-- <p>no -->"
        f"<svg><title>no</title><path d='M0'/><text>no</text></svg>!<p hidden>{NOISE}<p style='display: none'>{NOISE}",
        ["kept too!"],
    ),
    "unclosed tags": (
        "<body><article><h1>T</h2><p><b>one<br><p>two</i></div><p>three <a href='",
        ["T", "one", "two", "three"],
    ),
    "chapters named like readers' comments": (
        f"<article><h1>Title</h1><section><h2>Comments</h2><p>{A}</section><section id='discussion'><p>{B}</section>",
        ["Title", "Comments", A, B],
    ),
    "chapters and phrases named like furniture": (
        f"<article><h1>Title</h1>{f'<p>{A}</p>' * 9}<section id=related-work><h2>Related work</h2><p>{B}</p></section>"
        f"<section id=social-impact><p>{C}</p></section><div id=cookie-recipes><h2>Baking</h2><p>{C}</p></div>"
        "<p>It closed at <span class=share-price>12 euros</span> today.<span class=ad>Buy!</span></p></article>",
        [
            "Title",
            *[A] * 9,
            "Related work",
            B,
            C,
            "Baking",
            C,
            "It closed at 12 euros today.",
        ],
    ),
    "chapter after the comments": (
        f"<article><p>{A}</p><h2>2 replies</h2><div><h2>Ann</h2><p>{NOISE}</p></div><h2>Update</h2><p>{B}</article>",
        [A, "Update", B],
    ),
    "story made of articles": (
        f"<article><h1>Live</h1><article><p>{A}</p></article><article><p>{B}</p></article></article>",
        ["Live", A, B],
    ),
    "no headline, misnamed wrapper": (
        f"<form><div class=ad-wrapper><p>{A}<p>{B}</div></form><div>Hi</div>",
        [A, B],
    ),
    "no article": (
        f"<nav>{LINKS}</nav><div class='ad'>{NOISE}</div><article></article><footer>{NOISE}</footer>",
        [],
    ),
    "nothing but links": (f"<div>{LINKS}</div>", []),
    "no markup": (" just\ttext ", ["just text"]),
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_only_article_text(name):
    markup, blocks = PAGES[name]
    assert parse_main_text(markup) == "\n".join(blocks)


STORY = f"<h1>Title</h1><p>{A}</p><p>{B}</p>"
POST = f"<div><p>{NOISE}</p></div>"
BOILERPLATE_CASES = {
    "class that tells a state": f"<article class='post comments-open'>{STORY}</article><footer>{NOISE}</footer>",
    "layout class and stray text": f"<div class='sidebar-right'><article>{STORY}</article></div><div>{NOISE}</div>",
    "form and stray text": f"<form><main>{STORY}</main></form><div>{NOISE}</div>",
    "comments under a heading": f"<main><div>{STORY}</div><section><h2>Comments</h2>{POST * 2}</section></main>",
    "counted comments": f"<article>{STORY}<section><h3>3 Comments</h3><p>{NOISE}</p></section></article>",
    "row of links": f"<article>{STORY}<p><a href=x>Share</a> | <a href=y>Print</a> | <a href=z>Mail</a></p></article>",
    "item property": f"<article>{STORY}<div itemprop='comment'>{POST}</div></article>",
    "role in place of a tag": f"<div role='main'>{STORY}</div><div>{f'<p>{NOISE}</p>' * 3}</div>",
    "labels": f"<main>{STORY}<div aria-label='Comments'>{POST}</div><div aria-label='Advertisement'>{NOISE}</div>",
    "form in a named part": f"<div id=main><form><article>{STORY}</article></form></div>",
    "widget in a named part": f"<div class=main-outer><div class='widget Blog'><div class=post-body>{STORY}",
    "stray name for content": f"<div class=content-sidebar-wrap><div>{STORY}</div></div><div class=text-center>Hello",
    "page builder": "<main><h1>Title</h1>"
    + "".join(
        f"<div class=elementor-widget><div class=elementor-widget-container><p>{p}</div></div>"
        for p in (A, B)
    ),
    "lead before a widget": f"<main><h1>Title</h1><p>{A}</p><div class=elementor-widget-container><p>{B}",
    **{
        f"unnamed sidebar in a {tag}": f"<{tag}><div>{STORY}</div><div><h3>About</h3><p>We write.</p>{LINKS}</div>"
        f"<div><p>Follow us</p></div><p>© 2020 Nobody. All rights reserved.</p></{tag}>"
        for tag in ("div", "main", "article")
    },
    "comments heading in the article": f"<article>{STORY}<h2>3 Comments</h2>{POST * 3}</article>",
    "nested articles": f"<article>{STORY}<section>{f'<article><p>{NOISE}</p></article>' * 40}</section></article>",
    "unclosed menu": f"<nav>{LINKS}<article>{STORY}</article>",
    **{
        f"{name} in the story": f"<article>{STORY}<div class='{name}'>{NOISE}</div></article>"
        for name in (
            "share-buttons",
            "google-ad",
            "post-comments",
            "related",
            "newsletter-cta",
            "sidebar-right",
        )
    },
    **{
        f"id {name}": f"<div class='content'>{STORY}</div><div id='{name}'>{f'<p>{NOISE}</p>' * 3}</div>"
        for name in (
            "commentlist",
            "cookiebar",
            "side-bar",
            "sitefooter",
            "adslot",
            "discussion",
        )
    },
}


@pytest.mark.parametrize("name", BOILERPLATE_CASES)
def test_ignores_surrounding_boilerplate(name):
    assert parse_main_text(BOILERPLATE_CASES[name]) == f"Title\n{A}\n{B}"


def random_tree(rng, depth):
    """Generate a random DOM tree with lists for divs and ``(plain text, link text)`` tuples for paragraphs."""
    if depth and (depth > 3 or rng.random() < 0.6):
        return [random_tree(rng, depth - 1) for _ in range(rng.randint(1, 4))]
    words = [
        f"w{rng.randrange(10**6)}{rng.choice(['', '', ','])}"
        for _ in range(rng.choice([1, 5, 20, 60]))
    ]
    link_start = rng.choice([len(words)] * 3 + [rng.randint(1, len(words))])
    return " ".join(words[:link_start]), " ".join(words[link_start:])


def markup_of(node):
    if isinstance(node, tuple):
        return f"<p>{node[0]} <a href=x>{node[1]}</a></p>"
    return f"<div>{''.join(map(markup_of, node))}</div>"


def reference_extract_text(root):
    def get_paragraphs(node, level=-1):
        if isinstance(node, tuple):
            return [(" ".join(node).strip(), len(node[1]), level)]
        return [
            paragraph
            for child in node
            for paragraph in get_paragraphs(child, level + 1)
        ]

    def score_text(text):
        return min(len(text) / 25, 1) ** 2 + text.count(",") + min(len(text) / 100, 3)

    def get_link_density(node):
        return sum(link_chars for _, link_chars, _ in get_paragraphs(node)) / sum(
            len(text) for text, *_ in get_paragraphs(node)
        )

    def score_node(node):
        return (1 - get_link_density(node)) * sum(
            score_text(text) / (1, 2, 6, 9, 12)[level]
            for text, _, level in get_paragraphs(node)
        )

    def has_prose(node):
        return any(
            len(text) - link_chars > 80 for text, link_chars, _ in get_paragraphs(node)
        )

    def is_link_list(node):
        return (
            isinstance(node, list)
            and get_link_density(node) > 0.5
            and not has_prose(node)
        )

    def get_lines(node):
        if isinstance(node, tuple):
            return [get_paragraphs(node)[0][0]]
        return [
            line
            for child in node
            if not is_link_list(child)
            for line in get_lines(child)
        ]

    def get_ancestor_paths(node):
        descendant_paths = [
            path + [node]
            for child in node
            if isinstance(child, list)
            for path in get_ancestor_paths(child)
        ]
        return [[node], *descendant_paths]

    def is_content_sibling(node):
        if get_link_density(node) >= 0.25 or isinstance(node, tuple):
            return get_link_density(node) < 0.25 and has_prose(node)
        total = sum(score_text(text) for text, *_ in get_paragraphs(node))
        return (
            total >= score_node(best_path[0]) / 5
            if has_prose(node)
            else score_node(node) >= max(score_node(best_path[0]) / 5, 10)
        )

    best_path = max(get_ancestor_paths(root), key=lambda path: score_node(path[0]))
    content_lines = get_lines(best_path[0])
    for current, parent in zip(best_path, best_path[1:]):
        content_lines = [
            line
            for node in parent
            for line in (
                content_lines
                if node is current
                else get_lines(node) * is_content_sibling(node)
            )
        ]
        if not all(node is current or is_content_sibling(node) for node in parent):
            break
    return "" if is_link_list(best_path[0]) else "\n".join(content_lines)


def test_plain_div_trees_match_recursive_reference():
    for seed in range(400):
        tree = random_tree(random.Random(seed), 4)
        assert parse_main_text(markup_of(tree)) == reference_extract_text(tree), seed


def test_sample_page_extraction_does_not_depend_on_article_tag(sample_tables):
    for page in read_rows(sample_tables / "sf0.01", "pages"):
        assert (
            parse_main_text(page["html"].replace("article>", "div>"))
            == parse_main_text(page["html"])
            != ""
        )


TAGS = (
    "p div a li ul td table h1 article main header b br svg select script body".split()
)
MARKUP = [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")]
MARKUP += [
    "<h2>Comments</h2>",
    "<h2>2 replies</h2>",
    "<b role=main>",
    "<div role=article>",
    "<div class=sidebar>",
]
pieces = st.sampled_from(
    [*MARKUP, A, "<a href=x>", "<div class=post>", "<form>", *"<>&x '", "<!--"]
)


@settings(max_examples=500, deadline=None)
@given(st.lists(pieces, max_size=30).map("".join))
def test_malformed_html_yields_non_empty_normalized_lines(markup):
    assert all(
        line and line == " ".join(line.split())
        for line in parse_main_text(markup).splitlines()
    )


@pytest.mark.parametrize(
    "unit",
    [
        "<div>x",
        "<b>",
        "<a ",
        "<!--",
        "</p>",
        "<a b='",
        '<a b="c>',
        "&#99999999",
        "9",
        "<",
        " <br>",
    ],
)
def test_pathological_pages_parse_in_linear_time(unit):
    start_time = time.process_time()
    parse_main_text("&#" + unit * 30_000)
    assert time.process_time() - start_time < 5


def test_handles_edge_case_rows_and_very_long_page(spark):
    rows = [(1, None, "clash"), (1, "", "clash"), (None, f"<p>{A}" * 20_000, None)]
    pages_df = spark.createDataFrame(rows, "page_id long, html string, text string")
    assert as_tuples(extract_main_text(pages_df).drop("html")) == [
        (None, "\n".join([A] * 20_000)),
        (1, ""),
        (1, ""),
    ]
    assert as_tuples(extract_main_text(pages_df.limit(0))) == []
