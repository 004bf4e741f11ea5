"""Tests for main text extraction. All sites, articles and reader comments are synthetic."""

import math

import pytest

from tallyard.llm.page_tree import PageTree
from tallyard.llm.style_tree import extract_main_text, build_site_style_tree
from tests.llm.corpora import random_text, with_conflicting_columns
from tests.support import assert_same_rows, by_key, frame, values

PAGES_SCHEMA = "page_id long, url string, html string"


def random_sentence(seed: int, num_words: int = 25) -> str:
    return " ".join(
        random_text(seed, num_words)
        .translate(str.maketrans("0123456789", "abcdefghij"))
        .split()
    )


def make_non_semantic_page(page_id: int, blocks: list[str]) -> str:
    """Render a page whose class names and IDs do not distinguish content from boilerplate."""
    body = f"<h1>{blocks[0]}</h1>" + "".join(f"<p>{block}" for block in blocks[1:])
    return f"""<div class=k1>The Daily Example, issue {page_id}</div>
        <div><a href=/>Home</a> <a href=/{page_id}>{random_sentence(-page_id, 4)}</a></div>
        <div class=k2><div id=p{page_id}>{body}<div class=k3>Buy our yearbook today.</div></div>
        <div><p>About us<p>{random_sentence(900 + page_id % 2)}</div></div><div>Page {page_id}. All rights reserved.</div>"""


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "plain &amp;amp; &lt;p&gt; &#233;&#x1F600; a < b",
            ["plain &amp; <p> é😀 a < b"],
        ),
        ("<p> a\n\t<b>b</b>c&nbsp;d<br>e </p><p></p><P>f<hr>g", ["a bc d e", "f", "g"]),
        (
            "<p><b>unclosed<br><p>next</p></b></i></div>tail",
            ["unclosed", "next", "tail"],
        ),
        (
            '<head><title>t</title><style>p{}</style><script>x="</p>"</SCRIPT >kept',
            ["kept"],
        ),
        (
            '<!DOCTYPE html><?pi?><!-- <p>no --><p title="a>b" x=it\'s>yes<!-- open',
            ["yes"],
        ),
        (
            "<ul><li>a<ul><li>b</ul><li>c</ul><table><tr><td>d<td>e<tr><td>f</table>",
            list("abcdef"),
        ),
        (
            'a<div hidden>b</div><p style="display: none">c</p><svg><text>d</text></svg><svg />e<button>f',
            ["a", "e"],
        ),
        ("<h1>title</h2>after<div", ["title", "after"]),
    ],
)
def test_parses_malformed_html_into_blocks(html, blocks):
    assert [text for _, text in PageTree(html, "host").blocks] == blocks


@pytest.mark.parametrize(
    "piece",
    ["<div>", "<b>", "<a href='", "<!--", "<", "<li>", "</p>", "<p id=x>", '<a b="c '],
)
def test_parses_pathological_html_in_linear_time(piece):
    assert PageTree("start<p>" + piece * 100_000, "host").blocks[0] == (0, "start")


@pytest.mark.parametrize("trust_markup", [True, False])
def test_entropy_removes_boilerplate_without_semantic_markup(spark, trust_markup):
    articles = [
        [
            random_sentence(page_id, 5),
            "Introduction",
            *(
                random_sentence(10 * page_id + paragraph + 1_000)
                for paragraph in range(1 + page_id % 4)
            ),
        ]
        for page_id in range(20)
    ]
    articles += [articles[0]] * 10
    rows = [
        (n, f"https://NEWS.test:{n}/a", make_non_semantic_page(n, blocks))
        for n, blocks in enumerate(articles)
    ]
    rows.append((99, "http://alone.test/", make_non_semantic_page(0, articles[0])))
    texts = by_key(
        extract_main_text(frame(spark, PAGES_SCHEMA, rows), trust_markup=trust_markup),
        "page_id",
        "text",
    )
    # A single-page host provides no entropy signal, and no markup identifies this line as boilerplate.
    assert "Buy our yearbook" in texts.pop(99)
    assert texts == {
        page_id: "\n\n".join(blocks) for page_id, blocks in enumerate(articles)
    }


@pytest.mark.parametrize(
    "names", [("", "", ""), (" class=c1", " class=c2", " class=c3")]
)
def test_distinguishes_siblings_when_only_some_pages_have_a_notice(spark, names):
    def make_page(page_id: int) -> str:
        parts = zip(
            names,
            ["We are closed today", random_sentence(page_id), "Thanks for reading"],
        )
        return "".join(
            f"<div{class_attr}>{text}</div>"
            for class_attr, text in list(parts)[page_id % 2 :]
        )

    pages = frame(
        spark,
        PAGES_SCHEMA,
        [(page_id, "http://a.test/", make_page(page_id)) for page_id in range(12)],
    )
    assert by_key(extract_main_text(pages), "page_id", "text") == {
        page_id: random_sentence(page_id) for page_id in range(12)
    }


def test_preserves_article_when_host_has_only_its_revisions(spark):
    texts = {
        page_id: f"Title\n\n{random_sentence(1, 500)}\n\n{random_sentence(page_id, 1)}"
        for page_id in range(2, 8)
    }
    rows = [
        (n, "http://a.test/", "<article><h1>" + text.replace("\n\n", "</h1><p>"))
        for n, text in texts.items()
    ]
    assert (
        by_key(extract_main_text(frame(spark, PAGES_SCHEMA, rows)), "page_id", "text")
        == texts
    )


@pytest.mark.parametrize(
    "nested",
    [
        "<table><tr><td>{0}<td>1{0}</table>",
        "<table><tr><th>Year<th>Total<tr><td>2020<td><p class=sum>{0}</table>",
        "<ul><li>{0} grams<li>1{0} litres</ul><div>Score: {0}</div>",
    ],
)
def test_articles_keep_nested_text_that_differs_only_in_numbers(spark, nested):
    articles = {
        n: f"<h1>{random_sentence(n, 4)}</h1><p>{random_sentence(n + 1)}</p>{nested.format(n)}"
        for n in (17, 42)
    }
    template = "<div>Issue {0}</div><article>{1}<div class=k3>Buy our yearbook today.</div></article>"
    pages = frame(
        spark,
        PAGES_SCHEMA,
        [
            (n, "http://a.test/", template.format(n, html))
            for n, html in articles.items()
        ],
    )
    expected = {
        n: "\n\n".join(text for _, text in PageTree(html, "").blocks)
        for n, html in articles.items()
    }
    assert by_key(extract_main_text(pages), "page_id", "text") == expected


def test_importance_is_entropy_across_host_pages(spark):
    rows = [
        (
            n,
            "http://a.test/",
            f"<div id=same>fixed</div><p>{random_sentence(n)}{'<i></i>' * n}",
        )
        for n in range(3)
    ]
    boilerplate_importance = pytest.approx(1 - math.log(3) / math.log(4), abs=1e-5)
    actual = values(
        build_site_style_tree(frame(spark, PAGES_SCHEMA, rows * 2)),
        "count",
        "styles",
        "presentation",
        "content",
    )
    assert actual == [
        (3, 1, boilerplate_importance, boilerplate_importance),
        (3, 3, 1, 1),
    ]


def test_uses_markup_to_remove_boilerplate_on_single_page_hosts(spark):
    article_text = random_sentence(1)
    comment_text = random_sentence(2, 300)
    layouts = [
        f"""<header><h1>Site</h1></header><nav>Menu</nav><div>Unmarked notice</div>
        <main><article><header><h1><a href=/>Title</a>
        </h1></header><p>{article_text}</p><div class=adSlot>Buy</div><footer>Tags</footer></article>
        <section id=comments><article><p>{comment_text}</article></section></main><aside>More</aside><form>Sign in</form>""",
        f"""<form><div class="page has-sidebar"><div class=site-header>Site</div>
        <div class=post><h1>Title</h1><p>{article_text}</div><div class=sidebar>More</div>
        <div class=comment-list><div>{comment_text}</div></div><p class=cookie-bar>Accept</div></form>""",
        f"<table><tr><td><a href=/a>One</a> | <a href=/b>Two</a><td><h1>Title</h1>{article_text}</table>",
        f"<div>Unmarked notice</div><div><div><h1>Title</h1></div><div>{article_text}</div></div><div>Unmarked reply</div>",
        f"<main><h1>Title</h1><article>{article_text}</article><div>Unmarked reply</div></main>",
    ]
    pages = frame(
        spark,
        PAGES_SCHEMA,
        [
            (page_id, f"http://{page_id}.test/", html)
            for page_id, html in enumerate(layouts)
        ],
    )
    assert by_key(extract_main_text(pages), "page_id", "text") == dict.fromkeys(
        range(5), f"Title\n\n{article_text}"
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    paragraphs = [random_sentence(seed) for seed in range(20_000)]
    cases = [
        (1, None, None, ""),
        (2, "", "", ""),
        (None, "not a url", "<p>a", "a"),
        (3, None, "<p>a", "a"),
    ]
    cases += [(4, "http://a.test/", "<p>the same page", "the same page")] * 5
    cases += [(5, "http://b.test/", "<nav>only a menu</nav>", "")]
    cases += [(6, "http://c.test/", "<p>".join(paragraphs), "\n\n".join(paragraphs))]
    pages = with_conflicting_columns(
        frame(
            spark,
            PAGES_SCHEMA + ", text string",
            [(*case[:3], "old") for case in cases],
        )
    )
    extracted_df = extract_main_text(pages)
    assert sorted(extracted_df.columns) == sorted(pages.columns)
    assert_same_rows(extracted_df.select("page_id", "url", "html", "text"), cases)


def test_handles_empty_input(spark):
    assert extract_main_text(frame(spark, PAGES_SCHEMA, [])).collect() == []
