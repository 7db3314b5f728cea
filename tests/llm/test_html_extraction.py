"""Test per-host template inference and article extraction from template slots. All pages are synthetic."""

import pytest

from claimloom.llm.html_extraction import deduce_templates, extract_main_text
from tests.llm.corpus import assert_passed_through, prose, with_clashing_columns
from tests.support import to_multiset

LONG_TEXT = " ".join(prose("long", 30_000).split())

# Pages without a template, mapped to their expected article text.
SINGLE_PAGE_CASES = {
    None: "",
    "": "",
    "just  text &lt; that &#233;&nbsp;&amp": "just text < that é &",
    "<script>var p = '<p>no</p>'": "",
    "<nav>Home</nav><footer>Imprint</footer>": "",
    "<div>" * 5000 + f"<p>{LONG_TEXT}" + "</b>" * 5000: LONG_TEXT,
    """<!DOCTYPE html><html><head><title>Tab</title><style>p{margin:0}</style></head><body class="has-sidebar">
    <header><h1>Site</h1></header><div id="cookieNotice">We use cookies</div><div class="layout with-sidebar"><main>
    <ARTICLE><header><h1>The <i>ti</i>tle</h1></header><!-- <p>draft</p> --><p title="a > b">One,
       two<br>three<p><b>1 < 2<div class="ad-slot">Buy</div><ul><li>first<li><a href="/x">second</a></ul>
    <p hidden>secret</p><form><label>Name</label><input><button>Send</button></form></ARTICLE>
    <section id="comments"><article><p>A reader who has far more to say than the author of the story had.</p></article>
    </section></main><aside>More</aside></div>""": "The title\nOne, two three\n1 < 2\nfirst\nsecond",
}


def make_paragraphs(n):
    return [" ".join(prose((n, part), 25).split()) for part in range(1 + n % 3)]


def make_unmarked_page(n):
    """Build a page whose boilerplate can only be identified by its repetition across pages."""
    article = "".join(f"<p>{text}</p>" for text in make_paragraphs(n))
    offer = (
        "<section><h4>Special offer</h4><div>Two for one</div></section>"
        if n % 2
        else ""
    )
    return (
        f"<body><div>{prose('terms', 300)}</div><div><h1>Title {n}</h1><div>Tell your friends</div>{article}{offer}"
        f"<div>Printed on recycled pixels</div></div><div><a href='/{n}'>Next story {n}</a></div></body>"
    )


def pages(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(2)
    )


@pytest.fixture(scope="module")
def unmarked_pages(spark):
    hosts = ["https://news.example.org/", "HTTP://user@News.Example.org:80/"]
    return pages(
        spark,
        [(n, f"{hosts[n % 2]}{n}", make_unmarked_page(n)) for n in [*range(12), 3]],
    )


def test_template_classes_are_nested_in_root_slots(unmarked_pages):
    classes = deduce_templates(unmarked_pages).collect()
    (root,) = (row for row in classes if row.parent_id is None)
    paragraph, offer = sorted(
        (row for row in classes if row is not root), key=lambda row: len(row.tokens)
    )
    assert (root.host, root.pages, paragraph.pages, offer.pages) == (
        "news.example.org",
        12,
        12,
        6,
    )
    assert (len(paragraph.tokens), len(offer.tokens)) == (2, 8)
    assert (
        paragraph.parent_id == offer.parent_id == root.class_id
        and paragraph.slot == offer.slot
    )


def test_removes_boilerplate_without_markup_hints(unmarked_pages):
    extracted_df = extract_main_text(unmarked_pages).select("page_id", "text")
    assert to_multiset(extracted_df) == to_multiset(
        (n, "\n".join([f"Title {n}", *make_paragraphs(n)])) for n in [*range(12), 3]
    )


def test_keeps_duplicate_articles_and_shared_sentences_but_removes_sitewide_notice(
    spark,
):
    def make_page(n, texts, extra_html=""):
        article = "".join(f"<p>{text}</p>" for text in texts)
        return (
            f"<div class='ad'>Advert {n}</div><article>{article}{extra_html}</article>"
        )

    articles = {
        **{(n, "copies"): make_paragraphs(2) for n in range(6)},
        **{
            (n, "pair"): ["Said on both pages.", *make_paragraphs(3 * n)]
            for n in (10, 11)
        },
        **{(n, "paper"): make_paragraphs(n) for n in range(20, 28)},
    }
    notices = {"paper": "<div>Support our journalism</div>"}
    rows = [
        (n, f"//{host}.example/", make_page(n, texts, notices.get(host, "")))
        for (n, host), texts in articles.items()
    ]
    actual = dict(
        extract_main_text(pages(spark, rows)).select("page_id", "text").collect()
    )
    assert actual == {n: "\n".join(texts) for (n, _), texts in articles.items()}


def test_removes_unmarked_comments_of_any_length_but_keeps_article_sections(spark):
    def make_line(*seed):
        return " ".join(prose(seed, 20).split())

    def make_comments(n):
        return "".join(
            f"<li><b>Reader {n}.{k}</b><p>{make_line(n, k, 'comment')}</p></li>"
            for k in range(2 * n)
        )

    def make_sections(n):
        return [(f"Part {n}.{k}", make_line(n, k)) for k in range(1 + n % 4)]

    rows, expected = [], []
    for n in range(8):
        article = "".join(f"<p>{text}</p>" for text in make_paragraphs(n))
        sections = "".join(
            f"<section><h2>{heading}</h2><p>{text}</p></section>"
            for heading, text in make_sections(n)
        )
        rows += [
            (
                n,
                "//blog.example/",
                f"<body><div><h1>Title {n}</h1>{article}</div><ol>{make_comments(n)}</ol></body>",
            ),
            (
                n,
                "//guide.example/",
                f"<body><div><h1>Title {n}</h1>{article}{sections}</div><ol>{make_comments(n)}</ol></body>",
            ),
        ]
        expected += [
            (n, "\n".join([f"Title {n}", *make_paragraphs(n)])),
            (
                n,
                "\n".join(
                    [
                        f"Title {n}",
                        *make_paragraphs(n),
                        *(text for section in make_sections(n) for text in section),
                    ]
                ),
            ),
        ]
    assert to_multiset(
        extract_main_text(pages(spark, rows)).select("page_id", "text")
    ) == to_multiset(expected)


def test_keeps_article_composed_of_records(spark):
    def make_qa_pairs(n):
        return [
            (f"Question {n}.{k}?", answer)
            for k, answer in enumerate(make_paragraphs(n) + make_paragraphs(n + 30))
        ]

    def make_interview_page(n):
        article = "".join(
            f"<div><b>{question}</b><p>{answer}</p></div>"
            for question, answer in make_qa_pairs(n)
        )
        return f"<center><p>Seen {n} times</p></center><section><h1>Title {n}</h1>{article}</section>"

    extracted_df = extract_main_text(
        pages(
            spark, [(n, "//talks.example/", make_interview_page(n)) for n in range(6)]
        )
    )
    expected = (
        (
            n,
            "\n".join(
                [f"Title {n}", *(text for pair in make_qa_pairs(n) for text in pair)]
            ),
        )
        for n in range(6)
    )
    assert to_multiset(extracted_df.select("page_id", "text")) == to_multiset(expected)


def test_edge_case_pages_fall_back_to_markup_heuristics(spark):
    urls = [
        None,
        "",
        "not a url",
        *(f"https://host{n}.example/" for n in range(len(SINGLE_PAGE_CASES))),
    ]
    rows = extract_main_text(
        pages(spark, [(None, *row) for row in zip(urls, SINGLE_PAGE_CASES)] * 2)
    ).collect()
    assert to_multiset((row.html, row.text) for row in rows) == to_multiset(
        [*SINGLE_PAGE_CASES.items()] * 2
    )
    assert_passed_through(rows[0])


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(pages(spark, [])).collect() == []
