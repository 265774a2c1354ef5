"""Tests for main-text extraction on synthetic pages and the sample dataset."""

import html
import random
import re

from tallyhouse.llm import queries
from tallyhouse.llm.html_extraction import extract_main_text
from tests.llm.support import (
    collect_by_id,
    create_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_parquet_records

ONE, TWO, THREE, NOISE = (generate_text(60, seed) for seed in range(4))
ARTICLE_HTML = f"<p>{ONE}</p><p>Short.</p><p>{TWO}</p>"
ARTICLE_TEXT = f"{ONE} Short. {TWO}"
NAV_LINKS_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{number}">Section {number}</a>' for number in range(12))
    + "</ul>"
)
TITLED_ARTICLE_HTML = f"<h1>Title</h1>{ARTICLE_HTML}"
SHORT_ARTICLE_HTML = "<h1>Title</h1><p>Two words.</p>"
COMMENT_HTML = f'<div class="c7"><div><a href="/u">someone</a> 2 May</div><p>{NOISE}</p><a href="#r">Reply</a></div>'
TEASER_HTML = f'<div><h3><a href="/other">Another story</a></h3><p>{NOISE}</p></div>'

# Layouts whose expected output is exactly the title followed by the article body.
LAYOUTS = {
    "many unmarked comments": f"<div>{NAV_LINKS_HTML}</div><div><div>{TITLED_ARTICLE_HTML}</div><div><h3>Talk</h3>{COMMENT_HTML * 25}</div></div>",
    "comments without links": f"<div>{TITLED_ARTICLE_HTML}</div><ol>{f'<li><b>someone</b><p>{NOISE}</p>' * 9}</ol>",
    "comments on a flat page": f"{TITLED_ARTICLE_HTML}<h3>Talk</h3>{COMMENT_HTML * 9}",
    "comments as articles": f"<main><article>{TITLED_ARTICLE_HTML}</article>{f'<article><p>{NOISE}</article>' * 3}</main>",
    "nested comments": f"<article>{TITLED_ARTICLE_HTML}<section><h2>Talk</h2>{f'<article>{NOISE}</article>' * 3}</section>",
    "one comment under a heading": f"<div>{TITLED_ARTICLE_HTML}<h3>1 Comment</h3>{COMMENT_HTML}</div>",
    "teasers": f"<div><div>{TITLED_ARTICLE_HTML}</div><div>{TEASER_HTML * 8}</div></div>",
    "unmarked boxes": f"<div><p>{NOISE}</div><div>{NAV_LINKS_HTML}</div><div>{TITLED_ARTICLE_HTML}</div><div><p>{THREE}</div>",
    "unmarked boxes on a flat page": f"<div>{NOISE}</div>{TITLED_ARTICLE_HTML}<div>© Site</div>",
    "wordy column": f'<div class="a">{TITLED_ARTICLE_HTML}</div><div class="b"><p>{NOISE}<p>More about us.</div>',
    "column that outweighs": f"<article>{TITLED_ARTICLE_HTML}</article><div>{f'<p>{NOISE}' * 6}</div>",
    "three columns": f"<table><tr><td>Site<tr><td>{NAV_LINKS_HTML}<td>{TITLED_ARTICLE_HTML}<td>{NOISE}<tr><td>© Site</table>",
    "inline adverts": f'<article>{TITLED_ARTICLE_HTML}<span class="ad">Buy</span><ins class="adsbygoogle">Now</ins></article>',
    "advert as a bare link": f'<div><h1>Title</h1><div><a href="/buy">Buy now</a></div>{ARTICLE_HTML}</div>',
    "state in a name": f'<div class="has-sidebar"><div><h2>Title</h2>{ARTICLE_HTML}</div><div id=sidebar>{NOISE}</div></div>',
    "topic in a name": f'<article class="post category-social tag-cookies"><h2>Title</h2>{ARTICLE_HTML}</article>',
    "generated name": f'<div class="css-4ad7f"><h2>Title</h2>{ARTICLE_HTML}</div>',
    "glued names": f"<div>{TITLED_ARTICLE_HTML}<div class=commentlist>{NOISE}</div><div class=ad2>Buy</div><p id=sitefooter>© Site",
    "header in main": f"<header><h1>Site</h1>{NAV_LINKS_HTML}</header><main><header><h1>Title</h1></header>{ARTICLE_HTML}</main>",
    "header by name": f'<div><div class="post-header"><h1>Title</h1></div><div class="post-body">{ARTICLE_HTML}</div></div>',
    "header with a lesser title": f"<article><header><h2>Title</h2></header>{ARTICLE_HTML}</article>",
    "site name as title": f"<div><h1>Site</h1><p>Motto</div><div>{NAV_LINKS_HTML}</div><div><h2>Title</h2>{ARTICLE_HTML}</div>",
    "page in a form": f"<form><div>{NAV_LINKS_HTML}</div><div><h2>Title</h2>{ARTICLE_HTML}</div></form>",
    "media fallback": f"<article>{TITLED_ARTICLE_HTML}<video>No video here</video></article>",
}

PAGES = {
    **{name: (page, f"Title {ARTICLE_TEXT}") for name, page in LAYOUTS.items()},
    "brief article": (
        f"<div><p>{NOISE}</div><article>{SHORT_ARTICLE_HTML}</article><div><p>{THREE}</div>",
        "Title Two words.",
    ),
    "brief main": (
        f"<div><p>{NOISE}</div><main>{SHORT_ARTICLE_HTML}</main><div>{THREE}</div>",
        "Title Two words.",
    ),
    "lead": (
        f"<div><h1>Title</h1><p>Lead.<div>{ARTICLE_HTML}</div><p>End.</div><div>© Site",
        f"Title Lead. {ARTICLE_TEXT} End.",
    ),
    "long lead": (
        f"<div><h1>Title</h1><p>{ONE}</div><div><p>{TWO} {THREE}</div>",
        f"Title {ONE} {TWO} {THREE}",
    ),
    "sections": (
        f"<div><h1>Title</h1><section><h2>A</h2>{ARTICLE_HTML}</section><section><h2>B</h2><p>End.</section></div>© Site",
        f"Title A {ARTICLE_TEXT} B End.",
    ),
    "a box for each paragraph": (
        f"<div><h1>Title</h1><div><div><p>{ONE} {TWO}</div></div><div><div><p>End.</div></div></div><div>© Site</div>",
        f"Title {ONE} {TWO} End.",
    ),
    "list in the article": (
        f"<article>{TITLED_ARTICLE_HTML}{TEASER_HTML * 2}",
        f"Title {ARTICLE_TEXT}" + f" Another story {NOISE}" * 2,
    ),
    "section about comments": (
        f"<div>{TITLED_ARTICLE_HTML}<h2>Comments</h2><p>{THREE}</div>",
        f"Title {ARTICLE_TEXT} Comments {THREE}",
    ),
    "forum thread": (
        f"<div><h1>Title</h1>{COMMENT_HTML * 9}</div>",
        "Title" + f" someone 2 May {NOISE} Reply" * 9,
    ),
    "no hints at all": (
        f"<div>{NAV_LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div><div>{NAV_LINKS_HTML}</div></div><div>© Site</div>",
        ARTICLE_TEXT,
    ),
    "table layout": (
        f"<table><tr><td>{NAV_LINKS_HTML}<td>{ONE}<br>{TWO}<tr><td>© Site</table>",
        f"{ONE} {TWO}",
    ),
    "flat page": (
        f"<title>Site</title><div>{NAV_LINKS_HTML}</div><h1>Title</h1>{ARTICLE_HTML}",
        f"Title {ARTICLE_TEXT}",
    ),
    "title beside the text": (
        f"{NAV_LINKS_HTML}<div><h1>Title</h1><div>{ARTICLE_HTML}</div></div>",
        f"Title {ARTICLE_TEXT}",
    ),
    "two parts": (
        f"<div>{ARTICLE_HTML}</div><div>{NAV_LINKS_HTML}</div><div><p>{THREE}<p>{NOISE}</div>",
        f"{ARTICLE_TEXT} {THREE} {NOISE}",
    ),
    "furniture": (
        f'<header><h1>Site</h1></header><div id="cookieNotice">{NOISE}</div><article><header><h1>Title</h1></header>'
        f'{ARTICLE_HTML}<div class="ad-slot">Buy</div><form>Name <input></form></article><aside>{NOISE}</aside>'
        f'<section class="comments">{f"<article><p>{NOISE}</p></article>" * 9}</section><footer>{NOISE}',
        f"Title {ARTICLE_TEXT}",
    ),
    "unmarked notice": (
        f"<div>{NOISE}</div><article><h1>Title</h1>{ARTICLE_HTML}</article>",
        f"Title {ARTICLE_TEXT}",
    ),
    "wrappers": (
        f'<form><div class="with-sidebar"><div><h1>Title</h1>{ARTICLE_HTML}</div></div></form>',
        f"Title {ARTICLE_TEXT}",
    ),
    "links in prose": (
        f'<article>{ARTICLE_HTML}<p><a href="/a">See</a> <a href="/b">this</a></article>',
        f"{ARTICLE_TEXT} See this",
    ),
    "short items": (
        f"<article>{ARTICLE_HTML}<ul><li>a<li>b</ul><table><tr><td>1<td>2</table></article>",
        f"{ARTICLE_TEXT} a b 1 2",
    ),
    "markup": (
        '<p>un<b>broken</b>&nbsp;&amp;amp;\n\t&#x1F600; 1 < 2<br>x<!-- <p>no --><script>a="</p>"</script>y'
        '<span hidden>no</span><![if IE]><![no]><style>p{}</style><i style="display: none">no',
        "unbroken &amp; 😀 1 < 2 xy",
    ),
    "cut off": (
        f"<P TITLE='a > b'>{ONE}<BR/>&#{'9' * 5000};" + "<a " * 100_000,
        f"{ONE} \ufffd",
    ),
    "deep": ("<div>" * 20_000 + ONE, ONE),
    "long": (
        f"<article>{ARTICLE_HTML * 5_000}</article>",
        " ".join([ARTICLE_TEXT] * 5_000),
    ),
    "plain text": ("just words", "just words"),
    "only a menu": (f"<div>{NAV_LINKS_HTML}</div>", ""),
    "empty": ("", ""),
    "null": (None, ""),
}


def test_extracts_main_text_from_synthetic_pages(spark):
    rows = [(name, page, "former", 1) for name, (page, _) in PAGES.items()]
    pages_df = with_conflicting_columns(
        create_df(spark, "name string, html string, text string, n_chars int", rows)
    )
    results = collect_by_id(extract_main_text(pages_df))
    for name, (_, expected) in PAGES.items():
        assert (results[name].text, results[name].n_chars) == (
            expected,
            len(expected),
        ), name


def test_random_markup_yields_subset_of_words_in_document_order(spark):
    rng = random.Random(1)
    tags = "div article main section header form h1 h2 p ul li td b br".split() + [
        "a href=/",
        "div class=ad",
    ]

    def generate_token(position):
        return rng.choice(
            [
                f"<{rng.choice(tags)}>",
                f"</{rng.choice(tags)}>",
                f" {position} ",
                f" {position}. ",
            ]
        )

    rows = [
        ("".join(map(generate_token, range(rng.randrange(80)))),) for _ in range(5_000)
    ]
    for page in extract_main_text(create_df(spark, "html string", rows)).collect():
        positions = [int(word.rstrip(".")) for word in page.text.split()]
        assert positions == sorted(set(positions))


def test_handles_ties_duplicate_rows_and_empty_tables(spark):
    page = "<div><article><p>aaa<p>bbb</article></div><div><article><p>ccc<p>ddd</article></div>"
    results = extract_main_text(
        create_df(spark, "page_id long, html string", [(None, page)] * 2)
    ).collect()
    assert (
        len(results) == 2
        and results[0] == results[1]
        and results[0].text.startswith("aaa bbb")
    )
    assert extract_main_text(create_df(spark, "html string", [])).collect() == []


def test_query_returns_each_article(spark, sample_dir):
    results = collect_by_id(queries.page_main_texts(spark, sample_dir))
    for page in read_parquet_records(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        expected = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert results[page["page_id"]] == (
            page["page_id"],
            page["url"],
            expected,
            len(expected),
        )
