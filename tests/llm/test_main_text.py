"""Test main text extraction on synthetic sites, and the suffix array against a naive sort."""

import html
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from marklake.llm.html_blocks import parse_page
from marklake.llm.main_text import extract_main_text
from marklake.llm.queries import page_texts
from marklake.llm.suffix_array import find_long_substrings, suffix_array
from tests.llm.corpora import collect_column, stored, table, words

HYPOTHESIS_SETTINGS = settings(deadline=None, derandomize=True, database=None)


def extract_texts(spark, pages):
    rows = [(page_id, url, markup) for page_id, (url, markup) in enumerate(pages)]
    pages_df = table(spark, "page_id bigint, url string, html string", rows)
    return collect_column(extract_main_text(pages_df), "text", "page_id")


def generate_sentences(count, seed):
    rng = random.Random(seed)
    return [" ".join(words(12, rng)) for _ in range(count)]


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(0, 2), min_size=1))
def test_suffix_array_matches_naive_sort(tokens):
    order, lcp = suffix_array(np.array(tokens))
    assert list(order) == sorted(range(len(tokens)), key=lambda start: tokens[start:])
    for prev, start, length in zip(order, order[1:], lcp[1:]):
        assert tokens[prev : prev + length] == tokens[start : start + length]
        assert tokens[prev : prev + length + 1] != tokens[start : start + length + 1]


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.lists(st.sampled_from([1, 2, 3, 7]), max_size=8), min_size=1, max_size=5
    )
)
def test_long_substring_coverage_matches_brute_force(streams):
    positions = defaultdict(list)
    for stream_id, stream in enumerate(streams):
        for start in range(len(stream)):
            for end in range(start + 1, len(stream) + 1):
                if sum(stream[start:end]) >= 5:
                    positions[tuple(stream[start:end])] += [
                        (stream_id, i) for i in range(start, end)
                    ]
    expected = defaultdict(int)
    actual = defaultdict(int)
    for covered in positions.values():
        for pos in covered:
            expected[pos] = max(
                expected[pos], len({stream_id for stream_id, _ in covered})
            )
    tokens = np.array([token for stream in streams for token in stream], np.int64)
    for batch in find_long_substrings(
        tokens, tokens, np.array(list(map(len, streams))), 5
    ):
        lengths, counts = (
            np.repeat(x, batch.n_places) for x in (batch.lengths, batch.n_streams)
        )
        for stream_id, start, length, count in zip(
            batch.streams, batch.positions, lengths, counts
        ):
            for i in range(start, start + length):
                actual[stream_id, i] = max(actual[stream_id, i], count)
    assert actual == expected


@pytest.mark.parametrize(
    "markup, blocks",
    [
        ("<P>a &amp;\n b&nbsp;&#233;<B>c</B><br>d<p>e", ["a & b éc", "d", "e"]),
        ('<script>x="</p><p>no"</script><!-- <p>no --><p title="a>b">1 < 2', ["1 < 2"]),
        (
            "<p>a <button>Buy</button>b<svg/> c<span hidden>d</span></p><style>p{",
            ["a b c"],
        ),
        ("<ul><li>a<li>b</ul></div>c<a href='", ["a", "b", "c"]),
        ("&#" + "9" * 5000 + ";", ["�"]),
        ("<div>" * 50_000 + "deep" + "</p>" * 50_000 + "<a " * 50_000, ["deep"]),
    ],
    ids=range(6),
)
def test_parses_malformed_html(markup, blocks):
    assert [block.text for block in parse_page(markup).blocks] == blocks


def test_removes_repeated_boilerplate_without_markup_hints(spark):
    notice, *articles = generate_sentences(7, 1)

    def render_page(body):
        return (
            f"<p>Home</p><p>World news</p><p>About us</p><p>{body}</p><p>{notice}</p>"
        )

    pages = [
        (f"http://one.test/{i}", render_page(body))
        for i, body in enumerate(articles[:5])
    ]
    assert extract_texts(
        spark, [*pages, ("http://other.test/", render_page(articles[5]))]
    ) == [
        *articles[:5],
        f"Home\nWorld news\nAbout us\n{articles[5]}\n{notice}",
    ]


def test_extraction_is_independent_of_partitioning(spark, configure):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1"})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    rare_boilerplate, *articles = generate_sentences(61, 2)
    pages = [
        (
            "http://big.test/",
            f"<p>{body}</p>" + f"<div>{rare_boilerplate}</div>" * (i in (0, 59)),
        )
        for i, body in enumerate(articles)
    ]
    assert extract_texts(spark, pages) == articles


TEMPLATES = {
    "semantic": """<header><h1>The Site</h1></header><nav><a href=/>{0}</a></nav>
        <main><article><header><h1>{title}</h1></header>{body}<aside>{1}</aside>
        <p>Sign up for all the news of the day.</p></article>
        <section id="comments"><article><p>{2}</p></article></section></main>""",
    "named": """<div class="page with-sidebar"><div class="cookieNotice">{0}</div>
        <div class="story"><div class="story-header"><h1>{title}</h1></div>{body}
        <div class="ad-slot">{1}</div></div>
        <div class="comment"><p>{2}</p></div><form><p>Write to us</p></form></div>""",
    "nameless": """<div><a href=/a>{0}</a></div><div>This site stores some small files.</div>
        <div><div><h1>{title}</h1>{body}<div>Pass this story on to your friends</div></div>
        <div><div><p>{2}</p></div></div></div><div>Made by the people of this site</div>""",
}


def test_preserves_duplicated_and_quoted_article_text(spark):
    articles = [generate_sentences(5, seed) for seed in range(10, 18)]
    near_duplicate = [*articles[1][:4], "A new ending."]
    with_quote = [*generate_sentences(4, 9), articles[2][3]]
    articles += [articles[0], near_duplicate, with_quote]
    pages = [
        (
            f"https://{name}.test/{i}",
            template.format(
                *generate_sentences(3, 100 + i),
                title=title,
                body="".join(f"<p>{text}</p>" for text in body),
            ),
        )
        for name, template in TEMPLATES.items()
        for i, (title, *body) in enumerate(articles)
    ]
    assert (
        extract_texts(spark, pages) == ["\n".join(article) for article in articles] * 3
    )


def test_modifier_classes_do_not_mark_content_as_boilerplate(spark):
    comments = f'<div id="comments">{" ".join(generate_sentences(9, 4))}</div>'
    wrappers = [
        '<article class="post comments-open">',
        '<div class="has-ads tag-social">',
    ]
    pages = [
        (None, f"<section>{tag}<h1>Title</h1>Body</section>{comments}")
        for tag in wrappers
    ]
    assert extract_texts(spark, pages) == ["Title\nBody"] * 2


def test_preserves_lead_shared_by_only_two_articles(spark):
    leads = generate_sentences(9, 5)
    bodies = generate_sentences(10, 6)
    articles = list(zip([*leads, leads[0]], bodies))
    template = '<article><div class="lead">{}</div><p>{} and more</p></article>'
    pages = [("http://a.test/", template.format(*article)) for article in articles]
    assert extract_texts(spark, pages) == [
        f"{lead}\n{body} and more" for lead, body in articles
    ]


def test_handles_edge_case_pages_and_column_name_collisions(spark):
    sentences = generate_sentences(30_000, 3)
    duplicate_html = "<p>The very same page, fetched twice.</p>"
    rows = [
        (0, None, None),
        (1, "no scheme", ""),
        (2, "http://a.test/", "<nav>Only a menu</nav>"),
        (3, "http://b.test/", duplicate_html),
        (3, "http://b.test/", duplicate_html),
        (4, None, "<p>".join(sentences)),
    ]
    pages_df = table(spark, "page_id bigint, url string, html string", rows)
    columns = ("text", "host", "stream", "_page", "_match")
    result = extract_main_text(
        pages_df.withColumns(dict.fromkeys(columns, lit("mine")))
    ).collect()
    expected = [
        "",
        "",
        "",
        duplicate_html[3:-4],
        duplicate_html[3:-4],
        "\n".join(sentences),
    ]
    assert [(row.text, row.n_chars) for row in sorted(result)] == [
        (t, len(t)) for t in expected
    ]
    assert {row[name] for row in result for name in columns[1:]} == {"mine"}
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_extracts_article_blocks_from_corpus(spark, corpus):
    def extract_article(markup):
        body = markup[markup.index("<article>") : markup.index("</article>")]
        blocks = (
            " ".join(html.unescape(part).split()) for part in re.split("<[^>]*>", body)
        )
        return "\n".join(filter(None, blocks))

    rows = page_texts(spark, corpus).collect()
    expected = {
        page["page_id"]: extract_article(page["html"])
        for page in stored(corpus, "pages")
    }
    assert {row.page_id: row.text for row in rows} == expected
    assert any(row.n_repeated_chars for row in rows)
