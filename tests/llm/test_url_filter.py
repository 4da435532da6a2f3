"""Test URL rule matching, and trust and distrust scores against the exact PageRank solution."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from marklake.llm.queries import URL_RULES, url_verdicts
from marklake.llm.url_filter import ALLOW, BLOCK, PropagationConfig, Rule, filter_urls
from tests.llm.corpora import collect_column, uses_python_udf, stored, table

PAGE_SCHEMA = "page_id bigint, url string, html string"


def make_pages_df(spark, links: dict[str, list[str]]):
    def render_links(targets):
        return "".join(
            f'<A class=x HREF="https://{target.upper()}/p">go</A>' for target in targets
        )

    rows = [
        (i, f"http://{host}/", render_links(targets))
        for i, (host, targets) in enumerate(links.items())
    ]
    return table(spark, PAGE_SCHEMA, rows)


def make_seeds_df(spark, **verdicts):
    return table(spark, "host string, verdict string", verdicts.items())


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = [
        (
            "https://WWW.Example.ORG/es/1?q=/x",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        (
            "http://example.org/en/12#a",
            "example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        ("http://example.org/EN/12", "example.org", "/EN/12", "org/", ALLOW),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", ALLOW),
        ("http://casino.com/fr/x", "casino.com", "/fr/x", "com/fr/", ALLOW),
        ("http://casino.com/en/x", "casino.com", "/en/x", None, BLOCK),
        ("http://roads.com?u=http://x.org/", "roads.com", "", None, ALLOW),
        ("://É.org:80/a\nb", "É.org:80", "/a\nb", None, ALLOW),
        ("example.org/es/", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    pages_df = table(
        spark, PAGE_SCHEMA, [(i, case[0], None) for i, case in enumerate(cases)]
    )
    result_df = filter_urls(
        pages_df.withColumns({"verdict": lit(1), "count": lit(2)}), URL_RULES
    )
    rows = sorted(
        result_df.select("page_id", "url", "host", "path", "rule", "verdict").collect()
    )
    assert [tuple(row[1:]) for row in rows] == cases
    assert not uses_python_udf(result_df)


def test_distrust_propagates_to_linking_hosts_unless_outweighed_by_trust(spark):
    links = {
        "good": ["news"],
        "news": ["bad"],
        "farm": ["bad", "bad", "farm"],
        "feeder": ["farm"],
        "bad": ["victim"],
        "victim": [],
    }
    result_df = filter_urls(
        make_pages_df(spark, links), seeds=make_seeds_df(spark, good=ALLOW, bad=BLOCK)
    )
    assert collect_column(result_df, "verdict", "page_id") == [
        ALLOW,
        ALLOW,
        BLOCK,
        BLOCK,
        BLOCK,
        ALLOW,
    ]


def test_isolated_seeds_do_not_affect_scores_or_verdicts(spark):
    pages_df = make_pages_df(
        spark, {"feeder": ["farm"], "farm": ["bad"], "good": ["news"], "news": ["bad"]}
    )
    isolated_seeds = {
        f"{verdict}{i}": verdict for verdict in (ALLOW, BLOCK) for i in range(100)
    }
    baseline, with_isolated_seeds = (
        sorted(
            filter_urls(
                pages_df,
                seeds=make_seeds_df(spark, good=ALLOW, bad=BLOCK, **extra_seeds),
            ).collect()
        )
        for extra_seeds in ({}, isolated_seeds)
    )
    assert [row.verdict for row in with_isolated_seeds] == [BLOCK, BLOCK, ALLOW, ALLOW]
    assert with_isolated_seeds == baseline


def test_distrust_converges_within_tolerance_on_cyclic_graph(spark):
    pages_df = make_pages_df(spark, {"bad": ["farm"], "farm": ["bad"]})
    result_df = filter_urls(pages_df, seeds=make_seeds_df(spark, bad=BLOCK))
    expected = np.array([1, 0.85]) / (1 - 0.85**2)
    assert collect_column(result_df, "distrust", "page_id") == pytest.approx(
        expected, abs=1e-4
    )


def test_host_matching_ignores_port_userinfo_and_trailing_dot(spark):
    links = {
        "bad:8080": [],
        "good@bad": [],
        "bad.": [],
        "farm:80": ["x@bad.:443"],
        "bad@good": [],
    }
    result_df = filter_urls(
        make_pages_df(spark, links), seeds=make_seeds_df(spark, good=ALLOW, BAD=BLOCK)
    )
    rows = sorted(result_df.collect())
    assert [row.verdict for row in rows] == [BLOCK, BLOCK, BLOCK, BLOCK, ALLOW]
    assert [row.host for row in rows] == list(links)


def test_scores_match_exact_personalised_pagerank(spark):
    rng = random.Random(4)
    hosts = [f"h{i}" for i in range(25)]
    links = {host: ["h1", *rng.sample(hosts, rng.randrange(4))] for host in hosts}
    adjacency = np.array(
        [[b in links[a] and a != b for b in hosts] for a in hosts], float
    )
    config = PropagationConfig(damping=0.4, tolerance=1e-4)
    result_df = filter_urls(
        make_pages_df(spark, links),
        (),
        make_seeds_df(spark, h0=ALLOW, h1=BLOCK),
        config,
    )
    rows = sorted(result_df.collect())
    for column, matrix, seed in (("trust", adjacency, 0), ("distrust", adjacency.T, 1)):
        transitions = matrix / np.maximum(1, matrix.sum(axis=1, keepdims=True))
        expected = np.linalg.solve(np.eye(25) - 0.4 * transitions.T, np.eye(25)[seed])
        assert [row[column] for row in rows] == pytest.approx(expected, abs=1e-4)


def test_prefers_block_rule_on_tie_and_handles_long_pages(spark):
    pages_df = table(spark, PAGE_SCHEMA, [(0, "http://a.test/", "<a " * 200_000)])
    result_df = filter_urls(pages_df, [Rule(BLOCK, "a.test"), Rule(ALLOW, "a.test")])
    assert collect_column(result_df, "verdict", "page_id") == [BLOCK]
    assert filter_urls(pages_df.limit(0)).collect() == []


def test_assigns_verdict_to_every_page_in_corpus(spark, corpus):
    rows = url_verdicts(spark, corpus).collect()
    assert len(rows) == len(stored(corpus, "pages"))
    assert {row.verdict for row in rows if row.rule is None} == {ALLOW, BLOCK}
