"""Allow or block URLs using explicit rules, falling back to link-based host scores.

Trust propagates from trusted hosts along links, as in personalised PageRank (Gyongyi et al., 2004).
Distrust propagates backwards, from blocked hosts to the hosts that link to them. Both run as
DataFrame operations on the host graph, which is far smaller than the page data.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    inline,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    translate,
    when,
)

from marklake.functions.conditions import first_match
from marklake.llm.columns import null_to_empty, build_struct, with_lookup
from marklake.operators.keyed import join_unique, union_all
from marklake.sources.scratch import checkpoint

ALLOW, BLOCK = "allow", "block"

# Host name keywords that indicate gambling, adult, drug, piracy, spam or advertising sites.
BLOCKED_WORDS = tuple(
    "ads adserver adult bets betting casino cialis escort gambling malware phishing pills poker "
    "porn slots spam viagra warez xxx".split()
)

_LINK_HOST_PATTERN = (
    r"""(?i)<a\s[^<>]*?(?<![\w-])href\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]++)"""
)

_SCORE_DIGITS = 9

# Stored iterations are summed into one at this limit, which bounds plan size and storage.
_MAX_STORED_ITERATIONS = 8


class Rule(NamedTuple):
    """A verdict for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


class PropagationConfig(NamedTuple):
    """Score propagation settings and the distrust threshold for blocking. Seed scores start at 1.

    Each hop multiplies a score by ``damping``. Iteration stops when the remaining mass is below
    ``tolerance * min_distrust``, which bounds the error of every score for any number of seeds.
    With the defaults this takes at most 68 iterations for one seed and 153 for a million.
    """

    damping: float = 0.85
    tolerance: float = 0.01
    min_distrust: float = 0.01


def extract_host(url: Column) -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?`` or ``#``, lower-casing ASCII."""
    return _ascii_lower(regexp_extract(null_to_empty(url), "://([^/?#]*)", 1))


def extract_path(url: Column) -> Column:
    """Extract the text after the host up to ``?`` or ``#``."""
    return regexp_extract(null_to_empty(url), "://[^/?#]*([^?#]*)", 1)


def normalise_host(host: Column) -> Column:
    """Lower-case a host and strip its user info, port and trailing dot, for the link graph."""
    return regexp_replace(_ascii_lower(host), r"(?s)^.*@|\.?(?::[0-9]*+)?\z", "")


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    seeds: DataFrame | None = None,
    config: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``trust``, ``distrust`` and ``verdict`` to pages.

    The longest rule matching ``url`` takes precedence, and blocking rules win ties. If no rule
    matches, a host in ``seeds`` (``host``, ``verdict``) keeps its seed verdict; seeds default to
    ``select_seed_hosts``. Any other host is blocked if its distrust, computed from the links in
    ``html``, reaches the threshold and exceeds its trust. Seeds and links are matched after
    ``normalise_host``, so adding a port or a trusted user name cannot bypass a block. Rules are
    inlined in the query plan, so pass long host lists as ``seeds``.

    A null URL or one without ``://`` has an empty host and path, has no links and is allowed. Null
    html has no links, and duplicate links count once. No rows are dropped; existing columns with
    any of the six output names are overwritten.
    """
    if not 0 <= config.damping < 1 or config.tolerance <= 0:
        raise ValueError("damping must be in [0, 1) and tolerance above 0")
    parsed = pages.withColumns(
        {"host": extract_host(col("url")), "path": extract_path(col("url"))}
    )
    rule = _longest_matching_rule(rules)
    with_rules = parsed.withColumns({"rule": rule["rule"], "verdict": rule["verdict"]})
    normalised_host = normalise_host(col("host"))
    if seeds is None:
        seeds = select_seed_hosts(with_rules.withColumn("host", normalised_host))
    seeds = seeds.withColumn("host", normalised_host).filter(col("host") != "")
    # A host with conflicting seeds is blocked, because "block" sorts after "allow".
    seeds = checkpoint(seeds.groupBy("host").agg(F.max("verdict").alias("verdict")))
    scores = propagate_trust(extract_host_links(parsed), seeds, config)

    def build_verdict_columns(host_scores: Column) -> dict[str, Column]:
        trust, distrust = (
            coalesce(host_scores[name], lit(0.0)) for name in ("trust", "distrust")
        )
        is_distrusted = (distrust >= config.min_distrust) & (distrust > trust)
        link_verdict = when(is_distrusted, BLOCK).otherwise(ALLOW)
        verdict = coalesce("verdict", host_scores["seeded"], link_verdict)
        return {"verdict": verdict, "trust": trust, "distrust": distrust}

    return with_lookup(with_rules, normalised_host, scores, build_verdict_columns)


def select_seed_hosts(
    pages: DataFrame, blocked_words: Sequence[str] = BLOCKED_WORDS
) -> DataFrame:
    """Select hosts with a blocked word in their name or the same rule verdict on most pages."""
    words = split("host", "[^a-z]+")
    has_blocked_word = arrays_overlap(
        words, lit(list(blocked_words)).cast("array<string>")
    )
    has_majority = {
        v: 2 * count_if(col("verdict") == v) > count("*") for v in (ALLOW, BLOCK)
    }
    verdict = when(has_blocked_word | has_majority[BLOCK], BLOCK).when(
        has_majority[ALLOW], ALLOW
    )
    return pages.groupBy("host").agg(verdict.alias("verdict")).dropna()


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract distinct (``source``, ``target``) links between hosts, excluding self-links."""
    targets = array_distinct(regexp_extract_all("html", lit(_LINK_HOST_PATTERN)))
    links = pages.select(col("host").alias("source"), explode(targets).alias("target"))
    links = links.withColumns(
        {name: normalise_host(col(name)) for name in links.columns}
    )
    source, target = col("source"), col("target")
    return links.filter((source != "") & (target != "") & (source != target)).distinct()


def propagate_trust(
    links: DataFrame, seeds: DataFrame, config: PropagationConfig
) -> DataFrame:
    """Return ``host``, ``trust``, ``distrust`` and the ``seeded`` verdict for every host reached.

    A score is the total mass received over 0, 1, 2, ... hops, which is personalised PageRank up to
    a constant. Trust and distrust propagate in the same iterations. Sums are partially aggregated
    before each shuffle and skewed join keys are split, so a host may have any number of links.
    """
    source, target = col("source"), col("target")
    bidirectional_edges = array(
        build_struct(verdict=lit(ALLOW), host=source, receiver=target),
        build_struct(verdict=lit(BLOCK), host=target, receiver=source),
    )
    keys = ["verdict", "host"]
    edges = checkpoint(links).select(inline(bidirectional_edges))
    edges = checkpoint(join_unique(edges, edges.groupBy(keys).count(), keys, "inner"))

    def compute_error_bound(frontier: DataFrame) -> float:
        """Return an upper bound on what all remaining iterations can add to any score."""
        sums = (F.sum(when(col("verdict") == v, col("mass"))) for v in (ALLOW, BLOCK))
        frontier_mass = max(mass or 0 for mass in frontier.agg(*sums).first())
        return frontier_mass * config.damping / (1 - config.damping)

    frontiers = [
        seeds.select(*keys, lit(1.0).alias("mass"), col("verdict").alias("seeded"))
    ]
    max_error = max(config.tolerance * config.min_distrust, 10**-_SCORE_DIGITS)
    while compute_error_bound(frontiers[-1]) >= max_error:
        propagated_mass = F.sum(col("mass") * config.damping / col("count")).alias(
            "mass"
        )
        active_edges = join_unique(edges, frontiers[-1], keys, "inner")
        next_frontier = active_edges.groupBy(
            "verdict", col("receiver").alias("host")
        ).agg(propagated_mass)
        if len(frontiers) == _MAX_STORED_ITERATIONS:
            totals = F.sum("mass").alias("mass"), F.max("seeded").alias("seeded")
            frontiers = [checkpoint(union_all(frontiers).groupBy(keys).agg(*totals))]
        frontiers.append(checkpoint(next_frontier))

    def sum_mass(verdict: str) -> Column:
        mass = when(col("verdict") == verdict, col("mass")).otherwise(0)
        return F.round(F.sum(mass), _SCORE_DIGITS)

    scores = sum_mass(ALLOW).alias("trust"), sum_mass(BLOCK).alias("distrust")
    return (
        union_all(frontiers)
        .groupBy("host")
        .agg(*scores, F.max("seeded").alias("seeded"))
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the longest rule matching ``host`` and ``path`` as struct (rule, verdict), or null."""
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict must be {ALLOW!r} or {BLOCK!r}")
    dotted_host = concat(lit("."), "host")
    sorted_rules = sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule.verdict)
    )
    cases = [
        (
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            build_struct(rule=lit(rule.host + rule.path), verdict=lit(rule.verdict)),
        )
        for rule in reversed(sorted_rules)
    ]
    return (
        first_match(cases)
        if cases
        else lit(None).cast("struct<rule:string, verdict:string>")
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
