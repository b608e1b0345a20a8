"""Judging URLs by explicit rules, and otherwise by the empirical-Bayes reputation of their host.

Sites, registered domains and public suffixes form a tree. At each level the children's rates of bad pages
follow a beta distribution around their parent's, whose strength is estimated from the labels. Evidence is
pooled upwards and priors are handed downwards, so a site with few labels is judged much like its
neighbours, and one with many on its own record. Only built-in functions are used.
"""

from collections.abc import Collection, Sequence
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.llm.frames import with_lookup
from feedwright.llm.hosts import (
    COMPOUND_SUFFIXES,
    public_suffix,
    registered_domain,
    normalize_host,
    url_host,
    url_path,
)
from feedwright.operators.joins import stage_for_join
from feedwright.scratch import stage

_LEVELS = ("site", "domain", "suffix", "web")

# A prior is worth this many labelled pages: at least, where the labels cannot tell, and at most.
_WEAKEST_PRIOR = 1.0
_UNKNOWN_PRIOR = 10.0
_STRONGEST_PRIOR = 1000.0


class UrlRule(NamedTuple):
    """Gives ``verdict`` to the URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def host_reputations(
    pages: DataFrame,
    outcomes: DataFrame,
    confidence: float = 0.95,
    compound_suffixes: Collection[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """One row per ``site`` that the ``url`` of a page or an outcome names.

    ``outcomes`` has a row per labelled page, with ``url`` and the boolean ``bad``; a null one is no label. The
    result has the site's ``labelled`` and ``bad`` pages, its posterior mean ``bad_rate``, and ``bad_rate_bound``,
    which the true rate exceeds with the given confidence. URLs without a host share the empty site. With
    no labels at all, every rate is 0.5 and every bound about 0.
    """
    site = normalize_host(url_host(F.col("url"))).alias("site")
    seen = outcomes.select(site, "bad").unionByName(
        pages.select(site), allowMissingColumns=True
    )
    counts = seen.groupBy("site").agg(
        F.count("bad").alias("labelled"), F.count_if("bad").alias("bad")
    )
    ancestors = {
        "domain": registered_domain(F.col("site"), compound_suffixes),
        "suffix": public_suffix(F.col("site"), compound_suffixes),
        "web": F.lit(""),
    }
    alpha, mass = F.col("alpha"), F.col("mass")
    reputations = _posteriors(counts.withColumns(ancestors), _LEVELS).select(
        *_LEVELS[:-1],
        "labelled",
        "bad",
        (alpha / mass).alias("bad_rate"),
        beta_lower_bound(alpha, mass - alpha, confidence).alias("bad_rate_bound"),
    )
    return stage_for_join(reputations, "reputations")[0]


def classify_urls(
    pages: DataFrame,
    reputations: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.4,
) -> DataFrame:
    """Every row of ``pages`` with the ``host`` and ``path`` of its ``url``, a ``rule`` and a ``verdict``.

    The longest rule that fits decides, and the first listed of equally long ones. Without one, a page is
    blocked if its site's ``bad_rate_bound`` is above ``max_bad_rate`` and allowed otherwise, also if its site
    has no reputation. A null URL has an empty host and path. Repeated rows stay repeated. These columns
    and ``bad_rate`` replace any of the same names.
    """
    host, path = F.col("host"), F.col("path")
    located = pages.withColumns(
        {"host": url_host(F.col("url")), "path": url_path(F.col("url"))}
    )
    rated = with_lookup(
        located,
        reputations,
        {"site": normalize_host(host)},
        ["bad_rate", "bad_rate_bound"],
    )
    fitting = [
        (
            rule,
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    by_reputation = F.when(F.col("bad_rate_bound") > max_bad_rate, "block").otherwise(
        "allow"
    )
    names = [F.when(fits, rule.host + rule.path) for rule, fits in fitting]
    verdicts = [F.when(fits, rule.verdict) for rule, fits in fitting]
    return rated.withColumns(
        {
            "rule": F.coalesce(*names, F.lit(None).cast("string")),
            "verdict": F.coalesce(*verdicts, by_reputation),
        }
    )


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """The value that Beta(alpha, beta) exceeds with the given confidence, by Paulson's cube-root approximation.

    It is good to about 0.01 where both parameters are 1 or more. ``beta`` counts as at least a half, which
    can only lower the bound.
    """
    z = NormalDist().inv_cdf(confidence)
    beta = F.greatest(beta, F.lit(0.5))
    a, b = 1 / (9 * alpha), 1 / (9 * beta)
    spread = F.sqrt(a * (1 - b) ** 2 + b * (1 - a) ** 2 - z * z * a * b)
    odds = (
        alpha
        / beta
        * (((1 - a) ** 2 - z * z * a) / ((1 - a) * (1 - b) + z * spread)) ** 3
    )
    return F.when(1 - a > z * F.sqrt(a), odds / (1 + odds)).otherwise(0.0)


def _posteriors(nodes: DataFrame, levels: Sequence[str]) -> DataFrame:
    """The nodes of ``levels[0]``, each with its posterior Beta(alpha, mass - alpha)."""
    labelled, bad = F.col("labelled"), F.col("bad")
    if len(levels) == 1:
        return nodes.withColumns({"alpha": bad + 1, "mass": labelled + 2})
    nodes = stage(nodes, "reputation-counts")
    parent = levels[1]
    strength = _prior_strength(nodes, parent)

    # Pages of one child are correlated, so even a huge child tells its parent no more than strength + 1 pages.
    worth = (strength + 1) / (labelled + strength)
    pooled = nodes.groupBy(*levels[1:]).agg(
        F.sum(worth * labelled).alias("labelled"), F.sum(worth * bad).alias("bad")
    )
    above = _posteriors(pooled, levels[1:]).select(parent, "alpha", "mass")

    # A child's own evidence is taken out of its prior, and doubt about the parent weakens that prior.
    others_alpha = F.col("alpha") - worth * bad
    others_mass = F.col("mass") - worth * labelled
    handed_down = strength / (strength + others_mass + 1)
    return nodes.join(stage(above, "reputation-priors"), parent).withColumns(
        {
            "alpha": bad + handed_down * others_alpha,
            "mass": labelled + handed_down * others_mass,
        }
    )


def _prior_strength(nodes: DataFrame, parent: str) -> float:
    """The beta prior's strength, by the method of moments: the more siblings differ beyond chance, the weaker."""
    labelled = F.col("labelled").cast("double")
    bad = F.col("bad").cast("double")
    pages = F.sum(labelled)
    rate = F.sum(bad) / F.sum(labelled)
    freedom = F.count("*") - 1
    variance = rate * (1 - rate)
    families = nodes.filter(labelled > 0).groupBy(parent)
    moments = families.agg(
        (F.sum(bad * bad / labelled) - pages * rate * rate - variance * freedom).alias(
            "excess"
        ),
        (variance * (pages - F.sum(labelled * labelled) / pages - freedom)).alias(
            "possible"
        ),
    )
    excess, possible = moments.agg(F.sum("excess"), F.sum("possible")).first()
    if possible is None or possible < 1e-6:
        return _UNKNOWN_PRIOR
    strength = possible / excess - 1 if excess > 0 else _STRONGEST_PRIOR
    return min(max(strength, _WEAKEST_PRIOR), _STRONGEST_PRIOR)
