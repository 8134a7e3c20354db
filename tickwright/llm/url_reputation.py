"""Filter URLs by explicit rules, falling back to empirical-Bayes host reputation when no rule matches.

A host's bad-page rate has a beta prior centred on the rate of its registered domain. Likewise, each domain shrinks
towards its suffix, and each suffix towards the global rate. The shrinkage at each level is estimated from the
variance of the labelled outcomes. A host is blocked when its posterior lower bound exceeds the threshold.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    substring_index,
    translate,
    when,
)

from tickwright.llm.documents import with_lookup
from tickwright.workspace import materialize, scratch_tables

# Common two-label public suffixes. Every top-level domain is also treated as a suffix.
COMMON_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.nz",
    "co.uk",
    "co.za",
    "com.au",
    "com.br",
    "com.cn",
    "org.uk",
)

_LEVELS = ("site", "domain", "suffix")
# Bounds on prior strength, in pseudo-counts of labelled pages, and the default when variance cannot be estimated.
_WEAKEST_PRIOR = 2.0
_STRONGEST_PRIOR = 1000.0
_DEFAULT_PRIOR = 10.0
_EPSILON = 1e-9


@dataclass(frozen=True)
class UrlRule:
    """A rule to `allow` or `block` URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(
                f"A rule's verdict is allow or block, not {self.verdict!r}."
            )


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_share: float = 0.5,
    confidence: float = 0.95,
    suffixes: Sequence[str] = COMMON_SUFFIXES,
) -> DataFrame:
    """Add the `host`, `path`, `rule` and `verdict` of each `url`, plus its host's `bad_share` and `bad_share_bound`.

    `outcomes` holds labelled pages with `url` and `is_bad`; null labels are ignored and rows are not deduplicated.
    The longest matching rule takes precedence; ties go to the longer host, then to the blocking rule.
    URLs that are null or lack `://` get an empty host and path, and all share one reputation.
    """
    unlabelled = pages.select("url", lit(None).cast("boolean").alias("is_bad"))
    reputations = compute_host_reputations(
        outcomes.select("url", "is_bad").union(unlabelled), confidence, suffixes
    )
    rule = _match_longest_rule(rules)

    def build_verdict_columns(reputation: Column) -> dict[str, Column]:
        reputation_verdict = when(
            reputation["bad_share_bound"] > max_bad_share, "block"
        ).otherwise("allow")
        verdict_cols = {
            "rule": rule["name"],
            "verdict": coalesce(rule["verdict"], reputation_verdict),
        }
        return verdict_cols | {
            name: reputation[name] for name in ("bad_share", "bad_share_bound")
        }

    return with_lookup(
        pages.withColumns(_parse_url()),
        _normalize_host(col("host")),
        reputations,
        build_verdict_columns,
    )


def compute_host_reputations(
    outcomes: DataFrame,
    confidence: float = 0.95,
    suffixes: Sequence[str] = COMMON_SUFFIXES,
) -> DataFrame:
    """Compute the `labelled` and `bad` page counts and the posterior `bad_share` for each `site`.

    A site is a host without its userinfo, port and trailing dot. `bad_share_bound` is the one-sided lower bound at
    the given `confidence`, using a normal approximation of the posterior.
    """
    counts = count("is_bad").cast("double").alias("labelled"), count_if("is_bad").cast(
        "double"
    ).alias("bad")
    sites = outcomes.groupBy(_normalize_host(_parse_url()["host"]).alias("site")).agg(
        *counts
    )
    with scratch_tables(outcomes.sparkSession) as checkpoint:
        level_counts, levels = (
            sites.withColumns(_extract_domain_and_suffix(suffixes)),
            [],
        )
        for depth in range(1, len(_LEVELS) + 1):
            children, parent_keys = checkpoint(level_counts), _LEVELS[depth:]
            strength = _estimate_prior_strength(children, parent_keys)
            levels.append((children, parent_keys, strength))
            level_counts = _pool_by_parent(children, parent_keys, strength)

        n_labelled, n_bad = (value or 0.0 for value in level_counts.first())
        posterior = None
        for children, parent_keys, strength in reversed(levels):
            if parent_keys:
                children = children.join(
                    posterior.select(*parent_keys, col("bad_share").alias("prior")),
                    list(parent_keys),
                )
            else:
                children = children.withColumn(
                    "prior", lit((n_bad + 0.5) / (n_labelled + 1))
                )
            concentration = col("labelled") + strength
            posterior = children.withColumn(
                "bad_share", (col("bad") + strength * col("prior")) / concentration
            )

        stddev = sqrt(col("bad_share") * (1 - col("bad_share")) / (concentration + 1))
        bound = greatest(
            col("bad_share") - NormalDist().inv_cdf(confidence) * stddev, lit(0.0)
        )
        return materialize(
            posterior.select(
                *_LEVELS, "labelled", "bad", "bad_share", bound.alias("bad_share_bound")
            )
        )


def _estimate_prior_strength(children: DataFrame, parent_keys: Sequence[str]) -> float:
    """Estimate the beta prior's a + b as the ratio of within-child to between-sibling variance.

    Uses the weighted method of moments (Kleinman, 1973).
    """
    n_labelled = col("labelled")
    bad_share = col("bad") / col("labelled")
    weight = n_labelled / (n_labelled + _DEFAULT_PRIOR)

    def expected_sum_of_squares(variance: Column | int) -> Column:
        return F.sum(weight * variance) - F.sum(weight**2 * variance) / F.sum(weight)

    aggs = {
        "scatter": F.sum(weight * bad_share**2)
        - F.sum(weight * bad_share) ** 2 / F.sum(weight),
        "per_spread": expected_sum_of_squares(1),
        "per_noise": expected_sum_of_squares(1 / n_labelled),
        "within": F.sum(n_labelled * bad_share * (1 - bad_share)),
        "freedom": F.sum(n_labelled - 1),
    }
    parent_stats = (
        children.filter(n_labelled > 0)
        .groupBy(*parent_keys)
        .agg(*[agg.alias(name) for name, agg in aggs.items()])
    )
    between_ss, between_coef, within_coef, within_ss, dof = (
        parent_stats.agg(*map(F.sum, aggs)).fillna(0).first()
    )
    if between_coef < _EPSILON or dof < 1:
        return _DEFAULT_PRIOR
    within_var = within_ss / dof
    between_var = (between_ss - within_coef * within_var) / between_coef
    return (
        min(max(within_var / between_var, _WEAKEST_PRIOR), _STRONGEST_PRIOR)
        if between_var > _EPSILON
        else _STRONGEST_PRIOR
    )


def _pool_by_parent(
    children: DataFrame, parent_keys: Sequence[str], strength: float
) -> DataFrame:
    """Sum child counts by parent, discounting for within-child correlation so that a large host cannot dominate."""
    discount = (strength + 1) / (strength + col("labelled"))
    return children.groupBy(*parent_keys).agg(
        *[F.sum(col(name) * discount).alias(name) for name in ("labelled", "bad")]
    )


def _parse_url() -> dict[str, Column]:
    host, path = (
        regexp_extract(coalesce("url", lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return {
        "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
        "path": path,
    }


def _normalize_host(host: Column) -> Column:
    return regexp_replace(substring_index(host, "@", -1), r"\.?(:\d*)?\z", "")


def _extract_domain_and_suffix(suffixes: Sequence[str]) -> dict[str, Column]:
    """Extract a site's registered `domain` and `suffix`. An IP address is its own domain and has an empty suffix."""
    site = col("site")
    is_ip_address = site.rlike(r"^(\[.*\]|[\d.]+)\z")
    domain = when(is_ip_address, site)
    suffix = when(is_ip_address, "")
    for n_labels in sorted({name.count(".") + 1 for name in suffixes}, reverse=True):
        candidate_suffix = substring_index(site, ".", -n_labels)
        domain = domain.when(
            candidate_suffix.isin(*suffixes), substring_index(site, ".", -n_labels - 1)
        )
        suffix = suffix.when(candidate_suffix.isin(*suffixes), candidate_suffix)
    return {
        "domain": domain.otherwise(substring_index(site, ".", -2)),
        "suffix": suffix.otherwise(substring_index(site, ".", -1)),
    }


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the `name` and `verdict` of the longest rule matching `host` and `path`, or null if none matches."""
    matches = [lit(None).cast("struct<name: string, verdict: string>")]
    sorted_rules = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
    )
    for rule in reversed(sorted_rules):
        is_match = concat(lit("."), "host").endswith(f".{rule.host.lower()}") & col(
            "path"
        ).startswith(rule.path)
        name = lit(rule.host + rule.path).alias("name")
        verdict = lit(rule.verdict).alias("verdict")
        matches.append(when(is_match, struct(name, verdict)))
    return coalesce(*matches)
