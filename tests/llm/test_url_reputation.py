"""Tests for URL parsing, rule precedence, and reputation estimates against known bad-page rates."""

import numpy as np
import pytest

from tests.llm.corpus import collect, with_clashing_columns
from tickwright.llm.queries import URL_RULES
from tickwright.llm.url_reputation import compute_host_reputations, classify_urls
from tickwright.operators.rows import create_local_dataframe


def make_pages(spark, urls):
    return create_local_dataframe(spark, "page_id bigint, url string", enumerate(urls))


def make_outcomes(spark, counts: dict[str, tuple[int, int]]):
    rows = [
        (f"http://{host}/", page < n_bad)
        for host, (n_labelled, n_bad) in counts.items()
        for page in range(n_labelled)
    ]
    return create_local_dataframe(
        spark,
        "url string, is_bad boolean",
        [*rows, ("http://a.test/", None), (None, None)],
    )


def test_parses_urls_and_applies_longest_matching_rule(spark):
    expected = [
        (
            "https://WWW.Example.com/en/A?x=/#y",
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        (
            "https://m.example.com/en/",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        (
            "https://m.example.com/en/",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("https://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("https://example.com?next=/en/", "example.com", "", None, "allow"),
        ("x://net/fr/a\nb://c", "net", "/fr/a\nb://c", "net/fr/", "block"),
        ("http://É.example.net:80/es/", "É.example.net:80", "/es/", None, "allow"),
        ("http://" + "a." * 50_000, "a." * 50_000, "", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = with_clashing_columns(make_pages(spark, [row[0] for row in expected]))
    classified = classify_urls(pages, make_outcomes(spark, {}), URL_RULES)
    columns = ("url", "host", "path", "rule", "verdict")
    assert [
        tuple(row[column] for column in columns)
        for row in collect(classified, clashing=True)
    ] == expected


def test_hosts_use_domain_prior_until_they_have_enough_labels(spark, many_partitions):
    counts = {
        f"h{host}.good{domain}.test": (30, 1 + host)
        for domain in range(8)
        for host in range(4)
    }
    counts |= {f"h{host}.spam.co.uk": (30, 29 - host) for host in range(4)}
    counts |= {f"h{host}.fine.co.uk": (30, host) for host in range(4)}
    counts |= {"unlucky.good0.test": (1, 1), "rogue.good1.test": (300, 290)}
    expected = {
        "http://new.spam.co.uk/": "block",
        "http://me@H0.spam.co.uk.:8080/": "block",
        "http://new.fine.co.uk/": "allow",
        "http://unlucky.good0.test/": "allow",
        "http://rogue.good1.test/": "block",
        "http://new.good1.test/": "allow",
        "http://192.0.2.7/": "allow",
    }
    classified = collect(
        classify_urls(make_pages(spark, expected), make_outcomes(spark, counts))
    )
    assert {row["url"]: row["verdict"] for row in classified} == expected


def test_shrinkage_reduces_error_and_lower_bounds_are_calibrated(spark):
    rng, rate_by_host = np.random.default_rng(3), {}
    for domain in range(60):
        domain_mean = rng.beta(2, 5)
        rate_by_host |= {
            f"h{host}.d{domain}.test": rng.beta(
                25 * domain_mean, 25 * (1 - domain_mean)
            )
            for host in range(10)
        }
    counts = {
        host: (8, int(rng.binomial(8, rate))) for host, rate in rate_by_host.items()
    }
    rows = [
        row
        for row in collect(compute_host_reputations(make_outcomes(spark, counts)))
        if row["site"] in rate_by_host
    ]

    true_rates = np.array([rate_by_host[row["site"]] for row in rows])
    raw_rates, shrunk_rates, lower_bounds = np.array(
        [(row["bad"] / 8, row["bad_share"], row["bad_share_bound"]) for row in rows]
    ).T
    assert np.mean((shrunk_rates - true_rates) ** 2) < 0.5 * np.mean(
        (raw_rates - true_rates) ** 2
    )
    assert 0.88 < np.mean(lower_bounds <= true_rates) < 0.99


def test_single_host_estimate_matches_observed_rate(spark):
    (row,) = collect(
        classify_urls(
            make_pages(spark, ["http://a.b.test/"]),
            make_outcomes(spark, {"a.b.test": (1000, 800)}),
        )
    )
    assert (row["bad_share"], row["verdict"]) == (
        pytest.approx(0.8, abs=0.005),
        "block",
    )
