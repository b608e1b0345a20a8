import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedwright.llm import hosts, queries
from feedwright.llm.url_filter import (
    _prior_strength,
    beta_lower_bound,
    host_reputations,
    classify_urls,
)
from tests.builders import evaluate, make_df, collect_sorted_rows
from tests.llm.corpus import write_corpus

# (host, labelled page count, bad page count)
RECORDS = [
    *((f"s{number}.spam.test", 20, 19) for number in range(6)),
    *(
        (f"s{number}.{name}.test", 20, number % 3)
        for name in ("fine", "good", "nice")
        for number in range(6)
    ),
    ("unlucky.fine.test", 1, 1),
    ("rogue.good.test", 3000, 2700),
    ("honest.spam.test", 300, 3),
]


@pytest.fixture(scope="module")
def judged(spark) -> dict[str, tuple]:
    labels = [
        (f"http://{host}/{page}", page < n_bad)
        for host, n_pages, n_bad in RECORDS
        for page in range(n_pages)
    ]
    labels = make_df(
        spark,
        [*labels, (None, True), ("http://new.good.test/", None)],
        "url string, bad boolean",
    )
    hostnames = [host for host, _, _ in RECORDS] + [
        "new.spam.test",
        "new.good.test",
        "new.example",
        "U@S0.Spam.test.:80",
    ]
    pages_df = make_df(
        spark,
        [(f"http://{name}", "x", "y") for name in hostnames],
        "url string, verdict string, key string",
    )
    result_df = classify_urls(pages_df, host_reputations(pages_df, labels))
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().toString()
    )
    return {
        host: rest
        for host, *rest in collect_sorted_rows(
            result_df, "host", "verdict", "bad_rate", "key"
        )
    }


def test_only_large_samples_outweigh_domain_prior(judged):
    verdicts = {host: verdict for host, (verdict, _, _) in judged.items()}
    assert (
        verdicts["rogue.good.test"]
        == verdicts["s0.spam.test"]
        == verdicts["u@s0.spam.test.:80"]
        == "block"
    )
    assert (
        verdicts["honest.spam.test"]
        == verdicts["unlucky.fine.test"]
        == verdicts["s2.good.test"]
        == "allow"
    )
    assert judged["rogue.good.test"][1] == pytest.approx(0.9, abs=0.01)
    assert judged["unlucky.fine.test"][1] < 0.7
    assert {key for _, _, key in judged.values()} == {"y"}


def test_unlabelled_host_inherits_domain_prior_robust_to_one_large_host(judged):
    assert (
        judged["new.good.test"][1] < 0.3
        and judged["new.good.test"][1] < judged["new.example"][1]
    )
    assert judged["new.spam.test"][1] > 0.6
    assert judged["new.good.test"][0] == judged["new.example"][0] == "allow"


def test_recovers_prior_strength_from_simulated_counts(spark):
    rng = np.random.default_rng(1)
    page_counts = rng.integers(1, 80, 4000)
    bad_counts = rng.binomial(
        page_counts, rng.beta(0.3 * 12, 0.7 * 12, len(page_counts))
    )
    rows = [(i % 7, *counts) for i, counts in enumerate(zip(page_counts, bad_counts))]
    counts_df = make_df(spark, rows, "domain int, labelled long, bad long")
    assert _prior_strength(counts_df, "domain") == pytest.approx(12, rel=0.15)


def test_beta_lower_bound_matches_sampled_quantile(spark):
    shapes = [
        [alpha, beta]
        for alpha in (0.05, 0.5, 1.0, 3.0, 40.0, 1e6)
        for beta in (1.0, 2.5, 30.0, 1e6)
    ]
    actual = evaluate(
        spark,
        beta_lower_bound(F.col("x")[0], F.col("x")[1], 0.95),
        shapes,
        "array<double>",
    )
    expected = [
        np.quantile(np.random.default_rng(2).beta(*shape, 200_000), 0.05)
        for shape in shapes
    ]
    np.testing.assert_allclose(actual, expected, atol=0.01)


def test_extracts_registered_domain_and_public_suffix(spark):
    cases = {
        "a.b.example.com": ["example.com", "com"],
        "www.shop.co.uk": ["shop.co.uk", "co.uk"],
        "co.uk": ["co.uk", "co.uk"],
        "localhost": ["localhost", "localhost"],
        "192.0.2.7": ["192.0.2.7", ""],
        "[::1]": ["[::1]", ""],
        "": ["", ""],
    }
    domain_and_suffix = F.array(
        hosts.registered_domain(F.col("x")), hosts.public_suffix(F.col("x"))
    )
    assert evaluate(spark, domain_and_suffix, list(cases)) == list(cases.values())


def test_applies_longest_matching_rule_and_handles_edge_case_urls(spark, tmp_path):
    cases = [
        (
            "https://WWW.Example.NET/en/1?x=/de/",
            "www.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("https://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("https://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://example.net", "example.net", "", None, "allow"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        ("http://planet/", "planet", "/", None, "allow"),
        (
            "x://a.example.com/de/#b://c.org/fr/",
            "a.example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        ("://É.org/fr/a\nb", "É.org", "/fr/a\nb", "org/fr/", "allow"),
        ("example.net/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (f"http://{'a.' * 50_000}net/", f"{'a.' * 50_000}net", "/", "net/", "block"),
        ("http://bad.org/fr/", "bad.org", "/fr/", "org/fr/", "allow"),
        *(
            (f"http://bad.org/x/{n}.html", "bad.org", f"/x/{n}.html", None, "block")
            for n in range(100, 130)
        ),
        *(
            (f"http://ok.org/{n}/", "ok.org", f"/{n}/", None, "allow")
            for n in range(200, 230)
        ),
    ]
    labels = [(n, None, 1) if n % 2 else (n, 0, 0) for n in range(100, 130)] + [
        (n, 1, 0) for n in range(200, 230)
    ]
    data_dir = write_corpus(
        tmp_path,
        pages=[(n, case[0]) for n, case in enumerate(cases)],
        labels=[*labels, (None,)],
    )
    result_df = queries.url_verdicts(spark, data_dir).drop("bad_rate", "bad_rate_bound")
    assert collect_sorted_rows(result_df) == [
        (n, *case[1:]) for n, case in enumerate(cases)
    ]
