"""Compare the Bloom filter cascade and URL verdicts with brute force. All hosts are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stormledger.llm.bloom_cascade import check_membership, build_cascade
from stormledger.llm.queries import URL_RULES, url_verdicts
from stormledger.llm.urls import classify_urls, filter_allowed_pages
from tests.llm.support import read_sample_rows, with_clashing_columns
from tests.support.rows import make_df

PAGES_SCHEMA = "page_id bigint, url string"
RULES_SCHEMA = "verdict string, host string, path string"


def compute_reference_verdicts(pages, rules, blocked_hosts=()) -> Counter:
    verdicts = Counter()
    for page_id, url in pages:
        host, path = re.match(
            r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
        ).groups()
        host = host.encode().lower().decode()
        matching_rules = [
            (
                len(domain + prefix),
                verdict == "block",
                len(domain),
                domain + prefix,
                verdict,
            )
            for verdict, domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        is_blocklisted = any(
            f".{host}".endswith(f".{domain}") for domain in blocked_hosts
        )
        fallback = None, "block" if is_blocklisted else "allow"
        verdicts[page_id, host, path, *max(matching_rules, default=fallback)[-2:]] += 1
    return verdicts


def test_multilevel_cascade_is_exact_and_compact(spark):
    universe_df = spark.range(20_000).select(
        "id", F.col("id").cast("string").alias("key")
    )
    levels = build_cascade(
        universe_df.filter("id % 10 = 0"), universe_df, 20_000, min_hashes=3
    )
    assert len(levels) > 3
    assert sum(level.value[1].nbytes for level in levels) < 3 * 2000
    members_df = universe_df.filter(check_membership(F.array("key"), levels)[0])
    assert sorted(row.id for row in members_df.collect()) == list(range(0, 20_000, 10))


@pytest.mark.parametrize("max_cascade_keys", [1000, 50])
def test_verdicts_match_reference_for_random_rules(spark, max_cascade_keys):
    rng = random.Random(0)

    def random_host(min_labels: int) -> str:
        return ".".join(
            rng.choices(["a", "b", "ab", "c", "test"], k=rng.randint(min_labels, 4))
        )

    def random_path() -> str:
        return ("/" + "".join(rng.choices("xy/", k=5)))[: rng.randint(0, 6)]

    pages = [(n, f"http://{random_host(1)}{random_path()}") for n in range(3000)]
    rules = [
        (rng.choice(["allow", "block"]), random_host(2), random_path())
        for _ in range(80)
    ]
    blocked_hosts = [random_host(3) for _ in range(20)]
    filter_dfs = make_df(spark, RULES_SCHEMA, rules), make_df(
        spark, "host string", zip(blocked_hosts)
    )
    verdicts_df = classify_urls(
        make_df(spark, PAGES_SCHEMA, pages),
        *filter_dfs,
        max_cascade_keys=max_cascade_keys,
    )
    assert Counter(map(tuple, verdicts_df.collect())) == compute_reference_verdicts(
        pages, rules, blocked_hosts
    )


def test_handles_edge_case_urls_and_rules(spark):
    urls = [None, "", "example.org/es/", "://", "x://org", "x://org/", "x://notorg/"]
    urls += [
        "x://a.org?/es/",
        "HTTP://WWW.Example.ORG/es/1#a",
        "x://É.example.org/en/12?q",
    ]
    urls += ["x://example.org/ES/", "x://badexample.org/es/", "x://example.org:80/es/"]
    urls += ["a?b=x://c.com/de/\n://d.org/", "x://a.com./de/", "x://.com/de/"]
    urls += ["x://" + "a." * 50_000 + "com/de/" + "b" * 100_000]
    rows = [*enumerate(urls), (8, urls[8]), (None, urls[5])]
    pages_df = with_clashing_columns(make_df(spark, PAGES_SCHEMA, rows))
    noop_rules = [
        URL_RULES[0],
        ("block", None, "/"),
        ("block", "", None),
        (None, "org", "/E"),
    ]
    rules_df = make_df(spark, RULES_SCHEMA, [*URL_RULES, *noop_rules])
    expected = compute_reference_verdicts(rows, URL_RULES)
    assert Counter(map(tuple, classify_urls(pages_df, rules_df).collect())) == expected
    allowed_df = filter_allowed_pages(pages_df, rules_df)
    assert allowed_df.columns == pages_df.columns
    expected_ids = Counter(row[0] for row in expected.elements() if row[-1] == "allow")
    assert Counter(row.page_id for row in allowed_df.collect()) == expected_ids


def test_handles_empty_pages_or_rules(spark):
    assert classify_urls(
        make_df(spark, PAGES_SCHEMA), make_df(spark, RULES_SCHEMA, URL_RULES)
    ).isEmpty()
    verdicts_df = classify_urls(
        make_df(spark, PAGES_SCHEMA, [(1, "x://a/b")]), make_df(spark, RULES_SCHEMA)
    )
    assert verdicts_df.collect() == [(1, "a", "/b", None, "allow")]


def test_rejects_unknown_verdict(spark):
    with pytest.raises(Exception, match="must be allow or block"):
        classify_urls(
            make_df(spark, PAGES_SCHEMA),
            make_df(spark, RULES_SCHEMA, [("deny", "a", "/")]),
        )


def test_sample_matches_reference_without_join_or_shuffle(spark, sample, capsys):
    verdicts_df = url_verdicts(spark, sample)
    pages = [
        (page["page_id"], page["url"]) for page in read_sample_rows(sample, "pages")
    ]
    assert Counter(map(tuple, verdicts_df.collect())) == compute_reference_verdicts(
        pages, URL_RULES
    )
    verdicts_df.explain()
    assert not re.search("Join|Exchange", capsys.readouterr().out)
