"""Tests for URL filtering. All URLs and labels are synthetic."""

import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from quoteyard.llm import queries
from quoteyard.llm.settings import SITE_RULES
from quoteyard.llm.url_filter import SiteRule, classify_urls, mine_block_rules
from quoteyard.operators import joins
from quoteyard.operators.reuse import materialize
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES
from tests.support import frame, values


def make_crawl_rows(seed, size):
    """Generate labelled URLs, blocking ``casino`` hosts and the ``free`` + ``pills`` combination.

    Neither ``free`` nor ``pills`` causes a block on its own.
    """
    rng, rows = random.Random(seed), []
    for page_id in range(size):
        host = rng.choice(["casino", "free", "free", "news", "shop", "wiki"])
        topic = rng.choice(["pills", "books", "maps", "music"])
        url = f"https://{rng.choice(['www', 'm'])}.{host}.test/{topic}/{page_id}"
        rows.append(
            {
                "url": url,
                "blocked": host == "casino" or (host, topic) == ("free", "pills"),
            }
        )
    return rows


def make_labelled_df(rows):
    return frame("url string, blocked boolean", rows)


def pages(urls):
    rows = [{"page_id": n, "url": url} for n, url in enumerate(urls)]
    extra_columns = {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES}
    return frame("page_id bigint, url string", rows).withColumns(extra_columns)


@pytest.fixture(scope="module")
def rules():
    rows_with_nulls = [
        {"url": None, "blocked": True},
        {"url": "https://www.casino.test/", "blocked": None},
    ]
    return materialize(
        mine_block_rules(make_labelled_df(make_crawl_rows(1, 600) + rows_with_nulls))
    )


def reference_minimal_rules(rows):
    labels_by_itemset = {}
    for row in rows:
        parts = zip(("host", "path"), row["url"].split("/", 3)[2:])
        tokens = sorted(
            {f"{name}:{t}" for name, part in parts for t in re.findall("[a-z]+", part)}
        )
        for size in range(1, len(tokens) + 1):
            for itemset in combinations(tokens, size):
                labels_by_itemset.setdefault(itemset, []).append(row["blocked"])
    minimal_rules = []
    for itemset, labels in sorted(
        labels_by_itemset.items(), key=lambda entry: len(entry[0])
    ):
        meets_thresholds = sum(labels) >= 10 and sum(labels) / len(labels) >= 0.8
        if meets_thresholds and not any(
            set(rule_items) < set(itemset) for rule_items, *_ in minimal_rules
        ):
            minimal_rules.append(
                (list(itemset), sum(labels), sum(labels) / len(labels))
            )
    return sorted(minimal_rules)


def test_mined_rules_match_brute_force_minimal_rules():
    rng = random.Random(2)
    rows = [
        row | {"blocked": row["blocked"] != (rng.random() < 0.17)}
        for row in make_crawl_rows(2, 900)
    ]
    mined_rules = values(
        mine_block_rules(make_labelled_df(rows + rows[:99])),
        "items",
        "support",
        "confidence",
    )
    assert mined_rules and mined_rules == reference_minimal_rules(rows)


def test_mines_minimal_rules_from_long_urls():
    rng = random.Random(4)
    segments = [*"abcdefgh", "i/j", "k/l/m"]
    paths = [
        ("/".join(rng.sample(segments, 9 if n < 25 else 6)), n) for n in range(120)
    ]
    rows = [{"url": f"http://test/{path}/{n}", "blocked": n < 25} for path, n in paths]
    mined_rules = values(
        mine_block_rules(make_labelled_df(rows)), "items", "support", "confidence"
    )
    assert mined_rules and mined_rules == reference_minimal_rules(rows)


def test_url_verdicts_blocks_unlabelled_pages_using_mined_rules(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    rows = make_crawl_rows(5, 600)
    pages(row["url"] for row in rows).write.parquet(f"{tmp_path}/pages.parquet")
    label_rows = [
        {"doc_id": n, "quality": 1, "toxic": int(rows[n]["blocked"])}
        for n in range(300)
    ]
    labels_df = frame("doc_id bigint, quality int, toxic int", label_rows)
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    verdicts = values(queries.url_verdicts(spark, str(tmp_path)), "page_id", "verdict")
    assert [verdict == "block" for _, verdict in verdicts] == [
        row["blocked"] for row in rows
    ]


def test_classifies_held_out_urls(rules):
    assert values(rules, "items") == [["host:casino"], ["host:free", "path:pills"]]
    held_out_rows = make_crawl_rows(3, 300)
    verdicts = values(
        classify_urls(pages(row["url"] for row in held_out_rows), rules),
        "page_id",
        "verdict",
    )
    assert [verdict == "block" for _, verdict in verdicts] == [
        row["blocked"] for row in held_out_rows
    ]


def test_parses_urls_and_applies_site_rules(rules):
    cases = [
        (
            "HTTP://WWW.Example.ORG/es/A?x#y",
            "www.example.org",
            "/es/A",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/17",
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://example.org?a=/es/", "example.org", "", None, "allow"),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
        ("://com/de/\n#?", "com", "/de/\n", "com/de/", "block"),
        ("a://É.net/b://c.org/", "É.net", "/b://c.org/", None, "allow"),
        ("http://casino.com/fr/", "casino.com", "/fr/", "com/fr/", "allow"),
        ("http://CASINO.com/en/", "casino.com", "/en/", None, "block"),
        ("http://CASINO.com/en/", "casino.com", "/en/", None, "block"),
        (
            "http://free.net/" + "7" * 99_999,
            "free.net",
            "/" + "7" * 99_999,
            None,
            "allow",
        ),
        ("casino.com/de/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    classified_df = classify_urls(pages(url for url, *_ in cases), rules, SITE_RULES)
    assert values(
        classified_df, "page_id", "url", "host", "path", "rule", "verdict"
    ) == [(n, *case) for n, case in enumerate(cases)]


def test_block_takes_precedence_when_site_rules_conflict(rules):
    conflicting_rules = [SiteRule("A.test", "/", blocked) for blocked in (False, True)]
    assert values(
        classify_urls(pages(["http://a.test/"]), rules, conflicting_rules), "verdict"
    ) == ["block"]


def test_many_shared_tokens_do_not_cause_combinatorial_explosion():
    path = "/".join(f"part{n}" for n in range(60))
    rows = [{"url": f"http://a.test/{path}/{n}", "blocked": True} for n in range(20)]
    assert {
        len(items)
        for items in values(mine_block_rules(make_labelled_df(rows)), "items")
    } == {1}


@pytest.mark.parametrize("n_long", [3, 12])
def test_mines_rule_despite_many_noise_tokens_with_higher_confidence(n_long):
    noise = "/".join(f"part{n}" for n in range(14))
    url_groups = [
        (f"free/pills/{noise}", True, n_long),
        ("free/pills", True, 12 - n_long),
        (noise, True, 10),
        (noise, False, 10),
        ("free", False, 60),
        ("pills", False, 60),
    ]
    rows = [
        {"url": f"http://a.test/{path}/{n + 100 * blocked}", "blocked": blocked}
        for path, blocked, size in url_groups
        for n in range(size)
    ]
    mined_rules = values(
        mine_block_rules(make_labelled_df(rows)), "items", "support", "confidence"
    )
    assert (["path:free", "path:pills"], 12, 1.0) in mined_rules
    assert len(mined_rules) == 1 + (2 * 14 if n_long >= 10 else 0)


@pytest.mark.parametrize("n_shared", [0, 20])
def test_mines_five_token_rule(n_shared):
    words = tuple("abcde")
    shared_tokens = [f"part{n}" for n in range(n_shared)]
    rows = [
        {
            "url": "/".join(["http://a.test", *subset, *shared_tokens, f"{n}x"]),
            "blocked": subset == words,
        }
        for subset in [words, *combinations(words, 4)]
        for n in range(12)
    ]
    mined_rules = values(
        mine_block_rules(make_labelled_df(rows)), "items", "support", "confidence"
    )
    assert mined_rules == [([f"path:{word}" for word in words], 12, 1.0)]


def test_mines_rules_from_numeric_tokens():
    sites = {
        "888.a.test": True,
        "www.a.test": False,
        "192.0.2.77": True,
        "192.0.2.5": False,
    }
    rows = [
        {"url": f"http://{site}/{n}", "blocked": blocked}
        for site, blocked in (sites | {"www.a.test/666": True}).items()
        for n in range(12)
    ]
    mined_rules = values(mine_block_rules(make_labelled_df(rows)), "items")
    assert mined_rules == [["host:77"], ["host:888"], ["path:666"]]


def test_empty_labels_and_empty_pages(rules):
    empty_rules_df = mine_block_rules(make_labelled_df([]))
    assert values(
        classify_urls(pages(["http://casino.test/"]), empty_rules_df), "verdict"
    ) == ["allow"]
    assert classify_urls(pages([]), rules).count() == 0
