import itertools
import re

import pytest
from pyspark.sql.functions import explode, lit, split

from clickodds.llm.queries import SITE_RULES
from clickodds.llm.url_filter import filter_urls, index_rules, create_rule_table
from clickodds.llm.url_rules import (
    ALLOW,
    BLOCK,
    BLOCKLIST_RULES,
    pattern_rule,
    site_rule,
)
from clickodds.sources.literals import create_local_df
from tests.helpers import assert_same_rows
from tests.llm.helpers import lower_ascii, with_conflicting_columns

HOSTS = "com xcom example.com WWW.Example.com a.www.example.com notexample.com é.net É.NET a.net:80"
URL_SUFFIXES = ["", "/", "/en", "/en/", "/EN/", "/en/x?q=/es/", "/es/#a", "?/fr/", "#x"]
URL_SUFFIXES += ["/fr/\nhttp://com/"]


def pages(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "page_id long, url string")
    )


def reference_site_rule_match(url: str | None) -> tuple:
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = lower_ascii(host)
    for rule in sorted(SITE_RULES, key=lambda rule: -len(rule.name)):
        rule_host, _, rule_path = rule.name.partition("/")
        if f".{host}".endswith(f".{rule_host}") and path.startswith(f"/{rule_path}"):
            return host, path, rule.name, rule.verdict
    return host, path, None, ALLOW


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 0])
def test_longest_matching_site_rule_takes_precedence(spark, max_broadcast_bytes):
    urls = [
        f"https://{host}{suffix}"
        for host, suffix in itertools.product(HOSTS.split(), URL_SUFFIXES)
    ]
    urls += [None, "", "example.com/en/", "://", "x://net/fr/" + "long/" * 50_000]
    rows = [*enumerate(urls), (3, urls[3]), (None, urls[3]), (None, None)]
    rules_df = create_rule_table(spark, SITE_RULES)
    result = filter_urls(
        pages(spark, rows), rules_df, max_broadcast_bytes=max_broadcast_bytes
    )
    expected = [(page_id, *reference_site_rule_match(url)) for page_id, url in rows]
    assert_same_rows(result.drop("rule_kind"), expected)


def test_pattern_matching_wildcards_and_tie_breaking(spark):
    rules = [
        *BLOCKLIST_RULES,
        pattern_rule(BLOCK, "ban*gif"),
        pattern_rule(ALLOW, "||wiki^"),
        site_rule(BLOCK, "example.org/pri"),
    ]
    expected = {
        "http://m.ads-track.example.org/": ("||ads^", BLOCK),
        "http://roads.example.org/ads/": (None, ALLOW),
        "http://example.org/CASINO": ("^casino^", BLOCK),
        "http://example.org/casinos": (None, ALLOW),
        "http://wiki.example.org/casino": ("||wiki^", ALLOW),
        "http://wiki.example.org/private": ("example.org/pri", BLOCK),
        "http://example.org/a.exe": (".exe|", BLOCK),
        "http://example.org/a.exe.html": (None, ALLOW),
        "http://example.org/urbangifts": ("ban*gif", BLOCK),
    }
    result = filter_urls(
        pages(spark, enumerate(expected)), create_rule_table(spark, rules)
    )
    expected_rows = [
        (page_id, *verdict) for page_id, verdict in enumerate(expected.values())
    ]
    assert_same_rows(result.select("page_id", "rule", "verdict"), expected_rows)


def test_rules_are_indexed_by_rarest_token(spark):
    tokens = explode(split(lit(",,,com,com,example,example,en"), ",")).alias("token")
    index_df = index_rules(
        create_rule_table(spark, SITE_RULES), spark.range(1).select(tokens)
    )
    assert_same_rows(
        index_df.select("name", "token"), [("com/", "com"), ("example.com/en/", "en")]
    )


def test_handles_empty_pages_and_empty_rules(spark):
    assert filter_urls(pages(spark, []), create_rule_table(spark, SITE_RULES)).isEmpty()
    result = filter_urls(
        pages(spark, [(1, "http://a.com/")]),
        create_rule_table(spark, []),
        default=BLOCK,
    )
    assert result.first().verdict == BLOCK
