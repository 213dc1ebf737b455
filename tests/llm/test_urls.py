import pytest

from holdfast.llm import queries, urls

PATTERNS = [
    ("^casino^", "block"),
    ("^casino^history", "allow"),
    ("||ads^", "block"),
    ("/wiki/*/edit|", "block"),
    ("rack", "block"),
    ("/a+b(", "block"),
    ("/tie/", "allow"),
    ("/tie/", "block"),
    ("/other/", "unknown"),
    ("", "block"),
    (None, "block"),
]
# Each case is a URL followed by its expected host, path, rule and verdict.
CASES = [
    (
        "http://Example.COM/en/1?x=/#y",
        "example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    (
        "https://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    (
        "https://awww.example.com/en/",
        "awww.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    (
        "https://notexample.com/en/casino",
        "notexample.com",
        "/en/casino",
        "com/",
        "allow",
    ),
    ("https://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("https://example.com?/en/", "example.com", "", None, "allow"),
    ("https://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
    ("x://net/es/", "net", "/es/", "net/es/", "block"),
    (
        "http://É.org/to/http://a.net/fr/",
        "É.org",
        "/to/http://a.net/fr/",
        None,
        "allow",
    ),
    ("http://my-CASINO.org", "my-casino.org", "", "^casino^", "block"),
    ("http://casinos.org/#casino", "casinos.org", "/", None, "allow"),
    (
        "http://a.org/Casino/history-of",
        "a.org",
        "/Casino/history-of",
        "^casino^history",
        "allow",
    ),
    ("http://m.ads.org/", "m.ads.org", "/", "||ads^", "block"),
    ("http://roads.org/x.ads/", "roads.org", "/x.ads/", None, "allow"),
    ("http://a.org/wiki/x/y/edit", "a.org", "/wiki/x/y/edit", "/wiki/*/edit|", "block"),
    ("http://a.org/wiki/x/edit?y", "a.org", "/wiki/x/edit", None, "allow"),
    ("http://a.org/?tracker", "a.org", "/", "rack", "block"),
    ("http://a.org/a+b(", "a.org", "/a+b(", "/a+b(", "block"),
    ("http://a.org/other/tie/", "a.org", "/other/tie/", "/tie/", "block"),
    ("http://a.org/?" + "long/" * 50_000 + "casino", "a.org", "/", "^casino^", "block"),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


@pytest.fixture(scope="module")
def rules(frame):
    site_rules_df = urls.compile_site_rules(
        frame("verdict string, host string, path string", queries.SITE_RULES)
    )
    return site_rules_df.unionByName(
        urls.compile_pattern_rules(frame("pattern string, verdict string", PATTERNS))
    )


@pytest.fixture(scope="module")
def pages(frame, with_clashes):
    rows = [(page_id, case[0]) for page_id, case in enumerate(CASES)] + [
        (None, CASES[0][0])
    ] * 2
    return with_clashes(frame("page_id bigint, url string", rows))


def test_classifies_each_url_by_highest_priority_rule(pages, rules, at_any_size):
    classified_df = (
        urls.classify_urls(pages, rules)
        .orderBy("page_id")
        .select("host", "path", "rule", "verdict")
    )
    assert classified_df.collect() == [
        case[1:] for case in [CASES[0], CASES[0], *CASES]
    ]


def test_only_blocked_pages_are_dropped(pages, rules):
    allowed_ids = [page_id for page_id, case in enumerate(CASES) if case[-1] == "allow"]
    assert sorted(urls.drop_blocked(pages, rules).collect()) == [
        r for r in pages.collect() if r.page_id in allowed_ids
    ]


def test_indexes_rules_by_rarest_whole_token(frame, rules):
    url_tokens = (
        [""] * 9
        + ["com", "net", "example", "en", "wiki"] * 3
        + ["com", "example", "www", "edit", "es", "fr"]
    )
    index_df = urls.index_rules(
        rules, frame("token string", [[token] for token in url_tokens])
    )
    token_by_rule = {
        rule.rule: row.token for row in index_df.collect() for rule in row.rules
    }
    expected = {
        "example.com/en/": "en",
        "www.example.com/en/": "www",
        "net/es/": "es",
        "/wiki/*/edit|": "edit",
    }
    assert (
        token_by_rule.items()
        >= (expected | {"rack": "", "^casino^history": "casino"}).items()
    )


def test_handles_empty_pages_or_rules(pages, rules):
    assert urls.classify_urls(pages.limit(0), rules).isEmpty()
    assert {
        row.verdict
        for row in urls.classify_urls(pages, rules.limit(0), "block").collect()
    } == {"block"}
