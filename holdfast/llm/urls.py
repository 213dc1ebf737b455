"""URL filtering with large allowlists and blocklists, indexing each rule by its rarest literal token.

URLs are joined to candidate rules on their tokens, and only those rules' regular expressions are evaluated. Rules
are ordinary DataFrames, so lists too large to broadcast are supported. Everything here runs in the JVM.

Rules are matched against the *normalised URL*: everything after the first ``://`` and before any ``#``, with A-Z
lowercased in the host. A null URL, or one without ``://``, normalises to the empty string.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.tables import ascii_lower, wrap_rows
from holdfast.operators.lookups import join_lookup
from holdfast.runtime import checkpoint, create_small_dataframe

# URL patterns that rarely yield useful training text, grouped by category, followed by allowlisted exceptions.
BLOCKED_PATTERNS = {
    "adult": "^adult^ ^porn^ ^xxx^ ^escorts^",
    "gambling": "^casino^ ^poker^ ^bets^ ^betting^ ^jackpot^",
    "spam": "^spam^ ^viagra^ ^cheap*pills^ ^payday*loan ^link*farm^",
    "advertising": "||ads^ ||adserver^ /banners/ /click?*url=",
    "accounts and carts": "/wp-admin/ /wp-login.php /login? /signin? /checkout/ ^add-to-cart=",
    "no text": ".exe| .zip| .iso| .apk| .jpg| .png| .gif| .mp4| .css|",
}
ALLOWED_PATTERNS = "^adult-education^ ^adult-learning^ ^spam-filter"


def extract_host(url: str) -> str:
    """Build SQL to extract the ASCII-lowercased host, between the first ``://`` and the next ``/``, ``?`` or ``#``."""
    return ascii_lower(f"regexp_extract(coalesce({url}, ''), '://([^/?#]*)')")


def extract_path(url: str) -> str:
    """Build SQL to extract the path, between the host and the next ``?`` or ``#``."""
    return f"regexp_extract(coalesce({url}, ''), '://[^/?#]*([^?#]*)')"


def compile_site_rules(rules: DataFrame) -> DataFrame:
    """Compile site rules from ``host``, ``path`` and ``verdict`` columns.

    A rule matches its host and all subdomains when its path is a case-sensitive prefix of the URL's path. A null
    path is treated as empty. Rules with a missing host, or an invalid host or path, are dropped.
    """
    normalised = rules.selectExpr(
        f"{ascii_lower('host')} AS host", "coalesce(path, '') AS path", "verdict"
    )
    valid_rules = normalised.filter(
        r"host RLIKE r'\A[^/?#]+\z' AND path RLIKE r'\A(/[^?#]*)?\z'"
    )
    return valid_rules.selectExpr(
        "true AS is_site_rule",
        "host || path AS rule",
        "verdict",
        rf"r'\A(?:[^/?]*\.)?' || {_escape_regex('host || path')} || IF(path = '', '(?![^/?])', '') AS regex",
        f"{_required_tokens("'|' || host || '/' || path")} AS tokens",
    )


def compile_pattern_rules(rules: DataFrame) -> DataFrame:
    """Compile pattern rules from ``pattern`` and ``verdict`` columns.

    Patterns match anywhere in the normalised URL, ignoring ASCII case. ``*`` matches any text, and ``^`` matches
    either end of the URL or any character other than an ASCII letter or digit. A leading ``||`` anchors the pattern
    to the start of a host label, and ``|`` to the start or end of the URL. Empty patterns are dropped.
    """
    anchor = r"CASE WHEN pattern LIKE '||%' THEN r'\A(?:[^/?]*\.)?' WHEN pattern LIKE '|%' THEN r'\A' ELSE '' END"
    body = _escape_regex(r"regexp_replace(pattern, r'\A\|\|?|\|\z', '')")
    body = rf"replace(replace({body}, r'\*', '.*'), r'\^', r'(?:[^a-z0-9]|\A|\z)')"
    return rules.filter("pattern != ''").selectExpr(
        "false AS is_site_rule",
        "pattern AS rule",
        "verdict",
        rf"'(?is)' || {anchor} || {body} || IF(pattern LIKE '%|', r'\z', '') AS regex",
        f"{_required_tokens('pattern')} AS tokens",
    )


def default_pattern_rules(spark: SparkSession) -> DataFrame:
    """Compile ``BLOCKED_PATTERNS`` and ``ALLOWED_PATTERNS`` into a rules DataFrame."""
    blocked = [
        (pattern, "block")
        for patterns in BLOCKED_PATTERNS.values()
        for pattern in patterns.split()
    ]
    allowed = [(pattern, "allow") for pattern in ALLOWED_PATTERNS.split()]
    return compile_pattern_rules(
        create_small_dataframe(
            spark, blocked + allowed, "pattern string, verdict string"
        )
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Build an inverted index from ``token`` to compiled ``rules``, using each rule's rarest token in ``url_tokens``.

    Every URL and rule also has the empty token, so a rule with no complete token is evaluated against all URLs.
    """
    rule_tokens = rules.filter("verdict IN ('allow', 'block')").selectExpr(
        "*", "explode(tokens) AS token"
    )
    counts = (
        join_lookup(
            url_tokens, rule_tokens.select("token").distinct(), ["token"], "left_semi"
        )
        .groupBy("token")
        .count()
    )
    rarest = F.expr(
        "min(struct(coalesce(count, 0), -length(token), token)).token AS token"
    )
    keyed_rules = (
        join_lookup(rule_tokens, counts, ["token"])
        .groupBy("is_site_rule", "rule", "verdict", "regex")
        .agg(rarest)
    )
    return keyed_rules.groupBy("token").agg(
        F.expr("collect_list(struct(is_site_rule, rule, verdict, regex)) AS rules")
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Classify the URL of every row, including duplicates, against the compiled rules.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``is_site_rule`` and ``verdict``. Site rules take precedence
    over patterns, then longer rules over shorter ones, then ``block`` over ``allow``. Rules with any other verdict
    are ignored. If no rule matches, ``rule`` is null and the verdict is ``default``.
    """
    url_exprs = [
        f"{extract_host('url')} AS host",
        f"{extract_path('url')} AS path",
        f"{_normalise_url('url')} AS key",
    ]
    classified = join_lookup(
        pages.selectExpr("page_id", *url_exprs),
        _best_matching_rules(pages, rules),
        ["key"],
        broadcast=False,
    )
    return classified.drop("key").fillna({"verdict": default})


def drop_blocked(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Drop rows whose ``url`` is blocked by its highest-priority matching rule."""
    blocked = (
        _best_matching_rules(pages, rules).filter("verdict = 'block'").select("key")
    )
    return join_lookup(
        wrap_rows(pages, _normalise_url("url")), blocked, ["key"], "left_anti"
    ).select("row.*")


def _best_matching_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-priority rule for each distinct normalised URL (``key``) that has a match."""
    distinct_urls = checkpoint(
        pages.selectExpr(f"{_normalise_url('url')} AS key").distinct()
    )
    tokens = f"array_union(regexp_extract_all({ascii_lower('key')}, '[a-z0-9]+', 0), array(''))"
    url_tokens = distinct_urls.selectExpr("key", f"explode({tokens}) AS token")
    candidates = join_lookup(
        url_tokens, index_rules(rules, url_tokens), ["token"], "inner"
    ).selectExpr("key", "inline(rules)")
    best_rule = F.expr("max(struct(is_site_rule, length(rule), verdict, rule)) AS best")
    matches = candidates.filter("regexp_like(key, regex)").groupBy("key").agg(best_rule)
    return matches.select("key", "best.rule", "best.is_site_rule", "best.verdict")


def _normalise_url(url: str) -> str:
    return f"{extract_host(url)} || regexp_extract(coalesce({url}, ''), '://[^/?#]*([^#]*)')"


def _escape_regex(text: str) -> str:
    return rf"regexp_replace({text}, r'\p{{Punct}}', r'\\$0')"


def _required_tokens(pattern: str) -> str:
    """Build SQL for the tokens every matching URL must contain: those not next to a wildcard or unanchored end."""
    padded = ascii_lower(f"'*' || {pattern} || '*'")
    return f"array_union(regexp_extract_all({padded}, '(?<![a-z0-9*])[a-z0-9]++(?![*])', 0), array(''))"
