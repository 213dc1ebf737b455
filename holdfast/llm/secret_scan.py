"""Scan texts for credentials: high-recall regexes find candidates, and a random forest filters false positives.

The forest is trained with MLlib on labelled findings, then compiled to a single SQL expression. A scan is
therefore a projection in the JVM that needs no shuffle and also works on streaming DataFrames.
"""

import re
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions import sql
from holdfast.llm.tables import balanced_sample

CONTEXT_CHARACTERS = 48
REDACTION_MARKER = "[SECRET]"

# Common words in identifiers, settings and placeholders.
DICTIONARY = """
    abstract access account add admin api application auth base buffer build cache change check class client code
    com config connection content context controller count create current data default delete demo development
    docs dummy element enabled env error event example exception factory false field file filter format from
    function get group handler here host html http image index info input insert instance interface internal item
    key lib list load local main manager max message method model module name new node none null number object
    option output package page param pass path placeholder private process production project property provider
    public query read redacted replace request required resource response result sample secret server service
    session set setting source src state static status string system table test text the this time todo token true
    type undefined update url user util value version view with word write your
""".split()

# Context keywords for credentials and benign look-alikes, and patterns for categorizing file paths.
CREDENTIAL_WORDS = r"secret|token|passw(?:or)?d|passphrase|pwd|credential|bearer|auth(?!or\b)|(?<!public.)key"
BENIGN_WORDS = r"commit|sha-?\d|md5|hash|checksum|digest|etag|integrity|revision|uuid|[\W_]id\b|base64|public"
SAMPLE_PATHS = r"test|spec|example|sample|fixture|mock|docs?/|readme|\.lock$"
SETTINGS_PATHS = (
    r"\.env|config|settings|credential|secret|\.(?:ya?ml|ini|toml|pem|properties)$"
)
# Published credential prefixes of widely used services.
KNOWN_PREFIXES = r"^(?:A[KS]IA|AIza|gh[opsu]_|github_pat_|glpat-|xox[abps]-|[sr]k_live_|sk-|npm_|hf_|eyJ|-----BEGIN)"

# Java's regex engine uses a lookup table for listed characters, which is several times faster than range checks.
_KEY_CHARACTER = f"[{string.ascii_letters}{string.digits}_+/-]"
_URL_USER = r"://[^\s/:@]{1,40}:"
_CANDIDATE_FORMS = [
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\w+/=\s\\]{16,}+(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    r"eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]*+",
    rf"(?<=:)(?<={_URL_USER})[^\s/:@]{{4,}}+(?=@)",
    r"""(?<=[=:]|[=:][ "']|[=:] ["'])(?!//)[^\s"'`,;:=&(){}<>\[\]]{6,}+(?!=[^=\s"'])={0,2}""",
    _KEY_CHARACTER + r"""{20,}+(?:={1,2}(?![\w"']\w))?""",
]
# Matches a private key, a JWT, a password in a URL, an assigned value, or a long run of key characters.
CANDIDATE_PATTERN = rf"(?<!{_KEY_CHARACTER})(?=\S{{5}})(?:{'|'.join(_CANDIDATE_FORMS)})"


def features(dictionary: Iterable[str] = DICTIONARY) -> dict[str, str]:
    """Return SQL for each feature of finding ``f``, a struct of ``candidate``, ``before``, ``after`` and ``path``."""

    def match_ratio(pattern: str) -> str:
        return (
            f"regexp_count(f.candidate, {sql.literal(pattern)}) / length(f.candidate)"
        )

    def matches(text: str, pattern: str) -> str:
        return sql.flag(f"{text} RLIKE {sql.literal(pattern)}")

    known_words = sql.literal(
        "(?i)" + "|".join(map(re.escape, sorted(dictionary, key=len, reverse=True)))
    )
    return {
        "length": "length(f.candidate)",
        "letter_digit_transitions": match_ratio(r"[A-Za-z](?=\d)|\d(?=[A-Za-z])"),
        "case_transitions": match_ratio("[a-z](?=[A-Z])"),
        "symbol_transitions": match_ratio("[A-Za-z0-9](?=[^A-Za-z0-9])"),
        "repeat_transitions": match_ratio(r"(.)(?=\1)"),
        "digits": match_ratio(r"\d"),
        "dictionary_coverage": f"1 - length(regexp_replace(f.candidate, {known_words}, '')) / length(f.candidate)",
        "known_prefix": matches("f.candidate", KNOWN_PREFIXES),
        "sample_path": matches("f.path", f"(?i){SAMPLE_PATHS}"),
        "settings_path": matches("f.path", f"(?i){SETTINGS_PATHS}"),
        "credential_word_before": matches(
            "f.before", rf"(?i)(?:(?:{CREDENTIAL_WORDS})\w*(?: is)?\W+|{_URL_USER})$"
        ),
        "harmless_word_before": matches(
            "f.before", rf"(?i)(?:{BENIGN_WORDS})\w*\W+(?:\w+\W+)?$"
        ),
        "assigned": matches("f.before", r"""[=:] ?["']?$"""),
        "file_or_call_after": matches("f.after", r"^(?:\(|\.\w|\s+\S+\.\w{2,4}\b)"),
    }


@dataclass(frozen=True)
class SecretForest:
    """A random forest compiled to SQL: a finding's feature array, and the fraction of trees that predict a secret."""

    inputs: str
    vote_share: str

    def probabilities(self, findings: str) -> str:
        """Return SQL that computes the vote share of each finding in an array."""
        return f"transform(transform({findings}, f -> {self.inputs}), x -> {self.vote_share})"


def fit_secret_forest(
    findings: DataFrame,
    dictionary: Iterable[str] = DICTIONARY,
    num_trees: int = 25,
    max_depth: int = 9,
    sample_rows: int = 100_000,
) -> SecretForest:
    """Train on reviewed findings with ``candidate``, ``before``, ``after``, ``path`` and the label ``is_secret``.

    Uses a class-balanced sample of at most ``sample_rows`` distinct findings. Findings without a candidate or a
    label are ignored. Raises ``ValueError`` if none remain.
    """
    inputs = sql.array(f"double({expr})" for expr in features(dictionary).values())
    valid = findings.filter("candidate != ''").selectExpr(
        "struct(candidate, before, after, path) AS f", "is_secret"
    )
    sample = balanced_sample(valid, "is_secret", "f", sample_rows, max_strata=2)
    if sample.isEmpty():
        raise ValueError("There are no labelled findings to train on.")
    vectors = sample.select(
        F.expr("double(is_secret) AS label"),
        array_to_vector(F.expr(inputs)).alias("features"),
    )
    forest = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, featureSubsetStrategy="0.5", seed=0
    )
    votes = [
        _tree_to_sql(map(str.strip, tree.toDebugString.splitlines()[1:]))
        for tree in forest.fit(vectors).trees
    ]
    return SecretForest(inputs, f"({' + '.join(votes)}) / {num_trees}D")


def scan_for_secrets(
    docs: DataFrame, forest: SecretForest, path_column: str | None = None
) -> DataFrame:
    """Return each row's ``doc_id`` and all of its ``findings`` in text order, without deduplicating.

    A finding has ``start`` and ``end`` (code points, end exclusive), the forest's ``probability``, and the four
    input columns of ``fit_secret_forest``, so reviewed findings can be used for retraining. A null text
    has no findings, and a null path matches no path category.
    """
    # End offsets are prefix sums of gap and candidate lengths. Recursive doubling stays fast with many findings.
    end_offsets = """aggregate(
        sequence(0, int(log2(size(found) + 1))),
        transform(found, (f, i) -> length(gaps[i]) + length(f.candidate)),
        (sums, bit) -> transform(sums, (own, i) -> own + coalesce(get(sums, i - shiftleft(1, bit)), 0))
    )"""
    finding = """struct(
        ends[i] - length(f.candidate) AS start, ends[i] AS end, probabilities[i] AS probability,
        f.candidate, f.before, f.after, f.path
    )"""
    with_offsets = _bind_column(
        _score_candidates(docs, forest, path_column), "ends", end_offsets
    )
    return with_offsets.selectExpr(
        "row.doc_id", f"transform(found, (f, i) -> {finding}) AS findings"
    )


def redact_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path_column: str | None = None,
    threshold: float = 0.5,
    marker: str = REDACTION_MARKER,
) -> DataFrame:
    """Replace each finding scoring at least ``threshold`` with ``marker``, preserving all rows and other text."""
    replacement = f"IF(get(probabilities, i) >= {threshold}, {sql.literal(marker)}, get(found, i).candidate)"
    redacted = f"array_join(transform(gaps, (gap, i) -> concat_ws('', gap, {replacement})), '')"
    text = F.expr(f"IF(array_max(probabilities) >= {threshold}, {redacted}, row.text)")
    return (
        _score_candidates(docs, forest, path_column)
        .select(F.col("row").withField("text", text).alias("row"))
        .select("row.*")
    )


def _score_candidates(
    docs: DataFrame, forest: SecretForest, path_column: str | None
) -> DataFrame:
    """Return each ``row`` with its candidates (``found``), their ``probabilities`` and surrounding text (``gaps``)."""
    pattern = sql.literal(CANDIDATE_PATTERN)
    path = f"row.{sql.name(path_column)}" if path_column else "NULL"
    finding = f"""struct(
        candidate AS candidate,
        right(concat_ws('', get(candidates, i - 1), gaps[i]), {CONTEXT_CHARACTERS}) AS before,
        left(gaps[i + 1], {CONTEXT_CHARACTERS}) AS after,
        string({path}) AS path
    )"""
    column_exprs = {
        "candidates": f"regexp_extract_all(coalesce(row.text, ''), {pattern}, 0)",
        "gaps": f"IF(size(candidates) > 0, split(row.text, {pattern}), array())",
        "found": f"transform(candidates, (candidate, i) -> {finding})",
        "probabilities": forest.probabilities("found"),
    }
    scored = docs.selectExpr("struct(*) AS row")
    for name, expr in column_exprs.items():
        scored = _bind_column(scored, name, expr)
    return scored


def _bind_column(df: DataFrame, name: str, expr: str) -> DataFrame:
    """Add a column through a generator, so that the optimizer does not inline its expression into later lambdas."""
    return df.selectExpr("*", f"explode_outer(array({expr})) AS {name}")


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert the lines of an MLlib tree's debug string to SQL that predicts 0 or 1 from the feature array ``x``."""
    line = next(lines)
    if line.startswith("Predict:"):
        return str(round(float(line.split()[1])))
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left = _tree_to_sql(lines)
    _ = next(lines)
    right = _tree_to_sql(lines)
    return f"IF(x[{feature}] <= {threshold}D, {left}, {right})"
