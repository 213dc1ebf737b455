"""Synthetic labelled findings for bootstrapping the secret classifier until reviewed corpus findings are available.

Every value is generated from a hash of its row number. None is a real credential.
"""

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions import sql
from holdfast.llm.secret_scan import DICTIONARY

# Leading context for credentials, benign look-alikes, ordinary settings and prose.
KEY_CONTEXTS = [
    'token = "',
    "API_KEY=",
    '"client_secret": "',
    "Authorization: Bearer ",
    "the access key is ",
    "secret: ",
]
PASSWORD_CONTEXTS = [
    'password = "',
    "DB_PASSWORD=",
    "passwd: ",
    "postgres://admin:",
    "pwd='",
]
BENIGN_CONTEXTS = [
    "commit ",
    "sha256: ",
    'checksum = "',
    '"etag": "',
    "request_id=",
    "image/png;base64,",
    "md5 is ",
]
SETTING_CONTEXTS = ['name = "', "type: ", "mode=", '"title": "', "Note: "]
PROSE_CONTEXTS = ["", "and then the ", "as shown in ", "we use ", "of it.\n", "| "]
TRAILING_CONTEXTS = ["", '"\n', '", "', " and so on", "\n", "';"]
FILE_TRAILING_CONTEXTS = ["  release.tar.gz", ".png", "(", *TRAILING_CONTEXTS]
SAMPLE_FILES = ["tests/test_login.py", "docs/setup.md", "examples/app.js", "README.md"]
OTHER_FILES = [None, "web", "crawl", "src/main.py", ".env", "deploy/config.yaml"]

# Prefixes of published key formats, and placeholder credential values.
KEY_PREFIXES = [
    "ghp_",
    "github_pat_",
    "glpat-",
    "xoxb-",
    "sk_live_",
    "sk-",
    "AIza",
    "npm_",
    "hf_",
]
PLACEHOLDERS = [
    "changeme",
    "your_api_key_here",
    "YOUR-TOKEN-HERE",
    "redacted",
    "$DB_PASSWORD",
    "process.env.TOKEN",
]


def generate_synthetic_findings(spark: SparkSession, count: int = 6_000) -> DataFrame:
    """Generate ``count`` labelled findings for ``fit_secret_forest``: keys, passwords and benign look-alikes."""

    def rand_int(salt: int, upper_bound: int) -> str:
        return f"int(pmod(xxhash64(id, {salt}), {upper_bound}))"

    def choose_expr(salt: int, exprs: list[str]) -> str:
        return f"{sql.array(exprs)}[{rand_int(salt, len(exprs))}]"

    def choose_literal(salt: int, values: list) -> str:
        return choose_expr(salt, [sql.literal(value) for value in values])

    def truncate(text: str, min_length: int, max_length: int) -> str:
        return (
            f"left({text}, {min_length} + {rand_int(0, max_length - min_length + 1)})"
        )

    digest = choose_expr(
        1,
        [
            "left(hex, 32)",
            "left(hex, 40)",
            "left(hex, 64)",
            "upper(left(hex, 40))",
            "uuid",
        ],
    )
    random_text = choose_expr(
        1,
        [
            truncate("mixed", 20, 64),
            truncate("encoded", 24, 88),
            truncate("lower(mixed)", 20, 48),
        ],
    )
    prefixed_key = choose_expr(
        1,
        [
            f"{choose_literal(2, KEY_PREFIXES)} || {truncate('mixed', 20, 60)}",
            f"{choose_literal(2, ['AKIA', 'ASIA'])} || upper(left(mixed, 16))",
            "'eyJ' || left(mixed, 30) || '.eyJ' || reverse(mixed) || '.' || right(mixed, 43)",
            f"'-----BEGIN PRIVATE KEY-----' || repeat(encoded, 1 + {rand_int(2, 20)})",
        ],
    )
    weak_password = f"initcap({truncate('letters', 4, 9)}) || {rand_int(2, 9999)} || {choose_literal(3, ['', '!', '#'])}"
    identifier = choose_expr(
        1,
        [
            f"array_join(words, {choose_literal(2, ['_', '-', '.', '/'])})",
            "upper(array_join(words, '_'))",
            f"replace(initcap(array_join(words, ' ')), ' ') || {choose_literal(2, ['', '', '2', 'V1'])}",
            "words[0] || words[1]",
        ],
    )
    placeholder = choose_expr(
        1,
        [
            choose_literal(2, PLACEHOLDERS),
            truncate(f"repeat({choose_literal(2, list('xX0*'))}, 40)", 8, 40),
        ],
    )
    masked_key = f"{choose_literal(2, [*KEY_PREFIXES, 'AKIA'])} || {truncate(f'repeat({choose_literal(3, list("xX0"))}, 40)', 16, 40)}"
    unknown_word = truncate(
        choose_expr(1, ["letters", "letters", "initcap(letters)", "upper(letters)"]),
        6,
        40,
    )
    digits = truncate("regexp_replace(hex, '[a-f]', '')", 6, 24)
    url_path = f"array_join(words, '/') || '/' || {rand_int(2, 99999)} || '-' || {truncate('letters', 3, 12)}"

    credential_contexts = KEY_CONTEXTS + PASSWORD_CONTEXTS
    neutral_contexts = SETTING_CONTEXTS + PROSE_CONTEXTS
    all_files = SAMPLE_FILES + OTHER_FILES
    # Each case is (is_secret, value expression, leading contexts, trailing contexts, file paths).
    cases = [
        (True, digest, credential_contexts, TRAILING_CONTEXTS, all_files),
        (True, random_text, credential_contexts, TRAILING_CONTEXTS, all_files),
        (
            True,
            prefixed_key,
            KEY_CONTEXTS + neutral_contexts,
            TRAILING_CONTEXTS,
            all_files,
        ),
        (
            True,
            prefixed_key,
            ["access_key_id = ", *PROSE_CONTEXTS],
            TRAILING_CONTEXTS,
            all_files,
        ),
        (
            True,
            truncate("encoded", 10, 20),
            PASSWORD_CONTEXTS,
            TRAILING_CONTEXTS,
            all_files,
        ),
        (True, weak_password, PASSWORD_CONTEXTS, TRAILING_CONTEXTS, OTHER_FILES),
        (False, weak_password, PASSWORD_CONTEXTS, TRAILING_CONTEXTS, SAMPLE_FILES),
        (
            False,
            choose_expr(7, [weak_password, truncate("mixed", 6, 14)]),
            SETTING_CONTEXTS,
            TRAILING_CONTEXTS,
            all_files,
        ),
        (
            False,
            digest,
            BENIGN_CONTEXTS + PROSE_CONTEXTS,
            FILE_TRAILING_CONTEXTS,
            all_files,
        ),
        (False, random_text, BENIGN_CONTEXTS, FILE_TRAILING_CONTEXTS, all_files),
        (
            False,
            identifier,
            credential_contexts + neutral_contexts,
            FILE_TRAILING_CONTEXTS,
            all_files,
        ),
        (
            False,
            choose_expr(7, [placeholder, placeholder, masked_key]),
            credential_contexts,
            TRAILING_CONTEXTS,
            all_files,
        ),
        (False, unknown_word, neutral_contexts, TRAILING_CONTEXTS, all_files),
        (
            False,
            choose_expr(7, [digits, url_path]),
            neutral_contexts,
            FILE_TRAILING_CONTEXTS,
            all_files,
        ),
    ]
    branches = [
        (
            f"id % {len(cases)} = {index}",
            f"({label}, {value}, {choose_literal(4, leading)}, {choose_literal(5, trailing)}, {choose_literal(6, paths)})",
        )
        for index, (label, value, leading, trailing, paths) in enumerate(cases)
    ]
    schema = "struct<is_secret: boolean, candidate: string, before: string, after: string, path: string>"
    word = f"{sql.literal_array(DICTIONARY)}[int(pmod(xxhash64(id, -n), {len(DICTIONARY)}))]"
    base_values = spark.range(count, numPartitions=1).selectExpr(
        "id",
        "sha2(string(id), 512) AS hex",
        "regexp_replace(left(hex, 32), '(.{8})(.{4})(.{4})(.{4})', '$1-$2-$3-$4-') AS uuid",
        r"regexp_replace(base64(unhex(hex)), r'\s', '') AS encoded",
        "translate(encoded, '+/=', '') AS mixed",
        "lower(regexp_replace(mixed, '[0-9]', '')) AS letters",
        f"transform(sequence(1, 2 + {rand_int(8, 4)}), n -> {word}) AS words",
    )
    finding = sql.case_when(
        [(condition, f"CAST({values} AS {schema})") for condition, values in branches]
    )
    return base_values.selectExpr(
        f"inline(array({sql.without_whole_stage_codegen(finding)}))"
    )
