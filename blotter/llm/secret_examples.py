"""Synthetic training data to bootstrap the secret scanner until a team has labelled findings of its own.

Each example is a line of text containing one value. Values are derived from row ID hashes; none is a real credential.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    elt,
    format_string,
    inline,
    left,
    lit,
    pmod,
    printf,
    regexp_replace,
    repeat,
    reverse,
    right,
    sha2,
    struct,
    translate,
    unhex,
    upper,
    xxhash64,
)

# Line templates, with %s standing for the value.
_ASSIGNMENTS = (
    "password=%s",
    "DB_PASSWORD=%s",
    "passwd: %s",
    "api_key = '%s'",
    'secret = "%s"',
    'export AUTH_TOKEN="%s"',
    '"client_secret": "%s",',
    "Authorization: Bearer %s",
    "postgres://app:%s@db.example.com/orders",
    "GET /v1/items?access_token=%s&page=2",
    "S3_SECRET_ACCESS_KEY=%s",
    "OAUTH2_CLIENT_SECRET=%s",
    "env: API_KEY=%s",
    "ACCESS_TOKEN_STAGING=%s",
    "Authorization: Basic %s",
    "login --api-token %s --quiet",
    "passphrase    =  %s",
)
_NON_URL_ASSIGNMENTS = tuple(line for line in _ASSIGNMENTS if "/" not in line)
_DUMMY_ASSIGNMENTS = (
    "password=%s  # dummy value",
    "for example token = '%s'",
    'fake secret: "%s"',
)
_CHECKSUMS = (
    "commit %s",
    "sha256: %s",
    "md5=%s",
    'etag: "%s"',
    "request_id=%s",
    '"integrity": "%s"',
    "version = %s",
)
_SETTINGS = (
    "name: %s",
    "Note: %s",
    'class="%s"',
    "output = %s",
    "ref=%s",
    "title: '%s'",
)
_PROSE = ("%s", "as it says in %s and later on", "send %s to the office.", "(see %s)")

_SAMPLE_PATHS = (
    "tests/test_login.py",
    "docs/setup.md",
    "examples/client.js",
    "README.md",
)
_PATHS = (
    *_SAMPLE_PATHS,
    ".env",
    "config/prod.yaml",
    "deploy/run.sh",
    "app/db.py",
    "forum",
    "crawl/news",
    "",
    "",
)


def generate_synthetic_findings(spark: SparkSession, num_rows: int = 4000) -> DataFrame:
    """Generate ``text``, ``path`` and ``is_secret`` for synthetic credentials and typical false positives."""

    def random_int(salt: str, upper_bound: int) -> Column:
        return pmod(xxhash64("id", lit(salt)), lit(upper_bound)).cast("int")

    def choose(salt: str, choices: Sequence[str | Column]) -> Column:
        return elt(random_int(salt, len(choices)) + 1, *map(lit, choices))

    def take(characters: str, min_length: int, max_length: int | None = None) -> Column:
        return left(
            characters,
            min_length
            + random_int("length", (max_length or min_length) - min_length + 1),
        )

    digest = sha2(col("id").cast("string"), 512)
    base64 = regexp_replace(F.base64(unhex(digest)), r"[\s=]", "")
    seed_df = spark.range(num_rows, numPartitions=1).select(
        "id",
        digest.alias("hex"),
        base64.alias("base64"),
        translate(base64, "+/", "37").alias("mixed"),
        translate(digest, "abcdef", "135790").alias("digits"),
    )

    known_formats = [
        concat(lit("AKIA"), upper(take("mixed", 16))),
        concat(lit("ghp_"), take("mixed", 36)),
        concat_ws("-", lit("xoxb"), take("digits", 12), take("mixed", 24)),
        concat(lit("sk_live_"), take("mixed", 24)),
        concat(lit("AIza"), take("mixed", 35)),
        format_string(
            "eyJ%s.eyJ%s.%s",
            take("mixed", 33),
            reverse("mixed"),
            right("mixed", lit(43)),
        ),
        format_string(
            "-----BEGIN PRIVATE KEY-----\n%s\n-----END PRIVATE KEY-----",
            repeat("base64", 4),
        ),
    ]
    opaque_tokens = [
        take("hex", 12, 64),
        upper(take("hex", 16, 64)),
        take("mixed", 10, 48),
        take("base64", 20, 64),
    ]
    passwords = [
        concat(
            take("mixed", 6, 12),
            choose("sign", ["!", "#", "$", "%%", "*"]),
            take("digits", 1, 3),
        )
    ]
    punctuated_passwords = [
        concat(
            take("mixed", 1, 9),
            choose("sign", "@&:;,= "),
            right("mixed", 5 + random_int("tail", 12)),
        ),
        concat(lit("p"), translate(take("base64", 9, 40), "+/abcABC", "@&:;,!#=")),
    ]
    placeholders = [
        choose(
            "stand_in",
            [
                "your_api_key_here",
                "<password>",
                "${DB_PASSWORD}",
                "changeme",
                "INSERT-TOKEN-HERE",
            ],
        ),
        choose(
            "code",
            [
                "config.secret_value",
                "getPassword()",
                "required",
                "undefined",
                "[REDACTED]",
                "string",
            ],
        ),
        repeat(choose("filler", ["x", "X", "*", "0"]), 8 + random_int("length", 30)),
    ]
    masked_keys = [
        concat(lit("AKIA"), lit("X" * 16)),
        concat(lit("ghp_"), lit("x" * 36)),
    ]
    identifiers = [
        take("digits", 16, 20),
        regexp_replace(
            take("hex", 32), "(.{8})(.{4})(.{4})(.{4})(.*)", "$1-$2-$3-$4-$5"
        ),
        concat(
            choose(
                "name",
                ["HttpRequestHandlerV", "user_session_cache_", "src/main/java/v"],
            ),
            take("digits", 2),
        ),
        concat(
            choose("name", ["annual-report-", "release/build-"]),
            take("digits", 8),
            lit("-final"),
        ),
        choose(
            "word",
            [
                "important",
                "Wednesday",
                "disabled",
                "navigation-bar",
                "2024-03-17",
                "10.20.30.40",
            ],
        ),
    ]

    def build_case(
        is_secret: bool,
        templates: Sequence[str],
        values: Sequence[Column],
        paths: Sequence[str] = _PATHS,
    ) -> Column:
        text = printf(choose("line", templates), choose("value", values))
        return struct(
            text.alias("text"),
            choose("path", paths).alias("path"),
            lit(is_secret).alias("is_secret"),
        )

    cases = [
        build_case(True, _ASSIGNMENTS + _SETTINGS, known_formats),
        build_case(True, _PROSE, known_formats),
        build_case(True, _ASSIGNMENTS, opaque_tokens),
        build_case(True, _ASSIGNMENTS, opaque_tokens + passwords),
        build_case(True, _NON_URL_ASSIGNMENTS, punctuated_passwords),
        build_case(False, _ASSIGNMENTS, placeholders),
        build_case(False, _ASSIGNMENTS + _PROSE, placeholders + masked_keys),
        build_case(False, _DUMMY_ASSIGNMENTS, opaque_tokens, _SAMPLE_PATHS),
        build_case(False, _CHECKSUMS + _PROSE, opaque_tokens),
        build_case(False, _CHECKSUMS + _SETTINGS, identifiers),
        build_case(False, _PROSE, identifiers),
    ]
    return seed_df.select(
        inline(F.slice(array(*cases), random_int("case", len(cases)) + 1, 1))
    )
