"""Extract candidate credentials and their classifier features using built-in Spark functions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    flatten,
    get,
    least,
    left,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    right,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from blotter.llm.columns import let, extract_matches

# Published formats of common credentials.
FORMATS = {
    "private_key": "-----BEGIN ",
    "aws_access_key": "(?:AKIA|ASIA)[A-Z0-9]{16}$",
    "github_token": "gh[opsu]_[A-Za-z0-9]{30}",
    "slack_token": "xox[abp]-[0-9]{6}",
    "stripe_key": "[rs]k_live_[A-Za-z0-9]{16}",
    "google_api_key": r"AIza[\w-]{35}$",
    "json_web_token": r"eyJ[\w-]+\.[\w-]+\.[\w-]+$",
}

# Common words in placeholders, identifiers and file names.
DICTIONARY = tuple("""
    access account admin api app application auth base bucket build cache change class client cloud code config
    connection content context controller create data database default delete demo deploy dev docker document download
    dummy enter env error event example factory fake false field file folder format function get handler header here
    home host http image index info input insert internal item java key lib list load local login main manager master
    message model module name network new node none null number object option output package page pass password path
    placeholder private prod project provider public python query read redacted release remove replace report request
    required resource response sample secret server service session set setting source src static storage store string
    system table template test text the this time todo token true type undefined update user util value version view
    with word write your
    """.split())

# Context keywords, matched against the text before a value or against its file path.
_SECRET_WORDS = "pass(?:word|wd|phrase)?|pwd|secret|token|key|credentials?|auth|bearer"
# A secret's name may have a suffix after the keyword, as in API_KEY_PROD, unless it ends in a metadata word.
_METADATA_WORDS = (
    "id|name|type|url|uri|file|path|dir|hash|length|size|version|expiry|timeout"
)
_SECRET_NAME = (
    rf"(?i:(?:{_SECRET_WORDS})(?:[_-][\w-]{{1,20}}(?<![_-](?:{_METADATA_WORDS})))?)"
)
_SCHEMES = "Basic|Bearer|Token"
_DIGEST_WORDS = r"sha\d*|md5|hash|checksum|digest|commit|revision|etag|uuid|(?:\b|_)id|integrity|version"
_SAMPLE_WORDS = r"\b(?:example|sample|dummy|fake|placeholder|mock)\b(?!\.)"
_SAMPLE_PATHS = "test|example|sample|fixture|mock|docs?/|readme"
_SETTINGS_PATHS = r"\.env|config|setting|secret|credential|deploy|prod"

_KEY_LABEL = "[A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
# Match through a key block's END marker, regardless of line quoting. Stopping at the next BEGIN keeps the scan linear.
_COMPLETE_KEY = f"(?:[^-]++|-(?!----(?:BEGIN|END) {_KEY_LABEL}))*+-----END {_KEY_LABEL}"
# With no END marker, match headers, base64 lines and a short last line that is not a word. Newlines may be escaped.
_KEY_SEPARATOR = r"(?:\s|\\++[rn])++"
_KEY_HEADER = r"(?:Version|Comment|Hash|Charset|MessageID|Proc-Type|DEK-Info):(?:[^\r\n\\]|\\++(?![rn]))*+"
_BASE64 = r"(?:[A-Za-z0-9+/=]|\\/)"
_LAST_LINE = rf"""(?=.[a-z]*+[A-Z0-9+/=]){_BASE64}++(?![^\r\n\\"'])"""
_TRUNCATED_KEY = f"(?:{_KEY_SEPARATOR}(?:{_KEY_HEADER}|{_BASE64}{{16,}}+))*+(?:{_KEY_SEPARATOR}{_LAST_LINE})?+"

_ASSIGNMENT_OPERATOR = r"[=:][=> \t]{0,8}"
_SECRET_ASSIGNMENT = rf"""{_SECRET_NAME}["'\] \t]{{0,16}}{_ASSIGNMENT_OPERATOR}"""

# After a secret's name, CLI option or auth scheme, match up to whitespace, excluding a trailing comma or semicolon.
# In URLs, other delimiters also end a value. Each branch starts with a cheap lookbehind that rules out most positions.
_UNQUOTED = (
    rf"(?=[^\s=>]\S{{5}})(?:(?<={_ASSIGNMENT_OPERATOR})(?<={_SECRET_ASSIGNMENT})(?<!(?:[?&]|://)[\w.-]{{1,40}}[=:])"
    rf"|(?<=--[\w \t-]{{4,24}})(?<=--[\w-]{{0,12}}{_SECRET_NAME}[ \t]{{1,4}})(?!-)|(?<=: (?:{_SCHEMES}) ))"
    rf"""(?!//|(?:{_SCHEMES}) )(?:[^\s"',;]|[,;]++(?=[^\s"'])){{6,}}+"""
)


def _quoted_value_pattern(quote: str) -> str:
    """Build a regex for the whole quoted value after a secret's name.

    Other quoted strings, such as URLs, are scanned for candidates instead of being matched whole.
    """
    opening = f"(?<={quote})(?<={_SECRET_ASSIGNMENT}{quote})"
    return rf"{opening}(?!//|Bearer |-----BEGIN |[,;)]*+\s)(?:[^{quote}\\\r\n]|\\.|{quote}{quote}){{6,}}+(?={quote})"


# Match a key block, a named secret, any value assigned with = or :, or a long token with a digit or key ID prefix.
# No branch starts after an alphanumeric character, and backtracking is limited, so scanning takes linear time.
_QUOTED = "|".join(map(_quoted_value_pattern, "\"'"))
CANDIDATE = (
    "(?<![A-Za-z0-9])(?:"
    f"-----BEGIN {_KEY_LABEL}(?:{_COMPLETE_KEY}|{_TRUNCATED_KEY})|{_QUOTED}|{_UNQUOTED}"
    r"""|(?<=[=:]|[=:][ "']|[=:] ["'])(?!//|Bearer )[^\s"'=:,;@&]{6,}+={0,2}"""
    r"|(?=[\w+/-]{16})(?<![_+/-])(?=AKIA|ASIA|[A-Za-z_+/-]*+\d)[\w+/-]++(?:\.[\w-]{10,}+){0,2}={0,2}"
    ")"
)
# A known format may appear anywhere in a quoted value.
_ANY_FORMAT = (
    "(?<![A-Za-z0-9])(?:" + "|".join(FORMATS.values()).replace("$", r"(?![\w-])") + ")"
)
_CLASS_CHANGE = (
    "[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])|[^A-Za-z0-9](?=[A-Za-z0-9])"
)
_CONTEXT_CHARACTERS = 40
# Candidates have at least six characters, so this many consecutive gaps and candidates cover the context window.
_CONTEXT_PIECES = 2 * (_CONTEXT_CHARACTERS // 6 + 1)


def classify_secret(value: Column) -> Column:
    format_matches = (
        when(value.rlike(f"^{pattern}"), secret_type)
        for secret_type, pattern in FORMATS.items()
    )
    return coalesce(*format_matches, lit("generic"))


def _extract_features(
    value: Column,
    before: Column,
    after: Column,
    path: Column,
    dictionary: Sequence[str],
) -> Column:
    length = F.length(value)
    dictionary_pattern = "|".join(
        rf"\Q{word}\E" for word in sorted(dictionary, key=len, reverse=True)
    )

    def match_ratio(pattern: str) -> Column:
        return 1 - F.length(regexp_replace(lower(value), pattern, "")) / length

    features = [
        length,
        regexp_count(value, lit(_CLASS_CHANGE)) / length,
        match_ratio(r"(.)(?=\1)"),
        match_ratio("[0-9]"),
        match_ratio("[^a-z0-9]"),
        match_ratio(dictionary_pattern),
        value.rlike(_ANY_FORMAT),
        path.rlike(_SAMPLE_PATHS),
        path.rlike(_SETTINGS_PATHS),
        before.rlike(
            rf"(?:(?:{_SECRET_NAME}(?: is)?|authorization: basic)[ \t]*\W{{1,6}}[ \t]*|://[^\s/:]+:)\z"
        ),
        before.rlike(rf"(?:{_DIGEST_WORDS})\W{{1,6}}\z"),
        concat_ws(" ", before, after).rlike(_SAMPLE_WORDS),
    ]
    return array(*(feature.cast("double") for feature in features))


def candidates(
    text: Column, path: Column, dictionary: Sequence[str] = DICTIONARY
) -> Column:
    """Extract candidate secrets in order, each with its ``value``, the text ``before`` it, and its ``features``.

    The features are the value's length; its rates of character class transitions and repeated characters; its ratios
    of digits, symbols and dictionary words; whether it matches a known format; whether the path suggests a sample or
    config file; and whether the context suggests a secret, a checksum or an example. Context includes other candidates.
    """

    def build_structs(values: Column, gaps: Column) -> Column:
        def build_struct(segments: Column, value: Column, i: Column) -> Column:
            # Slicing the context from the full text would rescan it from the start for every candidate.
            num_preceding = least(2 * i + 1, lit(_CONTEXT_PIECES))
            leading = concat_ws(
                "", F.slice(segments, 2 * i + 2 - num_preceding, num_preceding)
            )
            trailing = concat_ws("", F.slice(segments, 2 * i + 3, _CONTEXT_PIECES))
            before = lower(right(leading, lit(_CONTEXT_CHARACTERS)))
            after = lower(left(trailing, lit(_CONTEXT_CHARACTERS)))
            features = let(
                before,
                lambda prefix: _extract_features(
                    value, prefix, after, lower(path), dictionary
                ),
            )
            return struct(
                value.alias("value"),
                gaps[i].alias("before"),
                features.alias("features"),
            )

        interleaved = flatten(
            zip_with(gaps, values, lambda gap, value: array(gap, value))
        )
        return let(
            interleaved,
            lambda segments: transform(
                values, lambda value, i: build_struct(segments, value, i)
            ),
        )

    def add_context(values: Column) -> Column:
        # Most texts have no candidates, so skip the second scan for them.
        gaps = when(size(values) > 0, split(text, CANDIDATE))
        return let(gaps, lambda bound_gaps: build_structs(values, bound_gaps))

    return let(extract_matches(text, CANDIDATE), add_context)


def is_assignment_target(matches: Column, index: Column) -> Column:
    """Check whether the ``candidates`` entry at ``index`` is the name to which the next entry is assigned."""
    boundary = concat(
        right(matches[index]["value"], lit(1)), get(matches, index + 1)["before"]
    )
    return coalesce(boundary.rlike(r"""^(?:\w["']? ?)?[=:] ?["']?\z"""), lit(False))
