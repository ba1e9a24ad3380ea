"""Synthetic labelled findings for bootstrapping a secret filter until reviewed findings are available.

They follow the public formats of credentials and of common scanner false positives. Every value is generated
from a hash of its row number; none is or was a real credential.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.llm.steps import constant_array

# A text segment is a list of choices, plus the minimum and maximum number of samples to draw from it.
Segment = tuple[list[str], int, int]

# Words that are common in prose and in source code identifiers.
WORDS = """about account action add address after all and application array author backup base before body buffer build
button cache call change check class client close code column connection content context count create current data date
default delete description device display domain edit element enable error event factory field file filter find first
for form format from function get group handler header home host image index info input item job label last layout
level line link list load local manager message method model module name network new node not number object open option
order output page parent path print process product project query read record release report request resource response
result save search server service session set size source start state status store stream string system table task text
that the this time title type update user value view was window with write""".split()

_HEX = list("0123456789abcdef")
_DIGITS = list(string.digits)
_BASE32 = list(string.ascii_uppercase + "234567")
_BASE62 = list(string.ascii_letters + string.digits)
_BASE64 = [*_BASE62, "+", "/"]
_URL_SAFE = [*_BASE62, "-", "_"]


def _one_of(*choices: str) -> Segment:
    return list(choices), 1, 1


def _word_segment(
    template: str, min_count: int, max_count: int, case=str.lower
) -> Segment:
    return [template.format(case(word)) for word in WORDS], min_count, max_count


_ASSIGNMENT_OPERATORS = _one_of("=", "=", " = ", ": ", '="', ' = "', '": "', "='")
_PROSE = [_word_segment("{} ", 0, 6)]
_SECRET_CONTEXT = [
    *_PROSE,
    _one_of(
        "password",
        "PASSWORD",
        "db_passwd",
        "pwd",
        "token",
        "TOKEN",
        "api_key",
        "apiKey",
        "client_secret",
        "auth",
    ),
    _ASSIGNMENT_OPERATORS,
]
_CHECKSUM_CONTEXT = [
    *_PROSE,
    _one_of(
        "commit",
        "sha256",
        "SHA1",
        "md5",
        "checksum",
        "etag",
        "request_id",
        "uuid",
        "integrity",
        "public_key",
    ),
    _one_of(" ", *_ASSIGNMENT_OPERATORS[0]),
]
_CONFIG_CONTEXT = [
    *_PROSE,
    _one_of("", "", "token ", "key "),
    _word_segment("{}", 1, 1),
    _ASSIGNMENT_OPERATORS,
]
_URL_CONTEXT = [
    *_PROSE,
    _one_of("postgres://", "https://", "amqp://"),
    _word_segment("{}:", 1, 1),
]

_SERVICE_KEYS = [
    [_one_of("AKIA", "ASIA"), (_BASE32, 16, 16)],
    [_one_of("ghp_", "gho_", "sk_live_", "sk-", "glpat-", "AIza"), (_BASE62, 20, 48)],
    [_one_of("xoxb-", "xoxp-"), (_DIGITS, 11, 13), _one_of("-"), (_BASE62, 24, 24)],
    [
        _one_of("eyJ"),
        (_URL_SAFE, 30, 40),
        _one_of(".eyJ"),
        (_URL_SAFE, 30, 90),
        _one_of("."),
        (_URL_SAFE, 43, 43),
    ],
    [
        _one_of("-----BEGIN "),
        _one_of("", "RSA ", "EC "),
        _one_of("PRIVATE KEY-----\n"),
        (_BASE64, 100, 300),
    ],
]
_RANDOM_STRINGS = [
    [(_HEX, 12, 64)],
    [(list("0123456789ABCDEF"), 12, 64)],
    [(_BASE62, 16, 48)],
    [(_BASE64, 20, 86), _one_of("", "=")],
]
_PASSWORDS = [
    [([*_BASE62, *"!#$%&*@"], 8, 24)],
    [(_HEX, 8, 24), (list("!#$%&*"), 0, 3)],
    [_word_segment("{}", 1, 2, str.title), (_DIGITS, 2, 5), _one_of("", "!", "#")],
]
_PLACEHOLDERS = [
    [
        _one_of("your_", "YOUR_", "example-", "dummy_", "changeme", "placeholder_"),
        _word_segment("{}", 1, 2),
    ],
    [
        _one_of("${", "{{", "<", "$"),
        _word_segment("{}_", 1, 2, str.upper),
        _word_segment("{}", 1, 1, str.upper),
        _one_of("}", ">", ""),
    ],
    [
        _one_of("", "AKIA", "ghp_", "sk-"),
        _one_of(
            "XXXXXXXXXXXXXXXX", "xxxxxxxxxxxxxxxxxxxx", "********", "00000000000000000"
        ),
    ],
    [_word_segment("{}.", 1, 2), _word_segment("{}_", 0, 2), _word_segment("{}", 1, 1)],
    [_word_segment("{}", 1, 2), _one_of("", ".")],
]
_IDENTIFIERS = [
    [_word_segment("{}", 0, 1), _word_segment("{}", 3, 6, str.title), (_DIGITS, 0, 2)],
    [_word_segment("{}-", 2, 6), (_DIGITS, 1, 6)],
    [_word_segment("{}/", 2, 4), _word_segment("{}_", 1, 2), (_DIGITS, 1, 8)],
    [(_DIGITS, 8, 24)],
    [(list(string.ascii_lowercase), 8, 24), (_DIGITS, 0, 2)],
    [
        (_DIGITS, 4, 4),
        (
            [
                f"{separator}{number:02}"
                for separator in "-.:"
                for number in range(1, 29)
            ],
            2,
            5,
        ),
    ],
    [(_HEX, 8, 8), *[_one_of("-"), (_HEX, 4, 4)] * 3, _one_of("-"), (_HEX, 12, 12)],
]

# Each template is (is_secret, leading context, value formats).
_FINDING_TEMPLATES = [
    (True, _SECRET_CONTEXT, _SERVICE_KEYS + 2 * _RANDOM_STRINGS + 2 * _PASSWORDS),
    (True, _PROSE, 2 * _SERVICE_KEYS),
    (True, _CONFIG_CONTEXT, _SERVICE_KEYS),
    (True, [*_PROSE, _one_of("Authorization: Bearer ")], _RANDOM_STRINGS),
    (
        True,
        _URL_CONTEXT,
        [[*password, _word_segment("@{}.invalid/", 1, 1)] for password in _PASSWORDS],
    ),
    (False, _SECRET_CONTEXT, 2 * _PLACEHOLDERS),
    (False, _CHECKSUM_CONTEXT, _RANDOM_STRINGS + _IDENTIFIERS[-1:]),
    (False, _CONFIG_CONTEXT, _PLACEHOLDERS + _IDENTIFIERS + _RANDOM_STRINGS[:2]),
    (False, _PROSE, _IDENTIFIERS + _RANDOM_STRINGS + _PLACEHOLDERS[2:3]),
]

_TRAILING_CONTEXT = [
    _one_of(" ", " ", '" ', "\n", ". ", "; "),
    _word_segment("{} ", 0, 3),
    _one_of("", "", "", "token ", "password "),
]
_COMMON_PATHS = (
    "src/app.py",
    "web",
    "forum/thread",
    "notes.txt",
    "",
    "config/app.yaml",
    "tests/test_api.py",
)
_PATHS_BY_LABEL = {
    True: [_one_of(*_COMMON_PATHS, ".env", "deploy/settings.ini")],
    False: [_one_of(*_COMMON_PATHS, "README.md", "yarn.lock")],
}


def generate_synthetic_findings(
    spark: SparkSession, rows_per_template: int = 60
) -> DataFrame:
    """Generate rows of ``value``, ``before``, ``after``, ``path`` and ``is_secret`` for each value format and context."""
    choice_ids: dict[tuple[str, ...], int] = {}
    templates = [
        {
            "is_secret": is_secret,
            "texts": [
                _serialize_segments(segments, choice_ids)
                for segments in (
                    value,
                    before,
                    _TRAILING_CONTEXT,
                    _PATHS_BY_LABEL[is_secret],
                )
            ],
        }
        for is_secret, before, values in _FINDING_TEMPLATES
        for value in values
    ]
    choice_lists = constant_array(list(choice_ids), "array<string>")
    template_schema = "struct<is_secret boolean, texts array<array<struct<choices int, least int, most int>>>>"
    df = spark.range(1, numPartitions=1).select(
        F.posexplode(constant_array(templates, template_schema))
    )
    df = df.select(
        "pos",
        "col.*",
        F.explode(F.sequence(F.lit(1), F.lit(rows_per_template))).alias("copy"),
    )
    text_columns = (
        _sample_text(
            F.col("texts")[i], choice_lists, F.xxhash64("pos", "copy", F.lit(i))
        )
        for i in range(4)
    )
    return df.select(*text_columns, "is_secret").toDF(
        "value", "before", "after", "path", "is_secret"
    )


def _serialize_segments(
    segments: list[Segment], choice_ids: dict[tuple[str, ...], int]
) -> list[dict]:
    """Convert segments to dicts. Long choice lists are often shared, so each is replaced by an id recorded in ``choice_ids``."""
    return [
        {
            "choices": choice_ids.setdefault(tuple(choices), len(choice_ids)),
            "least": min_count,
            "most": max_count,
        }
        for choices, min_count, max_count in segments
    ]


def _sample_text(segments: Column, choice_lists: Column, seed: Column) -> Column:
    def sample_segment(segment: Column, position: Column) -> Column:
        choices = choice_lists[segment["choices"]]
        count_range = segment["most"] - segment["least"] + 1
        slots = F.array_repeat(
            F.lit(0),
            (segment["least"] + F.pmod(F.xxhash64(seed, position), count_range)).cast(
                "int"
            ),
        )
        return F.transform(
            slots,
            lambda _, i: choices[
                F.pmod(F.xxhash64(seed, position, i), F.size(choices))
            ],
        )

    return F.array_join(F.flatten(F.transform(segments, sample_segment)), "")
