"""Synthetic labelled findings for bootstrapping a secret filter until manually reviewed findings are available.

All values come from a seeded random generator and mimic either credentials or common false positives.
None has ever been a valid credential.
"""

import base64
import string
import uuid
from random import Random

from pyspark.sql import DataFrame, SparkSession

from openbell.sources.literals import literal_table

_FINDINGS_SCHEMA = {
    "path": "string",
    "before": "string",
    "value": "string",
    "after": "string",
    "is_secret": "boolean",
}

_HEX = "0123456789abcdef"
_ALPHANUMERIC = string.ascii_letters + string.digits
_IDENTIFIER_WORDS = "account button config default event field handler index manager number option request service value".split()
_PROSE_WORDS = (
    "a and as for from in is it of on that the then this to use was we with".split()
)

# Variable names that typically precede credentials and non-secret long strings, respectively.
_CREDENTIAL_NAMES = "access_token api_key apiKey auth client_secret DB_PASSWORD passwd password secret token".split()
_NON_SECRET_NAMES = "build checksum commit digest etag hash id md5 request_id revision sha256 uuid version".split()
_ASSIGNMENTS = ["=", " = ", ": ", '="', ' = "', " = '", '": "']

_NEUTRAL_PATHS = [None, None, "notes/2021.txt", "forum/thread", "src/client.py"]
_PRODUCTION_PATHS = [".env", "config/production.yml", "deploy/settings.ini"]
_SAMPLE_PATHS = ["docs/quickstart.md", "examples/basic.js", "tests/fixtures/login.json"]


def _drawn(random: Random, alphabet: str, *lengths: int) -> str:
    return "".join(random.choices(alphabet, k=random.choice(lengths)))


def _generate_base64(random: Random, *lengths: int) -> str:
    return base64.b64encode(random.randbytes(random.choice(lengths))).decode()


def _generate_vendor_key(random: Random) -> str:
    """Generate a credential that is identifiable by its format alone."""
    return random.choice(
        [
            "AKIA" + _drawn(random, string.ascii_uppercase + "234567", 16),
            "AIza" + _drawn(random, _ALPHANUMERIC + "_-", 35),
            "eyJ"
            + ".".join(_drawn(random, _ALPHANUMERIC, 33, 43, 70) for _ in range(3)),
            "ghp_" + _drawn(random, _ALPHANUMERIC, 36),
            "sk_live_" + _drawn(random, _ALPHANUMERIC, 24, 32),
            f"xoxb-{_drawn(random, string.digits, 12)}-{_drawn(random, _ALPHANUMERIC, 24)}",
            f"-----BEGIN PRIVATE KEY-----\n{_generate_base64(random, 48, 138)}\n-----END PRIVATE KEY-----",
        ]
    )


def _generate_random_string(random: Random) -> str:
    """Generate a string that could be a credential or a checksum, depending on its context."""
    return random.choice(
        [
            _drawn(random, _HEX, *range(12, 25), 32, 32, 40, 40, 64),
            _drawn(random, random.choice([_HEX, _HEX.upper()]), 32, 40, 64),
            _drawn(random, _ALPHANUMERIC, 12, 16, 20, 24, 32, 40),
            _generate_base64(random, 12, 16, 30, 32),
            str(uuid.UUID(bytes=random.randbytes(16))),
        ]
    )


def _generate_human_password(random: Random) -> str:
    password = _drawn(random, string.ascii_lowercase, 5, 6, 8) + _drawn(
        random, string.digits + "!#", 2, 3, 4
    )
    return random.choice([password, password.capitalize()])


def _generate_random_password(random: Random) -> str:
    return _drawn(random, _ALPHANUMERIC + "!#%&*", 8, 10, 12, 16)


def _generate_weak_password(random: Random) -> str:
    """Generate a weak password, which is harmless in sample files but counts as a leak anywhere else."""
    word = random.choice(
        ["account", "default", "pass", "password", "secret", "test", "user"]
    )
    return word + random.choice(["12", "123", "1234"])


def _generate_placeholder(random: Random) -> str:
    word = random.choice(_IDENTIFIER_WORDS)
    name = random.choice(_CREDENTIAL_NAMES)
    masked = random.choice("x*0") * random.randint(8, 32)
    return random.choice(
        [
            masked,
            "changeme",
            f"your_{name}_here",
            f"${{{name.upper()}}}",
            f"{word}.{name}",
            f"example-{word}",
            word,
        ]
    )


def _generate_non_secret_token(random: Random) -> str:
    """Generate a long identifier, file name, number or uppercase word."""
    words = random.sample(_IDENTIFIER_WORDS, 4)
    return random.choice(
        [
            words[0]
            + "".join(map(str.capitalize, words[1:]))
            + _drawn(random, string.digits, 0, 1),
            "_".join(words).upper(),
            random.choice("/-_").join([*words[:3], str(random.randint(1, 2030))]),
            _drawn(random, string.digits, 16, 16, 19, 24),
            "".join(
                _drawn(random, "BCDGHKLMNRST", 1, 2) + _drawn(random, "AEIOU", 1)
                for _ in range(8)
            ),
        ]
    )


def _generate_finding(random: Random) -> tuple:
    def generate_prose() -> str:
        return " ".join(
            random.choices(_PROSE_WORDS + _IDENTIFIER_WORDS, k=random.randint(0, 8))
        )

    def generate_assignment(names: list[str]) -> str:
        return f"{generate_prose()} {random.choice(names)}{random.choice(_ASSIGNMENTS)}"

    all_paths = _NEUTRAL_PATHS + _PRODUCTION_PATHS + _SAMPLE_PATHS
    non_sample_paths = _NEUTRAL_PATHS + _PRODUCTION_PATHS
    secret_prefix = generate_assignment(_CREDENTIAL_NAMES)
    non_secret_prefix = generate_assignment(_NON_SECRET_NAMES)
    prose_prefix = generate_prose() + " "
    url_prefix = f"{generate_prose()} {random.choice(['https', 'postgres', 'redis'])}://{random.choice(_IDENTIFIER_WORDS)}:"
    paths, prefixes, generate_value, is_secret = random.choice(
        [
            (
                all_paths,
                [secret_prefix, prose_prefix, prose_prefix],
                _generate_vendor_key,
                True,
            ),
            (
                all_paths,
                [secret_prefix, secret_prefix, secret_prefix, "Authorization: Bearer "],
                _generate_random_string,
                True,
            ),
            (
                all_paths,
                [secret_prefix, url_prefix],
                random.choice([_generate_human_password, _generate_random_password]),
                True,
            ),
            (
                non_sample_paths,
                [secret_prefix, url_prefix],
                _generate_weak_password,
                True,
            ),
            (
                all_paths,
                [non_secret_prefix, prose_prefix],
                _generate_random_string,
                False,
            ),
            (
                all_paths,
                [secret_prefix, secret_prefix, url_prefix],
                _generate_placeholder,
                False,
            ),
            (
                all_paths,
                [non_secret_prefix, prose_prefix, prose_prefix],
                _generate_non_secret_token,
                False,
            ),
            (
                _SAMPLE_PATHS,
                [secret_prefix, url_prefix],
                _generate_weak_password,
                False,
            ),
        ]
    )
    return (
        random.choice(paths),
        random.choice(prefixes),
        generate_value(random),
        " " + generate_prose(),
        is_secret,
    )


def generate_synthetic_findings(
    spark: SparkSession, n_findings: int = 4000, seed: int = 42
) -> DataFrame:
    """Generate synthetic findings with the schema that ``secret_scan.fit_filter`` expects."""
    random = Random(seed)
    return literal_table(
        spark, [_generate_finding(random) for _ in range(n_findings)], _FINDINGS_SCHEMA
    )
