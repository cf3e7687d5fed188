"""Secret detection: high-recall regexes find candidates, and a random forest filters out false positives.

Each text is scanned in the task that reads it, and only the offsets of the findings are shuffled.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from openbell.llm.columns import (
    apply_in_blocks,
    packed,
    row_key,
    replace_spans,
    text_or_empty,
    unpacked,
)
from openbell.operators.joins import lookup_join
from openbell.sources.scratch import checkpoint, stage

MAX_TRAINING_ROWS = 50_000
THRESHOLD = 0.5
SEED = 42
MASK = "[SECRET]"

# Credential prefixes used by well-known vendors.
KEY_PREFIX = r"^(-----BEGIN|A[KS]IA[A-Z0-9]{16}$|AIza|eyJ|gh[opsu]_|github_pat_|glpat-|[rs]k_live_|sk-|xox[abps]-)"
# Keywords that indicate a credential and a non-secret random string, respectively.
CREDENTIAL_KEYWORDS = (
    "auth|bearer|credentials?|key|pass|passwd|password|pwd|secret|token"
)
NON_SECRET_KEYWORDS = (
    "build|checksum|commit|digest|etag|hash|id|md5|revision|sha[0-9]*|uuid|version"
)
# Whole words that identify the paths of sample files and config files, respectively.
SAMPLE_PATH = (
    "(demo|doc|example|fixture|mock|readme|sample|spec|test|testdata|tutorial)s?"
)
CONFIG_PATH = "(config|credential|deploy|env|ini|pem|properties|secret|setting|ya?ml)s?"
# Words commonly found in placeholders and identifiers.
DICTIONARY = tuple(
    """access account api app auth base button change class client config data default dummy env event example
    fake field file get handler here index insert item key list local manager name none null number option pass
    password path placeholder private public read redacted replace request required sample secret server service
    set string test text the this token true type user value word your""".split()
)

_CONTEXT_CHARS = 48
_LONG_TOKEN_CHARS = 16
_TOKEN = "[A-Za-z0-9_+/-]"
_BASE64 = "[A-Za-z0-9+/=]"
_LINE_BREAK = r"(?:\s|\\[rn])"
_PEM_LABEL = "[A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
# A complete key ends at its END line. A truncated key ends after its header lines and Base64 lines.
_COMPLETE_KEY_BODY = f"[^-]*(?:-[^-]+)*-----END {_PEM_LABEL}"
_TRUNCATED_KEY_BODY = rf"(?:{_LINE_BREAK}+[A-Za-z-]+: [^\r\n\\]*)*(?:{_LINE_BREAK}*(?:{_BASE64}{{16,}}|{_BASE64}+(?m:\r?$)))*"
_PRIVATE_KEY = f"-----BEGIN {_PEM_LABEL}(?:{_COMPLETE_KEY_BODY}|{_TRUNCATED_KEY_BODY})"
# Text that precedes a password in prose and on a command line, respectively.
_PASSWORD_PHRASE = r"\b(?i:pass(?:phrase|wd|word)(?: for \S{1,24})? (?:is|was)):? "
_CLI_OPTION = rf"--(?:[a-z]+-)?(?:{CREDENTIAL_KEYWORDS}) |\b(?:docker login|mysql(?:dump)?|sshpass)(?: [\w.-]+){{0,6}}? -p ?"
# Other candidates: a URL password, an XML element, a key-value pair, a value after a password phrase or CLI option,
# or a long token. The last matched group captures the value. These patterns must be valid in both Python and Arrow.
_CANDIDATE_PATTERN = "|".join(
    [
        r"://[^\s/:@]*:([^\s/@]{4,})@",
        rf"<[A-Za-z_]{{0,32}}?(?i:{CREDENTIAL_KEYWORDS})>([^\s<]{{6,}})</",
        rf"""\b[A-Za-z_]{{0,32}}?(?i:{CREDENTIAL_KEYWORDS})["']? {{0,8}}(?:=>|:=|[:=]) {{0,8}}["']?([^\s"',;]{{6,}})""",
        rf"""(?:{_PASSWORD_PHRASE}|{_CLI_OPTION})["']?(?P<told>[^\s"',;]{{5,}}[^\s"',;.)])""",
        rf"(eyJ{_TOKEN}{{8,}}(?:\.{_TOKEN}+)*|{_TOKEN}{{{_LONG_TOKEN_CHARS},}}={{0,2}})",
    ]
)
_SPAN_FIELDS = dict.fromkeys(["start", "end"], pa.int32())
_CANDIDATE_TYPE = pa.struct(
    _SPAN_FIELDS
    | dict.fromkeys(["before", "value", "after"], pa.string())
    | {"bytes": pa.struct(_SPAN_FIELDS)}
)


def _spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield candidate spans, matching private keys first so that no other match consumes the start of a key."""
    candidate_regex = re.compile(_CANDIDATE_PATTERN, re.ASCII)
    offset = 0
    for start, end in [
        *(key.span() for key in re.finditer(_PRIVATE_KEY, text, re.ASCII)),
        (len(text), len(text)),
    ]:
        matches = candidate_regex.finditer(text, offset, start)
        yield from (
            match.span(match.lastindex)
            for match in matches
            if not _is_plain_word(match)
        )
        if start < end:
            yield start, end
        offset = end


def _find_candidates_in_text(text: str) -> list[tuple]:
    candidates, char_offset, byte_offset = [], 0, 0
    for start, end in _spans(text):
        start_byte = byte_offset + len(text[char_offset:start].encode())
        char_offset = end
        byte_offset = start_byte + len(text[start:end].encode())
        context = (
            text[max(start - _CONTEXT_CHARS, 0) : start],
            text[start:end],
            text[end : end + _CONTEXT_CHARS],
        )
        candidates.append((start, end, *context, (start_byte, byte_offset)))
    return candidates


def _find_candidates_in_batch(texts: pa.Array) -> pa.Array:
    # Prefilter with Arrow, which tests for a match much faster than Python but does not return match offsets.
    matching_texts = pc.if_else(
        pc.match_substring_regex(texts, f"{_PRIVATE_KEY}|{_CANDIDATE_PATTERN}"),
        texts,
        "",
    )
    return pa.array(
        map(_find_candidates_in_text, matching_texts.to_pylist()),
        pa.list_(_CANDIDATE_TYPE),
    )


def _is_plain_word(match: re.Match) -> bool:
    """Return whether a match is an ordinary word: either a long one, or prose such as "password is incorrect"."""
    value = match["told"] or match[0]
    if match["told"] and len(value) < _LONG_TOKEN_CHARS:
        return not (
            any(map(str.isalpha, value))
            and any(char.isdigit() or char.isupper() for char in value[1:])
        )
    return value.isalpha() and value[1:].islower()


def _explode_candidates(df: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    candidates = apply_in_blocks(
        _find_candidates_in_batch,
        text_or_empty(),
        from_arrow_type(pa.list_(_CANDIDATE_TYPE)).simpleString(),
    )
    return (
        df.select(*passthrough_cols, candidates.alias("found"))
        .select("*", F.inline("found"))
        .drop("found")
    )


def _path(column: str | None) -> Column:
    return (F.col(column) if column else F.lit(None)).cast("string")


def find_candidates(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Return candidate secrets for review, with columns doc_id, path, start, end, before, value and after.

    ``path`` names the column that holds each text's source path. Offsets are zero-based, in code points.
    """
    return _explode_candidates(docs, "doc_id", _path(path).alias("path")).drop("bytes")


def features(dictionary: Sequence[str] = DICTIONARY) -> dict[str, Column]:
    """Build feature columns from a finding's value, path and context. Nulls are treated as empty strings."""
    value, before, after, path = (
        text_or_empty(name) for name in ("value", "before", "after", "path")
    )
    before, after, path, length = (
        F.lower(before),
        F.lower(after),
        F.lower(path),
        F.greatest(F.length(value), F.lit(1)),
    )

    def match_ratio(pattern: str, column: Column = value) -> Column:
        return 1 - F.length(F.regexp_replace(column, pattern, "")) / length

    def count_keywords(
        pattern: str, column: Column = F.concat_ws(" ", before, after)
    ) -> Column:
        return F.regexp_count(column, F.lit(f"(?<![a-z])({pattern})(?![a-z])"))

    dictionary_pattern = "|".join(
        map(re.escape, sorted(dictionary, key=len, reverse=True))
    )
    credential_context_pattern = (
        f"{CREDENTIAL_KEYWORDS}|{_PASSWORD_PHRASE}| -p|authorization: basic"
    )
    return {
        "length": length,
        "class_transitions": (
            F.regexp_count(value, F.lit("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+")) - 1
        )
        / length,
        "distinct_characters": F.size(F.array_distinct(F.split(value, ""))),
        "digit_share": match_ratio("[0-9]"),
        "upper_share": match_ratio("[A-Z]"),
        "hex_share": match_ratio("[0-9A-Fa-f]"),
        "symbol_share": match_ratio("[^A-Za-z0-9]"),
        "dictionary_coverage": match_ratio(dictionary_pattern, F.lower(value)),
        "known_prefix": value.rlike(KEY_PREFIX),
        "sample_path": count_keywords(SAMPLE_PATH, path) > 0,
        "settings_path": count_keywords(CONFIG_PATH, path) > 0,
        "named_as_credential": before.rlike(
            rf"({credential_context_pattern})\W*$|://[^\s/]*:$"
        ),
        "named_as_harmless": before.rlike(rf"(?<![a-z])({NON_SECRET_KEYWORDS})\W*$"),
        "credential_neighbours": count_keywords(CREDENTIAL_KEYWORDS),
        "harmless_neighbours": count_keywords(NON_SECRET_KEYWORDS),
    }


def _build_feature_vector(dictionary: Sequence[str]) -> Column:
    return array_to_vector(
        F.array(*[feature.cast("double") for feature in features(dictionary).values()])
    )


@dataclass(frozen=True)
class SecretFilter:
    """A fitted random forest and the dictionary used to compute its features."""

    forest: RandomForestClassificationModel
    dictionary: Sequence[str]

    def score(self, findings: DataFrame) -> DataFrame:
        """Add the probability that each finding is a real credential."""
        scored = self.forest.transform(
            packed(findings, _build_feature_vector(self.dictionary).alias("features"))
        )
        return unpacked(scored, probability=vector_to_array("probability")[1])


def fit_filter(
    findings: DataFrame,
    dictionary: Sequence[str] = DICTIONARY,
    max_training_rows: int = MAX_TRAINING_ROWS,
    seed: int = SEED,
) -> SecretFilter:
    """Fit a random forest on findings with columns path, before, value, after and the label is_secret.

    Trains on a seeded sample of at most ``max_training_rows`` distinct findings. Unlabelled findings
    are dropped. Raises ValueError unless the sample contains both classes.
    """
    columns = ["path", "before", "value", "after", "is_secret"]
    labelled = findings.select(columns).dropna(subset=["is_secret"]).distinct()
    sample = labelled.orderBy(F.xxhash64(F.lit(seed), *columns)).limit(
        max_training_rows
    )
    training_df = checkpoint(
        sample.select(
            _build_feature_vector(dictionary).alias("features"),
            F.expr("double(is_secret) as label"),
        )
    )
    if not training_df.agg(F.min("label") < F.max("label")).first()[0]:
        raise ValueError("The findings must include real secrets and false alarms.")
    forest = RandomForestClassifier(
        numTrees=40, maxDepth=10, featureSubsetStrategy="onethird", seed=seed
    )
    # copy() drops the training summary, whose SparkSession cannot be serialized into tasks once it has observed metrics.
    return SecretFilter(forest.fit(training_df).copy(), dictionary)


def _scan_documents(
    docs: DataFrame, model: SecretFilter, path: str | None, threshold: float
) -> DataFrame:
    key = row_key("text", _path(path)).alias("key")
    candidates = stage(_explode_candidates(docs, key, _path(path).alias("path")))
    confirmed = (
        model.score(candidates).where(F.col("probability") >= threshold).groupBy("key")
    )
    collect_exprs = {
        "secrets": F.struct("start", "end", "probability"),
        "cuts": F.col("bytes"),
    }
    secrets_by_key = confirmed.agg(
        *[
            F.sort_array(F.collect_set(expr)).alias(name)
            for name, expr in collect_exprs.items()
        ]
    )
    secrets = F.col("secrets")
    text = F.col("row.text")
    # Slice by byte offset for random access; code point offsets would rescan the text from the start for every span.
    masked = replace_spans(text_or_empty(text).cast("binary"), F.col("cuts"), MASK)
    return lookup_join(packed(docs, key), secrets_by_key, ["key"]).withColumns(
        {
            "redacted": F.when(secrets.isNull(), text).otherwise(masked),
            "secrets": F.coalesce(
                secrets, F.array().cast(secrets_by_key.schema["secrets"].dataType)
            ),
        }
    )


def scan(
    docs: DataFrame,
    model: SecretFilter,
    path: str | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add the columns secrets (start, end and probability of each credential, in text order) and redacted_text.

    Each credential is replaced with ``MASK``; the rest of the text is unchanged. A null text has no
    secrets and stays null. Each row gets the findings for its own text, even if ids are duplicated or null.
    """
    return unpacked(
        _scan_documents(docs, model, path, threshold),
        secrets=F.col("secrets"),
        redacted_text=F.col("redacted"),
    )


def redact(
    docs: DataFrame,
    model: SecretFilter,
    path: str | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the documents with their original columns and text replaced by the redacted text from ``scan``."""
    return unpacked(
        _scan_documents(docs, model, path, threshold), text=F.col("redacted")
    )
