"""Secret scanning with three known patterns, plus random-string detection by token efficiency.

A BPE vocabulary contains character sequences common in human-written text, so words and names
encode to few tokens. A random key has no such sequences and splits into tokens of one or two
characters. Digests and generated identifiers do too, so they are first excluded by pattern.
"""

import base64
import re
import string
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.llm.tasks import make_text_udf
from tagtide.llm.tokens import read_vocabulary

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_CHARS_PER_TOKEN = 2.0
MIN_RANDOM_CHARS = 20
ENCODE_CHUNK_CHARS = 1024
PLACEHOLDER = "[REDACTED]"

SECRET_KINDS = ("assign", "access", "hex", "random")
# Secret kind -> (regex, capture group containing the secret, minimum secret length).
KNOWN_SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}

# Public digests and identifiers: MD5 and SHA in hex, subresource integrity, UUID, ULID, IPFS,
# and ISO timestamps as they appear in file names.
NON_SECRET_PATTERN = re.compile(r"""(?x)(?<![A-Za-z0-9])(?:
        (?:0x)?(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})
      | sha(?:1|256|384|512)-[A-Za-z0-9+/]+=*
      | (?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})
      | [0-7][0-9A-HJKMNP-TV-Z]{25}
      | Qm[1-9A-HJ-NP-Za-km-z]{44}
      | [0-9]{4}(?:-?[0-9]{2}){2}T[0-9]{2}(?:-?[0-9]{2}){0,2}Z?
    )(?![A-Za-z0-9])""")
# Prefixes that indicate a checksum or an embedded file.
NON_SECRET_CONTEXT = re.compile(
    r"""(?i)(?:(?:sha-?\d+|md5|checksum|digest|etag|integrity)["']? *[:=] *["']?|;base64,)\Z"""
)
# A segment of a code identifier or path: a number, single-case or camel-case words, or an
# abbreviation such as i18n.
IDENTIFIER_PART = re.compile(
    r"(?:[A-Z]++|[a-z]*+(?:[A-Z][a-z]{2,}+)*+|[a-z][0-9]{1,2}[a-z])[0-9]*+"
)
ALPHANUMERIC_RUN = re.compile(r"[A-Za-z0-9]+")
# Accented Latin letters and combining accents. A run adjacent to one is part of a word.
ACCENTED_CHARS = r"À-ÖØ-öø-ɏḀ-ỿ\u0300-\u036f"
# Long words have a higher vowel ratio; gene sequences and elongated words, fewer distinct letters.
MAX_RANDOM_VOWEL_SHARE = 0.3
MIN_RANDOM_LETTERS = 12


class Span(NamedTuple):
    """A detected secret and its ``[start, end)`` offsets in code points."""

    kind: str
    start: int
    end: int


def _looks_like_identifier(part: str, min_chars: int) -> bool:
    """Return whether an alphanumeric string looks like a human-written word or identifier."""
    if len(part) >= min_chars and (part.islower() or part.isupper()):
        letters = part.lower().rstrip(string.digits)
        has_few_vowels = sum(
            map(letters.count, "aeiou")
        ) < MAX_RANDOM_VOWEL_SHARE * len(letters)
        if has_few_vowels and len(set(letters)) >= MIN_RANDOM_LETTERS:
            return False
    return bool(IDENTIFIER_PART.fullmatch(part))


class SecretScanner:
    """Detects secrets in a single text."""

    def __init__(
        self, encoding: tiktoken.Encoding, max_chars_per_token: float, min_chars: int
    ) -> None:
        self._encoding = encoding
        self._max_chars_per_token = max_chars_per_token
        self._min_chars = min_chars
        # A maximal run of base64 or base64url characters. It may adjoin scripts without spaces.
        self._candidate = re.compile(
            rf"(?a)(?<![{ACCENTED_CHARS}\w+/-])[\w+/-]{{{min_chars},}}+(?![{ACCENTED_CHARS}])"
        )

    def spans(self, text: str, whole_assignments: bool = False) -> list[Span]:
        """Return all secret spans, sorted by start and kind. Known-pattern matches may overlap."""
        matches = [
            (kind, match, group)
            for kind, (pattern, group, min_length) in KNOWN_SECRET_PATTERNS.items()
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        ]
        value_spans = [Span(kind, *match.span(group)) for kind, match, group in matches]
        full_spans = [Span(kind, *match.span()) for kind, match, _ in matches]
        spans = [
            *(full_spans if whole_assignments else value_spans),
            *self._random_spans(text, value_spans),
        ]
        return sorted(
            spans, key=lambda span: (span.start, SECRET_KINDS.index(span.kind))
        )

    def _random_spans(self, text: str, known_spans: list[Span]) -> Iterator[Span]:
        covered = bytearray(len(text))
        for _, start, end in known_spans:
            covered[start:end] = b"\1" * (end - start)
        for match in self._candidate.finditer(text):
            start, end = match.span()
            if all(covered[start:end]) or NON_SECRET_CONTEXT.search(
                text, max(start - 24, 0), start
            ):
                continue
            if self._is_random(NON_SECRET_PATTERN.sub("", match[0])):
                yield Span("random", start, end)

    def _is_random(self, candidate: str) -> bool:
        """Check randomness, trimming identifiers at the ends whose long tokens could mask a key."""
        suspect_parts = [
            part
            for part in ALPHANUMERIC_RUN.finditer(candidate)
            if not _looks_like_identifier(part[0], self._min_chars)
        ]
        if not suspect_parts:
            return False
        trimmed = candidate[suspect_parts[0].start() : suspect_parts[-1].end()]
        text_to_score = trimmed if len(trimmed) >= self._min_chars else candidate
        return self.chars_per_token(text_to_score) < self._max_chars_per_token

    def chars_per_token(self, candidate: str) -> float:
        """Return the token efficiency. Long strings are chunked, as BPE merging is quadratic."""
        chunks = re.findall(f".{{1,{ENCODE_CHUNK_CHARS}}}", candidate)
        return len(candidate) / sum(
            len(self._encoding.encode_ordinary(chunk)) for chunk in chunks
        )


def redact(text: str, spans: list[Span], placeholder: str = PLACEHOLDER) -> str:
    """Replace spans with ``placeholder``, merging any that overlap. Spans must be sorted."""
    parts, cursor = [], 0
    for _, start, end in spans:
        if start > cursor or not parts:
            parts += text[cursor:start], placeholder
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _broadcast_scanner(
    spark: SparkSession,
    ranks_path: str | None,
    max_chars_per_token: float,
    min_chars: int,
) -> Callable[[], SecretScanner]:
    lines = map(bytes.split, read_vocabulary(ranks_path, DEFAULT_RANKS).splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = spark.sparkContext.broadcast(
        tiktoken.Encoding(
            "scan", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
    )
    return lambda: SecretScanner(encoding.value, max_chars_per_token, min_chars)


def find_secrets(
    documents: DataFrame,
    ranks_path: str | None = None,
    max_chars_per_token: float = MAX_CHARS_PER_TOKEN,
    min_chars: int = MIN_RANDOM_CHARS,
    text_column: str = "text",
    whole_assignments: bool = False,
) -> DataFrame:
    """Add ``secrets``, an array of ``(kind, start, end)`` spans sorted by start and kind.

    ``assign`` is the value assigned to a password, token or key; ``access`` is a cloud access key;
    ``hex`` is a long lowercase hex string. ``random`` is any other string of at least ``min_chars``
    that falls below ``max_chars_per_token`` when encoded with the tiktoken file ``ranks_path``.
    Offsets are in code points. With ``whole_assignments``, ``assign`` spans include the key name.

    Each row is scanned independently and in full, without a shuffle. Null or empty text has no
    secrets. Other columns are preserved; an existing ``secrets`` column is replaced.
    """
    get_scanner = _broadcast_scanner(
        documents.sparkSession, ranks_path, max_chars_per_token, min_chars
    )
    scan_udf = make_text_udf(
        lambda: partial(get_scanner().spans, whole_assignments=whole_assignments),
        "array<struct<kind:string,start:int,end:int>>",
    )
    return documents.withColumn("secrets", scan_udf(text_column))


def redact_secrets(
    documents: DataFrame,
    ranks_path: str | None = None,
    max_chars_per_token: float = MAX_CHARS_PER_TOKEN,
    min_chars: int = MIN_RANDOM_CHARS,
    text_column: str = "text",
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Redact the secrets ``find_secrets`` detects. All rows are kept, and null text stays null."""
    get_scanner = _broadcast_scanner(
        documents.sparkSession, ranks_path, max_chars_per_token, min_chars
    )

    def make_redactor() -> Callable[[str], str | None]:
        find_spans = get_scanner().spans
        return lambda text: (
            redact(text, spans, placeholder) if (spans := find_spans(text)) else None
        )

    redacted = make_text_udf(make_redactor, "string")(text_column)
    return documents.withColumn(text_column, F.coalesce(redacted, F.col(text_column)))


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(formatted, ",")
