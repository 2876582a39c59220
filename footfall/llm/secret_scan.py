"""Detect credentials by pattern matching and by how poorly they compress with a dictionary.

Regular expressions find keys with a known format. For the rest, a string near a sensitive keyword
is appended to its surrounding text and compressed with Zstandard, using a dictionary of common
identifiers. A variable name or placeholder adds only a few bytes, since it can be assembled from
the context and dictionary; a random key adds nearly its full length.
"""

import random
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    desc,
    explode,
    lit,
    regexp_extract_all,
)

from footfall.llm.batches import limit_arrow_batch_size, make_text_udf
from footfall.llm.rows import InputRows
from footfall.llm.spans import replace_spans
from footfall.runtime import spread

# Known secret formats, as kind: (pattern, capture group, minimum length of that group).
SECRET_PATTERNS = {
    "assign": (
        r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
        1,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]{24,}", 0, 24),
}
NOVEL_KIND = "novel"
SECRET_KINDS = (*SECRET_PATTERNS, NOVEL_KIND)
# Some keywords are sensitive even as the suffix of a longer word, others only as whole words.
SENSITIVE_SUFFIXES = (
    "password|passwd|passphrase|secret|token|credential|(?:api|access|private)key"
)
SENSITIVE_WORDS = (
    "pwd|(?:secret)?key|o?auth(?:ori[sz]ation|entication)?|bearer|signature"
)
# A word boundary, including those inside identifiers such as apiKey, API_KEY or APIKey.
WORD_BOUNDARY = r"(?:(?<![^\W\d_])|(?![^\W\d_])|(?<=[a-z])(?=[A-Z])|(?=[A-Z][a-z]))"
SENSITIVE_NAME_PATTERN = f"(?:(?i:{SENSITIVE_SUFFIXES})|{WORD_BOUNDARY}(?i:{SENSITIVE_WORDS}))[sS]?{WORD_BOUNDARY}"
# The separator between a sensitive keyword and its value.
ASSIGNMENT_PATTERN = r"""(?:[\t\x20"':=>]|(?<=\x20)is\x20){1,8}+"""
# English letters, each repeated by its approximate percentage frequency, and the cost per letter
# in compressed bytes.
BASELINE_LETTERS = (
    "eeeeeeeeeeee ttttttttt aaaaaaaa ooooooo iiiiiii nnnnnnn ssssss rrrrrr hhhhh "
    "llll dddd cccuuu mmffppggwwyybbvk"
)
BASELINE_NOVELTY = 0.5
# Words commonly used in placeholders and settings in any codebase.
COMMON_WORDS = """
    access account admin application authorization change client config connection credentials
    database default development dummy environment example here insert localhost password
    placeholder private production public replace request sample secret server service session
    settings string test token username value variable your
""".split()
IDENTIFIER_PATTERN = r"(?<!\w)[A-Za-z][a-z]{2,15}+(?:[_A-Z][a-z]{2,15}+){1,5}+(?!\w)"
# Printable ASCII except spaces and quotes, and the brackets and ``name=`` that may prefix a candidate.
CANDIDATE_CHAR_CLASS = r"[!#-&(-_a-~]"
PREFIX_PATTERN = re.compile(r"[(\[{<]*+(?:[A-Za-z_.-]++[:=](?!=*+$))?")
TRAILING_PUNCTUATION = ".,;:)]}>"
# A continuation line: at most one string, optionally preceded by a header name.
CONTINUATION_PATTERN = re.compile(r"\W*+(?:[\w-]++:\x20++)?+\S*+\W*+")
SECRETS_SCHEMA = (
    "secrets array<struct<kind: string, start: int, end: int, novelty: double>>"
)


@dataclass(frozen=True)
class NoveltySettings:
    """Candidate selection rules and the novelty threshold, in compressed bytes per character.

    A candidate is at least ``min_chars`` of printable ASCII without spaces or quotes. The scope of
    a sensitive keyword is its whole line, including the string that contains it, and any directly
    following lines with at most one string, such as those of a wrapped key. On other lines, it
    covers strings that start within ``reach`` characters. The compressor is primed with
    ``context_chars`` characters from each side.

    Compression is a weaker signal for short strings. Every candidate must therefore also cost
    ``spare_bytes`` more than an ordinary word of the same length. Strings from ``min_value_chars``
    up to ``min_chars`` long are considered only as the value directly after a sensitive keyword.
    """

    min_chars: int = 12
    min_value_chars: int = 6
    spare_bytes: float = 4.5
    reach: int = 40
    context_chars: int = 1024
    min_novelty: float = 0.62


class Secret(NamedTuple):
    kind: str
    start: int
    end: int
    novelty: float | None = None


def common_identifiers(
    docs: DataFrame, size: int = 2_000, min_docs: int = 3
) -> list[str]:
    """Return the top ``size`` compound identifiers, such as ``user_name``, by document frequency.

    Only identifiers made of words qualify, so a frequently leaked key cannot enter the compression
    dictionary.
    """
    rows = InputRows(docs)
    names = array_distinct(regexp_extract_all(rows["text"], lit(IDENTIFIER_PATTERN), 0))
    counts_df = (
        spread(rows.frame).select(explode(names).alias("name")).groupBy("name").count()
    )
    ranked_df = counts_df.filter(col("count") >= min_docs).orderBy(
        desc("count"), "name"
    )
    return [row.name for row in ranked_df.limit(size).collect()]


def find_secrets(
    docs: DataFrame,
    identifiers: Sequence[str] = (),
    settings: NoveltySettings = NoveltySettings(),
) -> DataFrame:
    """Add a ``secrets`` column to every row, replacing any column of the same name.

    It is an array of ``kind``, ``start`` and ``end``, sorted by start and then in ``SECRET_KINDS``
    order. A known format spans its whole leftmost match, including the key name; matches that are
    too short are dropped. A ``novel`` span covers only the candidate and includes its ``novelty``
    score. Spans of different kinds may overlap.

    Null and empty texts have no secrets, long texts are not truncated, and duplicate rows get the
    same result. An empty input returns an empty result.
    """
    rows = InputRows(limit_arrow_batch_size(docs))
    dictionary = identifier_dictionary(identifiers)
    keyword_pattern = f"(?i:{SENSITIVE_SUFFIXES}|{SENSITIVE_WORDS})"
    prefilter_pattern = "|".join(
        [keyword_pattern, *(pattern for pattern, _, _ in SECRET_PATTERNS.values())]
    )

    def scan_batch(texts: pa.Array) -> list:
        scorer = NoveltyScorer(dictionary, settings)
        flagged_texts = zip(
            texts,
            pc.match_substring_regex(texts, prefilter_pattern).to_pylist(),
            strict=True,
        )
        return [
            [
                _scan_text(text.as_py(), scorer) if has_match else []
                for text, has_match in flagged_texts
            ]
        ]

    secrets = make_text_udf(scan_batch, SECRETS_SCHEMA)(rows["text"]).secrets
    return rows.with_results(
        spread(rows.frame).withColumn("secrets", secrets), "secrets"
    )


def redact_secrets(findings_df: DataFrame) -> DataFrame:
    """Replace the spans reported by ``find_secrets`` with a marker; overlapping spans share one.

    Texts without spans, including null and empty ones, are unchanged, and long texts are not
    truncated. All rows and all other columns are preserved, regardless of column names.
    """
    rows = InputRows(findings_df)
    redacted_text = replace_spans(
        rows["text"], rows["secrets"], lambda _: lit("[SECRET]")
    )
    return rows.changing("text", redacted_text)


def identifier_dictionary(identifiers: Sequence[str]) -> bytes:
    """Build the compression dictionary, with the most common names last, where matches cost least."""
    case_variants = [
        convert_case(word)
        for convert_case in (str.upper, str.title, str.lower)
        for word in COMMON_WORDS
    ]
    return " ".join([*case_variants, *reversed(identifiers)]).encode()


class NoveltyScorer:
    """Scores strings by how much they add to the compressed size of the surrounding text."""

    def __init__(self, dictionary: bytes, settings: NoveltySettings) -> None:
        zstd_dict = zstandard.ZstdCompressionDict(
            dictionary, zstandard.DICT_TYPE_RAWCONTENT
        )
        # Use the most thorough search, with small tables and matches as short as identifier parts.
        zstd_params = zstandard.ZstdCompressionParameters.from_level(
            19,
            source_size=4 * settings.context_chars,
            dict_size=len(dictionary),
            min_match=3,
        )
        zstd_dict.precompute_compress(compression_params=zstd_params)
        self._compressor = zstandard.ZstdCompressor(
            dict_data=zstd_dict, compression_params=zstd_params
        )
        self._settings = settings
        # This prefix triggers entropy coding even for short contexts, so ordinary words compress well.
        self._plain_text = "".join(random.Random(0).choices(BASELINE_LETTERS, k=600))
        self._sensitive = re.compile(SENSITIVE_NAME_PATTERN)
        short_pattern = f"{CANDIDATE_CHAR_CLASS}{{{settings.min_value_chars},{settings.min_chars + 2}}}+(?!{CANDIDATE_CHAR_CLASS})"
        self._short_value = re.compile(
            f"{SENSITIVE_NAME_PATTERN}(?={ASSIGNMENT_PATTERN}({short_pattern}))"
        )
        self._string = re.compile(f"{CANDIDATE_CHAR_CLASS}{{{settings.min_chars},}}")
        self._part = re.compile(rf"[A-Za-z0-9+/_-]{{{settings.min_chars},}}={{0,2}}")

    def novelty(self, text: str, start: int, end: int) -> float:
        """Return the marginal compressed bytes per character, ignoring nearby copies of the string."""
        candidate = text[start:end]
        context_chars = self._settings.context_chars
        context = f"{text[end : end + context_chars]}\n{text[max(start - context_chars, 0) : start]}"
        baseline = (self._plain_text + context.replace(candidate, "")).encode()
        compress = self._compressor.compress
        return (
            len(compress(baseline + candidate.encode())) - len(compress(baseline))
        ) / len(candidate)

    def novel_strings(self, text: str) -> list[Secret]:
        """Return the candidates that reach the novelty threshold.

        If a candidate falls below it, as a long URL might, its parts are scored separately.
        """
        secrets = []
        for value_match in self._short_value.finditer(text):
            length = len(value_match[1].rstrip(TRAILING_PUNCTUATION))
            if self._settings.min_value_chars <= length < self._settings.min_chars:
                secrets += self._judged(
                    text, value_match.start(1), value_match.start(1) + length
                )
        short_value_ends = {secret.end for secret in secrets}
        for match in self._covered_strings(text):
            start = match.start() + PREFIX_PATTERN.match(match[0]).end()
            end = match.start() + len(match[0].rstrip(TRAILING_PUNCTUATION))
            if end - start < self._settings.min_chars and end not in short_value_ends:
                start = match.start()
            has_min_chars = end - start >= self._settings.min_chars
            if has_min_chars and (full_span_secrets := self._judged(text, start, end)):
                secrets += full_span_secrets
                continue
            for part in self._part.finditer(text, *match.span()):
                if part.span() != (start, end):
                    secrets += self._judged(text, *part.span())
        return sorted(secrets)

    def _covered_strings(self, text: str) -> Iterator[re.Match]:
        line_start = 0
        in_scope = False
        max_distance = self._settings.reach
        for line in text.split("\n"):
            is_continuation = in_scope and CONTINUATION_PATTERN.fullmatch(line)
            in_scope = bool(is_continuation or self._sensitive.search(line))
            for match in self._string.finditer(
                text, line_start, line_start + len(line)
            ):
                offset = match.start()
                if in_scope or self._sensitive.search(
                    text, max(offset - max_distance, 0), offset
                ):
                    yield match
            line_start += len(line) + 1

    def _judged(self, text: str, start: int, end: int) -> list[Secret]:
        novelty = self.novelty(text, start, end)
        is_novel = novelty >= self._least_novelty(text[start:end])
        return [Secret(NOVEL_KIND, start, end, novelty)] if is_novel else []

    def _least_novelty(self, candidate: str) -> float:
        """Return the novelty threshold, scaled down for hex (at most 4 bits per character, not 6)."""
        is_hexadecimal = re.fullmatch("[0-9a-f-]+|[0-9A-F-]+", candidate)
        scale = 4 / 6 if is_hexadecimal else 1
        margin = self._settings.spare_bytes / len(candidate)
        return max(
            scale * self._settings.min_novelty, scale * BASELINE_NOVELTY + margin
        )


def _scan_text(text: str, scorer: NoveltyScorer) -> list[Secret]:
    pattern_secrets = [
        Secret(kind, *match.span())
        for kind, (pattern, group, min_chars) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[group]) >= min_chars
    ]
    return sorted(
        [*pattern_secrets, *scorer.novel_strings(text)], key=lambda secret: secret.start
    )
