"""Detect and redact credentials using only built-in expressions, in one pass and without a shuffle.

Three regex rules match common secret formats. In addition, every long run of a character class is a candidate:
its Shannon entropy is computed over a sliding window, updated incrementally as characters enter and leave.
A candidate with a window at or above the class's threshold is reported unless it matches the allow list.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.expressions import let, replace_spans, prefix_scan
from tillwatch.llm.tables import select_id_and_text, unique_column_name
from tillwatch.operators.frames import with_pushdown_barrier


@dataclass(frozen=True)
class Rule:
    """A regex whose capture ``group`` is a secret if it has at least ``shortest`` characters.

    The group must be at the end of the match.
    """

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """Entropy detection settings for a set of ASCII characters, written as in a regex character class.

    ``bits`` is a window's entropy threshold, in bits per character. ``allowed`` extends the allow list, if one
    is used, for this class only.
    """

    name: str
    characters: str
    window: int
    bits: float
    allowed: tuple[str, ...] = ()


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    Rule("access", "AKIA[A-Z0-9]{14,}"),
    Rule("hex", "[0-9a-f]{16,}"),
)

# Random windows average 3.35, 4.25, 3.85, 3.85 and 4.05 bits. The single-case classes include base32, at 3.8.
CHARACTER_CLASSES = (
    CharacterClass("hex", "0-9A-Fa-f", 20, 3.0),
    CharacterClass("base64", "A-Za-z0-9+/_-", 24, 4.0),
    CharacterClass("lower_case", "a-z0-9", 20, 3.3, (r"^\p{XDigit}++$",)),
    CharacterClass("upper_case", "A-Z0-9", 20, 3.3, (r"^\p{XDigit}++$",)),
    # Names and paths reach this entropy too, so a key must also be mixed-case and contain at most one word.
    CharacterClass(
        "short_base64",
        "A-Za-z0-9+/_-",
        20,
        3.6,
        ("^[^A-Z]++$", "^[^a-z]++$", "[a-z]{4}.*[a-z]{4}"),
    ),
)

# Known false positives: high-entropy strings that are not secrets.
ALLOW_LIST = (
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    r"^sha(1|256|384|512)-",  # integrity hashes
    r"^\d+$",  # numbers
    r"^(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+(?![a-z0-9])|[/_+-]\d*+|\d++(?![A-Za-z]))++$",  # words, identifiers and paths
    r"(?i)example|placeholder|changeme|0123456789|abcdefghij",  # samples from documentation
)

ENTROPY = "entropy"
REDACTED = "[REDACTED]"

# Entropy sums are fixed-point integers, so incremental updates don't accumulate rounding error.
_FIXED_POINT_SCALE = 1 << 20


def scan_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Return each input row's ``doc_id`` and the :func:`secret_spans` of its ``text`` as ``secrets``.

    Null and empty texts have no findings, and long texts are scanned in full. Duplicate rows and null ids are
    reported like any others. Other columns are ignored, and an empty input returns no rows.
    """
    return with_pushdown_barrier(
        select_id_and_text(docs),
        "secrets",
        secret_spans(F.col("text"), classes, allowed),
    ).drop("text")


def redact_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Replace each secret in ``text`` with a redaction marker, merging overlaps. Everything else is unchanged."""
    temp_col = unique_column_name(docs, "secrets")
    spans = secret_spans(F.col("text"), classes, allowed)
    value_spans = F.transform(
        spans,
        lambda span: F.struct(
            span["value_start"].alias("start"), span["end"].alias("end")
        ),
    )
    scanned_df = with_pushdown_barrier(docs, temp_col, F.sort_array(value_spans))
    return scanned_df.withColumn(
        "text", replace_spans(F.col("text"), F.col(temp_col), lambda _: F.lit(REDACTED))
    ).drop(temp_col)


def secret_spans(
    text: Column,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed: Sequence[str] = ALLOW_LIST,
) -> Column:
    """Return each secret's ``start``, exclusive ``end`` (code points) and ``kind``, sorted by start, then rule order.

    A span covers the full match, and the secret itself begins at ``value_start``, after any label. Spans of kind
    ``entropy`` also include their ``character_class`` and their peak window entropy as ``bits``. Patterns in
    ``allowed`` suppress entropy findings only, never rule matches.
    """
    text = F.coalesce(text, F.lit(""))
    span_arrays = [
        _find_rule_spans(text, rule, rule_idx) for rule_idx, rule in enumerate(RULES)
    ]
    span_arrays += [
        _find_entropy_spans(text, char_class, allowed, rule_idx)
        for rule_idx, char_class in enumerate(classes, len(RULES))
    ]
    return F.transform(
        F.sort_array(F.concat(*span_arrays)), lambda span: span.dropFields("place")
    )


def _build_span(
    match: Column, rule_idx: int, kind: str, character_class: str | None, bits: Column
) -> Column:
    return F.struct(
        (match["end"] - F.length(match["whole"])).alias("start"),
        F.lit(rule_idx).alias("place"),
        match["end"].alias("end"),
        F.lit(kind).alias("kind"),
        (match["end"] - F.length(match["value"])).alias("value_start"),
        F.lit(character_class).cast("string").alias("character_class"),
        bits.cast("double").alias("bits"),
    )


def _find_rule_spans(text: Column, rule: Rule, rule_idx: int) -> Column:
    matches = F.filter(
        _matches(text, rule.pattern, rule.group),
        lambda match: F.length(match["value"]) >= rule.shortest,
    )
    return F.transform(
        matches,
        lambda match: _build_span(match, rule_idx, rule.kind, None, F.lit(None)),
    )


def _find_entropy_spans(
    text: Column, char_class: CharacterClass, allowed: Sequence[str], rule_idx: int
) -> Column:
    def build_entropy_span(match: Column) -> Column:
        return _build_span(
            match,
            rule_idx,
            ENTROPY,
            char_class.name,
            peak_entropy(match["value"], char_class.window),
        )

    # The lookbehind anchors matches to the start of a run, so ordinary words are skipped in linear time.
    candidates = _matches(
        text,
        f"(?<![{char_class.characters}])[{char_class.characters}]{{{char_class.window},}}",
    )
    if allowed:
        allow_pattern = "|".join(
            f"(?:{pattern})" for pattern in (*allowed, *char_class.allowed)
        )
        candidates = F.filter(
            candidates, lambda match: ~match["value"].rlike(allow_pattern)
        )
    return F.filter(
        F.transform(candidates, build_entropy_span),
        lambda span: span["bits"] >= char_class.bits,
    )


def _matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Return each regex match's full text (``whole``), captured ``value`` and ``end`` offset.

    Spark doesn't expose match positions, so they are derived from the cumulative lengths of matches and gaps.
    """

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        ends = F.slice(
            prefix_scan(lengths, lambda acc, length: acc + length), 2, F.size(matches)
        )
        values = F.regexp_extract_all(text, F.lit(pattern), group) if group else matches
        match_structs = F.arrays_zip(
            matches.alias("whole"), values.alias("value"), ends.alias("end")
        )
        return F.when(F.size(matches) > 0, match_structs).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def peak_entropy(value: Column, window: int) -> Column:
    """Return the maximum sliding-window entropy of an ASCII string, in bits per character.

    The string must have at least ``window`` characters. A window's entropy is
    log2(window) - sum(n * log2(n)) / window, where n ranges over its character counts.
    """
    terms = F.lit(
        [
            round(n * math.log2(n) * _FIXED_POINT_SCALE) if n else 0
            for n in range(window + 2)
        ]
    ).cast("array<long>")

    def update_histogram(hist: Column, code: Column, delta: int) -> Column:
        count = hist["counts"][code]
        counts = F.concat(
            F.slice(hist["counts"], 1, code),
            F.array(count + delta),
            F.slice(hist["counts"], code + 2, 128),
        )
        return F.struct(
            counts.alias("counts"),
            (hist["sum"] - terms[count] + terms[count + delta]).alias("sum"),
        )

    def slide_window(state: Column, step: Column) -> Column:
        updated = let(
            update_histogram(state["tally"], step["enters"], 1),
            lambda hist: update_histogram(hist, step["leaves"], -1),
        )
        return let(
            updated,
            lambda hist: build_state(hist, F.least(state["least"], hist["sum"])),
        )

    def build_state(hist: Column, min_sum: Column) -> Column:
        return F.struct(hist.alias("tally"), min_sum.alias("least"))

    def find_min_sum(codes: Column) -> Column:
        empty_hist = F.struct(
            F.array_repeat(F.lit(0), 128).alias("counts"),
            F.lit(0).cast("long").alias("sum"),
        )
        first_hist = F.aggregate(
            F.slice(codes, 1, window),
            empty_hist,
            lambda hist, code: update_histogram(hist, code, 1),
        )
        incoming, outgoing = (
            F.slice(codes, start, F.size(codes) - window) for start in (window + 1, 1)
        )
        steps = F.arrays_zip(incoming.alias("enters"), outgoing.alias("leaves"))
        return F.aggregate(
            steps,
            let(first_hist, lambda hist: build_state(hist, hist["sum"])),
            slide_window,
        )["least"]

    codes = F.transform(
        F.regexp_extract_all(value, F.lit("(?s)."), 0),
        lambda character: F.ascii(character),
    )
    return math.log2(window) - let(codes, find_min_sum) / (window * _FIXED_POINT_SCALE)
