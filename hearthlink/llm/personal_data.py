"""Detect and redact personal data (PII) row by row, using only built-in functions and no shuffle.

A regular expression finds candidate spans, a validator checks them, and context keywords raise or
lower their score. Quantifiers are possessive and matches begin only at the start of a character
run, so the search takes linear time and constant stack space even on megabytes of digits.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlink.llm.checksums import (
    extract_digits,
    passes_luhn,
    passes_mod_97,
    passes_routing_check,
)
from hearthlink.llm.columns import let, find_matches, prefix_sums, text_or_empty

CHARS_BEFORE, CHARS_AFTER = 48, 24
CUE_BONUS, DOUBT_PENALTY = 0.3, 0.2
MIN_SCORE = 0.5
# Context keywords suggesting that a number is a non-personal identifier.
NEGATIVE_CUES = "version|serial|isbn|sku|invoice|order|tracking|dummy|placeholder"

_UTF_32_BOM = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class Recognizer:
    """A detection rule for one kind of personal data.

    ``score`` is the base score of a validated match, and ``cues`` is a regex alternation of context
    keywords. ``needs`` is a cheap prefilter pattern: texts that don't match it are skipped.
    """

    kind: str
    pattern: str
    confirms: Callable[[Column], Column]
    score: float
    cues: str
    needs: str = "[0-9]"


def _digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda found: F.length(extract_digits(found)).between(min_digits, max_digits)


def _card_validator(min_digits: int, max_digits: int) -> Callable[[Column], Column]:
    return lambda found: _digit_count_validator(min_digits, max_digits)(
        found
    ) & passes_luhn(extract_digits(found))


def _is_ipv4(found: Column) -> Column:
    return F.forall(F.split(found, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_ipv6(found: Column) -> Column:
    n_groups = F.regexp_count(found, F.lit("[^:]+"))
    n_double_colons = F.regexp_count(found, F.lit("(?=::)"))
    return ((n_double_colons == 0) & (n_groups == 8)) | (
        (n_double_colons == 1) & n_groups.between(3, 7)
    )


def _is_iban(found: Column) -> Column:
    account = F.replace(found, F.lit(" "))
    return F.length(account).between(15, 34) & passes_mod_97(account)


def _is_ssn(found: Column) -> Column:
    return ~found.rlike("^(?:000|666|9)|-00-|-0000$")


def _has_letters_and_digits(found: Column) -> Column:
    return found.rlike("[0-9]") & found.rlike("[A-Za-z]")


def _always_valid(_found: Column) -> Column:
    return F.lit(True)


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_CARD_CUES = "card|credit|debit|visa|mastercard|amex|cvv|karte|carte|tarjeta"
_PHONE_CUES = "phone|telephone|tel|call|mobile|fax|telefon|téléphone|teléfono"
_HOST_CUES = "ip|ipv4|ipv6|address|host|client|login"
_SECRET_CUES = "token|secret|key|apikey|password|passwd|bearer|credential|auth"

# Reported regardless of context: the negative cue penalty never drops these below MIN_SCORE.
HIGH_CONFIDENCE_RECOGNIZERS = (
    Recognizer(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _always_valid,
        0.9,
        "mail|email|contact|courriel|correo",
        needs="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ipv4,
        0.75,
        _HOST_CUES,
    ),
    Recognizer(
        "card", "[0-9](?:[ -]?+[0-9])++", _card_validator(14, 19), 0.8, _CARD_CUES
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _digit_count_validator(10, 15),
        0.75,
        _PHONE_CUES,
    ),
)

RECOGNIZERS = (
    *HIGH_CONFIDENCE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        _is_iban,
        0.85,
        "iban|account|bank|konto|compte|cuenta",
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?::[0-9A-Fa-f]{0,4}+){2,7}+(?![\w:])",
        _is_ipv6,
        0.6,
        _HOST_CUES,
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _is_ssn,
        0.55,
        "ssn|social security|taxpayer",
    ),
    Recognizer(
        "national_phone",
        r"(?<![\w.+-])(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        _always_valid,
        0.35,
        _PHONE_CUES,
    ),
    # Catches card numbers that the high-confidence pattern misses when another number is adjacent.
    Recognizer(
        "adjoining_card",
        r"\b(?:(?<=[0-9][ -])[0-9]{15,16}\b|[0-9]{15,16}(?=[ -][0-9]))",
        _card_validator(15, 16),
        0.55,
        _CARD_CUES,
    ),
    Recognizer(
        "short_card", r"\b[0-9]{12,13}\b", _card_validator(12, 13), 0.3, _CARD_CUES
    ),
    Recognizer(
        "routing_number", r"\b[0-9]{9}\b", passes_routing_check, 0.3, "routing|aba|rtn"
    ),
    Recognizer(
        "access_key",
        r"(?:AKIA|ASIA)[0-9A-Z]{16}\b|gh[opsu]_[0-9A-Za-z]{36}\b",
        _always_valid,
        0.85,
        _SECRET_CUES,
        needs="A[KS]IA|_",
    ),
    Recognizer(
        "secret",
        r"(?<![\w+/-])[\w+/-]{24,}+={0,2}",
        _has_letters_and_digits,
        0.3,
        _SECRET_CUES,
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add a ``spans`` column listing the personal data in ``text`` as (kind, start, end, score).

    Offsets are zero-based code point positions, with an exclusive end. Each recognizer finds its
    leftmost non-overlapping matches and drops those that fail validation, without searching inside
    them again. Spans from different recognizers may overlap. Spans are sorted by start, with ties
    broken by recognizer order.

    Null or empty text has no spans, and long text is never truncated. Rows are processed
    independently, including duplicates, and empty input gives empty output. Other columns are
    unchanged, including nulls, but an existing ``spans`` column is overwritten.
    """
    return docs.withColumn(
        "spans", _detect_spans(text_or_empty(), recognizers, min_score)
    )


def redact_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each ``find_personal_data`` span in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged and labelled with the first span's kind. All rows and other columns
    are preserved, and text without spans, including null, is unchanged.
    """
    text = F.col("text")
    redacted = let(
        _detect_spans(text_or_empty(), recognizers, min_score),
        lambda spans: F.when(F.size(spans) > 0, _redact_spans(text, spans)).otherwise(
            text
        ),
    )
    return docs.withColumn("text", redacted)


def _detect_spans(
    text: Column, recognizers: Sequence[Recognizer], min_score: float
) -> Column:
    by_prefilter: dict[str, list[Column]] = {}
    for rank, recognizer in enumerate(recognizers):
        by_prefilter.setdefault(recognizer.needs, []).append(
            _search_pattern(text, recognizer.pattern, rank)
        )
    groups = [
        F.when(text.rlike(prefilter), F.array(*searches))
        for prefilter, searches in by_prefilter.items()
    ]
    results = F.filter(
        F.flatten(F.array_compact(F.array(*groups))), lambda result: result.isNotNull()
    )
    candidates = F.sort_array(F.flatten(F.transform(results, _extract_candidates)))
    kinds = F.lit([recognizer.kind for recognizer in recognizers])

    def build_span(candidate: Column) -> Column:
        return F.struct(
            kinds[candidate.rank].alias("kind"),
            candidate.start.alias("start"),
            candidate.end.alias("end"),
            _score_candidate(candidate, recognizers).alias("score"),
        )

    return F.filter(
        F.transform(candidates, build_span), lambda span: span.score >= min_score
    )


def _search_pattern(text: Column, pattern: str, rank: int) -> Column:
    """Return a pattern's matches and the text segments around them, or null if nothing matches."""

    def with_gaps(found: Column) -> Column:
        fields = found.alias("found"), F.split(text, pattern).alias("gaps")
        return F.when(F.size(found) > 0, F.struct(F.lit(rank).alias("rank"), *fields))

    return let(find_matches(text, pattern), with_gaps)


def _extract_candidates(search: Column) -> Column:
    """Return each match in a search result with its offsets and surrounding context."""
    matches, gaps = search.found, search.gaps

    def build_candidate(end: Column, i: Column) -> Column:
        context = F.right(gaps[i], F.lit(CHARS_BEFORE)), F.left(
            gaps[i + 1], F.lit(CHARS_AFTER)
        )
        return F.struct(
            (end - F.length(matches[i])).alias("start"),
            search.rank.alias("rank"),
            end.alias("end"),
            matches[i].alias("text"),
            F.concat_ws(" ", *context).alias("context"),
        )

    offset_deltas = F.transform(
        matches, lambda match, i: F.length(gaps[i]) + F.length(match)
    )
    return F.transform(prefix_sums(offset_deltas), build_candidate)


def _score_candidate(candidate: Column, recognizers: Sequence[Recognizer]) -> Column:
    """Return the candidate's context-adjusted score, or null if it fails validation."""

    def has_cue(cues: str) -> Column:
        return candidate.context.rlike(rf"(?iu)(?<!\p{{L}})(?:{cues})(?!\p{{L}})").cast(
            "int"
        )

    def score_with(recognizer: Recognizer) -> Column:
        boosted_score = recognizer.score + CUE_BONUS * has_cue(recognizer.cues)
        return F.when(recognizer.confirms(candidate.text), boosted_score)

    scores = [
        F.when(candidate.rank == rank, score_with(recognizer))
        for rank, recognizer in enumerate(recognizers)
    ]
    score = F.round(F.coalesce(*scores) - DOUBT_PENALTY * has_cue(NEGATIVE_CUES), 2)
    return let(score, lambda value: F.when(value > 1, 1.0).otherwise(value))


def _redact_spans(text: Column, spans: Column) -> Column:
    """Redact spans with a sweep line over their boundaries, keeping the text outside all spans."""

    def span_to_events(span: Column, span_index: Column) -> Column:
        def make_event(offset: Column, delta: int) -> Column:
            return F.struct(
                offset.alias("offset"),
                F.lit(delta).alias("change"),
                span_index.alias("no"),
            )

        return F.array(make_event(span.start, 1), make_event(span.end, -1))

    def sweep(encoded: Column, events: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = F.substring(encoded, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_UTF_32_BOM), segment), "UTF-32")

        def render_segment(n_open: Column, i: Column) -> Column:
            event = events[i]
            placeholder = F.concat(
                F.lit("["), F.upper(spans[event.no].kind), F.lit("]")
            )
            next_offset = F.coalesce(
                F.get(events, i + 1).offset, F.shiftright(F.length(encoded), 2)
            )
            unredacted = F.when(n_open == 0, slice_text(event.offset, next_offset))
            return unredacted.when((n_open == 1) & (event.change == 1), placeholder)

        segments = F.transform(prefix_sums(events.change), render_segment)
        return F.concat_ws("", slice_text(F.lit(0), events[0].offset), segments)

    # UTF-32 uses four bytes per character, so slicing doesn't need to scan from the start.
    encoded = F.encode(text, "UTF-32")
    events = F.sort_array(F.flatten(F.transform(spans, span_to_events)))
    return let(
        encoded,
        lambda text_bytes: let(
            events, lambda sorted_events: sweep(text_bytes, sorted_events)
        ),
    )
