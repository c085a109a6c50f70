"""PII detection and redaction using only built-in Spark expressions.

For each PII type, a regex finds candidate spans, a validator such as a checksum confirms them, and
context words raise or lower their score. Offsets are zero-based code point positions, and a span's
end is exclusive.

The patterns use possessive quantifiers and never start in the middle of a character run. This does
not change the matches, but keeps time linear and stack depth constant on long runs of digits.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    concat,
    concat_ws,
    conv,
    decode,
    element_at,
    encode,
    flatten,
    floor,
    forall,
    format_string,
    get,
    greatest,
    isnotnull,
    least,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substr,
    substring,
    transform,
    when,
)

from orderloom.llm.columns import (
    let,
    quoted_col,
    sanitized_text_col,
    with_struct_fields,
)

_SPANS_TYPE = "array<struct<kind string, start int, end int, score double>>"
_CONTEXT_CHARS = 40
_CONTEXT_WEIGHT = 0.35
_DOUBTING_WORDS = (
    "version",
    "isbn",
    "sku",
    "serial",
    "order",
    "invoice",
    "sample",
    "dummy",
)
_UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one PII type.

    ``trigger`` is a cheap prefilter for something every match contains; ``pattern`` runs only on
    texts that pass it. Matches are leftmost and non-overlapping, and any that fail ``is_valid`` are
    dropped without a retry. Spans of a ``mandatory`` recognizer are reported regardless of score.
    """

    kind: str
    pattern: str
    trigger: str
    score: float
    context_words: tuple[str, ...]
    is_valid: Callable[[Column], Column] = isnotnull
    mandatory: bool = False


def passes_luhn(digits: Column) -> Column:
    """Return whether a digit string passes the Luhn checksum used by payment cards."""

    def luhn_term(digit: Column, index: Column) -> Column:
        value = (F.ascii(digit) - ord("0")) * (1 + index % 2)
        return when(value > 9, value - 9).otherwise(value)

    terms = transform(split(reverse(digits), ""), luhn_term)
    return aggregate(terms, lit(0), lambda acc, value: acc + value) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Return whether an uppercase alphanumeric string passes the IBAN mod-97 checksum."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = concat(substr(iban, lit(5)), left(iban, lit(4)))
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]+", "")


def _is_ip_address(match: Column) -> Column:
    return forall(split(match, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card(match: Column) -> Column:
    return let(_digits(match), lambda d: length(d).between(13, 19) & passes_luhn(d))


def _is_phone(match: Column) -> Column:
    return length(_digits(match)).between(9, 15)


def _is_iban(match: Column) -> Column:
    compact = replace(match, lit(" "))
    return let(compact, lambda iban: length(iban).between(15, 34) & passes_mod_97(iban))


def _is_social_security_number(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|0000$")


def _mixes_letters_and_digits(match: Column) -> Column:
    return match.rlike("[0-9]") & match.rlike("[A-Za-z]")


EMAIL = Recognizer(
    "email",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    trigger="@",
    score=0.9,
    context_words=("email", "mail", "contact"),
    mandatory=True,
)
IP = Recognizer(
    "ip",
    r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    trigger="[0-9]",
    score=0.6,
    context_words=("ip", "address", "host", "server", "client"),
    is_valid=_is_ip_address,
    mandatory=True,
)
CARD = Recognizer(
    "card",
    r"[0-9](?:[ -]?[0-9])++",
    trigger="[0-9]",
    score=0.7,
    context_words=("card", "credit", "debit", "visa", "mastercard", "payment"),
    is_valid=_is_card,
    mandatory=True,
)
PHONE = Recognizer(
    "phone",
    r"\+[0-9][ ().0-9-]+[0-9]",
    trigger="[0-9]",
    score=0.65,
    context_words=("phone", "telephone", "tel", "call", "mobile", "fax"),
    is_valid=_is_phone,
    mandatory=True,
)
IBAN = Recognizer(
    "iban",
    r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
    trigger="[0-9]",
    score=0.9,
    context_words=("iban", "account", "bank", "transfer"),
    is_valid=_is_iban,
)
SOCIAL_SECURITY_NUMBER = Recognizer(
    "ssn",
    r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    trigger="[0-9]",
    score=0.4,
    context_words=("ssn", "social security", "taxpayer"),
    is_valid=_is_social_security_number,
)
LOCAL_PHONE = Recognizer(
    "local_phone",
    r"(?<![0-9+(][ .-]?)(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
    trigger="[0-9]",
    score=0.4,
    context_words=PHONE.context_words,
)
SECRET = Recognizer(
    "secret",
    r"""(?<=[=:] ?["']?)[A-Za-z0-9_-]{20,}+""",
    trigger="[0-9]",
    score=0.3,
    context_words=("token", "secret", "password", "key", "apikey", "credential"),
    is_valid=_mixes_letters_and_digits,
)

MANDATORY_RECOGNIZERS = (EMAIL, IP, CARD, PHONE)
RECOGNIZERS = (
    *MANDATORY_RECOGNIZERS,
    IBAN,
    SOCIAL_SECURITY_NUMBER,
    LOCAL_PHONE,
    SECRET,
)


def detect_pii(
    documents: DataFrame,
    text: str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add ``pii_spans`` with the kind, start, end and score of each detection in the full text.

    Spans are ordered by recognizer, then by start offset. Spans of different kinds may overlap.
    Null or empty text yields no spans. No shuffle is required.
    """
    spans = let(
        sanitized_text_col(text),
        lambda content: _spans(content, recognizers, min_score),
    )
    return with_struct_fields(documents, struct(spans.alias("pii_spans")))


def redact_pii(
    documents: DataFrame,
    text: str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Replace PII in ``text`` with placeholders such as ``[EMAIL]``, and add ``n_redacted``.

    Overlapping spans are merged and use the earliest span's placeholder, with ties going to the
    shorter span. Text with no detections, including null text, is left unchanged.
    """

    def build_result(content: Column, spans: Column) -> Column:
        redacted = when(size(spans) > 0, _redact_spans(content, spans)).otherwise(
            quoted_col(text)
        )
        return struct(redacted.alias(text), size(spans).alias("n_redacted"))

    def redact(content: Column) -> Column:
        return let(
            _spans(content, recognizers, min_score),
            lambda spans: build_result(content, spans),
        )

    return with_struct_fields(documents, let(sanitized_text_col(text), redact))


def _spans(text: Column, recognizers: Sequence[Recognizer], min_score: float) -> Column:
    triggers = list(dict.fromkeys(recognizer.trigger for recognizer in recognizers))
    empty_spans = array().cast(_SPANS_TYPE)

    def run_recognizers(is_triggered: Column) -> Column:
        span_arrays = (
            when(
                is_triggered[triggers.index(rec.trigger)],
                _find_spans(text, rec, min_score),
            )
            for rec in recognizers
        )
        return concat(
            empty_spans, *(spans.otherwise(empty_spans) for spans in span_arrays)
        )

    return let(array(*map(text.rlike, triggers)), run_recognizers)


def _find_spans(text: Column, recognizer: Recognizer, min_score: float) -> Column:
    """Find one recognizer's spans, deriving offsets from cumulative match and gap lengths."""

    def build_span(segments: Column, end: Column, index: Column) -> Column:
        match = segments["matches"][index]
        utf32_text = segments["wide"]
        start = end - length(match)
        before = _slice_utf32(
            utf32_text, greatest(start - _CONTEXT_CHARS, lit(0)), start
        )
        context = concat_ws(
            " ", before, _slice_utf32(utf32_text, end, end + _CONTEXT_CHARS)
        )
        span = struct(
            lit(recognizer.kind).alias("kind"),
            start.alias("start"),
            end.alias("end"),
            _score_context(context, recognizer).alias("score"),
        )
        return when(recognizer.is_valid(match), span)

    def spans_from_segments(segments: Column) -> Column:
        lengths = transform(
            segments["matches"],
            lambda match, i: length(segments["gaps"][i]) + length(match),
        )
        ends = let(lengths, _running_sums)
        return transform(ends, lambda end, index: build_span(segments, end, index))

    def spans_from_matches(matches: Column) -> Column:
        segments = struct(
            matches.alias("matches"),
            split(text, recognizer.pattern).alias("gaps"),
            encode(text, "UTF-32").alias("wide"),
        )
        return when(size(matches) > 0, let(segments, spans_from_segments)).otherwise(
            array()
        )

    matches = regexp_extract_all(text, lit(recognizer.pattern), 0)
    threshold = 0.0 if recognizer.mandatory else min_score
    return F.filter(
        let(matches, spans_from_matches), lambda span: span["score"] >= threshold
    )


def _slice_utf32(utf32_text: Column, start: Column, end: Column) -> Column:
    """Slice UTF-32 text by code point. The fixed four-byte width avoids scanning the prefix."""
    sliced = substring(utf32_text, 4 * start + 1, 4 * (end - start))
    return decode(concat(lit(_UTF32_BYTE_ORDER_MARK), sliced), "UTF-32")


def _score_context(context: Column, recognizer: Recognizer) -> Column:
    def contains_any(words: Sequence[str]) -> Column:
        alternation = "|".join(rf"\Q{word}\E" for word in words) or "(?!)"
        return context.rlike(rf"(?iu)(?<!\p{{L}})(?:{alternation})(?!\p{{L}})").cast(
            "int"
        )

    evidence = contains_any(recognizer.context_words) - contains_any(_DOUBTING_WORDS)
    score = F.round(recognizer.score + _CONTEXT_WEIGHT * evidence, 6)
    return greatest(lit(0.0), least(lit(1.0), score))


def _running_sums(numbers: Column) -> Column:
    """Compute prefix sums in chunks of about sqrt(n), because each append copies the array."""
    chunk_size = floor(sqrt(size(numbers))).cast("int") + 1

    def append_sum(sums: Column, number: Column) -> Column:
        return array_append(sums, element_at(sums, -1) + number)

    def append_chunk(chunks: Column, offset: Column) -> Column:
        carry = F.slice(element_at(chunks, -1), -1, 1)
        sums = aggregate(F.slice(numbers, offset + 1, chunk_size), carry, append_sum)
        return array_append(chunks, F.slice(sums, 2, chunk_size))

    initial = array(array(lit(0))).cast("array<array<int>>")
    chunks = aggregate(
        sequence(lit(0), size(numbers), chunk_size), initial, append_chunk
    )
    return F.slice(flatten(chunks), 2, size(numbers))


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders, merging overlaps.

    Starts and ends are sorted independently, so unredacted text runs from an end to the next start.
    """

    def rebuild_text(parts: Column) -> Column:
        ends = parts["ends"]

        def redact_segment(span: Column, index: Column) -> Column:
            gap_start = coalesce(get(ends, index - 1), lit(0))
            placeholder = format_string("[%S]", span["kind"])
            replaced = concat(
                _slice_utf32(parts["wide"], gap_start, span["start"]), placeholder
            )
            return when(span["start"] >= gap_start, replaced)

        tail = substr(text, element_at(ends, -1) + 1)
        return concat_ws("", transform(parts["spans"], redact_segment), tail)

    def to_sort_key(span: Column) -> Column:
        return struct(*(span[name].alias(name) for name in ("start", "end", "kind")))

    parts = struct(
        encode(text, "UTF-32").alias("wide"),
        sort_array(transform(spans, to_sort_key)).alias("spans"),
        sort_array(spans["end"]).alias("ends"),
    )
    return let(parts, rebuild_text)
