"""PII detection and redaction using only native Spark expressions.

A regular expression finds candidate spans, a validator such as a checksum confirms them, and
context keywords raise or lower their score. Each row is processed independently, in time nearly
linear in its text length, so there is no shuffle or key skew. Offsets are zero-based code point
positions, and a span's end is exclusive.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.llm.columns import let, prefix_scan

DEFAULT_THRESHOLD = 0.5
CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.3
_SPANS_SCHEMA = "array<struct<kind:string,start:int,end:int,score:double>>"


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    Leftmost matches of ``pattern`` that pass ``is_valid`` get the base ``score``. A nearby keyword
    from ``hints`` raises the score and one from ``doubts`` lowers it. ``trigger`` is a cheap regex
    prefilter: texts that do not match it are skipped.
    """

    kind: str
    pattern: str
    score: float
    is_valid: Callable[[Column], Column] | None = None
    hints: tuple[str, ...] = ()
    doubts: tuple[str, ...] = ()
    trigger: str = "[0-9]"


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _fold_characters(
    text: Column, step: Callable[[Column, Column, Column], Column]
) -> Column:
    """Fold ``step(acc, value, position)`` over base-36 characters (A is 10), from position 1."""
    return F.aggregate(
        F.sequence(F.lit(1), F.length(text)),
        F.lit(0),
        lambda acc, pos: step(
            acc, F.conv(F.substring(text, pos, 1), 36, 10).cast("int"), pos
        ),
    )


def is_card_number(match: Column) -> Column:
    """Check whether the match has 13 to 19 digits that pass the Luhn check."""

    def luhn_step(acc: Column, digit: Column, position: Column) -> Column:
        doubled = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return acc + F.when(position % 2 == 0, doubled).otherwise(digit)

    return let(
        F.reverse(_extract_digits(match)),
        lambda digits: F.length(digits).between(13, 19)
        & (_fold_characters(digits, luhn_step) % 10 == 0),
    )


def is_iban(match: Column) -> Column:
    """Check whether the match has a valid IBAN length and ISO 13616 mod-97 checksum."""

    def mod97_step(remainder: Column, value: Column, _: Column) -> Column:
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.regexp_replace(F.replace(match, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    return let(
        rotated,
        lambda text: F.length(text).between(15, 34)
        & (_fold_characters(text, mod97_step) == 1),
    )


def is_thai_citizen_id(match: Column) -> Column:
    """Check whether the 13th digit is the mod-11 check digit of the first 12."""

    def has_valid_check_digit(digits: Column) -> Column:
        weighted_sum = _fold_characters(
            F.substring(digits, 1, 12),
            lambda acc, digit, position: acc + digit * (14 - position),
        )
        return (11 - weighted_sum % 11) % 10 == F.substring(digits, 13, 1).try_cast(
            "int"
        )

    return let(_extract_digits(match), has_valid_check_digit)


def _is_ip_address(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: octet.rlike("^0*+(?:1?[0-9]{0,2}|2[0-4][0-9]|25[0-5])$"),
    )


def _is_phone_number(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


def _with_word_boundaries(pattern: str) -> str:
    return rf"(?<![0-9A-Za-z])(?:{pattern})(?![0-9A-Za-z])"


# Context keywords that make a nearby number more or less likely to be PII.
_CARD_KEYWORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "carte",
    "tarjeta",
    "karte",
)
_PHONE_KEYWORDS = (
    "phone",
    "telephone",
    "tel",
    "mobile",
    "call",
    "fax",
    "telefon",
    "teléfono",
)
_ITEM_KEYWORDS = ("order", "invoice", "serial", "isbn", "sku", "tracking", "ticket")

# The possessive quantifiers and lookbehinds do not change what these four patterns match. They
# keep matching linear and prevent stack overflows on long runs of letters or digits.
CORE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        hints=("email", "mail", "contact"),
        trigger="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.85,
        _is_ip_address,
        hints=("ip", "address", "host", "client"),
        doubts=("version", "release", "section"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        0.85,
        is_card_number,
        _CARD_KEYWORDS,
        _ITEM_KEYWORDS,
    ),
    Recognizer(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", 0.85, _is_phone_number, _PHONE_KEYWORDS
    ),
)
# The fixed-format patterns also detect card and phone numbers adjacent to another number.
EXTENDED_RECOGNIZERS = (
    Recognizer(
        "card_layout",
        _with_word_boundaries(
            r"[2-6][0-9]{12,18}|[2-6][0-9]{3}(?:[ -][0-9]{4}){3}|3[0-9]{3}[ -][0-9]{6}[ -][0-9]{5}"
        ),
        0.7,
        is_card_number,
        _CARD_KEYWORDS,
        _ITEM_KEYWORDS,
    ),
    Recognizer(
        "phone_layout",
        _with_word_boundaries(
            r"(?:(?:\+[0-9]{1,3} ?)?\([0-9]{3}\) ?|\+[0-9]{1,3}[ .-][0-9]{3}[ .-])"
            r"[0-9]{3}[ .-][0-9]{4}"
        ),
        0.7,
        hints=_PHONE_KEYWORDS,
        doubts=_ITEM_KEYWORDS,
    ),
    Recognizer(
        "local_phone",
        _with_word_boundaries(r"[0-9]{2,4}[ .-]?[0-9]{3,4}[ .-]?[0-9]{4}"),
        0.3,
        hints=_PHONE_KEYWORDS,
        doubts=_ITEM_KEYWORDS,
    ),
    Recognizer(
        "iban",
        _with_word_boundaries(
            r"[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7} [A-Z0-9]{1,4})"
        ),
        0.85,
        is_iban,
        hints=("iban", "account", "bank", "konto", "compte", "cuenta"),
    ),
    Recognizer(
        "thai_id",
        _with_word_boundaries(
            r"[1-8][ -]?[0-9]{4}[ -]?[0-9]{5}[ -]?[0-9]{2}[ -]?[0-9]"
        ),
        0.4,
        is_thai_citizen_id,
        hints=("id", "citizen", "national", "identity", "บัตรประชาชน"),
        doubts=_ITEM_KEYWORDS,
    ),
    Recognizer(
        "ssn",
        _with_word_boundaries(r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}"),
        0.55,
        hints=("ssn", "social security"),
        doubts=_ITEM_KEYWORDS,
    ),
)


def find_spans(
    text: Column,
    extended: Sequence[Recognizer] = EXTENDED_RECOGNIZERS,
    threshold: float = DEFAULT_THRESHOLD,
) -> Column:
    """Return PII spans (``kind``, ``start``, ``end``, ``score``), ordered by recognizer and start.

    Valid matches from the core recognizers always meet the default threshold and may overlap.
    Spans from the ``extended`` recognizers are kept only if no other span contains them. Null
    text yields no spans.
    """
    recognizers = [*CORE_RECOGNIZERS, *extended]
    triggers = sorted({recognizer.trigger for recognizer in recognizers})

    def run_recognizers(trigger_hits: Column) -> Column:
        span_arrays = [
            F.when(
                trigger_hits[triggers.index(recognizer.trigger)],
                _find_candidate_spans(text, recognizer),
            )
            for recognizer in recognizers
        ]
        return F.flatten(F.array_compact(F.array(*span_arrays)))

    candidates = let(
        F.array(*(text.rlike(trigger) for trigger in triggers)), run_recognizers
    )
    accepted = F.filter(candidates, lambda span: span["score"] >= threshold)
    return let(accepted, _drop_covered_spans).cast(_SPANS_SCHEMA)


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with ``[KIND]``. Overlapping spans are merged and use the first's kind."""

    def replace_spans(
        sorted_spans: Column, max_ends: Column, utf32_bytes: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # Prepend a space so the decoder does not treat a leading U+FEFF as a byte-order mark.
            chunk = F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return F.substr(
                F.decode(F.concat(F.lit(b"\0\0\0 "), chunk), "UTF-32"), F.lit(2)
            )

        def build_segment(span: Column, index: Column) -> Column:
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            prefix = slice_text(max_ends[index], span["start"])
            return F.when(
                span["start"] >= max_ends[index], F.concat(prefix, placeholder)
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat(
            F.array_join(F.transform(sorted_spans, build_segment), ""), suffix
        )

    # UTF-32 allows constant-time indexing, whereas a string must be scanned from the start.
    encoded = F.encode(F.make_valid_utf8(text), "UTF-32")
    redacted = _sweep_spans(
        spans, lambda *args: let(encoded, lambda data: replace_spans(*args, data))
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)


def with_spans(docs: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Add a ``spans`` column for ``text``. All rows, even duplicates, are handled independently."""
    return docs.withColumn("spans", find_spans(F.col("text"), threshold=threshold))


def redact_documents(
    docs: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    length_column: str | None = None,
) -> DataFrame:
    """Redact PII in the ``text`` column and update ``length_column`` if it exists.

    Rows without PII, including those with null text, are returned unchanged.
    """
    text, redacted = F.col("text"), F.col("redacted")
    redacted_expr = let(
        find_spans(text, threshold=threshold),
        lambda spans: F.when(F.size(spans) > 0, redact(text, spans)),
    )
    updated_row = F.col("row").withField("text", redacted)
    if length_column in docs.columns:
        length = F.length(redacted).cast(docs.schema[length_column].dataType)
        updated_row = updated_row.withField(length_column, length)
    return (
        docs.select(F.struct("*").alias("row"), redacted_expr.alias("redacted"))
        .select(
            F.when(redacted.isNotNull(), updated_row)
            .otherwise(F.col("row"))
            .alias("row")
        )
        .select("row.*")
    )


def _find_candidate_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return one recognizer's valid matches. Offsets are prefix sums of gap and match lengths."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            match = matches[index]
            n_chars = F.lit(CONTEXT_CHARS)
            context = F.concat_ws(
                " ", F.right(gaps[index], n_chars), F.left(gaps[index + 1], n_chars)
            )
            span = F.struct(
                F.lit(recognizer.kind).alias("kind"),
                (end - F.length(match)).alias("start"),
                end.alias("end"),
                _score_match(recognizer, context).alias("score"),
            )
            return (
                F.when(recognizer.is_valid(match), span)
                if recognizer.is_valid
                else span
            )

        strides = F.transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )
        return F.array_compact(
            F.transform(prefix_scan(strides, lambda x, y: x + y), build_span)
        )

    return let(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0),
        lambda matches: F.when(
            F.size(matches) > 0,
            let(
                F.split(text, recognizer.pattern),
                lambda gaps: build_spans(matches, gaps),
            ),
        ),
    )


def _score_match(recognizer: Recognizer, context: Column) -> Column:
    score = F.lit(recognizer.score)
    for keywords, weight in (
        (recognizer.hints, CONTEXT_WEIGHT),
        (recognizer.doubts, -CONTEXT_WEIGHT),
    ):
        if keywords:
            alternation = "|".join(rf"\Q{keyword}\E" for keyword in keywords)
            has_keyword = context.rlike(
                rf"(?iu)(?<!\p{{IsLatin}})(?:{alternation})(?!\p{{IsLatin}})"
            )
            score += F.when(has_keyword, weight).otherwise(0.0)
    return F.round(F.least(score, F.lit(1.0)), 6)


def _sweep_spans(spans: Column, func: Callable[[Column, Column], Column]) -> Column:
    """Call ``func(sorted_spans, max_ends)`` with the spans sorted by start, longest first.

    Each span carries its original ``index``. ``max_ends[i]`` is the maximum end offset of the
    spans before span ``i``, and an extra final element holds the maximum over all spans.
    """
    sortable_spans = F.transform(
        spans,
        lambda span, index: F.struct(
            span["start"].alias("start"),
            (-span["end"]).alias("longest_first"),
            index.alias("index"),
            span["end"].alias("end"),
            span["kind"].alias("kind"),
        ),
    )

    def apply_with_max_ends(sorted_spans: Column) -> Column:
        running_max = prefix_scan(
            F.array_prepend(sorted_spans["end"], 0), lambda x, y: F.greatest(x, y)
        )
        return let(running_max, lambda max_ends: func(sorted_spans, max_ends))

    return let(F.sort_array(sortable_spans), apply_with_max_ends)


def _drop_covered_spans(spans: Column) -> Column:
    core_kinds = [recognizer.kind for recognizer in CORE_RECOGNIZERS]

    def get_retained_indexes(sorted_spans: Column, max_ends: Column) -> Column:
        return F.transform(
            sorted_spans,
            lambda span, index: F.when(
                span["kind"].isin(core_kinds) | (span["end"] > max_ends[index]),
                span["index"],
            ),
        )

    indexes = F.sort_array(F.array_compact(_sweep_spans(spans, get_retained_indexes)))
    return F.transform(indexes, lambda index: spans[index])
