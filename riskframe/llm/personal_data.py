"""Find and mask personal data, with built-in functions only and without a shuffle.

For each kind, a regular expression proposes spans, leftmost first and without overlap. A validator confirms or
drops each, and a dropped match is not tried again in parts. Words in the ``CONTEXT`` characters on either side, up
to the next proposal of the kind, then raise or lower its score. Kinds that their shape or checksum proves score
high enough to be reported whatever stands near them; those that look like any other number need a supporting word.

The patterns start only where a match can, and do not retry, so their time is linear in the text.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.names import quoted
from riskframe.llm.corpus import text_or_empty

CONTEXT_CHARS = 40
CONTEXT_BOOST = 0.3
CONTEXT_PENALTY = 0.2
SCORE_THRESHOLD = 0.5
# Words that suggest that a match is no one's own.
NEGATIVE_CONTEXT_WORDS = (
    "example",
    "sample",
    "test",
    "dummy",
    "version",
    "order",
    "invoice",
    "serial",
    "isbn",
)

_PII_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, score: double>>"
_SCAN_BLOCK_SIZE = 128
_TEXT_CHUNK_CHARS = 256


@dataclass(frozen=True)
class Recognizer:
    """``pattern`` is a Java regular expression. Texts in which ``clue`` is not found are not searched for it."""

    kind: str
    pattern: str
    score: float
    supporting_words: Sequence[str]
    confirm: Callable[[Column], Column] = lambda match: F.lit(True)
    clue: str = "[0-9]"


def passes_luhn(digits: Column) -> Column:
    """Whether the digit sum, with every second digit from the right doubled, is a multiple of ten."""
    values = F.transform(
        F.split(F.reverse(digits), ""),
        lambda digit, place: F.when(
            place % 2 == 1, F.translate(digit, "0123456789", "0246813579")
        ).otherwise(digit),
    )
    return (
        F.aggregate(
            values, F.lit(0), lambda total, value: total + value.try_cast("int")
        )
        % 10
        == 0
    )


def passes_mod_97(account: Column) -> Column:
    """Whether an IBAN, with its first four characters moved to the end and A-Z read as 10-35, leaves 1."""

    def step(rest: Column, character: Column) -> Column:
        code = F.ascii(character)
        return (
            F.when(code <= ord("9"), rest * 10 + code - ord("0")).otherwise(
                rest * 100 + code - ord("A") + 10
            )
            % 97
        )

    moved = F.concat(F.substr(account, F.lit(5)), F.left(account, F.lit(4)))
    return F.aggregate(F.split(moved, ""), F.lit(0), step) == 1


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_ip_address(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda part: part.rlike("^0*+(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9]?)$"),
    )


def _is_card_number(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(13, 19) & passes_luhn(
        _extract_digits(match)
    )


def _is_phone_number(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


def _is_iban(match: Column) -> Column:
    account = F.replace(match, F.lit(" "))
    return F.length(account).between(15, 34) & passes_mod_97(account)


def _is_social_security_number(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|0000$")


_PHONE_CONTEXT_WORDS = ("phone", "telephone", "tel", "mobile", "cell", "fax", "call")

RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        ("email", "mail", "contact", "write"),
        clue="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        0.7,
        ("ip", "address", "host"),
        _is_ip_address,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        0.8,
        ("card", "credit", "debit", "visa", "mastercard"),
        _is_card_number,
    ),
    Recognizer(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", 0.7, _PHONE_CONTEXT_WORDS, _is_phone_number
    ),
    Recognizer(
        "iban",
        r"[A-Z](?<!\w\w)[A-Z][0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z]{0,2}[0-9][A-Z0-9]{0,2})?)\b",
        0.8,
        ("iban", "account", "bank", "transfer"),
        _is_iban,
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![0-9-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        0.3,
        ("ssn", "social security", "taxpayer"),
        _is_social_security_number,
    ),
    Recognizer(
        "local_phone",
        r"(?=[0-9(])(?<![0-9+][ .-]?)(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![.-]?[0-9])",
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
)


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = SCORE_THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Add ``pii_spans``: ``kind``, ``start``, ``end`` and ``score`` of all that score ``threshold`` or more.

    Spans come by kind, in the order of the recognizers, and then by start. They count code points from 0 and
    exclude their ends; those of different kinds may overlap. A null or empty text has none. Every row is searched
    alone and in its whole text.
    """
    return docs.withColumn(
        "pii_spans", _find_all_spans(text_or_empty(text_column), recognizers, threshold)
    )


def mask_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = SCORE_THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Replace each span by ``<KIND>``. Overlapping spans become one, named after the first. Null stays null."""
    text = F.col(quoted(text_column)).cast("string")
    spans = _find_all_spans(text_or_empty(text_column), recognizers, threshold)
    by_start = F.array_sort(spans, lambda left, right: left["start"] - right["start"])
    masked = _let(
        by_start,
        lambda found: F.when(F.size(found) > 0, _mask_spans(text, found)).otherwise(
            text
        ),
    )
    return docs.withColumn(text_column, masked)


def _mask_spans(text: Column, spans: Column) -> Column:
    """Join the stretches between the spans with their marks, in time linear in the text.

    Finding a code point takes a walk from the start of its string, so stretches are cut from short pieces.
    """

    def joined(pieces: Column, covered: Column) -> Column:
        def stretch(start: Column, end: Column) -> Column:
            first = F.floor(start / _TEXT_CHUNK_CHARS)
            last = F.floor(end / _TEXT_CHUNK_CHARS)
            around = F.array_join(
                F.slice(
                    pieces, (first + 1).cast("int"), (last - first + 1).cast("int")
                ),
                "",
            )
            return F.substr(around, start % _TEXT_CHUNK_CHARS + 1, end - start)

        def marked(span: Column, place: Column) -> Column:
            upto = F.coalesce(F.get(covered, place - 1), F.lit(0))
            mark = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
            return F.when(
                span["start"] >= upto, F.concat(stretch(upto, span["start"]), mark)
            )

        return F.concat(
            F.array_join(F.transform(spans, marked), ""),
            F.substr(text, F.element_at(covered, -1) + 1),
        )

    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_TEXT_CHUNK_CHARS}}}"), 0)
    covered = _let(spans["end"], lambda ends: _prefix_scan(ends, F.greatest))
    return _let(
        pieces, lambda own_pieces: _let(covered, lambda ends: joined(own_pieces, ends))
    )


def _find_all_spans(
    text: Column, recognizers: Sequence[Recognizer], threshold: float
) -> Column:
    clues = list(dict.fromkeys(recognizer.clue for recognizer in recognizers))
    none = F.array().cast(_PII_SPANS_TYPE)

    def search(has_clue: Column) -> Column:
        found = (
            F.when(has_clue[clues.index(own.clue)], _find_recognizer_spans(text, own))
            for own in recognizers
        )
        return F.concat(none, *(F.coalesce(spans, none) for spans in found))

    spans = _let(F.array(*map(text.rlike, clues)), search)
    return F.filter(spans, lambda span: span["score"] >= threshold)


def _find_recognizer_spans(text: Column, recognizer: Recognizer) -> Column:
    """A span for each confirmed match and null for each other; null if none is confirmed.

    Matches and the gaps between them alternate, so a match ends at the summed lengths of all up to it.
    """

    def located(matches: Column, gaps: Column) -> Column:
        def span(end: Column, place: Column) -> Column:
            near = F.concat_ws(
                "\n",
                F.right(gaps[place], F.lit(CONTEXT_CHARS)),
                F.left(gaps[place + 1], F.lit(CONTEXT_CHARS)),
            )
            fields = F.struct(
                F.lit(recognizer.kind).alias("kind"),
                (end - F.length(matches[place])).alias("start"),
                end.alias("end"),
                _score_match(near, recognizer).alias("score"),
            )
            return F.when(recognizer.confirm(matches[place]), fields)

        steps = F.transform(
            matches, lambda match, place: F.length(gaps[place]) + F.length(match)
        )
        return F.transform(
            _let(steps, lambda lengths: _prefix_scan(lengths, add)), span
        )

    def confirmed(matches: Column) -> Column:
        spans = _let(
            F.split(text, recognizer.pattern), lambda gaps: located(matches, gaps)
        )
        return F.when(F.exists(matches, recognizer.confirm), spans)

    return _let(F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), confirmed)


def _score_match(near: Column, recognizer: Recognizer) -> Column:
    def has_any(words: Sequence[str]) -> Column:
        choices = "|".join(rf"\Q{word}\E" for word in words)
        return (
            near.rlike(rf"(?i)\b(?:{choices})\b").cast("double")
            if words
            else F.lit(0.0)
        )

    score = (
        recognizer.score
        + CONTEXT_BOOST * has_any(recognizer.supporting_words)
        - CONTEXT_PENALTY * has_any(NEGATIVE_CONTEXT_WORDS)
    )
    return F.round(F.least(F.greatest(score, F.lit(0.0)), F.lit(1.0)), 6)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running sums or maxima, within blocks and then across them: appending to one long array would copy it."""

    def scan(numbers: Column, start: Column) -> Column:
        def step(done: Column, number: Column) -> Column:
            return F.array_append(done, combine(F.element_at(done, -1), number))

        return F.aggregate(numbers, F.array(start).cast("array<int>"), step)

    def scanned(blocks: Column) -> Column:
        totals = F.transform(
            blocks,
            lambda block: F.aggregate(block, F.lit(0), lambda a, b: combine(a, b)),
        )
        starts = F.slice(scan(totals, F.lit(0)), 1, F.size(blocks))
        return F.flatten(
            F.zip_with(
                blocks,
                starts,
                lambda block, start: F.slice(scan(block, start), 2, _SCAN_BLOCK_SIZE),
            )
        )

    firsts = F.sequence(F.lit(1), F.size(values), F.lit(_SCAN_BLOCK_SIZE))
    return _let(
        F.transform(firsts, lambda first: F.slice(values, first, _SCAN_BLOCK_SIZE)),
        scanned,
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often loops in the body use it."""
    return F.transform(F.array(value), body)[0]
