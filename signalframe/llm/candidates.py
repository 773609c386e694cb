"""Find candidate PII spans and extract format and context features for each.

Everything here is a Spark SQL expression. Regexes use possessive or bounded quantifiers, so each runs in
linear time and constant stack space on any input. Offsets are in code points, and end offsets are exclusive.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    flatten,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    right,
    sequence,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from signalframe.llm.columns import let, cumulative_scan

PII_KINDS = (
    "email",
    "ip",
    "card",
    "phone",
    "national_id",
    "iban",
    "secret",
    "address",
    "birth_date",
)

# Street address formats in English, French, Spanish and German.
HOUSE_NUMBER_PATTERN = r"[0-9](?<![\w.-][0-9])[0-9]{0,4}+[A-Za-z]?+"
STREET_NAME_PATTERN = (
    r"(?i:(?:de|del|des|du|la|las|los)\x20|[dl]['’]){0,2}\p{Lu}[\p{L}-]{1,30}+"
    r"(?:\x20\p{Lu}\p{Ll}[\p{L}-]{0,30}+)?"
)
ADDRESS_PATTERNS = (
    HOUSE_NUMBER_PATTERN
    + r"(?:\x20\p{Lu}[\p{L}'-]{0,30}+){1,3}\x20(?i:street|st|avenue|ave|road|rd|boulevard|lane)",
    HOUSE_NUMBER_PATTERN
    + r",?\x20(?iu:rue|avenue|boulevard|impasse|allée|chemin|quai)\x20"
    + STREET_NAME_PATTERN,
    r"(?=[ACP])(?i:avenida|calle|paseo|plaza)\x20"
    + STREET_NAME_PATTERN
    + r",?\x20"
    + HOUSE_NUMBER_PATTERN,
    r"\p{Lu}[\p{L}-]{1,30}?(?iu:straße|strasse|str\.|weg|allee|gasse)\x20"
    + HOUSE_NUMBER_PATTERN,
)

# Matches that pass validation are always treated as PII, regardless of the model's prediction.
STRICT_PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# High-recall patterns. Matches can overlap and include false positives such as dates, prices and checksums.
LOOSE_PATTERNS = {
    "email": (
        r"(?<![\p{L}\w.%+-])[\p{L}\w.%+-]++(?:@|\x20?[\[({](?i:at)[\])}]\x20?)[\p{L}\w-]++"
        r"(?:(?:\.|\x20?[\[({](?i:dot)[\])}]\x20?)[\p{L}\w-]++)*+"
    ),
    "ip": r"(?<![\w:])(?:[0-9a-fA-F]{0,4}+:){2,7}[0-9a-fA-F]{1,4}+(?![\w:])",
    "card": r"[0-9](?<!\w[0-9])[0-9]{3}(?:[\x20.-]?[0-9]){9,15}(?!\w)",
    "phone": r"[+(0-9](?<![\w+(].)(?:[\x20.()/-]{0,2}+[0-9]){6,15}(?!\w)",
    "national_id": r"[0-9](?<![\w-][0-9])[0-9]{2}[\x20-]?[0-9]{2}[\x20-]?[0-9]{4}(?![\w-])",
    "iban": r"[A-Z](?<!\w[A-Z])[A-Z][0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}(?:\x20?[0-9]{1,3})?(?!\w)",
    "secret": r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[\w+/-]{20,}+={0,2}",
    "address": rf"(?=[0-9\p{{Lu}}])(?<![\p{{L}}\w])(?:{'|'.join(ADDRESS_PATTERNS)})(?![\p{{L}}\w])",
    "birth_date": (
        r"(?=[0-9A-Z])(?<![\w./-])(?:(?:19|20)[0-9]{2}(?:[./-][0-9]{1,2}){2}"
        r"|(?:(?:[0-9]{1,2}[./-]){2}|[0-9]{1,2}\.?\x20(?i:de\x20)?\p{L}{3,10}+\x20(?i:de\x20)?"
        r"|[A-Z][A-Za-z]{2,8}+\x20[0-9]{1,2},\x20)(?:19|20)[0-9]{2})(?!\w)"
    ),
}
# Every match of any pattern contains at least one of these characters.
PREFILTER_PATTERN = r"[0-9@:\[({]"

CONTEXT_CHARS = 32
# Context keywords that typically precede PII, and those that precede non-PII numbers and codes.
PII_KEYWORDS = (
    "mail contact write phone tel telefon téléphone teléfono call mobile fax card karte carte tarjeta visa "
    "ssn social passport iban account konto token key secret password bearer ip host"
).split()
NON_PII_KEYWORDS = (
    "order invoice tracking isbn serial part item version build commit checksum sha256 md5 uuid total price "
    "date time timestamp population patent doi page install"
).split()
BIRTH_DATE_KEYWORDS = "born birth birthday dob geboren geburtsdatum né née naissance nacido nacida nacimiento".split()
OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"

# Model features: character class counts in the span, and regex matches on the span and its left and right context.
FEATURE_CHAR_CLASSES = (
    r"\s\S",
    "0-9",
    "a-z",
    "A-Z",
    "g-zG-Z",
    r"\x20",
    ".",
    r"\-",
    ":",
    "/",
    "(",
)
SPAN_PATTERNS = (
    r"^\+",
    "^0",
    "^[3-6]",
    "::",
    r"^(?:19|20)[0-9]{2}[^0-9]|[^0-9](?:19|20)[0-9]{2}$",
    r"^[0-9]{1,3}(?:[\x20.][0-9]{3})++$",
    r"[^0-9][0-9]{4}$",
    r"[.\])}]\x20?\p{L}{2,}+$",
    r"\.(?:png|jpg|gif|svg|js|css|html)$",
    # Access key prefixes used by well-known services.
    r"^(?:AKIA|AIza|(?i:gh[opsu]_|glpat-|sk_live_|xox[abp]-))",
)
LEFT_CONTEXT_PATTERNS = (
    rf"(?iu)(?<!\p{{L}})(?:{'|'.join(PII_KEYWORDS)})(?!\p{{L}})",
    rf"(?iu)(?<!\p{{L}})(?:{'|'.join(NON_PII_KEYWORDS)})(?!\p{{L}})",
    rf"(?iu)(?<!\p{{L}})(?:{'|'.join(BIRTH_DATE_KEYWORDS)})(?!\p{{L}})",
    r"""=\x20?["']?$""",
    r"(?<![$€£#])[$€£#]$",
)
RIGHT_CONTEXT_PATTERNS = (r"^\x20?(?:€|USD|EUR|km|kg|bytes|people)",)


def find_strict_spans(text: Column) -> Column:
    """Return the leftmost non-overlapping matches of each strict pattern that pass validation for their kind."""

    def is_valid(span: Column) -> Column:
        kind, value = span["kind"], span["value"]
        return (
            when(
                kind == "ip",
                value.rlike(rf"^{OCTET_PATTERN}(?:\.{OCTET_PATTERN}){{3}}$"),
            )
            .when(kind == "card", _is_card_number(value))
            .when(kind == "phone", _count_chars(value, "0-9").between(10, 15))
            .otherwise(True)
        )

    return F.filter(_find_matches(text, STRICT_PATTERNS), is_valid)


def find_candidate_spans(text: Column) -> Column:
    """Return loose pattern matches as structs of ``kind``, ``start``, ``end``, ``value``, ``before`` and ``after``."""
    return _find_matches(text, LOOSE_PATTERNS)


def features(span: Column) -> Column:
    """Build the numeric feature vector for a candidate span."""
    patterns_by_field = {
        "value": SPAN_PATTERNS,
        "before": LEFT_CONTEXT_PATTERNS,
        "after": RIGHT_CONTEXT_PATTERNS,
    }
    feature_columns = [
        *(span["kind"] == kind for kind in PII_KINDS),
        *(
            _count_chars(span["value"], char_class)
            for char_class in FEATURE_CHAR_CLASSES
        ),
        *(
            span[field].rlike(pattern)
            for field, patterns in patterns_by_field.items()
            for pattern in patterns
        ),
        _is_card_number(span["value"]),
    ]
    return array(*(column.cast("double") for column in feature_columns))


def _find_matches(text: Column, patterns: Mapping[str, str]) -> Column:
    """Find all regex matches with their offsets and context.

    Spark does not return match offsets, so they are computed as a cumulative sum of gap and match lengths.
    """

    def extract_matches(kind: str, pattern: str) -> Column:
        def with_gaps(values: Column) -> Column:
            gaps = when(size(values) > 0, split(text, pattern))
            return struct(
                lit(kind).alias("kind"), values.alias("values"), gaps.alias("gaps")
            )

        return let(regexp_extract_all(text, lit(pattern), 0), with_gaps)

    def build_spans(matches: Column) -> Column:
        values, gaps = matches["values"], matches["gaps"]
        offset_deltas = transform(
            values, lambda value, index: length(gaps[index]) + length(value)
        )
        return transform(
            cumulative_scan(offset_deltas, operator.add),
            lambda end, index: struct(
                matches["kind"].alias("kind"),
                (end - length(values[index])).alias("start"),
                end.alias("end"),
                values[index].alias("value"),
                right(gaps[index], lit(CONTEXT_CHARS)).alias("before"),
                left(gaps[index + 1], lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    return flatten(
        transform(
            array(*(extract_matches(*entry) for entry in patterns.items())), build_spans
        )
    )


def _count_chars(value: Column, char_class: str) -> Column:
    return length(regexp_replace(value, f"[^{char_class}]+", ""))


def _is_card_number(value: Column) -> Column:
    """Return true if the value has 14 to 19 digits and passes the Luhn check."""

    def validate_digits(digits: Column) -> Column:
        def add_luhn_digit(acc: Column, position: Column) -> Column:
            digit = substr(digits, -position, lit(1)).cast("int")
            return acc + when((position % 2 == 1) | (digit == 9), digit).otherwise(
                2 * digit % 9
            )

        checksum = aggregate(sequence(lit(1), length(digits)), lit(0), add_luhn_digit)
        return when(length(digits).between(14, 19), checksum % 10 == 0).otherwise(False)

    return let(regexp_replace(value, "[^0-9]+", ""), validate_digits)
