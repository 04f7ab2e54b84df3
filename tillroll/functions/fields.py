"""Strict parsing of text fields into keys, IDs and amounts. Invalid input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value markers that spreadsheets and DataFrame libraries write to CSV files.
NULL_MARKERS = (
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_HYPHEN_POSITIONS = (9, 14, 19, 24)
_UUID_DIGITS = r"[0-9a-fA-F]{4}(?:-?[0-9a-fA-F]{4}){7}"
_UUID_PATTERN = rf"\A(?:{_UUID_DIGITS}|\{{{_UUID_DIGITS}\}})\z"
_UUID_GROUPS = r"(.{8})(.{4})(.{4})(.{4})(.{12})"

_MANTISSA = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_PLAIN_NUMBER = rf"\A *+{_MANTISSA} *+\z"
_SCIENTIFIC_NUMBER = rf"\A *+{_MANTISSA}[eE][+-]?([0-9]++) *+\z"
_ZERO_MANTISSA = r"\A[ +.0-]*+[eE]"


def unless_missing(text: str) -> Column:
    """Return the text, or null if it is empty or exactly matches a null marker."""
    markers = ", ".join(f"'{marker}'" for marker in NULL_MARKERS)
    return F.expr(f"CASE WHEN {text} NOT IN ('', {markers}) THEN {text} END")


def key_bytes_sql(text: str) -> str:
    """Return SQL that converts a canonical UUID to 16 bytes, and any other input to null.

    Uses string functions because a regex would be several times slower.
    """
    hex_digits = f"replace({text}, '-')"
    has_hyphens = " AND ".join(
        f"substr(binary({text}), {position}, 1) = binary('-')"
        for position in _HYPHEN_POSITIONS
    )
    is_canonical = f"octet_length({text}) = 36 AND {has_hyphens} AND octet_length({hex_digits}) = 32 AND lower({text}) = {text}"
    return f"IF({is_canonical}, try_to_binary({hex_digits}, 'hex'), NULL)"


def parse_key(text: str) -> Column:
    """Normalize a UUID to lowercase 8-4-4-4-12 format, accepting any case and optional braces and hyphens."""
    return F.expr(f"""CASE
        WHEN {key_bytes_sql(text)} IS NOT NULL THEN {text}
        WHEN {text} RLIKE r'{_UUID_PATTERN}'
            THEN regexp_replace(translate({text}, 'ABCDEF{{}}-', 'abcdef'), r'{_UUID_GROUPS}', '$1-$2-$3-$4-$5')
        END""")


def parse_id(text: str) -> Column:
    """Parse and round a number, which must fit in a signed 32-bit integer. `12.0` and `1.2e1` both parse as 12."""
    return _parse_decimal(text, "DECIMAL(10,0)").try_cast("int").cast("bigint")


def parse_amount(text: str) -> Column:
    """Parse an amount and round it to cents. Its absolute value must be below 100,000,000."""
    return _parse_decimal(text, "DECIMAL(10,2)")


def _parse_decimal(text: str, sql_type: str) -> Column:
    """Parse text as a decimal, rounding the exact value once, half away from zero.

    Exponents far larger than the digit count are handled before the cast, which would try to expand them.
    """
    sanitized = f"""CASE
        WHEN {text} RLIKE r'{_PLAIN_NUMBER}' THEN {text}
        WHEN {text} NOT RLIKE r'{_SCIENTIFIC_NUMBER}' THEN NULL
        WHEN {text} RLIKE r'{_ZERO_MANTISSA}' THEN '0'
        WHEN double(regexp_extract({text}, r'{_SCIENTIFIC_NUMBER}')) <= length({text}) + 10 THEN {text}
        WHEN {text} RLIKE '[eE]-' THEN '0'
        END"""
    return F.expr(f"try_cast({sanitized} AS {sql_type})")
