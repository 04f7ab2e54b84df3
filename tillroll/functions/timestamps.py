"""Parsing of timestamp columns with mixed formats."""

import re
from collections import defaultdict

from pyspark.sql import Column
from pyspark.sql import functions as F

FIRST_YEAR, LAST_YEAR = 1678, 2261

MONTH_NAMES = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

# Supported date formats in priority order, so 03/04/2025 parses as March 4 and 13/04/2025 as April 13.
DATE_FORMATS = (
    "{yyyy}-{MM}-{dd}",
    "{yyyy}/{M}/{d}",
    "{M}/{d}/{yyyy}",
    "{d}/{M}/{yyyy}",
    "{yyyy}{MM}{dd}",
    "{MMM} {d}, {yyyy}",
)

_YEAR_RANGE_PREDICATE = f"BETWEEN '{FIRST_YEAR}' AND '{LAST_YEAR}'"
_TIME_PATTERN = (
    r"[ T](?<hour>[01]?\d|2[0-3]):(?<minute>[0-5]\d)(?::(?<second>[0-5]\d(?:\.\d{1,6})?))?"
    r"(?: (?<half>[AaPp])[Mm]|Z|(?<offsetHours>[+-]\d\d):(?<offsetMinutes>[0-5]\d))?"
)
_PLAIN_ISO_PATTERN = (
    r"\A\d{4}-\d\d-\d\d[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?\z"
)

# Regex replacements, applied in order, that normalize lowercase free-form text to numbers and three-letter months.
_NORMALIZATION_RULES = {
    r"\|": "?",
    r"[\s\h]+": " ",
    r"(\d{4}) ?[年년] ?(\d\d?) ?[月월] ?(\d\d?) ?[日일]": "$1-$2-$3 ",
    r"(?<!\d)(\d{8})[t ]?(\d\d)(\d\d)(\d\d)(?!\d)": "$1 $2:$3:$4",
    r"(?<!\d)(\d{8})[t ](\d\d)(\d\d)(?!\d)": "$1 $2:$3",
    r"\b(?:(?:mon|tues|wednes|thurs|fri|satur|sun)day|mon|tues?|wed|thu(?:rs?)?|fri|sat|sun|at|of|on|the)\b\.?": " ",
    r"(?<=\d)(?:(?:st|nd|rd|th)\b|t(?=\d))|(?<=\d{4}):": " ",
    r"(?<![a-z])(?=([a-z]{3}))"
    r"(?:january|february|march|april|june|july|august|sept(?:ember)?|october|november|december)(?![a-z])": "$1",
}
_LENIENT_TIME_PATTERN = (
    r"(?<![\d:])(?<hour>[01]?\d|2[0-3])"
    r"(?:[:h](?<minute>[0-5]\d)(?:[:m](?<second>[0-5]\d)(?:[.,](?<fraction>\d{1,6})\d*+)?s?|m\b)?(?![\d:])"
    r"|h\b|(?= ?[ap]\.?m\b))"
    r"(?: ?(?<half>[ap])\.?m\b\.?)?(?: ?(?:z|utc|gmt)\b)?"
    r"(?: ?(?<offsetHours>[+-]\d\d?)(?::?(?<offsetMinutes>[0-5]\d))?(?![\d:/.-]))?"
)
# As in `DATE_FORMATS`, ambiguous dates are parsed month-first. `_` matches any separator.
_LENIENT_DATE_FORMATS = (
    "{yyyy}{_}{M}{_}{d}",
    "{M}{_}{d}{_}{y}",
    "{d}{_}{M}{_}{y}",
    "{yyyy}{MM}{dd}",
    "{yyyy}{_}?{MMM}{_}?{d}",
    "{d}{_}?{MMM}{_}?{y}",
    "{MMM}{_}?{d}{_}{y}",
)
# Following POSIX, two-digit years at or above this value map to the 1900s.
_TWO_DIGIT_YEAR_PIVOT = 69


def parse_timestamp(text: str) -> Column:
    """Parse a string column as a timestamp, returning null if no supported format matches.

    A date in one of the `DATE_FORMATS` may be followed by a 24-hour or AM/PM time, which defaults to midnight.
    Values with `Z` or an offset are converted to UTC. Plain ISO strings, by far the most common case, are cast
    directly. Other strings go through a single regex pass that extracts their components in a fixed order.
    """
    pattern = rf"\A(?: *+(?:{_build_date_pattern(DATE_FORMATS)})(?:{_TIME_PATTERN})? *+\z|(?s:.*+))"
    template = "{year}|{month}|{day}|0{hour}|0{minute}|0{second}|{half}|{offsetHours}{offsetMinutes}"
    return F.expr(f"""CASE
        WHEN {text} RLIKE r'{_PLAIN_ISO_PATTERN}' AND left({text}, 4) {_YEAR_RANGE_PREDICATE} THEN try_cast({text} AS TIMESTAMP_NTZ)
        ELSE {_timestamp_from_parts_sql(_extract_groups_sql(text, pattern, template))}
        END""")


def infer_timestamp(text: str) -> Column:
    """Parse a free-form timestamp such as `14-Mar-25` or `Thursday, 15th of January 2026 at 3pm`, or return null.

    Year, month and day are all required, so the result never depends on the run date. The time may appear anywhere
    and is converted to UTC if followed by `Z`, `UTC`, `GMT` or an offset. Other time zone abbreviations are
    ambiguous and, like any unrecognized word, make the input invalid.
    """
    normalized = f"lower({text})"
    for pattern, replacement in _NORMALIZATION_RULES.items():
        normalized = f"regexp_replace({normalized}, r'{pattern}', '{replacement}')"
    time_parts = _extract_groups_sql(
        normalized,
        rf"(?s)\A(?:(?<rest1>.*?){_LENIENT_TIME_PATTERN})?(?<rest2>.*+)",
        "{rest}|0{hour}|0{minute}|0{second}.{fraction}|{half}|{offsetHours}|{offsetMinutes}",
        separator=" ",
    )
    date_parts = _extract_groups_sql(
        "clock[0]",
        rf"\A(?:[ ,]*+(?:{_build_date_pattern(_LENIENT_DATE_FORMATS)})[ ,.-]*+\z|(?s:.*+))",
        "{year}|{month}|{day}",
    )
    year = f"IF(length(day[0]) = 2, IF(day[0] < '{_TWO_DIGIT_YEAR_PIVOT}', '20', '19'), '') || day[0]"
    offset = "IF(clock[5] = '', '', clock[5] || lpad(clock[6], 2, '0'))"
    parts = f"array({year}, day[1], day[2], clock[1], clock[2], clock[3], clock[4], {offset})"
    bound_parts = _let_binding_sql(
        "clock", time_parts, _let_binding_sql("day", date_parts, parts)
    )
    return F.expr(
        f"CASE WHEN {text} IS NOT NULL THEN {_timestamp_from_parts_sql(bound_parts)} END"
    )


def _timestamp_from_parts_sql(parts: str) -> str:
    """Return SQL that builds a timestamp from its components, or null if they are invalid.

    `parts` evaluates to a string array of year, month, day, hour, minute, second, AM/PM marker and UTC offset.
    """
    year, month, day, hour, minute, second, am_pm, offset = (
        f"part[{i}]" for i in range(8)
    )
    month_number = f"IF(length({month}) = 3, string(find_in_set(lower({month}), '{','.join(MONTH_NAMES)}')), {month})"
    hour_of_day = f"""CASE
        WHEN {am_pm} = '' THEN int({hour})
        WHEN int({hour}) BETWEEN 1 AND 12 THEN int({hour}) % 12 + IF({am_pm} IN ('P', 'p'), 12, 0)
        END"""
    offset_hhmm = f"IF({offset} = '', 0, int({offset}))"
    timestamp = f"""CASE WHEN {year} {_YEAR_RANGE_PREDICATE} AND abs({offset_hhmm}) <= 1800 THEN
        try_cast(concat_ws('-', {year}, {month_number}, {day}) AS TIMESTAMP_NTZ)
        + make_dt_interval(0, {hour_of_day}, int({minute}), CAST({second} AS DECIMAL(8,6)))
        - make_dt_interval(0, int({offset_hhmm} DIV 100), {offset_hhmm} % 100)
        END"""
    return _let_binding_sql("part", parts, timestamp)


def _let_binding_sql(name: str, value: str, body: str) -> str:
    """Return SQL that evaluates `value` once and binds it to `name` in `body`.

    The lambda also makes Spark split the projection's generated code into small methods. Fused with the other field
    rules into one method, it would exceed the JVM's method size limit for JIT compilation.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def _extract_groups_sql(
    text: str, pattern: str, template: str, separator: str = ""
) -> str:
    """Return SQL that extracts named capture groups into an array arranged according to `template`.

    `pattern` must match any input in full. Unmatched groups are empty, so groups whose names differ only by a
    numeric suffix can be concatenated, joined by `separator`.
    """
    group_refs = defaultdict(list)
    for index, name in enumerate(re.findall(r"\(\?<([A-Za-z]+)", pattern), start=1):
        group_refs[name].append(f"${index}")
    replacement = template.format_map(
        {name: separator.join(refs) for name, refs in group_refs.items()}
    )
    return rf"split(regexp_replace({text}, r'{pattern}', '{replacement}'), r'\|')"


def _build_date_pattern(formats: tuple[str, ...]) -> str:
    return "|".join(
        template.format(
            yyyy=rf"(?<year{index}>\d{{4}})",
            y=rf"\x27?(?<year{index}>\d{{4}}|\d\d)",
            MM=rf"(?<month{index}>\d\d)",
            M=rf"(?<month{index}>0?[1-9]|1[0-2])",
            MMM=rf"(?<month{index}>(?i:{'|'.join(MONTH_NAMES)}))",
            dd=rf"(?<day{index}>\d\d)",
            d=rf"(?<day{index}>\d\d?)",
            _=r"(?:[ ,./-]++)",
        )
        for index, template in enumerate(formats)
    )
