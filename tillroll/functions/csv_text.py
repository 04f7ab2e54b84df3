"""Strict CSV line parsing.

Spark's CSV reader binds columns by position, tolerates stray quotes and cannot distinguish a line with missing fields
from a malformed one. Upload validation depends on these checks, so lines are read as text and split here.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field is either fully quoted, with embedded quotes escaped as "", or contains no quotes. Possessive
# quantifiers keep matching linear and avoid stack overflows on very long lines.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_WELL_FORMED = rf"\A{_FIELD}(?:,{_FIELD})*+\z"


def is_blank(line: str) -> Column:
    return F.expr(f"ltrim({line}) = ''")


def split_fields(line: str) -> Column:
    """Split a line into fields, preserving quotes. Return null if it has a stray or unclosed quote."""
    return F.expr(f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN {line} RLIKE r'{_WELL_FORMED}' THEN regexp_extract_all({line} || ',', r'({_FIELD}),')
        END""")


def unquote_sql(field: str) -> str:
    """Return SQL that unquotes and unescapes a field from `split_fields`."""
    return f"""CASE
        WHEN startswith({field}, '"') THEN replace(substr({field}, 2, length({field}) - 2), '""', '"')
        ELSE {field}
        END"""
