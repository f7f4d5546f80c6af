"""Schemaless parsing of CSV lines with any number of fields.

Spark's CSV reader pads or truncates lines to fit a schema, hiding malformed records that must be
reported. Here, the delimiter is a comma; a quoted field extends to its closing quote or the end of
the line; a doubled quote inside it is an escaped quote; and backslashes are literal.
"""

# Patterns for the contents of a quoted field, and for a whole field with its leading comma. The
# quantifiers are possessive so that very long fields match in linear time and constant stack space.
_QUOTED_TEXT = '(?:[^"]++|"")*+'
_FIELD = f',((?:"{_QUOTED_TEXT}"?)?[^,]*+)'


def _unquote(field: str) -> str:
    quoted_content = f"""regexp_extract({field}, '^"({_QUOTED_TEXT})', 1)"""
    suffix = f"""regexp_replace({field}, '^"{_QUOTED_TEXT}"?', '')"""
    return f"""if(startswith({field}, '"'), replace({quoted_content}, '""', '"') || {suffix}, {field})"""


def parse_csv_fields(line: str) -> str:
    """Return SQL that splits a CSV line into an array of strings. Empty fields become empty strings."""
    raw_fields = f"regexp_extract_all(',' || {line}, '{_FIELD}', 1)"
    unquoted_fields = f"transform({raw_fields}, field -> {_unquote('field')})"
    return f"""if(contains({line}, '"'), {unquoted_fields}, split({line}, ','))"""
