"""Parse CSV text stored in a column.

Spark's CSV source applies one header to all files by position, and ``from_csv`` needs a fixed
schema. Each manifest has its own header with any number of columns, so regexes are used instead.
Every repeated group is possessive, which keeps matching linear and avoids stack overflows on long input.

The functions take and return SQL expressions, since they are mostly used inside SQL lambdas.
"""

from __future__ import annotations

from collections.abc import Sequence

from sheafwork.functions.text import sql_text

_BYTE_ORDER_MARK = sql_text("\N{BYTE ORDER MARK}")
_QUOTE = sql_text('"')

# A quote only opens a quoted field at the start of the field; elsewhere, as in `5" disk`, it is a literal.
_QUOTED_CONTENT = '(?:[^"]+|"")*+'
_RECORD = sql_text(rf'(?:[^"\r\n]+|(?:\A|(?<=[,\n]))"{_QUOTED_CONTENT}"?|"|\r(?!\n))++')
_FIELD = sql_text(f',((?:"{_QUOTED_CONTENT})?+[^,]*)')
_SYNTAX_QUOTES = sql_text(r'(?s)\A"|"("|.*)')
_UNCLOSED_QUOTE = sql_text(
    rf'\A(?:(?:"{_QUOTED_CONTENT}"|(?!"))[^,]*+,)*+"{_QUOTED_CONTENT}\z'
)


def split_records(text: str) -> str:
    """The records of a CSV file, still as text, without a byte-order mark or empty lines."""
    body = f"IF(startswith({text}, {_BYTE_ORDER_MARK}), substr({text}, 2), {text})"
    return f"regexp_extract_all({body}, {_RECORD}, 0)"


def split_header(record: str) -> str:
    """Split a header record into unquoted, non-null fields."""
    return f"transform({_split_raw_fields(record)}, field -> {_unquote('field')})"


def split_cells(record: str, null_tokens: Sequence[str]) -> str:
    """Split a record into unquoted fields, converting empty fields and null tokens (quoted or not) to null."""
    null_values = ["", *null_tokens]
    quoted_null_values = ['"' + token.replace('"', '""') + '"' for token in null_values]
    is_missing = (
        f"field IN ({', '.join(map(sql_text, null_values + quoted_null_values))})"
    )
    return f"transform({_split_raw_fields(record)}, field -> IF({is_missing}, NULL, {_unquote('field')}))"


def has_unclosed_quote(record: str) -> str:
    """Check whether a record ends inside a quoted field. This can only happen in a file's last record."""
    return f"regexp_like({record}, {_UNCLOSED_QUOTE})"


def _split_raw_fields(record: str) -> str:
    quote_aware_split = f"regexp_extract_all(',' || {record}, {_FIELD}, 1)"
    return (
        f"IF(contains({record}, {_QUOTE}), {quote_aware_split}, split({record}, ','))"
    )


def _unquote(field: str) -> str:
    """Strip the enclosing quotes and unescape doubled quotes."""
    return f"IF(startswith({field}, {_QUOTE}), regexp_replace({field}, {_SYNTAX_QUOTES}, '$1'), {field})"
