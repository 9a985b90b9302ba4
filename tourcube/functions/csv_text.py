"""Parse CSV text stored in a column, with one record per line and RFC 4180 quoting.

The patterns use possessive quantifiers, so long fields add no backtracking cost or stack depth.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_LINE_END = r"\r?\n"
_QUOTED = r'"[^"]*+(?:"|\z)'
_FIELD_AFTER_COMMA = rf',((?:{_QUOTED}|[^",]++)*+)'


def lines(text: Column) -> Column:
    """Split text into lines, dropping the LF or CRLF endings."""
    return F.split(text, _LINE_END)


def first_line(text: Column) -> Column:
    """Return the first line without scanning the rest of the text."""
    before_newline = F.substring_index(text, "\n", 1)
    return F.when(
        text.contains("\n"), F.regexp_replace(before_newline, r"\r\z", "")
    ).otherwise(text)


def header_line(text: Column) -> Column:
    """Return the first line with any byte order mark (BOM) removed."""
    return F.regexp_replace(first_line(text), r"\A\x{FEFF}", "")


def has_open_quote(line: Column) -> Column:
    """Check whether the line has an unclosed quote."""
    return (F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))) % 2 == 1


def split_fields(line: Column) -> Column:
    """Split a line on unquoted commas, preserving the quotes in each field."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_AFTER_COMMA), 1
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    inner_text = field.substr(F.lit(2), F.length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return F.when(is_quoted, F.replace(inner_text, F.lit('""'), F.lit('"'))).otherwise(
        field
    )
