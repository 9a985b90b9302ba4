"""Quote and escape identifiers and string literals for Spark SQL."""


def quoted(name: str) -> str:
    """Quote a column, table or namespace identifier, escaping embedded backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(text: str) -> str:
    """Return a SQL string literal, escaping backslashes and single quotes."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
