"""SQL expressions that parse numbers from strings, returning null instead of raising errors."""

from tourcube.functions.quoting import sql_literal

_NUMBER_PATTERN = sql_literal(r"^ *[+-]?[0-9]+(?:\.[0-9]*)? *\z")


def parse_integer(text: str, data_type: str = "bigint") -> str:
    """Parse the integer part of a plain decimal string, e.g. -7 for ' -7.5'.

    Other formats ('..', '1e3', '1,5') and values that overflow `data_type` return null. The regex
    is checked first because a failed cast costs an exception per row.
    """
    integer_part = f"try_cast(substring_index({text}, '.', 1) AS {data_type})"
    return f"if({text} RLIKE {_NUMBER_PATTERN}, {integer_part}, NULL)"


def parse_observed_value(text: str) -> str:
    """Parse like `parse_integer`, but several times faster when nearly all values are digit-only.

    The cast accepts only digits between a leading and a trailing digit, so such values skip the regex.
    """
    starts_with_digit = f"{text} >= '0' AND {text} < ':'"
    ends_with_digit = f"contains('0123456789', substring({text}, -1, 1))"
    use_fast_path = (
        f"{starts_with_digit} AND NOT contains({text}, '.') AND {ends_with_digit}"
    )
    return f"if({use_fast_path}, try_cast({text} AS bigint), {parse_integer(text)})"
