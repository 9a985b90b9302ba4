"""SQL expressions that parse period codes: '2019-Q3' for a quarter and '2019' for a year."""

from collections.abc import Iterable

from tourcube.functions.numbers import parse_integer
from tourcube.functions.quoting import sql_literal

QUARTER_SEPARATOR = "-Q"
QUARTERS = (1, 2, 3, 4)

_SEPARATOR_LITERAL = sql_literal(QUARTER_SEPARATOR)
_ANNUAL_PATTERN = sql_literal(r"^ *[0-9]{4} *\z")
# A four-digit year and a quarter from 1 to 4, each with any padding that `parse_integer` accepts.
_PADDED_NUMBER_TEMPLATE = r" *\+?0*({})(?:\.[0-9]*)? *"
_QUARTERLY_PATTERN = sql_literal(
    rf"^{_PADDED_NUMBER_TEMPLATE.format('[1-9][0-9]{3}')}-Q{_PADDED_NUMBER_TEMPLATE.format('[1-4]')}(?:-Q|\z)"
)


def period_year(code: str) -> str:
    """Parse the year before the quarter separator. Monthly codes such as '2019-M03' return null."""
    return parse_integer(f"substring_index({code}, {_SEPARATOR_LITERAL}, 1)", "int")


def period_quarter(code: str) -> str:
    """Parse the number after the first quarter separator, without checking that it is 1 to 4."""
    quarter_part = f"substring_index(substring_index({code}, {_SEPARATOR_LITERAL}, 2), {_SEPARATOR_LITERAL}, -1)"
    return f"if(contains({code}, {_SEPARATOR_LITERAL}), {parse_integer(quarter_part, 'int')}, NULL)"


def year_pushdown_filter(code: str, years: Iterable[int]) -> str:
    """Build a pushdown predicate that matches at least every quarterly code in the given years."""
    return " OR ".join(f"contains({code}, '{year:d}')" for year in years) or "false"


def is_annual(code: str) -> str:
    """Check whether the code consists only of a four-digit year."""
    return f"{code} RLIKE {_ANNUAL_PATTERN}"


def quarter_start_month(quarter: str) -> str:
    """Return the first month of a quarter, or null if the quarter is invalid."""
    return f"if({quarter} IN {QUARTERS}, {quarter} * 3 - 2, NULL)"


def period_start(code: str) -> str:
    """Return the quarter's start date, or null unless the code is a quarter of a four-digit year.

    This caps cardinality at 36,000 period dates, regardless of data quality or volume. Codes in the
    standard format are parsed by position, and only the few others fall back to a regex.
    """
    year = f"try_cast(substring({code}, 1, 4) AS int)"
    month_branches = " ".join(
        f"WHEN endswith({code}, '{QUARTER_SEPARATOR}{quarter}') THEN {quarter_start_month(str(quarter))}"
        for quarter in QUARTERS
    )
    regex_year, regex_quarter = (
        f"int(regexp_extract({code}, {_QUARTERLY_PATTERN}, {group}))"
        for group in (1, 2)
    )
    return f"""CASE
        WHEN octet_length({code}) = length('2019-Q3') AND {year} >= 1000
            THEN make_date({year}, CASE {month_branches} END, 1)
        WHEN contains({code}, {_SEPARATOR_LITERAL}) AND {code} RLIKE {_QUARTERLY_PATTERN}
            THEN make_date({regex_year}, {regex_quarter} * 3 - 2, 1)
    END"""
