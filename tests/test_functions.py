"""The rules for numbers, periods, names and CSV text. All texts are made up for the tests."""

import csv
import datetime
import io
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from tests.odd_tables import DIRTY_PERIODS, DIRTY_VALUES
from tests.support import session_settings
from tourcube.functions import csv_text, headers
from tourcube.functions.numbers import parse_observed_value, parse_integer
from tourcube.functions.periods import period_quarter, period_start, period_year
from tourcube.functions.quoting import sql_literal, quoted


def evaluate(spark, inputs, *expressions) -> dict:
    """Evaluate expressions on the `text` column and map each input string to its results."""
    columns = (F.expr(expr) if isinstance(expr, str) else expr for expr in expressions)
    df = spark.createDataFrame([(text,) for text in inputs], "text string")
    return {row[0]: tuple(row[1:]) for row in df.select("text", *columns).collect()}


def reference_parse_integer(text: str | None, bits: int) -> int | None:
    match = re.fullmatch(r" *([+-]?[0-9]+)(\.[0-9]*)? *", text or "")
    limit = 2 ** (bits - 1)
    return int(match[1]) if match and -limit <= int(match[1]) < limit else None


def reference_parse_period(code: str | None) -> tuple:
    year, quarter = (
        reference_parse_integer(part, 32)
        for part in [*(code or "").split("-Q"), None][:2]
    )
    is_quarterly = year in range(1000, 10000) and quarter in (1, 2, 3, 4)
    return (
        year,
        quarter,
        datetime.date(year, 3 * quarter - 2, 1) if is_quarterly else None,
    )


def test_decimals_are_truncated_and_invalid_values_are_null(spark):
    expected = {
        "12": 12,
        " 12 ": 12,
        "+12": 12,
        "0012": 12,
        "12.7": 12,
        "5.": 5,
        "-7.5": -7,
    }
    expected |= dict.fromkeys(["..", " ", ".5", "1e3", "1,5", "12 (p)", str(2**63)])
    expected |= {str(2**63 - 1): 2**63 - 1, f"{-(2**63)}.9": -(2**63)}
    result = evaluate(spark, expected, parse_observed_value("text"))
    assert result == {text: (value,) for text, value in expected.items()}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_number_parsers_match_reference_on_all_short_strings(spark, ansi):
    alphabet = "09+-. \te"
    short_strings = [
        "".join(chars)
        for length in range(5)
        for chars in itertools.product(alphabet, repeat=length)
    ]
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        result = evaluate(
            spark,
            short_strings + DIRTY_VALUES,
            parse_integer("text"),
            parse_observed_value("text"),
        )
    assert result == {text: (reference_parse_integer(text, 64),) * 2 for text in result}


def test_period_parsers_handle_quarterly_annual_and_invalid_codes(spark):
    expected = {
        "2019-Q3": (2019, 3, datetime.date(2019, 7, 1)),
        "2019-Q4 ": (2019, 4, datetime.date(2019, 10, 1)),
        "2019": (2019, None, None),
        "2019-Q0": (2019, 0, None),
        "2019-Q5": (2019, 5, None),
        "2019-M03": (None, None, None),
        "2019-q1": (None, None, None),
    }
    expressions = (period_year("text"), period_quarter("text"), period_start("text"))
    assert evaluate(spark, expected, *expressions) == expected


def test_period_parsers_match_reference_on_generated_codes(spark):
    years = [
        "2019",
        "0019",
        " 999",
        "+201",
        "1e30",
        "20.9",
        " 2019.5 ",
        "-2019",
        "20190",
        "201\t",
    ]
    separators = ["-Q", "-q", "Q", "--Q", "-Q-Q", ""]
    quarters = [
        "1",
        "4",
        "5",
        "0",
        "02",
        "+3",
        "2.9",
        " 1 ",
        "1-Q2",
        "1x",
        "1\n",
        "-1",
        "",
    ]
    codes = [
        "".join(parts) for parts in itertools.product(years, separators, quarters)
    ] + DIRTY_PERIODS
    expressions = (period_year("text"), period_quarter("text"), period_start("text"))
    assert evaluate(spark, codes, *expressions) == {
        code: reference_parse_period(code) for code in codes
    }


def test_header_normalization_matches_in_python_and_spark(spark):
    expected = {
        "TERRITORIO#en": "territorio",
        "TERRITORIO#es": None,
        "TERRITORIO#es ": "territorio#es",
        "ESTADO_OBSERVACION_CODE": None,
        "Estado_Observacion_Code": "estado_observacion_code",
        " New#en  Column ": "new__column",
    }
    assert {field: headers.cleaned_name(field) for field in expected} == expected
    result = evaluate(spark, expected, headers.cleaned_name_of(F.col("text")))
    assert result == {field: (name,) for field, name in expected.items()}


@pytest.mark.parametrize(
    "field", ["TERRITORIO#en", "SEXO#es", "EDAD_CODE", "OBS_VALUE"]
)
def test_header_and_table_column_names_round_trip(field):
    assert headers.header_spelling(headers.table_spelling(field)) == field


def test_sql_literals_and_identifiers_escape_special_characters(spark):
    text = 'it\'s a `\\` -- "test"'
    row = spark.range(1).selectExpr(f"{sql_literal(text)} AS {quoted(text)}").first()
    assert row.asDict() == {text: text}


def test_split_fields_round_trips_csv_writer_output(spark):
    rng = random.Random(1)
    field_values = [
        "",
        "a",
        " b ",
        ",",
        '"',
        '""',
        'x,"y"',
        "é",
        "\\",
        'long, "note" ' * 3000,
    ]
    expected = {}
    for _ in range(200):
        fields = rng.choices(field_values, k=rng.randint(2, 5))
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(fields)
        expected[buffer.getvalue()] = (fields, False)
    line = F.col("text")
    fields = F.transform(csv_text.split_fields(line), csv_text.unquote)
    assert evaluate(spark, expected, fields, csv_text.has_open_quote(line)) == expected


def test_header_line_strips_only_line_ending_and_leading_bom(spark):
    expected = {
        "a,b\r\n1,2": "a,b",
        "\ufeffa\ufeff\n": "a\ufeff",
        "a\r": "a\r",
        "\nb": "",
        "": "",
    }
    result = evaluate(spark, expected, csv_text.header_line(F.col("text")))
    assert result == {text: (line,) for text, line in expected.items()}
