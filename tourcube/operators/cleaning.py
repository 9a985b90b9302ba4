"""Convert bilingual, all-string observations into typed, English-only records.

All transformations are row-wise, require no shuffle, and support batch and streaming DataFrames.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tourcube.functions import headers
from tourcube.functions.numbers import parse_observed_value
from tourcube.functions.periods import period_quarter, period_start, period_year
from tourcube.functions.quoting import quoted

# Filter predicates for rows whose value and period have been parsed.
HAS_VALID_VALUE = "obs_value IS NOT NULL"
IS_QUARTERLY = "period_date IS NOT NULL"


def clean(source_df: DataFrame) -> DataFrame:
    """Apply all cleaning rules to data with source column names. Unknown columns pass through."""
    return clean_rows(normalize_columns(source_df))


def normalize_columns(source_df: DataFrame) -> DataFrame:
    """Drop the Spanish label and metadata columns and normalize the remaining column names."""
    return rename_columns(source_df, headers.cleaned_name)


def normalize_raw_columns(raw_df: DataFrame) -> DataFrame:
    """Apply the `normalize_columns` rules to a raw table with names like `territorio_en`."""
    return rename_columns(
        raw_df, lambda name: headers.cleaned_name(headers.header_spelling(name))
    )


def clean_rows(normalized_df: DataFrame) -> DataFrame:
    """Drop rows without a value, convert empty strings to null, and parse value and period."""
    return parse_value_and_period(
        empty_strings_to_null(drop_empty_values(normalized_df))
    )


def drop_spanish_labels(source_df: DataFrame) -> DataFrame:
    """Drop the Spanish version of each label column."""
    return rename_columns(
        source_df, lambda name: None if name.endswith(headers.SPANISH_TAG) else name
    )


def drop_metadata(source_df: DataFrame) -> DataFrame:
    """Drop the status, confidentiality and note columns, if present."""
    return rename_columns(
        source_df, lambda name: None if name in headers.METADATA_FIELDS else name
    )


def rename_columns(df: DataFrame, rename_fn: Callable[[str], str | None]) -> DataFrame:
    """Apply `rename_fn` to every column name, dropping columns for which it returns None.

    Raises ValueError if two columns would get the same name.
    """
    mapping = {old: new for old in df.columns if (new := rename_fn(old)) is not None}
    headers.validate_unique_names(list(mapping), list(mapping.values()))
    return df.selectExpr(
        *(f"{quoted(old)} AS {quoted(new)}" for old, new in mapping.items())
    )


def empty_strings_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null, as when reading CSV. Whitespace-only strings are kept."""

    def null_if_empty(name: str) -> str:
        return f"if({name} = '', NULL, {name}) AS {name}"

    return df.selectExpr(
        *(
            null_if_empty(quoted(name)) if dtype == "string" else quoted(name)
            for name, dtype in df.dtypes
        )
    )


def drop_empty_values(df: DataFrame) -> DataFrame:
    """Drop rows with a null or empty `obs_value`. Unparseable values are kept."""
    return df.filter("obs_value <> ''")


def parse_value_and_period(df: DataFrame) -> DataFrame:
    """Parse `obs_value` as a number; derive `year`, `quarter` and `period_date` from the period."""
    period_col = "time_period_code"
    parsed_df = evaluate_once(
        df,
        obs_value=F.expr(parse_observed_value("obs_value")),
        period_date=F.expr(period_start(period_col)),
    )
    derived = {
        "year": f"coalesce(year(period_date), {period_year(period_col)})",
        "quarter": f"coalesce(quarter(period_date), {period_quarter(period_col)})",
        "period_date": "period_date",
    }
    return parsed_df.selectExpr(
        *(quoted(name) for name in df.columns if name not in derived),
        *(f"{expression} AS {name}" for name, expression in derived.items()),
    )


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns, evaluating each expensive expression only once per row.

    Spark inlines a projected expression into every downstream filter on it, which repeats string
    parsing several times per row. Generator output is not inlined.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    replaced = [df[name] for name in columns if name in df.columns]
    return df.select("*", F.inline(F.array(values))).drop(*replaced)
