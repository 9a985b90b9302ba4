"""Arithmetic expressions shared by reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(numerator: Column, denominator: Column) -> Column:
    """Return `numerator` as a percentage of `denominator`, or null if the latter is null or zero."""
    return F.try_divide(numerator * 100.0, denominator)


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum `value` over the rows matching `condition`, returning null if none match."""
    return F.sum(F.when(condition, F.col(value) if isinstance(value, str) else value))


def quarter_index(date: Column | str) -> Column:
    """Return a sequential index in which consecutive quarters differ by one."""
    return F.year(date) * 4 + F.quarter(date)
