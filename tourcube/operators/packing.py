"""Reduce shuffle size by packing all string columns into a single binary value.

Spark stores an eight-byte offset and length for each string in a row and pads its data. With a
dozen short codes and labels, this overhead is half of the row, and the half that compresses worst.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tourcube.functions.quoting import quoted

# Bits per string width (byte length plus separator) when packed into a long. Null has width 0.
_WIDTH_BITS = 9
_MAX_WIDTH = (1 << _WIDTH_BITS) - 1
_WIDTHS_PER_LONG = 63 // _WIDTH_BITS


def pack_string_columns(
    df: DataFrame, exclude: Collection[str] = ()
) -> tuple[DataFrame, dict[str, Column]]:
    """Return the packed DataFrame and an expression to restore each column of `df` from it.

    Packing is lossless for arbitrary bytes. A row's strings stay unpacked if their combined length
    is too large. Columns in `exclude` are not packed. Packed rows are equal if and only if the
    original rows are equal.
    """
    string_cols = [
        name for name, dtype in df.dtypes if dtype == "string" and name not in exclude
    ]
    restore_exprs = {
        name: f"_kept_{index}"
        for index, name in enumerate(df.columns)
        if name not in string_cols
    }
    select_exprs = [
        f"{quoted(name)} AS {alias}" for name, alias in restore_exprs.items()
    ]
    if string_cols:
        select_exprs += _pack_exprs([quoted(name) for name in string_cols])
        restore_exprs |= {
            name: _unpack_expr(index) for index, name in enumerate(string_cols)
        }
    return df.selectExpr(*select_exprs), {
        name: F.expr(restore_exprs[name]) for name in df.columns
    }


def _pack_exprs(string_cols: list[str]) -> list[str]:
    joined = f"binary(concat_ws(' ', {', '.join(string_cols)}))"
    can_pack = f"length({joined}) < {_MAX_WIDTH - 1}"
    fallback_fields = ", ".join(
        f"{name} AS text_{index}" for index, name in enumerate(string_cols)
    )
    exprs = [f"if({can_pack}, NULL, struct({fallback_fields})) AS _apart"]
    for long_index, start in enumerate(range(0, len(string_cols), _WIDTHS_PER_LONG)):
        widths = " | ".join(
            f"shiftleft(coalesce(octet_length({name}) + 1L, 0L), {_WIDTH_BITS * slot})"
            for slot, name in enumerate(string_cols[start : start + _WIDTHS_PER_LONG])
        )
        exprs.append(f"if({can_pack}, {widths}, 0L) AS _widths_{long_index}")
    return [*exprs, f"if({can_pack}, {joined}, X'') AS _joined"]


def _unpack_expr(index: int) -> str:
    long_index, slot = divmod(index, _WIDTHS_PER_LONG)
    width = f"(shiftright(_widths_{long_index}, {_WIDTH_BITS * slot}) & {_MAX_WIDTH})"
    preceding_widths = [f"_widths_{i}" for i in range(long_index)]
    preceding_widths.append(f"(_widths_{long_index} & {(1 << _WIDTH_BITS * slot) - 1})")
    # A long modulo _MAX_WIDTH is the sum of its packed widths (a digit sum, as in casting out nines).
    start = " + ".join(f"{widths} % {_MAX_WIDTH}" for widths in preceding_widths)
    unpacked = f"string(substring(_joined, int({start} + 1), int({width} - 1)))"
    return f"if({width} = 0, _apart.text_{index}, {unpacked})"
