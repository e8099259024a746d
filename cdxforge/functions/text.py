"""Display helpers for object listings: base names, times and byte sizes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LISTING_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Units of the readable size, each 1024 times the one before.
BYTE_UNITS = ("B", "KB", "MB", "GB", "TB", "PB")


def base_name(path: Column) -> Column:
    """The part of a path or key after its last '/'; '' for a folder marker."""
    return F.substring_index(path, "/", -1)


def parent_folder(key: Column) -> Column:
    """The key up to and including its last '/', or '' without one."""
    return F.regexp_extract(key, r"(?s)^(.*/)", 1)


def _hundredths_half_even(n: Column, shift: int) -> Column:
    """round(n * 100 / 2**shift) with ties to even, in exact decimal arithmetic."""
    m = n.cast("decimal(38,0)") * F.lit(100).cast("decimal(38,0)")
    d = F.lit(2**shift).cast("decimal(38,0)")
    q = F.floor(m / d).cast("decimal(38,0)")
    r2 = (m - q * d) * F.lit(2).cast("decimal(38,0)")
    up = (r2 > d) | ((r2 == d) & (F.pmod(q, F.lit(2)) == F.lit(1)))
    return F.when(up, q + F.lit(1)).otherwise(q).cast("decimal(38,0)")


def format_bytes(size: Column) -> Column:
    """Human-readable size: divide by 1024 until below 1024, two decimals.

    Each unit's value ``size / 1024**i`` is exact in binary, and it is rounded
    to two decimals half-to-even on that exact value (so 1152 bytes give
    '1.12 KB').  Decimal arithmetic keeps the rounding exact; no thousands
    separators are printed.
    """
    n = size.cast("long")
    expr = F.when(n < F.lit(1024), F.format_string("%d.00 B", n))
    for i, unit in enumerate(BYTE_UNITS[1:], start=1):
        q = _hundredths_half_even(n, 10 * i)
        text = F.concat(
            F.floor(q / F.lit(100)).cast("string"),
            F.lit("."),
            F.lpad(F.pmod(q, F.lit(100)).cast("int").cast("string"), 2, "0"),
            F.lit(" " + unit),
        )
        if i < len(BYTE_UNITS) - 1:
            expr = expr.when(n < F.lit(1024 ** (i + 1)), text)
        else:
            expr = expr.otherwise(text)
    return expr
