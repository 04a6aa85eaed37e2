"""Column expressions shared by the household jobs.

Everything here returns a ``pyspark.sql.Column`` built from built-in
functions, so it stays inside whole-stage code generation and never calls
back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
)

# A trimmed cell is a decimal number when it is an optional sign followed by
# digits with at most one decimal point; thousands separators, exponents and
# words such as "n/a" or "NaN" are not numbers.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"

# Export part files are named part-NNNNN-...; NNNNN is the part number.
PART_NUMBER_PATTERN = r"^part-([0-9]{5})"
# The same number in a path, where a delivery may also be a folder of that name.
FILE_PART_PATTERN = r"/(?:[^/=]*=)?part-([0-9]{5})-"


def qcol(name: str) -> Column:
    """Reference a column by its literal name, even if it holds dots or spaces."""
    return F.col(sql_name(name))


def sql_name(name: str) -> str:
    """A column name quoted for Spark SQL text."""
    return "`" + name.replace("`", "``") + "`"


def sql_str(value: str) -> str:
    """A string literal for Spark SQL text."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_integral(dt: DataType) -> bool:
    return isinstance(dt, IntegralType)


def is_fractional(dt: DataType) -> bool:
    return isinstance(dt, (DoubleType, FloatType))


def is_numeric(dt: DataType) -> bool:
    return isinstance(dt, NumericType)


def is_string(dt: DataType) -> bool:
    return isinstance(dt, StringType)



def parse_decimal(c: Column) -> Column:
    """Text trimmed of spaces and read as a decimal number; null when it is not one."""
    t = F.trim(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))



def as_text(c: Column) -> Column:
    """A cell as text; integers come out in plain decimal."""
    return c.cast("string")


def encode_flag(c: Column) -> Column:
    """Self-reported flag as a number: 'Y' is 1, 'U' is 0, anything else 0.5.

    Matching is exact, so 'y' or ' Y' count as unknown (0.5) like a null.
    """
    return F.when(c == F.lit("Y"), F.lit(1.0)).when(c == F.lit("U"), F.lit(0.0)).otherwise(F.lit(0.5))


def replace_zero(c: Column, value: float) -> Column:
    """Replace the 'unknown' sentinel 0 by a scale midpoint; null stays null."""
    return F.when(c == 0, F.lit(value)).otherwise(c)


def part_number(c: Column) -> Column:
    """The five-digit part number in an export file name, as an int (null if absent)."""
    return F.regexp_extract(c, PART_NUMBER_PATTERN, 1).try_cast("int")


def part_prefix(part_no: int) -> str:
    return f"part-{int(part_no):05d}-"


def in_parts(c: Column, parts) -> Column:
    """Rows whose file name belongs to one of the given part numbers.

    Written as ``startswith`` so Parquet receives it as a pushed-down
    ``StringStartsWith`` filter rather than a post-scan regular expression.
    """
    cond = F.lit(False)
    for p in sorted(set(int(x) for x in parts)):
        cond = cond | c.startswith(part_prefix(p))
    return cond


def seeded_uniform(seed: int, *keys: Column) -> Column:
    """A uniform number in [0, 1) that depends only on the seed and the keys.

    The first 32 bits of ``md5("seed:key1:key2...")`` divided by 2**32. It does
    not depend on partitioning or row order, so reruns, re-partitioned inputs
    and exact copies of a row get the same value.
    """
    parts = [F.lit(str(int(seed)))] + [F.coalesce(k.cast("string"), F.lit("\\N")) for k in keys]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)
