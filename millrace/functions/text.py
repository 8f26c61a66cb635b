"""Text column expressions: UTF-8 decoding, value rendering, string hashes and directory names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def decode_utf8(binary: Column) -> Column:
    """Binary as UTF-8 text, invalid bytes replaced by U+FFFD; NULL stays NULL."""
    return F.make_valid_utf8(binary.cast("string"))


def render_double(c: Column) -> Column:
    """Shortest decimal text that reads back as the same double, in plain notation with at least one
    digit after the point (``10.0``, ``-0.51``, ``12345678.0``). The JVM's digits are kept; for very large
    and very small values, which it writes with an exponent, the point is moved in the text."""
    text = c.cast("string")
    part = lambda i: F.regexp_extract(text, r"^(-?)(\d)\.(\d+)E(-?\d+)$", i)
    digits = F.concat(part(2), F.when(part(3) == "0", "").otherwise(part(3)))
    power = F.when(part(4) != "", part(4)).cast("int")
    whole = F.rpad(digits, F.greatest(power + 1, F.length(digits)), F.lit("0"))
    after = F.substring(whole, power + 2, F.length(whole))
    large = F.concat(F.substring(whole, F.lit(1), power + 1), F.lit("."), F.when(after == "", "0").otherwise(after))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    return F.when(power.isNull(), text).otherwise(F.concat(part(1), F.when(power < 0, small).otherwise(large)))


def render_value(c: Column, data_type: T.DataType, null_text: str = "null") -> Column:
    """A column value as export text: integers plain, doubles shortest, text unchanged, NULL as ``null_text``."""
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        text = render_double(c.cast("double"))
    elif isinstance(data_type, T.StringType):
        text = c
    elif isinstance(data_type, T.BinaryType):
        text = F.lower(F.hex(c))
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(null_text))


def braced_line(columns: list[tuple[str, T.DataType]]) -> Column:
    """``{col: value, col: value}`` over the given columns in order."""
    parts = [F.concat(F.lit(f"{name}: "), render_value(F.col(name), dtype)) for name, dtype in columns]
    return F.concat(F.lit("{"), F.concat_ws(", ", *parts), F.lit("}"))


def java_string_hash(s: Column) -> Column:
    """The JVM's 32-bit ``String.hashCode`` of the text, as a signed integer.

    h = sum of u_i * 31^(n-i) over the UTF-16 code units u_1..u_n, modulo 2^32, read as signed.
    Computed by folding over the text's UTF-16 code units (4 hex digits each).
    """
    units = F.regexp_extract_all(F.hex(F.encode(s, "UTF-16BE")), F.lit("([0-9A-F]{4})"), 1)
    folded = F.aggregate(
        units,
        F.lit(0).cast("long"),
        lambda h, u: F.pmod(h * F.lit(31) + F.conv(u, 16, 10).cast("long"), F.lit(4294967296)),
    )
    return F.when(s.isNull(), F.lit(None)).otherwise(
        F.when(folded >= F.lit(2147483648), folded - F.lit(4294967296)).otherwise(folded)
    ).cast("int")


# Characters removed from key values to form export directory names: - + . ^ : , and ASCII white space.
DIR_NAME_STRIP = r"[-+.^:, \t\n\x0B\f\r]"


def directory_name(*values: Column) -> Column:
    """Export directory name of a partition-key tuple: each value cleaned, then joined with ``-``."""
    cleaned = [F.regexp_replace(F.coalesce(v.cast("string"), F.lit("null")), DIR_NAME_STRIP, "") for v in values]
    return F.concat_ws("-", *cleaned)
