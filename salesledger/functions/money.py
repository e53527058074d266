"""Money expressions: NaN handling, sums that amounts can leave again, and wire-encoded decimals."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(38, 12)
#: Amounts from here on don't fit ``MONEY`` with room for a sum and are summed as doubles.
HUGE = 1e14


def amount_or_null(amount: Column) -> Column:
    """The amount with NaN read as null.

    Spark keeps NaN as a value: it would pass ``>= 0``, sort above every number and
    turn a sum into NaN.  The order rules treat NaN as a missing amount instead.
    """
    return F.nanvl(amount, F.lit(None).cast("double"))


def cancelling_parts(amount: Column) -> tuple[Column, Column]:
    """An amount as a decimal and, if it is too large for one, as a double; the other part is 0.

    Sums of decimals don't depend on the order of the rows, and what is subtracted again leaves
    nothing behind.
    """
    small = F.abs(amount) < HUGE
    return F.when(small, amount).otherwise(0.0).cast(MONEY), F.when(small, 0.0).otherwise(amount)


def decimal_from_base64(text: Column, scale: int = 2) -> Column:
    """Read base64 text of a big-endian two's-complement unscaled integer.

    This is how a change-data-capture connector ships a NUMERIC value when no decimal
    handling is configured: ``'AMNP'`` is bytes 00 C3 4F = 49999, so 499.99 at scale 2.
    Text that is not base64, or is empty, gives null.  Up to eight bytes are read exactly;
    longer numbers are folded byte by byte in floating point, which is exact as long as the
    amount itself is, whatever the number of leading sign bytes.
    """
    raw = F.try_to_binary(text, F.lit("base64"))
    width = F.octet_length(raw)
    unsigned = F.conv(F.hex(raw), 16, 10).cast("decimal(38,0)")
    # A leading byte of 0x80 or above means the number is negative.
    negative = F.substring(F.hex(raw), 1, 1).isin("8", "9", "A", "B", "C", "D", "E", "F")
    span = F.pow(F.lit(2), width * 8).cast("decimal(38,0)")
    signed = F.when(negative, unsigned - span).otherwise(unsigned)
    octets = F.transform(F.sequence(F.lit(1), width),
                         lambda i: F.conv(F.hex(F.substring(raw, i, 1)), 16, 10).cast("double"))
    folded = F.aggregate(octets, F.when(negative, -1.0).otherwise(0.0), lambda total, b: total * 256 + b)
    return (F.when((width > 0) & (width <= 8), (signed / F.lit(10 ** scale)).cast("double"))
            .when(width > 8, folded / F.lit(float(10 ** scale))))
