"""Price text to numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$"


def parse_price(col: Column | str) -> Column:
    """Drop thousands separators and read the text as a double.

    ``'1,299.50'`` is 1299.5; NULL stays NULL.  Text that is still not a
    plain decimal number (``NaN`` or ``12d``, for example) fails the job,
    independent of the session's ANSI setting.
    """
    c = F.col(col) if isinstance(col, str) else col
    text = F.replace(c.cast("string"), F.lit(","), F.lit(""))
    # Text from digit to digit that casts to a double and has no exponent is a plain decimal. This spares the regular expression.
    ends = F.substring(text, 1, 1).between("0", "9") & F.substring(text, -1, 1).between("0", "9")
    marked = text.contains("e") | text.contains("E") | text.contains("p") | text.contains("P")
    value = F.when((ends & ~marked) | text.rlike(DECIMAL), text.try_cast("double"))
    # coalesce computes the value once; testing it for NULL first would compute it twice for every row.
    return F.coalesce(value, F.when(text.isNotNull(), F.raise_error(F.concat(F.lit("invalid price text: "), c.cast("string"))).cast("double")))
