"""Personal-data masking: customer names, phone tokens and the city of an address."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dabba.functions._cols import as_col
from dabba.functions.text import strip

NAME_MASK = " ***"
UNKNOWN_CITY = "Unknown"


def mask_name(c: str | Column) -> Column:
    """First run of non-white-space characters followed by ' ***'.

    A blank name gives ' ***' and null stays null.
    """
    return F.concat(F.regexp_extract(as_col(c), r"(?U)\S+", 0), F.lit(NAME_MASK))


def phone_token(c: str | Column) -> Column:
    """First 16 hex digits of the SHA-256 of the phone text as given.

    The token is unsalted: it pseudonymises a phone, it does not anonymise it, since the space
    of ten-digit numbers can be enumerated.
    """
    return F.substring(F.sha2(as_col(c), 256), 1, 16)


def city_of(c: str | Column) -> Column:
    """Stripped text after the address's last comma (the whole address if it has none).

    A null address gives 'Unknown'. Case is kept; a trailing comma gives ''.
    """
    return F.coalesce(strip(F.substring_index(as_col(c), ",", -1)), F.lit(UNKNOWN_CITY))
