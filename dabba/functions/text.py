"""Text clean-up: Unicode strip, Python-style title case and status folding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dabba.functions._cols import as_col

# Leading or trailing Unicode white space (spaces, tabs, no-break spaces and the like).
_EDGE_SPACE = r"(?U)^\s+|\s+$"

# A run of cased letters, or a run of anything else. Title casing upper-cases the first
# character of every run and leaves the rest lower case, so a letter is capitalised exactly
# when the character before it is not a cased letter ("o'hara-2go" -> "O'Hara-2Go").
_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"
_RUNS = rf"([{_CASED}]+|[^{_CASED}]+)"


def strip(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.regexp_replace(as_col(c), _EDGE_SPACE, "")


def title_case(c: str | Column) -> Column:
    """Title-case like Python's ``str.title``; ``initcap`` only splits on spaces."""
    runs = F.regexp_extract_all(as_col(c), F.lit(_RUNS), 1)

    def capitalise(run: Column) -> Column:
        # The upper case of one letter can be several (ß -> SS); only the first stays a capital.
        first = F.upper(F.substring(run, 1, 1))
        capital = F.translate(F.substring(first, 1, 1), "ǄǇǊǱ", "ǅǈǋǲ")
        # So can its lower case (İ -> i and a combining dot).
        rest = F.substring(F.lower(run), F.length(F.lower(F.substring(run, 1, 1))) + 1, F.length(run) * 2)
        return F.concat(capital, F.lower(F.substring(first, 2, 3)), rest)

    capitalised = F.transform(runs, capitalise)
    return F.array_join(capitalised, "")


def standard_name(c: str | Column) -> Column:
    """Restaurant and dish names: strip, then title-case. Blank text becomes ''."""
    return title_case(strip(c))


def lower_status(c: str | Column) -> Column:
    """Order status: strip, then lower-case."""
    return F.lower(strip(c))
