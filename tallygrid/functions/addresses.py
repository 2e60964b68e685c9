"""A1-style sheet addresses built from integer row and column numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Column letters are bijective base 26: 1 -> A, 26 -> Z, 27 -> AA, 703 -> AAA.
# _FIRST[k] is the first column number written with k + 1 letters; seven
# letters reach column 8,353,082,582, beyond any integer column number in use.
_MAX_LETTERS = 7
_FIRST = [sum(26**i for i in range(1, k + 1)) + 1 for k in range(_MAX_LETTERS)]


def _as_col(value: Column | str | int) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.col(value)
    return F.lit(value)


def column_letters(number: Column | str | int) -> Column:
    """Sheet column letters of a 1-based column number (A .. Z, AA, AB, ...).

    Computed with integer arithmetic in generated code: the letter count
    follows from the number's range, then the offset inside that range is
    written in plain base 26 with exactly that many digits.
    """
    n = _as_col(number).cast("long")
    width = F.lit(1)
    start = F.lit(1)
    for k in range(1, _MAX_LETTERS):
        width = F.when(n >= _FIRST[k], F.lit(k + 1)).otherwise(width)
        start = F.when(n >= _FIRST[k], F.lit(_FIRST[k])).otherwise(start)
    offset = n - start
    digits = [
        F.char(F.lit(65) + F.pmod(F.floor(offset / F.lit(26**i)), F.lit(26)))
        for i in range(_MAX_LETTERS - 1, -1, -1)
    ]
    padded = F.concat(*digits)
    return F.when(n >= 1, padded.substr(F.lit(_MAX_LETTERS + 1) - width, width))


def range_address(
    first_row: Column | str | int,
    first_col: Column | str | int,
    last_row: Column | str | int,
    last_col: Column | str | int,
) -> Column:
    """The A1 range of a rectangle, such as ``A1:C4`` or ``N1:AA2``."""
    return F.concat(
        column_letters(first_col),
        _as_col(first_row).cast("string"),
        F.lit(":"),
        column_letters(last_col),
        _as_col(last_row).cast("string"),
    )
