"""Amount and quantity parsing, as native column expressions.

Both use a strict decimal pattern before casting, so Java-only spellings such
as ``NaN``, ``Infinity``, ``0x10`` or ``1.5d`` never turn into numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenderlake.config import BLANK_TOKENS

# A plain decimal number with optional sign, fraction and exponent.
_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_budget(col: Column | str) -> Column:
    """Budget text to a whole amount: drop every '.', read the rest, truncate; else 0.

    ``1.500.000`` gives 1500000, ``12.5`` gives 125 and ``1e3`` gives 1000.
    Decimal commas, free text, null, infinities and values beyond 64 bits
    give 0.  The decimal step keeps every 64-bit integer exact.
    """
    text = F.trim(F.replace(_col(col).cast("string"), F.lit("."), F.lit("")))
    amount = F.when(text.rlike(_DECIMAL), text.try_cast("decimal(38,18)"))
    return F.coalesce(amount.try_cast("bigint"), F.lit(0).cast("bigint"))


def parse_quantity(col: Column | str) -> Column:
    """Quantity text to a double with '.' as decimal point; anything else is null."""
    text = F.trim(_col(col))
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def is_blank_token(col: Column | str, tokens: tuple[str, ...] = BLANK_TOKENS) -> Column:
    """True for non-null text whose trimmed value is empty or a null-like token."""
    c = _col(col)
    return c.isNotNull() & F.trim(c).isin(*tokens)
