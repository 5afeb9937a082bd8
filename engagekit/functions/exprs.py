"""Column expressions that keep the work inside whole-stage codegen.

* ``fold_key``: a string compared ignoring case and accents, spaces significant:
  canonical decomposition without combining marks, then case folding. ASCII
  strings stay in the JVM; only the others go through an Arrow function.
* ``at_least_one``: ``greatest(x, 1)``, the number of rows a left join emits
  for ``x`` matches.
* ``exact``: a count whose products may pass 64 bits.
* ``ratio``: a double quotient that is null on a zero or null divisor.
* ``round_half_even``: rounding to ``n`` places with halves to even.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def folded(text: str) -> str:
    """``text`` without accents and case: é is e and ß is ss, but ø is not o."""
    marked = unicodedata.normalize("NFD", text)
    return "".join(c for c in marked if not unicodedata.category(c).startswith("M")).casefold()


@F.pandas_udf(StringType())
def _folded(texts: pd.Series) -> pd.Series:
    return texts.map(folded, na_action="ignore")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_key(c: str | Column) -> Column:
    """The string as it is compared ignoring case and accents."""
    text = _col(c)
    ascii_only = text.rlike(r"^[\x00-\x7F]*$")
    return F.when(ascii_only, F.lower(text)).otherwise(_folded(F.when(~ascii_only, text)))


def at_least_one(c: str | Column) -> Column:
    """``greatest(c, 1)``: rows emitted by a left join for ``c`` matches."""
    return F.greatest(_col(c), F.lit(1))


def exact(c: str | Column) -> Column:
    """A count as a decimal, so that products and their sums may pass 64 bits."""
    return _col(c).cast("decimal(19,0)")


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double, null when ``den`` is 0 or null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def round_half_even(c: str | Column, places: int = 2) -> Column:
    """Round a double to ``places`` decimals, halves to even (``rint``)."""
    scale = float(10 ** places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)
