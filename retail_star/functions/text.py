"""Text expressions that follow Python's string semantics on Spark columns.

``F.trim`` removes only ASCII spaces and ``F.initcap`` starts a word only
after white space, so the strip and title-case rules of the job need their
own expressions. All of them stay JVM-side and inside whole-stage codegen.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from retail_star.config import MISSING_TOKENS

# Every character that Python's ``str.isspace()`` accepts (29 in all):
# ASCII controls, space, NEL, no-break space and the Unicode space separators.
WHITESPACE: str = "".join(
    chr(i) for i in range(sys.maxunicode + 1) if chr(i).isspace()
)

# Split point after every character that is neither upper, lower nor title
# case, so each piece holds one run of cased letters and one separator.
_AFTER_UNCASED = r"(?<=[^\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}])"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space, like ``str.strip()``."""
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def has_padding(c: Column | str) -> Column:
    """True when non-null text starts or ends with Unicode white space."""
    c = col_of(c)
    return c.isNotNull() & (strip_ws(c) != c)


def null_if_missing(c: Column | str, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """Null for text equal to one of the missing-value tokens."""
    c = col_of(c)
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def null_if_nan(c: Column | str) -> Column:
    """Null for a NaN double, so that NaN counts as missing."""
    c = col_of(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def title_case(c: Column | str) -> Column:
    """Python ``str.title()``: upper-case the first cased letter of each run
    of cased letters and lower-case the rest ('guinea-bissau' gives
    'Guinea-Bissau', 'USA' gives 'Usa'). Null stays null."""
    c = col_of(c)
    pieces = F.split(c, _AFTER_UNCASED)
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(
        F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")
    )


def upper_full(c: Column | str) -> Column:
    """Full Unicode upper case ('é' gives 'É', 'ß' gives 'SS')."""
    return F.upper(col_of(c))
