"""Column functions for cleaning scraped text and ticket codes.

All but ``ascii_fold`` are built-in Spark expressions and stay inside
whole-stage code generation.  Spark has no Unicode normaliser, so
``ascii_fold`` is a vectorised pandas UDF that only touches values that are
not already ASCII.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Role phrases and footnote marks removed from scraped names and hometowns,
# deleted case-insensitively in this order.  The comma form of the footnote
# must run before the bare form.
ROLE_PHRASES = [
    "and chauffeur,", "and cook,", "and maid,", "and valet,", "and secretary,",
    "and governess,", "and dragoman,", "and clerk,", "and nurse,", "and manservant,",
]
FOOTNOTE_PATTERNS = [r",\[[0-9]+\]", r"\[[0-9]+\]", r"\[Note [0-9]+\]"]

# Place names rewritten to their wider region, as ordered substring
# replacements (case-sensitive; each sees the result of the ones before).
REGION_ALIASES = [
    ("New York City", "US"),
    ("UK", "England"),
    ("London", "England"),
    ("Smaland", "Sweden"),
    ("Cork", "Ireland"),
]

# ASCII white space, as trimmed around folded text and comma segments.
_ASCII_SPACE = r"[ \t\n\r\x0B\f]"


def _quote_literal(text: str) -> str:
    """Regex for ``text`` matched literally (Java ``\\Q...\\E`` quoting)."""
    return r"\Q" + text.replace(r"\E", r"\E\\E\Q") + r"\E"


def strip_patterns(col: Column | str) -> Column:
    """Delete role phrases, then footnote marks, case-insensitively, everywhere."""
    out = F.col(col) if isinstance(col, str) else col
    for phrase in ROLE_PHRASES:
        out = F.regexp_replace(out, "(?iu)" + _quote_literal(phrase), "")
    for pattern in FOOTNOTE_PATTERNS:
        out = F.regexp_replace(out, "(?iu)" + pattern, "")
    return out


def _fold_text(value: str) -> str:
    if value.isascii():
        return value.strip(" \t\n\r\x0b\x0c")
    folded = unicodedata.normalize("NFKD", value).encode("ascii", "ignore").decode("ascii")
    return folded.strip(" \t\n\r\x0b\x0c")


@F.pandas_udf(T.StringType())
def _ascii_fold_udf(values: pd.Series) -> pd.Series:
    return values.map(_fold_text, na_action="ignore")


def ascii_fold(col: Column | str) -> Column:
    """NFKD-decompose, drop every non-ASCII code point, trim ASCII white space.

    ``Småland`` gives ``Smaland``; ``Søholt`` gives ``Sholt`` (no
    decomposition); ligatures expand (``ﬁ`` to ``fi``); null stays null.
    """
    return _ascii_fold_udf(F.col(col) if isinstance(col, str) else col)


def trim_ascii(col: Column | str) -> Column:
    """Trim ASCII white space (not only blanks) at both ends."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, f"^{_ASCII_SPACE}+|{_ASCII_SPACE}+$", "")


def last_segment(col: Column | str) -> Column:
    """Text after the last comma, trimmed; the whole value when there is none."""
    c = F.col(col) if isinstance(col, str) else col
    return trim_ascii(F.substring_index(c, ",", -1))


def replace_aliases(col: Column | str, whole_value: bool = False) -> Column:
    """Rewrite known place names to their wider region.

    By default names are replaced wherever they occur inside the text
    (``County Cork`` becomes ``County Ireland``); ``whole_value=True`` only
    rewrites values that equal a name.
    """
    out = F.col(col) if isinstance(col, str) else col
    for old, new in REGION_ALIASES:
        if whole_value:
            out = F.when(out == F.lit(old), F.lit(new)).otherwise(out)
        else:
            out = F.replace(out, F.lit(old), F.lit(new))
    return out


def trailing_digits(col: Column | str) -> Column:
    """The run of digits 0-9 at the very end of a code, as text; '' if none.

    ``A/4. 58213`` gives ``58213``; different codes may share a key.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract(c, r"([0-9]*)\z", 1)


def home_region(col: Column | str) -> Column:
    """Region of an already cleaned and folded hometown: last segment, aliases."""
    return replace_aliases(last_segment(col))


def indicator(col: Column | str, value) -> Column:
    """1 where the column equals ``value``, else 0 (missing gives 0)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.eqNullSafe(F.lit(value)).cast("int")
