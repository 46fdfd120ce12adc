"""Text helpers: Unicode-aware trimming and title case."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property: ASCII controls \t \n \v \f \r and
# space (\s plus \x0B), NEL (\x85), and the separator categories Zs, Zl and Zp (\p{Z}).
# The class reads the same in Java regex and RE2.
UNICODE_SPACE_CLASS = r"[\s\p{Z}\x{85}\x{0B}]"

# A maximal run of letters, or a maximal run of anything else.
_LETTER_RUNS = r"(\p{L}+|\P{L}+)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c: Column | str) -> Column:
    """Remove all Unicode whitespace at both ends; inner whitespace is kept."""
    return F.regexp_replace(_col(c), f"^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$", "")


def title_case(c: Column | str) -> Column:
    """Trimmed title case: a letter that starts the text or follows a non-letter is upper-cased,
    every other letter lower-cased. NULL stays NULL and blank text becomes empty text.

    ``'north-east'`` -> ``'North-East'``, ``"o'neil"`` -> ``"O'Neil"``, ``'4th street'`` -> ``'4Th Street'``.
    """
    stripped = strip_unicode(c)
    runs = F.regexp_extract_all(stripped, F.lit(_LETTER_RUNS), 1)
    # initcap upper-cases the first character of each run and lower-cases the rest; runs
    # without letters are left as they are.
    return F.array_join(F.transform(runs, F.initcap), "")
