"""Expressions on product codes and free text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tariff chapters of fresh and processed vegetables (07) and fruit and nuts (08).
IN_SCOPE_CHAPTERS = ("07", "08")

# Exporter id the customs office writes when the exporter is not disclosed.
UNDISCLOSED_EXPORTER = "No Disponib"

# White space as Python's str methods see it: Unicode white space plus the four
# information separators U+001C to U+001F.
_WS = "[\\s\\x{1C}-\\x{1F}]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_code(c, width: int = 10) -> Column:
    """Left-pad a tariff code (number or text) with zeros to ``width``; never truncate."""
    s = _col(c).cast("string")
    return F.when(F.length(s) >= width, s).otherwise(F.lpad(s, width, "0"))


def chapter_predicate(raw_code, prefixes: Sequence[str] = IN_SCOPE_CHAPTERS) -> Column:
    """True when the zero-padded code starts with any of ``prefixes``.

    For prefixes that start with a zero the test is also written as a numeric range on the
    raw code, which Parquet can push into the scan; the text test keeps it exact.
    """
    code = _col(raw_code)
    padded = normalize_code(code)
    text_test = F.lit(False)
    for p in prefixes:
        text_test = text_test | padded.startswith(p)
    if prefixes and all(p.startswith("0") and p.isdigit() and 1 < len(p) <= 10 for p in prefixes):
        ranges = F.lit(False)
        for p in prefixes:
            # A code padded to 10 digits starts with 0p... exactly when the raw number has
            # 9 digits starting with p.
            lo = int(p[1:]) * 10 ** (10 - len(p))
            hi = (int(p[1:]) + 1) * 10 ** (10 - len(p))
            ranges = ranges | ((code >= lo) & (code < hi))
        return ranges & text_test
    return text_test


def merge_description(*cols) -> Column:
    """Join description parts with single spaces (nulls skipped), delete every ``NaN``
    (also inside words) and strip leading and trailing spaces; inner spaces stay."""
    joined = F.concat_ws(" ", *[_col(c) for c in cols])
    return F.trim(F.regexp_replace(joined, "NaN", ""))


def replace_sentinel(c, sentinel: str = UNDISCLOSED_EXPORTER, value: str = "unknown") -> Column:
    """Replace every occurrence of the undisclosed-exporter sentinel."""
    return F.replace(_col(c), F.lit(sentinel), F.lit(value))


def clean_label(c) -> Column:
    """Tidy a nomenclature label: runs of white space become one space, leading dashes
    and spaces go, and a final period is added unless present."""
    s = F.regexp_replace(_col(c), f"(?U){_WS}+", " ")
    s = F.regexp_replace(s, f"(?U)^(-|{_WS})+", "")
    return F.when(s.endswith("."), s).otherwise(F.concat(s, F.lit(".")))


def is_blank(c) -> Column:
    """True for text that is empty or only white space."""
    return ~_col(c).rlike(f"(?U)[^\\s\\x{{1C}}-\\x{{1F}}]")
