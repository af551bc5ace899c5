"""Gene-name normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space in the Unicode sense (tabs, newlines,
# no-break and other wide spaces), plus the ASCII separators 0x1C-0x1F that
# Python's str.strip also removes.  `trim` only removes the ASCII space.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def strip_unicode_space(col: Column | str) -> Column:
    """Remove surrounding Unicode white space; inner white space stays."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, _EDGE_SPACE, "")


def normalize_gene(col: Column | str) -> Column:
    """Strip surrounding white space and upper-case by full Unicode rules.

    ``' a\\t'`` and ``'A'`` both give ``'A'``; ``'7-Mar'`` gives ``'7-MAR'``.
    Idempotent.  A null name stays null; a name of white space only gives ''.
    """
    return F.upper(strip_unicode_space(col))
