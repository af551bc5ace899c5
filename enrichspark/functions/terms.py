"""Safe file and partition names for gene-set terms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def term_key(term: Column | str, max_len: int = 100) -> Column:
    """Characters other than Unicode letters, digits, '_' and '-' become '_';
    the first ``max_len`` characters are kept."""
    cleaned = F.regexp_replace(_c(term), r"[^\p{L}\p{N}_\-]", "_")
    return F.substring(cleaned, 1, max_len)


def term_key_hashed(term: Column | str, max_len: int = 100) -> Column:
    """The term itself when short enough; otherwise its first ``max_len - 9``
    characters, '_' and the first 8 hex digits of the md5 of its UTF-8 bytes."""
    t = _c(term)
    hashed = F.concat(F.substring(t, 1, max_len - 9), F.lit("_"), F.substring(F.md5(t), 1, 8))
    return F.when(F.char_length(t) <= max_len, t).otherwise(hashed)
