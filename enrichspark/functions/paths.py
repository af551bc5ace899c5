"""Sample, cluster and library names carried by file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def sample_from_path(path: Column | str) -> Column:
    """The name of the folder that holds the file.

    For a ``file://`` URI the scheme is removed and the segment is
    percent-decoded as UTF-8 ('Donor%2017' gives 'Donor 17'); a literal '+'
    stays '+'.  Plain paths are taken literally.  Case, spaces, parentheses
    and non-ASCII letters are kept.
    """
    p = _c(path)
    parts = F.split(p, "/")
    segment = F.element_at(parts, -2)
    escaped = F.replace(segment, F.lit("+"), F.lit("%2B"))
    decoded = F.coalesce(F.try_url_decode(escaped), segment)
    return F.when(F.startswith(p, F.lit("file://")), decoded).otherwise(segment)


# .../<sample>/gsea_cluster<c>_<library>/<file>; the library may hold '_'.
_RUN_FOLDER = r"/([^/]*)/gsea_cluster([0-9]+)_([^/]+)/[^/]*$"


def run_folder_parts(path: Column | str) -> tuple[Column, Column, Column]:
    """(sample, cluster, library) from a stored run's file path."""
    p = _c(path)
    sample = F.regexp_extract(p, _RUN_FOLDER, 1)
    cluster = F.regexp_extract(p, _RUN_FOLDER, 2)
    library = F.regexp_extract(p, _RUN_FOLDER, 3)
    ok = F.regexp_like(p, F.lit(_RUN_FOLDER))
    return (F.when(ok, sample), F.when(ok, cluster.cast("int")), F.when(ok, library))
