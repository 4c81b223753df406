"""Column expressions over image file paths ``/data/<cohort>/<bag>/<file>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def path_segment(path: str | Column, from_end: int) -> Column:
    """The ``from_end``-th '/'-separated segment counted from the end (1 = file name)."""
    return F.try_element_at(F.split(_col(path), "/"), F.lit(-from_end))


def bag_from_path(path: str | Column) -> Column:
    """Bag id of an image: the name of the folder holding the file."""
    return path_segment(path, 2)


def cohort_from_path(path: str | Column) -> Column:
    """Cohort of an image: the folder right after '/data/'; null when absent."""
    return F.nullif(F.regexp_extract(_col(path), r"/data/([^/]+)/", 1), F.lit(""))


def is_candidate_image(path: str | Column, bag_prefix: str = "P", extension: str = ".jpg") -> Column:
    """File listed as an instance: case-sensitive extension inside a bag folder."""
    p = _col(path)
    return p.endswith(extension) & bag_from_path(p).startswith(bag_prefix)


def is_colour_image(height: str | Column = "height", n_channels: str | Column = "n_channels") -> Column:
    """Decoded colour image: three channels and a positive height."""
    return (_col(n_channels) == 3) & (_col(height) > 0)


def has_full_pixels(height: str | Column = "height", width: str | Column = "width",
                    data: str | Column = "data", n_bytes: str | Column | None = None) -> Column:
    """Positive size and exactly height * width * 3 bytes of pixel data.

    ``n_bytes`` is the length of the data, for rows that no longer carry it.
    """
    h, w = _col(height), _col(width)
    length = F.octet_length(_col(data)) if n_bytes is None else _col(n_bytes)
    return (h > 0) & (w > 0) & (length == h * w * 3)


def bag_number(bag_id: str | Column, prefix: str = "P") -> Column:
    """Numeric part of an id such as 'P12'; null unless the rest is all digits.

    Leading zeros are lost, so joins must use the string id.
    """
    b = _col(bag_id)
    digits = F.substring(b, len(prefix) + 1, 1 << 20)
    return F.when(b.startswith(prefix) & digits.rlike(r"^[0-9]+$"),
                  digits.try_cast("bigint"))


def bag_name(number: str | Column, prefix: str = "P") -> Column:
    """Inverse of :func:`bag_number` for ids without leading zeros."""
    return F.concat(F.lit(prefix), _col(number).cast("string"))
