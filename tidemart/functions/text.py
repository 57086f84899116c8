"""Text and list helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def path_level(c, n: int, sep: str = ">") -> Column:
    """The n-th level (1-based) of a separated path; -1 is the last level.

    A path shorter than ``n`` levels repeats its last level, so 'a>b' at
    level 3 is 'b'. NULL stays NULL.
    """
    col = _col(c)
    if n == -1:
        return F.substring_index(col, sep, -1)
    return F.substring_index(F.substring_index(col, sep, n), sep, -1)


def split_first(c, sep: str = ",") -> Column:
    """Text before the first separator (the whole text without one); NULL stays NULL."""
    return F.substring_index(_col(c), sep, 1)


def join_array(c, sep: str = ",") -> Column:
    """Array to separated text; a NULL or empty array gives ''."""
    return F.coalesce(F.array_join(_col(c), sep), F.lit(""))


def json_list_nonempty(c) -> Column:
    """True when a JSON list text is present and not exactly '[]'."""
    col = _col(c)
    return col.isNotNull() & (col != F.lit("[]"))


def first_present(*cols, empty_is_null: bool = True) -> Column:
    """First argument that is not NULL (nor '' when ``empty_is_null``)."""
    exprs = [F.nullif(_col(c), F.lit("")) if empty_is_null else _col(c) for c in cols]
    return F.coalesce(*exprs)
