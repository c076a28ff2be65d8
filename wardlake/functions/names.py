"""Name cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def title_name(col: Column | str, trim: bool = True) -> Column:
    """Title-case a name: a letter at the start or after a U+0020 space upper-case, all others lower-case.

    With ``trim`` the value first loses leading and trailing U+0020 spaces (tabs and non-breaking spaces
    stay, as do inner runs of spaces). ``initcap`` only starts a word after a plain space, so
    ``o'NEIL smith-JONES`` becomes ``O'neil Smith-jones``. NULL stays NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.initcap(F.trim(c) if trim else c)
