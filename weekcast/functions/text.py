"""The category path key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CATEGORY_LEVELS = ("cat_level1_id", "cat_level2_id", "cat_level3_id", "cat_level4_id", "cat_level5_id")

# Text written for a missing category level.
MISSING_LEVEL = "nan"


def category_path(levels: tuple[str, ...] = CATEGORY_LEVELS) -> Column:
    """Levels joined with ``_``, top level first, a NULL level written ``nan``.

    The path is never NULL, so SKUs without any category form one ordinary
    group ``nan_nan_nan_nan_nan``.  Each level is coalesced before joining:
    a bare ``concat_ws`` would skip NULLs and merge different paths.
    """
    parts = [F.coalesce(F.col(c).cast("string"), F.lit(MISSING_LEVEL)) for c in levels]
    return F.concat_ws("_", *parts)
