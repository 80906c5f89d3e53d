"""Reference SQL for results that plain SQL can state, one file per result.

Each file is a DuckDB query over views named after the raw tables
(``goodsale``, ``goodsdaily``, ``goods_sku_relation``, ``goodsinfo``,
``target_skus``); tests run them and compare with the Spark results.
Shared building blocks (staged sales, enriched spine, frames) are written
once in ``_blocks.sql`` and spliced in front of a query as CTEs.
"""

from __future__ import annotations

import re
from importlib import resources

_BLOCK_MARK = "-- uses: blocks"


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_"))


def load(name: str) -> str:
    """The SQL text of result ``name``, with shared blocks spliced in."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    if text.lstrip().startswith(_BLOCK_MARK):
        blocks = resources.files(__package__).joinpath("_blocks.sql").read_text().strip().rstrip(",")
        body = text.split("\n", 1)[1].lstrip()
        match = re.search(r"^WITH\s+(RECURSIVE\s+)?", body, flags=re.IGNORECASE | re.MULTILINE)
        if match:
            return f"{body[:match.start()]}{match[0]}{blocks},\n{body[match.end():]}"
        return f"WITH {blocks}\n{body}"
    return text
