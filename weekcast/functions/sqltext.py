"""Helpers for writing large column expressions as SQL text.

A wide feature layer has hundreds of arithmetic terms.  Building each term
as a separate ``Column`` costs one call into the JVM per node; writing the
expression as SQL text and parsing it once with ``F.expr`` builds the same
expression tree in a single call.
"""

from __future__ import annotations


def name(col: str) -> str:
    """A column reference, backquoted."""
    return "`" + col.replace("`", "``") + "`"


def double(x: float) -> str:
    """A double literal that parses back to exactly ``x`` (never a decimal literal)."""
    text = repr(float(x))
    if text in ("inf", "-inf", "nan"):
        raise ValueError(f"no SQL literal for {text}")
    return f"{text}D"
