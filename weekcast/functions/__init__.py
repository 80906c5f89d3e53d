"""Column expressions, all built from ``pyspark.sql.functions`` (JVM-side)."""

from weekcast.functions.dates import parse_day, week_of
from weekcast.functions.prices import parse_price
from weekcast.functions.ratios import safe_ratio
from weekcast.functions.text import category_path

__all__ = ["parse_day", "week_of", "parse_price", "safe_ratio", "category_path"]
