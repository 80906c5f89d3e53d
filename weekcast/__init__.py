"""Weekly demand features and forecasts for a web shop, as Spark DataFrame jobs.

The package turns raw sale records, daily product-page traffic and the
product catalogue into weekly series per SKU, derives recency, cumulative
and peer-group features, fits a boosted-tree regressor with Spark MLlib and
writes a season-adjusted five-week forecast.

Layout:

* ``weekcast.functions``  column expressions (dates, prices, series maths)
* ``weekcast.sources``    table readers and writers (parquet, CSV, staging)
* ``weekcast.operators``  ``DataFrame -> DataFrame`` building blocks
* ``weekcast.plans``      end-to-end jobs and one entry per query
* ``weekcast.streaming``  Structured Streaming versions of the staging and
  weekly aggregation jobs
"""

from weekcast.config import STANDARD, FrameSpec, Preset

__all__ = ["STANDARD", "FrameSpec", "Preset"]
