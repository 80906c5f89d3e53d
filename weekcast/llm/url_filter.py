"""Allow or block URLs by host and path rules, and the rest by boosted trees on lexical features.

The trees learn from labelled URLs: length, depth, digit share, entropy,
parameter counts, and how often URLs with the same top-level suffix were
blocked.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekcast.llm.common import ascii_lower
from weekcast.session import materialize

ALLOW, BLOCK = "allow", "block"
FEATURES = ["url_length", "host_length", "labels", "depth", "hyphens", "digit_share", "entropy", "parameters",
            "suffix_blocked", "suffix_seen"]


def host_of(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (``host/path`` to verdict) that fits the host or a parent of it, and the path's start."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        name, _, start = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith("." + name)) & path.startswith("/" + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _counted(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("double")


def lexical_features(urls: DataFrame) -> DataFrame:
    """Add the lexical features and the ``suffix`` (last label of the host) to ``urls(url, host, path)``."""
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.length(url), F.lit(1)).cast("double")
    letters = F.array_distinct(F.split(url, ""))

    def share(c: Column) -> Column:
        return (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / size

    entropy = F.aggregate(F.filter(letters, lambda c: c != ""), F.lit(0.0),
                          lambda total, c: total - share(c) * F.log2(share(c)))
    return urls.withColumns({
        "url_length": F.length(url).cast("double"), "host_length": F.length("host").cast("double"),
        "labels": _counted(F.col("host"), r"\."), "depth": _counted(F.col("path"), "/[^/]"),
        "hyphens": _counted(F.col("host"), "-"), "digit_share": _counted(url, "[0-9]") / size, "entropy": entropy,
        "parameters": _counted(F.regexp_extract(url, r"\?([^#]*)", 1), "[^&]+"),
        "suffix": F.substring_index("host", ".", -1)})


def _with_suffix(urls: DataFrame, suffixes: DataFrame) -> DataFrame:
    joined = urls.join(F.broadcast(suffixes), "suffix", "left")
    return joined.fillna({"suffix_blocked": 0.5, "suffix_seen": 0.0})


def judge(urls: DataFrame, rules: dict[str, str], labelled: DataFrame | None = None, training_rows: int = 20_000,
          trees: int = 20, depth: int = 4) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` per row of ``urls(page_id, url)``.

    Without ``labelled(url, label)`` the trees learn from the URLs that rules
    judge.  About ``training_rows`` of them are used, chosen by a hash of the
    URL: half for the suffix figures, half for the trees, so that a suffix's
    figure never contains the row it describes.  The sample bounds what is
    broadcast.  If it lacks one of the verdicts, the other one is given to all
    (``allow`` if it is empty).  A null URL is judged as an empty one.
    """
    split = urls.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    split = split.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    verdict = F.coalesce(*[F.when(F.col("rule") == k, F.lit(v)) for k, v in rules.items()], F.lit(None).cast("string"))
    ruled = split.withColumn("ruled", verdict)
    known = (ruled.where("ruled is not null").select("url", "host", "path", F.col("ruled").alias("label"))
             if labelled is None else
             labelled.select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "label"))
    rows = known.count()
    place = F.pmod(F.xxhash64("url"), F.lit(1_000_000))
    sample = materialize(lexical_features(known.where(place < 1e6 * training_rows / max(rows, 1)).coalesce(4))
                         .withColumns({"label": (F.col("label") == BLOCK).cast("double"), "half": place % 2}))
    suffixes = materialize(sample.where("half = 0").groupBy("suffix").agg(
        ((F.sum("label") + 1) / (F.count("*") + 2)).alias("suffix_blocked"),
        F.log1p(F.count("*")).alias("suffix_seen")))
    train = _with_suffix(sample.where("half = 1"), suffixes)
    seen = [r.label for r in train.select("label").distinct().collect()]
    if len(seen) < 2:
        guess = F.lit(BLOCK if seen == [1.0] else ALLOW)
        return ruled.select("page_id", "host", "path", "rule", F.coalesce("ruled", guess).alias("verdict"))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=7).fit(assembler.transform(train))
    judged = model.transform(assembler.transform(_with_suffix(lexical_features(ruled), suffixes)))
    guess = F.when(F.col("prediction") == 1.0, BLOCK).otherwise(ALLOW)
    return judged.select("page_id", "host", "path", "rule", F.coalesce("ruled", guess).alias("verdict"))
