"""Size-checked join-back: same rows either way, broadcast only when small."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from weekcast.operators.joins import join_back, row_width


def test_join_back_broadcasts_only_small_summaries(spark):
    # Made-up members with one hot key holding most rows, and one key with no summary.
    members = spark.createDataFrame([(("hot" if i % 10 else f"k{i % 3}"), i) for i in range(200)] + [("none", -1)],
                                    "key string, v int")
    summary = members.groupBy("key").count().where("key <> 'none'")
    small = join_back(members, summary, ["key"], "left")
    large = join_back(members, summary, ["key"], "left", max_bytes=row_width(summary))
    assert "BroadcastHashJoin" in small._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastExchange" not in large._jdf.queryExecution().sparkPlan().toString()
    assert_same_rows(small.collect(), large.collect())
    assert small.where("key = 'none'").first()["count"] is None


def test_hot_key_is_spread_over_tasks_without_adaptive_execution(spark):
    # Made-up members: one key holds nine tenths of them.
    members = spark.range(5000).selectExpr("if(id % 10 < 9, 'hot', concat('k', id % 40)) AS key", "id AS v")
    summary = members.groupBy("key").count().withColumn("twice", F.col("count") * 2)
    plain = members.join(summary.drop("count"), "key", "left")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        salted = join_back(members, summary, ["key"], max_bytes=0, count="count", members_per_task=100)
        assert salted.columns == ["key", "v", "twice"]
        assert_same_rows(salted.collect(), plain.collect())
        tasks = salted.where("key = 'hot'").groupBy(F.spark_partition_id().alias("task")).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(tasks) >= 6 and max(t["count"] for t in tasks) < 2000
