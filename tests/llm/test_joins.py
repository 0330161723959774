from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, when

from quayside.llm import joins


def test_salting_distributes_skewed_key_across_partitions(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(joins, "MIN_ROWS_PER_SALT", 20)
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = spark.range(9000).withColumn(
        "key", when(col("id") % 3 == 0, 0).otherwise(col("id"))
    )
    joined_df = joins.skew_aware_join(
        skewed_df,
        skewed_df.groupBy("key").agg(count("*").alias("n")),
        ["key"],
        spread=["id"],
        weight="n",
    )
    partition_stats = (
        joined_df.groupBy(spark_partition_id()).agg(count("*"), F.sum("n")).collect()
    )
    assert sum(total for *_, total in partition_stats) == 3000 * 3000 + 6000
    assert max(n_rows for _, n_rows, _ in partition_stats) < 1.3 * 9000 / len(
        partition_stats
    )
