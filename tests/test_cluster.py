from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from kwlens.plans.analysis import competition_labels


def four_points(spark):
    return spark.createDataFrame(
        [("a", 0.0, 7.0, 0), ("b", 1.0, 7.0, 0), ("c", 4.0, 7.0, 1), ("d", 5.0, 7.0, 1)],
        "keyword string, x double, y double, cluster int",
    )


def test_labels_of_few_levels_leave_rows_in_their_partitions(spark):
    df = spark.range(0, 3_000_000, 1, 5).select("id", F.concat(F.lit("level "), F.col("id") % 3).alias("competition"))
    labelled = competition_labels(df)
    spread = labelled.groupBy(F.spark_partition_id().alias("part")).count().collect()
    assert sorted(r["count"] for r in spread) == [600_000] * 5
    assert labelled.where("cluster != id % 3").isEmpty()
