"""Positions of rows within groups, also where one group holds most of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starflow.llm.tables import stored


def numbered_within(df: DataFrame, group: str, order_by: Sequence[str], name: str = "position") -> DataFrame:
    """Number the rows of every group from 0 in ascending order, nulls first;
    a null group is a group of its own.

    Rows are dealt out by ranges of (group, order), so a large group is spread
    over many tasks.  A partition needs an offset only for the group that it
    continues, so there are at most as many offsets as partitions, and they
    can be broadcast.  Rows that are equal in order take neighbouring numbers
    in no set order."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = stored(df.repartitionByRange(parts, group, *order_by).withColumn("_part", F.spark_partition_id()),
                  "numbered")
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_n"))
               .select(F.col(group).alias("_group"), F.col("_part").alias("_here"), F.sum("_n").over(earlier).alias("_before"))
               .where("_before IS NOT NULL"))
    local = rows.withColumn("_rank", F.row_number().over(Window.partitionBy("_part", group).orderBy(*order_by)))
    same = (F.col("_part") == F.col("_here")) & F.col(group).eqNullSafe(F.col("_group"))
    return local.join(F.broadcast(offsets), same, "left").select(
        *df.columns, (F.coalesce("_before", F.lit(0)) + F.col("_rank") - 1).alias(name))
