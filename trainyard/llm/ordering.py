"""Global cumulative sums without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id

from trainyard.execution import materialize


def with_exclusive_cumsum(
    df: DataFrame, order_by: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Add the sum of ``value`` over all preceding rows. A value of 1 gives the zero-based row index.

    ``order_by`` must uniquely identify each row. The data is range-partitioned on all of its columns,
    so a skewed value in the leading columns is spread across tasks. Only one total per partition is
    collected to the driver.
    """
    ranged_df = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    partition_totals = sorted(ranged_df.groupBy("_range").agg(F.sum(value)).collect())
    offsets = list(accumulate((total for _, total in partition_totals), initial=0))[:-1]
    offset_table = pa.table(
        {
            "_range": pa.array(
                [partition_id for partition_id, _ in partition_totals], pa.int32()
            ),
            "_start": pa.array(offsets, pa.int64()),
        }
    )
    cumsum_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Hash partitioning would leave a third of the tasks idle and assign several ranges to others.
    return (
        ranged_df.repartitionById(ranged_df.rdd.getNumPartitions() or 1, "_range")
        .join(broadcast(df.sparkSession.createDataFrame(offset_table)), "_range")
        .withColumn(
            output_col, col("_start") + F.sum(value).over(cumsum_window) - value
        )
        .drop("_range", "_start")
    )
