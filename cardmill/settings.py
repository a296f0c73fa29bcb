"""Library-specific Spark settings. They control the execution strategy and never affect results."""

from typing import NamedTuple

from pyspark.sql import SparkSession


class IntSetting(NamedTuple):
    """An integer Spark config key and its default value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Keys with at most this many rows are never treated as hot keys, however small the rest of the table is.
HOT_KEY_ROWS = IntSetting("spark.cardmill.hotKeyRows", 10_000)
# Maximum row count for broadcasting a lookup table of known size.
BROADCAST_ROWS = IntSetting("spark.cardmill.broadcastRows", 200_000)
# Maximum number of values for sorting a group of known size in a single task instead of splitting it.
SORT_IN_TASK_ROWS = IntSetting("spark.cardmill.sortInTaskRows", 50_000)
# Target number of narrow rows per sort or aggregation task.
TASK_ROWS = IntSetting("spark.cardmill.taskRows", 250_000)
# Number of independent Spark jobs, such as cross-validation fits, to submit concurrently.
CONCURRENT_JOBS = IntSetting("spark.cardmill.concurrentJobs", 8)
# Maximum number of cached training rows per core, in total across cross-validation fits.
FIT_ROWS_PER_CORE = IntSetting("spark.cardmill.fitRowsPerCore", 2_500_000)
SHUFFLE_PARTITIONS = IntSetting("spark.sql.shuffle.partitions", 200)
