"""What the stateful streams share: starting a query whose state lies in RocksDB."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PARTITIONS = "spark.sql.shuffle.partitions"


def start(writer: DataStreamWriter, available_now: bool = True) -> StreamingQuery:
    """Start a query with map states and timers, which only the RocksDB store offers. The session stays as it is.

    Every batch opens and commits the state of all partitions, also of those without new
    rows, so a new query has no more of them than the cluster has cores. A restarted
    query keeps the number in its checkpoint.
    """
    spark = writer._spark
    partitions = min(int(spark.conf.get(PARTITIONS)), spark.sparkContext.defaultParallelism)
    settings = {PROVIDER: ROCKSDB, PARTITIONS: str(partitions)}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        return (writer.trigger(availableNow=True) if available_now else writer).start()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
