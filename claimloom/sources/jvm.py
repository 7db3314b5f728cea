"""Wrappers for features PySpark exposes only through the JVM: Hadoop file system access and input size statistics."""

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


class SharedPath:
    """A path on any file system accessible to Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self._path: JavaObject = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._file_system: JavaObject = self._path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __str__(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._file_system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def children(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        )

    def touch(self) -> None:
        self._file_system.create(self._path, False).close()

    def delete(self) -> None:
        self._file_system.cancelDeleteOnExit(self._path)
        self._file_system.delete(self._path, True)

    def delete_on_exit(self) -> None:
        self._file_system.deleteOnExit(self._path)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """`spark.sql.autoBroadcastJoinThreshold` in bytes; negative where broadcasting is turned off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def get_target_task_bytes(spark: SparkSession) -> int:
    """Return the target input bytes per task: the smaller of the file and advisory shuffle partition sizes."""
    sql_conf = spark._jsparkSession.sessionState().conf()
    advisory_size_entry = (
        spark._jvm.org.apache.spark.sql.internal.SQLConf.ADVISORY_PARTITION_SIZE_IN_BYTES()
    )
    return min(sql_conf.filesMaxPartitionBytes(), sql_conf.getConf(advisory_size_entry))


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size in bytes of a DataFrame's inputs, before filtering or column pruning."""
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaf_nodes.apply(index).computeStats().sizeInBytes()))
        for index in range(leaf_nodes.size())
    )
