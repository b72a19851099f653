"""File operations missing from the DataFrame API, for any storage that Spark can access."""

from pyspark.sql import DataFrame, SparkSession


def get_input_files(df: DataFrame) -> DataFrame:
    """Return the `uri` of every input file of `df`, including empty files that Spark lists but does not read.

    The list stays in the JVM, which already holds it.
    """
    spark = df.sparkSession
    jvm = df.sparkSession.sparkContext._jvm
    uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(df._jdf.inputFiles())
    uri_dataset = spark._jsparkSession.createDataset(
        uris, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(uri_dataset.toDF(), spark).toDF("uri")


class FileSystem:
    """Wrapper around the Hadoop FileSystem for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def uri(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).toUri().toASCIIString()

    def absolute(self, path: str) -> str:
        """Return the absolute path without scheme and host."""
        return self._fs.makeQualified(self._path(path)).toUri().getPath()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match `pattern`."""
        return sorted(
            status.getPath().toString()
            for status in self._fs.globStatus(self._path(pattern)) or ()
        )

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small text file."""
        stream = self._fs.create(self._path(f"{path}.draft"), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(f"{path}.draft", path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. `target` must not already exist."""
        self._fs.mkdirs(self._path(target).getParent())
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not create {target}")
