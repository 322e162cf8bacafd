"""Directory and small-file operations on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem API that uses a session's configuration. Accepts paths or URIs."""

    def __init__(self, spark: SparkSession):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsc.hadoopConfiguration()

    def _locate(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def qualify(self, path: str) -> str:
        """Return the fully qualified URI of a path."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def names(self, directory: str) -> list[str]:
        """Return the entry names in a directory, or an empty list if it does not exist."""
        fs, hadoop_path = self._locate(directory)
        if not fs.exists(hadoop_path):
            return []
        return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]

    def size(self, path: str) -> int:
        """Return the size of a file or directory in bytes, or 0 if it does not exist."""
        fs, hadoop_path = self._locate(path)
        return (
            fs.getContentSummary(hadoop_path).getLength()
            if fs.exists(hadoop_path)
            else 0
        )

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write ``text`` to a new file, failing if it already exists."""
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> None:
        """Move ``source`` to ``target``, failing if ``target`` already exists."""
        fs, target_path = self._locate(target)
        fs.mkdirs(target_path.getParent())
        if fs.exists(target_path) or not fs.rename(
            self._path_class(source), target_path
        ):
            raise FileExistsError(target)

    def delete(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        fs.delete(hadoop_path, True)
