"""Basic file operations on the file system that Spark is configured to use."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._fs.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._fs.exists(self._hadoop_path)

    def is_folder(self) -> bool:
        """Return whether this path is a directory."""
        return self._fs.isDirectory(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if the path does not exist."""
        if not self.exists():
            return []
        # Fetch all paths from the JVM as one string, because a Py4J call per entry would be slow.
        jvm = self.spark._jvm
        entries = self._fs.listStatus(self._hadoop_path)
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
        listing = getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        names = (path.rpartition("/")[2] for path in listing.split("\0"))
        return sorted(
            name for name in names if name and not name.startswith((".", "_"))
        )

    def make_folder(self) -> None:
        """Create this directory and any missing parents."""
        self._fs.mkdirs(self._hadoop_path)

    def read_text(self) -> str:
        """Read the full contents of a small UTF-8 file."""
        stream = self._fs.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_file(self, name: str, text: str) -> "Location":
        """Atomically create a new file in this directory."""
        temp_file = self / f"_{uuid4().hex}"
        target = self / name
        stream = self._fs.create(temp_file._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(target)
        return target

    def move_to(self, target: "Location") -> None:
        """Rename this path to ``target``, failing if the target already exists."""
        if target.exists() or not self._fs.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise FileExistsError(f"Cannot move {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete this path recursively. Use only on paths the caller created in this run."""
        self._fs.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Delete this path like ``remove``, but when the application exits."""
        self._fs.deleteOnExit(self._hadoop_path)
