"""File system operations that Spark's readers and writers don't provide."""

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A path on a local or distributed Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        fs, path = self.hadoop_path()
        return fs.exists(path)

    def size(self) -> int:
        """Return the size in bytes of the file at this path."""
        fs, path = self.hadoop_path()
        return fs.getFileStatus(path).getLen()

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        fs, path = self.hadoop_path()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def files(self) -> list[tuple[str, int, int]]:
        """Recursively list the files at or under this path as (relative path, size, modification time)."""
        fs, path = self.hadoop_path()
        entries = []
        for status in fs.listStatus(path) if fs.exists(path) else []:
            name = status.getPath().getName()
            if status.isDirectory():
                entries += [
                    (f"{name}/{subpath}", size, mtime)
                    for subpath, size, mtime in (self / name).files()
                ]
            else:
                entries.append((name, status.getLen(), status.getModificationTime()))
        return sorted(entries)

    def partition_values(self, column: str) -> list[str]:
        """Return the partition values from the `column=value` subdirectories."""
        prefix = f"{column}="
        return [
            name.removeprefix(prefix)
            for name in self.names()
            if name.startswith(prefix)
        ]

    def create(self) -> None:
        fs, path = self.hadoop_path()
        fs.mkdirs(path)

    def write_bytes(self, content: bytes) -> None:
        """Write a small file at this path, which must not already exist."""
        fs, path = self.hadoop_path()
        with closing(fs.create(path, False)) as file:
            file.write(content)

    def rename_to(self, target: "Folder") -> None:
        """Move the directory with a single rename. The target must not already exist."""
        fs, source = self.hadoop_path()
        _, destination = target.hadoop_path()
        if fs.exists(destination):
            raise FileExistsError(target.path)
        fs.mkdirs(destination.getParent())
        if not fs.rename(source, destination):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def hadoop_path(self) -> tuple[JavaObject, JavaObject]:
        """Return the Hadoop FileSystem and Path objects for this path."""
        # Resolving the fully qualified class name takes one Py4J call; chained attributes take five slower ones.
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
