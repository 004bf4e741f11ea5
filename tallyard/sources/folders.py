"""Directory operations for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession

# No path contains this, because Hadoop collapses repeated slashes.
_SEPARATOR = "////"


class Folder:
    """A folder on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._gateway = spark.sparkContext._gateway
        self.hadoop_path = self._jvm.org.apache.hadoop.fs.Path(path)
        self.file_system = self.hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def absolute_path(self) -> str:
        """Return the absolute path, without scheme or host."""
        return self.file_system.makeQualified(self.hadoop_path).toUri().getPath()

    def uri(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        return self.file_system.makeQualified(self.hadoop_path).toString()

    def names(self) -> list[str]:
        """Return the entry names, or an empty list if the folder does not exist."""
        if not self.file_system.exists(self.hadoop_path):
            return []
        # Join the paths in the JVM to avoid a slow Py4J call per entry.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self.file_system.listStatus(self.hadoop_path)
        )
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString(_SEPARATOR)
        return [path.rpartition("/")[2] for path in listing.split(_SEPARATOR) if path]

    def contains(self, relative_path: str) -> bool:
        """Return whether `relative_path` exists under the folder."""
        return self.file_system.exists(self.hadoop_path.suffix(f"/{relative_path}"))

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self.file_system.mkdirs(self.hadoop_path)

    def write_text(self, name: str, text: str) -> None:
        """Atomically create or overwrite a small file, so readers never see a partial write."""
        temp_path, target_path = (
            self.hadoop_path.suffix(f"/{entry}")
            for entry in (f"{name}-{uuid.uuid4().hex}", name)
        )
        stream = self.file_system.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self.file_system.rename(temp_path, target_path):
            # HDFS and object stores require an explicit overwrite option to replace a file.
            hadoop_fs = self._jvm.org.apache.hadoop.fs
            options = self._gateway.new_array(hadoop_fs.Options.Rename, 1)
            options[0] = hadoop_fs.Options.Rename.OVERWRITE
            file_context = hadoop_fs.FileContext.getFileContext(
                self.file_system.getUri(), self.file_system.getConf()
            )
            file_context.rename(temp_path, target_path, options)

    def read_text(self, name: str) -> str:
        """Read a small file."""
        stream = self.file_system.open(self.hadoop_path.suffix(f"/{name}"))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def move(
        self, name: str, destination: "Folder", new_name: str | None = None
    ) -> None:
        """Move an entry to another folder on the same file system."""
        source_path = self.hadoop_path.suffix(f"/{name}")
        if not self.file_system.rename(
            source_path, destination.hadoop_path.suffix(f"/{new_name or name}")
        ):
            raise OSError(
                f"Could not move {source_path} into {destination.hadoop_path}"
            )

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry within this folder."""
        self.move(name, self, new_name)
