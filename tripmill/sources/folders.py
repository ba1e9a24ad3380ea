"""File and folder utilities that resolve the file system from the path."""

import re
import uuid
from contextlib import closing

from pyarrow import fs
from pyspark import SparkContext


class Folder:
    """A folder accessed through Spark's Hadoop configuration, so it uses the same credentials as Spark's readers."""

    def __init__(self, context: SparkContext, path: str):
        self._context = context
        self._path_class = getattr(context._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(str(path))
        self._files = hadoop_path.getFileSystem(context._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._path)

    def contains(self, name: str) -> bool:
        """Return whether a file or subfolder with this name exists."""
        return self._files.exists(self._entry(name))

    def names(self) -> list[str]:
        """List the names of the files and subfolders."""
        return [
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        ]

    def size(self) -> int:
        """Return the total size in bytes of all files in the folder and its subfolders."""
        return self._files.getContentSummary(self._path).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. The file must not already exist."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.contains(name) or not self._files.rename(
            self._entry(temp_name), self._entry(name)
        ):
            raise FileExistsError(
                f"{self.uri}/{name} exists already; is another writer at work?"
            )

    def _entry(self, name: str):
        return self._path_class(self._path, name)


class TemporaryFolder(Folder):
    """A new folder with a random name. The library never deletes paths outside such folders."""

    def __init__(self, context: SparkContext, parent: str, prefix: str):
        super().__init__(context, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self.create()

    def remove(self, subfolder: str | None = None) -> None:
        """Recursively delete the folder now, or only ``subfolder`` if given."""
        self._files.delete(self._entry(subfolder) if subfolder else self._path, True)

    def remove_at_exit(self) -> None:
        """Recursively delete the folder when the application exits."""
        self._files.deleteOnExit(self._path)


def get_parquet_stats(
    context: SparkContext, path: str, max_files: int
) -> tuple[int, int] | None:
    """Count the rows and row groups of a Parquet path. Return None if it has subfolders or over ``max_files`` entries."""
    jvm = context._jvm
    hadoop_conf = context._jsc.hadoopConfiguration()
    root = getattr(jvm, "org.apache.hadoop.fs.Path")(path)
    entries = root.getFileSystem(hadoop_conf).listStatus(root)
    if len(entries) > max_files or any(entry.isDirectory() for entry in entries):
        return None
    rows = row_groups = 0
    for entry in entries:
        if entry.getLen() and not entry.getPath().getName().startswith(("_", ".")):
            file = getattr(
                jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
            ).fromStatus(entry, hadoop_conf)
            with closing(
                getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader").open(file)
            ) as reader:
                rows, row_groups = (
                    rows + reader.getRecordCount(),
                    row_groups + reader.getRowGroups().size(),
                )
    return rows, row_groups


def without_wildcards(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\[\]{}*?\\]", r"\\\g<0>", path)


def resolve_arrow_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop URI to an Arrow file system and path for Python tasks, which have no JVM access."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    authority, _, path = rest.removeprefix("//").partition("/")
    filesystem, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return filesystem, f"{root.rstrip('/')}/{path}"
