"""Directory listing and completion markers on any file system available through the session's Hadoop configuration."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

COMPLETION_MARKER = "_SUCCESS"


@dataclass(frozen=True)
class Folder:
    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _location(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self) -> JavaObject:
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        return self._files.isFile(self._location)

    def is_local(self) -> bool:
        return self._files.getUri().getScheme() == "file"

    def names(self) -> list[str]:
        """Return the sorted names of the entries visible to Spark, or an empty list if the directory doesn't exist."""
        if not self.exists():
            return []
        jvm = self.spark._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._location)
        )
        if not paths:
            return []
        # Fetch a single "{path,path,...}" string from the JVM to avoid several Py4J calls per entry.
        listing = getattr(jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)
        names = f",{listing[1:-1]}".split(
            f",{paths[0].getParent().toString().rstrip('/')}/"
        )[1:]
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def numbers(self, column: str) -> list[int]:
        """Return the values of the ``<column>=<number>`` partitions directly under this directory, ascending."""
        prefix = f"{column}="
        return sorted(
            int(name.removeprefix(prefix))
            for name in self.names()
            if name.startswith(prefix)
        )

    def is_complete(self) -> bool:
        return (self / COMPLETION_MARKER).exists()

    def mark_complete(self) -> None:
        self._files.createNewFile((self / COMPLETION_MARKER)._location)

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def create_for_this_run(self) -> Callable[[], None]:
        """Create a temporary directory that is deleted on application exit, or by calling the returned function.

        Raises ``FileExistsError`` if the directory already exists.
        """
        self._create_new()
        self._files.deleteOnExit(self._location)
        return lambda: self._files.delete(self._location, True)

    @contextmanager
    def made_until_done(self) -> Iterator[None]:
        """Create the directory and delete it if the block succeeds. Raises ``FileExistsError`` if it already exists."""
        self._create_new()
        yield
        self._files.delete(self._location, True)

    def _create_new(self) -> None:
        if self.exists():
            raise FileExistsError(self.path)
        self.create()
