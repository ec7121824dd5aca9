"""Basic file operations for any file system that Spark can read."""

from uuid import uuid4

from pyspark.sql import SparkSession

_HIDDEN_PREFIXES = ("_", ".")


class Folder:
    """A directory on a Hadoop file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._to_path(path)
        self._store = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._claimed: set[str] = set()

    def _child(self, name: str):
        return self._to_path(self._path, name)

    def create(self, remove_on_exit: bool = False) -> None:
        """Create the directory, raising `FileExistsError` if it already exists."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        self._store.mkdirs(self._path)
        if remove_on_exit:
            self._store.deleteOnExit(self._path)

    def exists(self, name: str = ".") -> bool:
        return self._store.exists(self._child(name))

    def is_file(self) -> bool:
        return self._store.isFile(self._path)

    def names(self, subdir: str = ".") -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if `subdir` is missing."""
        dir_path = self._child(subdir)
        if not self._store.exists(dir_path):
            return []
        names = (
            entry.getPath().getName() for entry in self._store.listStatus(dir_path)
        )
        return sorted(name for name in names if not name.startswith(_HIDDEN_PREFIXES))

    def file_sizes(self, subdir: str) -> list[int]:
        """Return the size in bytes of each non-hidden entry in `subdir`."""
        entries = self._store.listStatus(self._child(subdir))
        return [
            e.getLen()
            for e in entries
            if not e.getPath().getName().startswith(_HIDDEN_PREFIXES)
        ]

    def read_text(self, name: str) -> str:
        stream = self._store.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Write a new file atomically, raising `FileExistsError` instead of overwriting."""
        temp_name = self.claim(f"_draft-{uuid4().hex}")
        temp_path = self._child(temp_name)
        target_path = self._child(name)
        self._store.mkdirs(target_path.getParent())
        stream = self._store.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._store.exists(target_path) or not self._store.rename(
            temp_path, target_path
        ):
            self.remove(temp_name)
            raise FileExistsError(target_path.toString())
        self._claimed.remove(temp_name)
        self._claimed.add(name)

    def move(self, source: str, target: str) -> None:
        """Rename a subdirectory, or resume an interrupted non-atomic rename."""
        moves = {source: target}
        if self.exists(target):
            remaining = set(self.names(source)) - set(self.names(target))
            moves = {f"{source}/{file}": f"{target}/{file}" for file in remaining}
        for old, new in moves.items():
            if not self._store.rename(self._child(old), self._child(new)):
                raise OSError(f"Could not move {self._child(old).toString()} to {new}")

    def claim(self, name: str) -> str:
        """Record ownership of an entry the caller is about to create. It must not exist yet."""
        if self._store.exists(self._child(name)):
            raise FileExistsError(self._child(name).toString())
        self._claimed.add(name)
        return name

    def remove(self, name: str) -> None:
        """Delete an entry claimed or published by this instance, or a direct child of one."""
        parent, _, child = name.rpartition("/")
        if name not in self._claimed and (parent not in self._claimed or child == ".."):
            raise PermissionError(
                f"{self._child(name).toString()} was not made by this run"
            )
        self._store.delete(self._child(name), True)
        self._claimed.discard(name)
