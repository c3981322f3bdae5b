"""Folder utilities for any file system Spark can access. Only scratch folders created here are ever deleted."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from itertools import count, takewhile
from urllib.parse import quote

from py4j.java_gateway import JavaObject, is_instance_of
from pyspark.sql import SparkSession

_DONE = "_DONE"
_STEPS_PROPERTY = "postsieve.steps"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    It also becomes the place of ``DataFrame.checkpoint`` if the context has none yet. Only a local
    session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="postsieve-")
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


@contextmanager
def releasing_steps(spark: SparkSession) -> Iterator[None]:
    """Store the intermediate tables of jobs run in this block in one scratch folder, and delete it on exit.

    A job's result may be read from these tables, so write it out within the block. Other threads are not affected.
    """
    sc = spark.sparkContext
    previous_path = sc.getLocalProperty(_STEPS_PROPERTY)
    with Folder.shared(spark).scratch() as scratch_folder:
        sc.setLocalProperty(_STEPS_PROPERTY, scratch_folder.path)
        try:
            yield
        finally:
            sc.setLocalProperty(_STEPS_PROPERTY, previous_path)


def to_arrow_uri(uri: str) -> str:
    """Convert a fully qualified Hadoop path to a URI for ``pyarrow.fs.FileSystem.from_uri``."""
    scheme, rest = uri.split(":", 1)
    return f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"


@dataclass(frozen=True)
class Folder:
    """A file or folder path, with file system operations that Spark's readers and writers do not provide."""

    spark: SparkSession
    path: str

    @classmethod
    def shared(cls, spark: SparkSession) -> "Folder":
        return cls(spark, f"{get_shared_dir(spark)}/postsieve")

    @classmethod
    def for_job(
        cls, spark: SparkSession, name: str, out_dir: str | None = None
    ) -> "Folder":
        """Return ``out_dir`` if given, otherwise a unique path under the shared folder; see ``releasing_steps``."""
        if out_dir is not None:
            return cls(spark, str(out_dir).rstrip("/"))
        scratch_path = spark.sparkContext.getLocalProperty(_STEPS_PROPERTY)
        return (
            cls(spark, scratch_path) if scratch_path else cls.shared(spark)
        ) / f"{name}-{uuid.uuid4().hex}"

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> "Folder":
        fs, path = self._resolve(self.path)
        return Folder(self.spark, fs.makeQualified(path).getParent().toString())

    def uri(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        fs, path = self._resolve(self.path)
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._resolve(self.path)
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self._resolve(self.path)
        return fs.isFile(path)

    def size(self) -> int:
        """Return the size in bytes of this file or of all files under this folder, or 0 if it does not exist."""
        fs, path = self._resolve(self.path)
        return fs.getContentSummary(path).getLength() if fs.exists(path) else 0

    def modified_at(self) -> int:
        fs, path = self._resolve(self.path)
        return fs.getFileStatus(path).getModificationTime()

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths under this folder that match a glob pattern."""
        fs, path = self._resolve(
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path) + "/" + pattern
        )
        depth = pattern.count("/") + 1
        matches = (status.getPath().toString() for status in fs.globStatus(path) or ())
        return sorted("/".join(match.split("/")[-depth:]) for match in matches)

    def mark(self, name: str, content: str = "") -> None:
        """Create a marker file in this folder. Fails if the file exists, so two writers cannot both succeed."""
        fs, path = self._resolve(f"{self.path}/{name}")
        with closing(fs.create(path, False)) as file:
            file.write(content.encode())

    def note(self, name: str) -> str:
        """Read the content of a marker file written by ``mark``."""
        fs, path = self._resolve(f"{self.path}/{name}")
        with closing(fs.open(path)) as file:
            return file.readAllBytes().decode()

    def make(self) -> None:
        fs, path = self._resolve(self.path)
        fs.mkdirs(path)

    @contextmanager
    def scratch(self) -> Iterator["Folder"]:
        """Yield a temporary path in this folder, hidden from Spark's readers, and delete it recursively on exit."""
        folder = self / f"_scratch-{uuid.uuid4().hex}"
        try:
            yield folder
        finally:
            fs, path = self._resolve(folder.path)
            fs.delete(path, True)

    def move_to(self, target: "Folder") -> None:
        """Move this file or folder to ``target``, which must not exist."""
        fs, path = self._resolve(self.path)
        if target.exists() or not fs.rename(path, self._resolve(target.path)[1]):
            raise OSError(f"Cannot move {self.path} to {target.path}.")

    def replace(self, target: "Folder") -> None:
        """Atomically move this file to ``target``, overwriting any existing file and preserving its permissions."""
        (fs, path), (_, target_path) = self._resolve_plain(), target._resolve_plain()
        if target.exists():
            if not target.is_file():
                raise IsADirectoryError(
                    f"{target.path} is a folder, which no file can replace."
                )
            fs.setPermission(path, fs.getFileStatus(target_path).getPermission())
        if fs.getUri().getScheme() != "file":
            hadoop = self.spark._jvm.org.apache.hadoop.fs
            options = self.spark.sparkContext._gateway.new_array(
                hadoop.Options.Rename, 1
            )
            options[0] = hadoop.Options.Rename.OVERWRITE
            hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
                path, target_path, options
            )
        elif not fs.rename(path, target_path):
            raise OSError(f"Cannot replace {target.path}.")

    def creating(self) -> closing[JavaObject]:
        """Create a new file at this path and return its output stream as a context manager."""
        fs, path = self._resolve_plain()
        return closing(fs.create(path, False))

    def copy_start(self, num_bytes: int, output_stream: JavaObject) -> None:
        """Copy the first ``num_bytes`` bytes of this file to a stream opened by ``creating``."""
        fs, path = self._resolve(self.path)
        with closing(fs.open(path)) as file:
            getattr(self.spark._jvm, "org.apache.commons.io.IOUtils").copyLarge(
                file, output_stream, 0, num_bytes
            )

    def sha256(self) -> str:
        fs, path = self._resolve_plain()
        with closing(fs.open(path)) as file:
            return getattr(
                self.spark._jvm, "org.apache.commons.codec.digest.DigestUtils"
            ).sha256Hex(file)

    def _resolve(self, path_str: str):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(path_str)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _resolve_plain(self):
        """Resolve to the raw file system, bypassing Hadoop's local checksum files, which manual edits would invalidate."""
        fs, path = self._resolve(self.path)
        is_checksum_fs = is_instance_of(
            self.spark.sparkContext._gateway,
            fs,
            "org.apache.hadoop.fs.ChecksumFileSystem",
        )
        return fs.getRawFileSystem() if is_checksum_fs else fs, path


class VersionedDirectory:
    """An output stored as numbered, write-once subfolders. Supports one writer at a time.

    A version is committed only once its marker file exists, so readers never see partial output and a failed
    job leaves the previous version current. Rewriting a version supersedes the earlier attempt, which makes
    batch replays idempotent. Cleanup of old versions is left to the storage retention policy.
    """

    def __init__(self, folder: Folder):
        self.folder = folder

    def latest(self, before: int | None = None) -> Folder | None:
        """Return the latest committed version, optionally restricted to versions below ``before``.

        No directory listing is needed if version ``before - 1`` is committed.
        """
        if before == 0:
            return None
        committed = (
            []
            if before is None
            else [
                attempt
                for attempt in self._attempts(before - 1)
                if (attempt / _DONE).exists()
            ]
        )
        committed = committed or [
            folder
            for version, folder in self._listed()
            if before is None or version < before
        ]
        return committed[-1] if committed else None

    def next_number(self) -> int:
        return max((version + 1 for version, _ in self._listed()), default=0)

    @contextmanager
    def writing(self, version: int | None = None) -> Iterator[Folder]:
        """Yield a new version folder, and commit it if the block exits without an error."""
        version = self.next_number() if version is None else version
        folder = self._attempt(version, len(self._attempts(version)))
        yield folder
        folder.mark(_DONE)

    def _attempt(self, version: int, attempt: int) -> Folder:
        return self.folder / f"version={version:08d}_{attempt:04d}"

    def _attempts(self, version: int) -> list[Folder]:
        return list(
            takewhile(
                Folder.exists, (self._attempt(version, attempt) for attempt in count())
            )
        )

    def _listed(self) -> list[tuple[int, Folder]]:
        names = (
            marker_path.split("/")[0]
            for marker_path in self.folder.find(f"version=*/{_DONE}*")
        )
        return [
            (int(name.removeprefix("version=").split("_")[0]), self.folder / name)
            for name in names
        ]
