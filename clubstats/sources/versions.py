"""Atomic, versioned writes to a folder.

Every write goes to a new subfolder and is committed only once its marker exists in ``_published``. A failed
write leaves the previous version readable, and a table can be overwritten from its own data. Nothing is
ever deleted here; :meth:`VersionLog.superseded` lists the paths that a retention job may remove.
"""

import uuid
from collections.abc import Callable
from threading import Lock, RLock
from weakref import WeakValueDictionary

from pyspark.sql import SparkSession

from clubstats.sources.storage import create_marker, list_folder

_LOCKS = WeakValueDictionary()
_LOCKS_GUARD = Lock()


class ConcurrentWriteError(RuntimeError):
    """Another writer published to the same folder while this one was writing."""


class VersionLog:
    """The version history of a folder. Supports one writer at a time.

    Versions are named ``<number>-<token>-<label>``. Writers in the same process synchronize on ``lock``.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        with _LOCKS_GUARD:
            self.lock = _LOCKS.setdefault(path, RLock())

    def number(self) -> int:
        """Return the latest version number, or 0 if nothing has been published."""
        return max(map(_parse_version_number, self._published()), default=0)

    def between(self, after: int, until: int) -> list[str]:
        """Return the folders of the published versions in the range ``(after, until]``."""
        return [
            f"{self.path}/{name}"
            for name in self._published()
            if after < _parse_version_number(name) <= until
        ]

    def live(self) -> list[str]:
        """Return a list containing the latest version's folder, or an empty list if there is none."""
        latest = self._published()[-1:]
        if latest and "-after-" in latest[0]:
            raise ValueError(
                f"{self.path} ends in a partial version; compact it with the release that wrote it"
            )
        return [f"{self.path}/{name}" for name in latest]

    def publish(
        self,
        write: Callable[[str], None],
        label: str = "full",
        base_version: int | None = None,
    ) -> str:
        """Call ``write`` on a new folder and commit it as the version after ``base_version`` (default: the latest)."""
        expected_version = self.number() if base_version is None else base_version
        name = f"{expected_version + 1:010d}-{uuid.uuid4().hex[:12]}-{label}"
        write(f"{self.path}/{name}")
        if self.number() != expected_version:
            raise ConcurrentWriteError(
                f"{self.path} changed during the write; run the job again"
            )
        create_marker(self.spark, f"{self.path}/_published/{name}")
        return f"{self.path}/{name}"

    def superseded(self) -> list[str]:
        """Return the markers and folders of old versions and failed writes, which new readers no longer need."""
        live_folders = self.live()
        latest_version = _parse_version_number(live_folders[-1]) if live_folders else 0
        return [
            f"{parent}/{name}"
            for parent in (f"{self.path}/_published", self.path)
            for name in list_folder(self.spark, parent)
            if name[0].isdigit()
            and _parse_version_number(name) <= latest_version
            and f"{self.path}/{name}" not in live_folders
        ]

    def _published(self) -> list[str]:
        return [
            name
            for name in list_folder(self.spark, f"{self.path}/_published")
            if name[0].isdigit()
        ]


class VersionCursor:
    """Tracks the last table version that a job has processed, using markers in a folder."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def position(self) -> int:
        return max(
            (
                int(name)
                for name in list_folder(self.spark, self.path)
                if name.isdigit()
            ),
            default=0,
        )

    def advance(self, version: int) -> None:
        if version > self.position():
            create_marker(self.spark, f"{self.path}/{version:010d}")


def _parse_version_number(version: str) -> int:
    return int(version.rpartition("/")[2].partition("-")[0])
