"""Versioned storage for replacing tables and models atomically.

Spark's overwrite mode deletes the old files before it writes the new ones, so a failure in between
loses both. Here every write goes to a new version folder and is committed only once a small
manifest has been added to it::

    version=1/   an earlier version
    version=2/   an aborted write: it has no manifest, so readers ignore it
    version=3/   the current version

Versions are never deleted. One writer at a time and any number of readers are supported.
"""

import json
from collections.abc import Sequence
from typing import NamedTuple

from lendspark.sources.files import Folder

VERSION = "version"

_MANIFEST = "_manifest.json"


class Manifest(NamedTuple):
    """A commit record: the version number, the versions it depends on, and metadata for readers."""

    number: int
    builds_on: Sequence[int]
    details: dict


class Versions(Folder):
    """A folder with one numbered subfolder per version."""

    def numbers(self) -> list[int]:
        """Return all version numbers, committed or not, in ascending order."""
        entries = (name.partition("=") for name in self.names())
        return sorted(
            int(version) for prefix, _, version in entries if prefix == VERSION
        )

    def next_number(self) -> int:
        """Return the next unused version number."""
        return max(self.numbers(), default=0) + 1

    def path_of(self, version: int) -> str:
        """Return the folder path for a version."""
        return f"{self.path}/{VERSION}={version}"

    def publish(
        self, version: int, metadata: dict, dependencies: Sequence[int] = ()
    ) -> None:
        """Commit a fully written version by publishing its manifest."""
        manifest = Manifest(version, dependencies, metadata)
        self.publish_text(
            f"{VERSION}={version}/{_MANIFEST}", json.dumps(manifest._asdict())
        )

    def current(self) -> Manifest | None:
        """Return the manifest of the latest committed version, or None if there is none."""
        for version in reversed(self.numbers()):
            manifest_path = f"{VERSION}={version}/{_MANIFEST}"
            if self.contains(manifest_path):
                return Manifest(**json.loads(self.read_text(manifest_path)))
        return None

    def unused_paths(self) -> list[str]:
        """List the folders of superseded and aborted versions, excluding any write in progress."""
        current = self.current()
        older_versions = (
            version
            for version in self.numbers()
            if current and version < current.number
        )
        return [
            self.path_of(version)
            for version in older_versions
            if version not in current.builds_on
        ]
