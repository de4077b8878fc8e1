"""Idempotent writes that commit exactly once, regardless of retries."""

from __future__ import annotations

import re
import uuid

from changeloom.sources.storage import StoragePath, TempFolder

_LOAD_KEY_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")
_COMMIT_MARKER_SUFFIX = ".done"


def generate_load_key() -> str:
    """Generate a unique load key."""
    return uuid.uuid4().hex


def validate_load_key(key: str) -> str:
    """Return ``key`` if it is safe to use as a directory name, otherwise raise ``ValueError``."""
    if not _LOAD_KEY_PATTERN.fullmatch(key):
        raise ValueError(f"A load key may hold letters, digits and _.- only: {key!r}")
    return key


class LoadStore:
    """Load attempts stored in ``<key>/<label>-<random>`` directories under ``root``.

    Each directory is written once and never moved. An attempt is committed once an empty marker
    file exists next to it.
    """

    def __init__(self, root: StoragePath):
        self.root = root

    def __contains__(self, key: str) -> bool:
        return bool(
            (self.root / validate_load_key(key)).names(f"*{_COMMIT_MARKER_SUFFIX}")
        )

    def attempt(self, key: str, label: object) -> TempFolder:
        """Create a directory for a new attempt at the load ``key``."""
        return TempFolder(self.root / validate_load_key(key), f"{label}-")

    def confirm(self, key: str, attempt_name: str = "elsewhere") -> None:
        """Commit the named attempt, or only record the key if no attempt is given."""
        (
            self.root
            / f"{validate_load_key(key)}/{attempt_name}{_COMMIT_MARKER_SUFFIX}"
        ).touch()

    def confirmed(self, label: object = "*") -> list[str]:
        """Return committed attempt paths for ``label``, relative to ``root``. Lists every load."""
        return [
            path.removesuffix(_COMMIT_MARKER_SUFFIX)
            for path in self.root.names(f"*/{label}-*{_COMMIT_MARKER_SUFFIX}")
        ]
