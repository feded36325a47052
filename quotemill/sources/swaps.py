"""Rename-based commit protocol: rows are written once, and a failure at any point loses no data.

New files are first written in full to a staging directory. Writing a manifest of the files and directories they replace
commits the swap: from then on readers see the new data, and the next writer completes the swap if it was interrupted.
Replaced data is never deleted. It is moved to the table's ``_retired`` directory for a storage lifecycle rule to expire.
"""

from collections.abc import Sequence

from quotemill.sources.files import Location, is_data

STAGING = "_staged"
RETIRED = "_retired"
_READY_MARKER = "_READY"
_APPLIED = "_APPLIED"


def move_data_files(source: Location, target: Location) -> None:
    """Move data files from ``source`` to ``target``, preserving relative paths. A retry resumes an interrupted move."""
    for name in filter(is_data, source.names()):
        source_entry = source / name
        target_entry = target / name
        if target_entry.exists() and not source_entry.is_file():
            move_data_files(source_entry, target_entry)
        else:
            source_entry.rename(target_entry)


class Swap:
    """Replaces files or directories of a table, given as relative paths, with the data staged under ``incoming``."""

    def __init__(self, table_dir: Location, staging_dir: Location):
        self._table, self._stage = table_dir, staging_dir
        self._retired = table_dir / f"{RETIRED}/{staging_dir.path.rpartition('/')[2]}"
        self.incoming = staging_dir / "rows"

    @classmethod
    def unfinished(cls, table_dir: Location) -> list["Swap"]:
        """Return the pending swaps: those that were committed but not fully applied."""
        staging_root = table_dir / STAGING
        return [
            cls(table_dir, staging_root / name)
            for name in staging_root.names()
            if (staging_root / f"{name}/{_READY_MARKER}").exists()
        ]

    def bind(self, replaced_paths: Sequence[str]) -> None:
        (self._stage / _READY_MARKER).write_text("\n".join(replaced_paths))

    def outgoing(self) -> list[str]:
        """Return the replaced paths that have not yet been moved to ``_retired``."""
        replaced_paths = (self._stage / _READY_MARKER).read_text().splitlines()
        return [path for path in replaced_paths if not (self._retired / path).exists()]

    def finish(self) -> None:
        for path in self.outgoing():
            (self._table / path).rename(self._retired / path)
        move_data_files(self.incoming, self._table)
        (self._stage / _READY_MARKER).rename(self._stage / _APPLIED)
