"""Exactly-once commits of micro-batches to a directory."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from itertools import takewhile

from tallybrook.storage import HadoopDirectory

COMMIT_NAME_PATTERN = r"commit=(\d+)_([a-z]+)_([\w.-]+)"


@dataclass(frozen=True)
class Commit:
    number: int
    kind: str
    batch: str

    @property
    def name(self) -> str:
        return f"commit={self.number:010d}_{self.kind}_{self.batch}"


class CommitDirectory(HadoopDirectory):
    """A directory with one numbered subdirectory per batch. Supports a single writer at a time.

    Each batch is written to a staging path that Spark's readers ignore and then renamed, so commits
    are atomic. Like streaming checkpoints, this requires a file system with atomic renames.
    """

    def commits(self, before: str | None = None) -> list[Commit]:
        """List the commits in order, up to but excluding the commit for batch ``before``."""
        matches = filter(
            None, (re.fullmatch(COMMIT_NAME_PATTERN, name) for name in self.names())
        )
        commits = (Commit(int(match[1]), match[2], match[3]) for match in matches)
        return list(takewhile(lambda commit: commit.batch != before, commits))

    def next_commit(self, batch_id: str, kind: str = "rows") -> Commit | None:
        """Return the next commit for ``batch_id``, or None if that batch is already committed."""
        commits = self.commits()
        if any(commit.batch == batch_id for commit in commits):
            return None
        commit = Commit(commits[-1].number + 1 if commits else 0, kind, batch_id)
        if not re.fullmatch(COMMIT_NAME_PATTERN, commit.name):
            raise ValueError(
                f"A batch name may hold letters, digits, '.', '-' and '_', unlike {batch_id!r}."
            )
        return commit

    def add(self, commit: Commit, write_fn: Callable[[str], None]) -> None:
        """Call ``write_fn`` with a staging path, then rename that path to publish it as ``commit``."""
        staging_dir = f"_pending-{uuid.uuid4().hex}"
        write_fn(f"{self.path}/{staging_dir}")
        self.move(staging_dir, self.path_of(commit))

    def path_of(self, commit: Commit) -> str:
        return f"{self.path}/{commit.name}"
