"""Atomic commits of output directories.

Every write goes to a new numbered directory and ends with a commit marker. Readers only see
committed directories, so an interrupted job leaves the previous state intact, and nothing is
overwritten or deleted. Concurrent writers to the same root are not supported.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from splicemill.storage import filesystem

COMMIT_MARKER = "_COMMITTED"


@dataclass(frozen=True)
class Commit:
    """A committed directory, with its sequence number, content kind and writer label."""

    number: int
    kind: str
    label: str
    path: str


def list_commits(spark: SparkSession, root: str) -> list[Commit]:
    """List the commits under ``root``, oldest first."""
    commits = []
    for marker in filesystem.glob(spark, f"{root}/*/{COMMIT_MARKER}"):
        name = marker.split("/")[-2]
        number, kind, *_ = name.split(".")
        commits.append(
            Commit(int(number), kind, parse_commit_label(name), f"{root}/{name}")
        )
    return commits


def parse_commit_label(folder_name: str) -> str:
    """Parse the label from a commit's directory name."""
    return filesystem.decode_folder_name(folder_name.split(".")[2])


@contextmanager
def new_commit(spark: SparkSession, root: str, kind: str, label: str) -> Iterator[str]:
    """Yield the path of the next commit, and write its marker if the block succeeds."""
    number = max((commit.number for commit in list_commits(spark, root)), default=0) + 1
    path = f"{root}/{number:08d}.{kind}.{filesystem.encode_folder_name(label)}.{uuid.uuid4().hex[:8]}"
    yield path
    filesystem.write_text(spark, f"{path}/{COMMIT_MARKER}", "")
