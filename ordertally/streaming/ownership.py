"""Bind a checkpoint directory to a single job and its tables.

Batch IDs are only meaningful within the checkpoint that assigned them. A second job using the same
checkpoint would skip input or fail on incompatible state, and a new checkpoint on a populated table
would reprocess all input. Both are rejected before anything is created or read.
"""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from ordertally.filesystem import HadoopDirectory

_OWNER_FILE = "_owner.json"


class OwnershipError(ValueError):
    """Raised when the checkpoint directory and the tables don't belong to the same job."""


@contextmanager
def claiming(
    job: str, progress: HadoopDirectory, outputs: Iterable[HadoopDirectory]
) -> Iterator[None]:
    """Validate checkpoint and output ownership. On first start, record it if the block succeeds."""
    output_dirs = {directory.path: directory for directory in outputs}
    expected_owner = {"job": job, "outputs": sorted(output_dirs)}
    has_offsets = bool(progress.exists("offsets") and progress.size("offsets"))

    recorded_owner = _read_owner_file(progress)
    if recorded_owner is None and has_offsets:
        raise OwnershipError(f"{progress.path} holds the progress of another stream")
    owner = recorded_owner or expected_owner | {
        "progress": progress.path,
        "id": uuid.uuid4().hex,
    }
    if not expected_owner.items() <= owner.items():
        raise OwnershipError(
            f"{progress.path} belongs to the job {owner['job']!r} writing {owner['outputs']}"
        )

    unclaimed_dirs = [] if recorded_owner else [progress]
    for path, directory in output_dirs.items():
        output_owner = _read_owner_file(directory)
        if output_owner is None and has_offsets:
            raise OwnershipError(
                f"{path} is not the table that {progress.path} has been filling"
            )
        if output_owner is None:
            unclaimed_dirs.append(directory)
        elif output_owner["id"] != owner["id"]:
            raise OwnershipError(
                f"{path} was filled under other progress, once kept in {output_owner['progress']}"
            )
    yield
    for directory in unclaimed_dirs:
        directory.create_json(_OWNER_FILE, owner)


def _read_owner_file(directory: HadoopDirectory) -> dict | None:
    return directory.read_json(_OWNER_FILE) if directory.exists(_OWNER_FILE) else None
