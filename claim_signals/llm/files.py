"""Files that tasks write to and read from shared storage."""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator

from pyarrow import fs


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path in it of a URI or an absolute local path."""
    return fs.FileSystem.from_uri(path)


@contextlib.contextmanager
def new_file(path: str) -> Iterator:
    """A file to write that takes its name only when complete.

    A task that is repeated after a lost executor replaces the file as a whole.
    """
    store, place = locate(path)
    store.create_dir(place.rpartition("/")[0], recursive=True)
    partial = f"{place}.{uuid.uuid4().hex}.partial"
    with store.open_output_stream(partial, compression=None) as out:
        yield out
    store.move(partial, place)
