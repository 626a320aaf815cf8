"""Binary files that tasks write and read on a shared file system, through Arrow."""

import hashlib
import uuid
from typing import Self
from urllib.parse import quote

from pyarrow import fs


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        quote(folder.replace("s3a://", "s3://", 1), safe="/:@")
    )


class AtomicFileWriter:
    """A file that is hidden until it is whole, and then named after its content.

    A task that is run again therefore either makes the very same file or leaves the first one untouched, and
    offsets into a published file stay true.
    """

    def __init__(self, folder: str):
        self._filesystem, self._folder = _resolve_filesystem(folder)
        self._draft = f"{self._folder}/_draft-{uuid.uuid4().hex}"
        self._stream = self._filesystem.open_output_stream(
            self._draft, compression=None, buffer_size=2**20
        )
        self._digest = hashlib.sha1()
        self.size = 0

    def append(self, data: bytes) -> tuple[int, int]:
        """Write bytes, and return their offset and length."""
        self._stream.write(data)
        self._digest.update(data)
        self.size += len(data)
        return self.size - len(data), len(data)

    def publish(self, suffix: str) -> str:
        """Close the file, and return its name."""
        self._stream.close()
        name = self._digest.hexdigest() + suffix
        self._filesystem.move(self._draft, f"{self._folder}/{name}")
        return name


class RangeReader:
    """Reads byte ranges of the files in a folder, keeping the latest file open."""

    def __init__(self, folder: str):
        self._filesystem, self._folder = _resolve_filesystem(folder)
        self._name = self._file = None

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._close()

    def read(self, name: str, offset: int = 0, length: int | None = None) -> bytes:
        """Return ``length`` bytes from ``offset``, or all that follow it."""
        if name != self._name:
            self._close()
            self._name, self._file = name, self._filesystem.open_input_file(
                f"{self._folder}/{name}"
            )
        return self._file.read_at(
            self._file.size() - offset if length is None else length, offset
        )

    def _close(self) -> None:
        if self._file is not None:
            self._file.close()
