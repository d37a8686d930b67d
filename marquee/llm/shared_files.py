"""Files that tasks write and read in the cluster's shared storage.

Every attempt of a task writes a file of its own name and reports the name only
when the file is complete, so that what a lost or repeated attempt leaves behind
is never read.
"""

from __future__ import annotations

import uuid

from pyarrow import fs

#: Schemes that only Spark's connectors know, and their plain names.
PLAIN_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def locate(address: str) -> tuple[fs.FileSystem, str]:
    """The file system of an address that Spark accepts, and the path on it."""
    scheme, colon, rest = address.partition(":")
    if not colon or "/" in scheme:
        return fs.LocalFileSystem(), address
    if scheme == "file":
        return fs.LocalFileSystem(), f"/{rest.lstrip('/')}"
    return fs.FileSystem.from_uri(f"{PLAIN_SCHEMES.get(scheme, scheme)}:{rest}")


def create(folder: str, suffix: str):
    """A new file in ``folder``: its address and an output stream."""
    system, path = locate(folder)
    system.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return f"{folder}/{name}", system.open_output_stream(f"{path}/{name}", compression=None)


def open_input(address: str):
    system, path = locate(address)
    return system.open_input_stream(path, compression=None)
