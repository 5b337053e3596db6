"""Binary files that tasks write to and read from shared storage.

Any storage that pyarrow knows by its address works: a shared folder, an object
store or HDFS. Each attempt of a task writes a file of its own; the table that
the tasks return names the files that count. So a repeated or speculative
attempt can't damage another one's file.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyarrow import fs

from feedsmith.session import local_path


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """File system of an address, and the path in it."""
    local = local_path(path)
    return (fs.LocalFileSystem(), local) if local is not None else fs.FileSystem.from_uri(path)


def new_file(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Path and open stream of a new file in ``folder``, which is made if needed."""
    path = f"{folder.rstrip('/')}/{uuid.uuid4().hex}{suffix}"
    system, inner = locate(folder)
    system.create_dir(inner, recursive=True)
    return path, system.open_output_stream(f"{inner.rstrip('/')}/{path.rpartition('/')[2]}", compression=None)


def open_file(path: str) -> pa.NativeFile:
    """An existing file for reads at any place; memory-mapped if it is in a mounted folder."""
    system, inner = locate(path)
    return pa.memory_map(inner) if isinstance(system, fs.LocalFileSystem) else system.open_input_file(inner)
