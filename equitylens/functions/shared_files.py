"""Single files on storage that all machines share, written and read inside tasks.

Spark's writers make tables, not files of given names and bytes. These helpers travel with a
task by value; the file system comes from the path, as for Spark's own (local, HDFS, object stores).
"""

from __future__ import annotations

import posixpath
import re
import uuid


def file_system(path: str):
    """The file system that ``path`` lies on, and the path there."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


def write_file(system, path: str, data: bytes) -> None:
    """Write a file that is either whole or absent; until then it has a hidden name, which Spark doesn't read."""
    folder, name = posixpath.split(path)
    part = f"{folder}/.{name}.{uuid.uuid4().hex}"
    system.create_dir(folder, recursive=True)
    with system.open_output_stream(part) as out:
        out.write(data)
    system.move(part, path)


def read_file(system, path: str) -> bytes | None:
    """The bytes of a file, or None if there is none."""
    from pyarrow import fs

    if system.get_file_info(path).type != fs.FileType.File:
        return None
    with system.open_input_stream(path) as file:
        return file.read()
