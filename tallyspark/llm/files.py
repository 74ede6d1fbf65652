"""Binary files that tasks write to, and read from, a folder all executors share."""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow.fs as fs
from pyspark import TaskContext


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path.removeprefix("file:")
    return fs.FileSystem.from_uri(path)


def new_file(folder: str, suffix: str) -> str:
    """A path for this task attempt alone, so a repeated task never meets its predecessor's file."""
    system, path = locate(folder)
    system.create_dir(path, recursive=True)
    return f"{folder}/part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex[:8]}.{suffix}"


def numbers(path: str, dtype: str) -> np.ndarray:
    """A flat file of numbers: memory-mapped on a mounted file system, else read."""
    system, inner = locate(path)
    if system.get_file_info(inner).size == 0:
        return np.empty(0, dtype)
    if isinstance(system, fs.LocalFileSystem):
        return np.memmap(inner, dtype, mode="r")
    with system.open_input_file(inner) as source:
        return np.frombuffer(source.read(), dtype)
