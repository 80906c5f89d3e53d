"""Files that tasks write and read themselves, by URI, on any store that pyarrow can reach."""

from __future__ import annotations

import re

from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of ``uri``; Hadoop spellings such as ``s3a://`` and ``file:/x`` are understood."""
    uri = re.sub(r"^s3[an]://", "s3://", uri)
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", uri))


def list_files(uri: str, suffixes: tuple[str, ...]) -> list[tuple[str, int]]:
    """URI and size of the files below ``uri`` with one of ``suffixes``; names starting with ``.`` or ``_`` are skipped."""
    store, path = locate(uri)
    info = store.get_file_info(path)
    if info.type == fs.FileType.File:
        return [(uri, info.size)]
    found = store.get_file_info(fs.FileSelector(path, recursive=True))
    return sorted((uri.rstrip("/") + x.path[len(path.rstrip("/")):], x.size) for x in found
                  if x.type == fs.FileType.File and x.base_name.endswith(suffixes) and x.base_name[0] not in "._")
