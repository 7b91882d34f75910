"""Access to shared storage from executor tasks, where the Hadoop client is unavailable."""

import re

from pyarrow import fs


def resolve_arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve an absolute path or Hadoop-style URI to a PyArrow file system and path."""
    if local_match := re.fullmatch(r"(?:file:(?://)?)?(/.*)", path):
        return fs.LocalFileSystem(), local_match[1]
    scheme, authority, uri_path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(/.*)", path
    ).groups("")
    file_system, root = fs.FileSystem.from_uri(
        f"{re.sub('^s3[an]$', 's3', scheme)}://{authority}/"
    )
    return file_system, root.rstrip("/") + uri_path
