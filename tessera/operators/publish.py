"""Publishing written folders atomically.

A load writes its tables into a folder of its own and then publishes that folder as the next
version of a warehouse.  A version is one small file.  It is written under another name and then renamed, so it appears
whole or not at all, however a writer stops.  Readers take the versions that exist when they start.
Published folders are never changed, so readers and writers do not disturb each other.

The warehouse needs a file system, such as HDFS, whose rename is atomic and does not replace a file.  On a
local disk two writers that publish in the same instant can still replace each other's version; object stores without such
a rename are not supported.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_VERSIONS, _FULL, _MORE = "_versions", "full", "more"


class PublishConflict(RuntimeError):
    """Another writer has published since the load began."""


def _folder(spark: SparkSession, home: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{home.rstrip('/')}/{_VERSIONS}")
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def _read(fs, path) -> str:
    stream = fs.open(path)
    try:
        return stream.readUTF()
    finally:
        stream.close()


def published(spark: SparkSession, home: str) -> tuple[int, list[str]]:
    """The newest version (0 if there is none) and the folders that make it up, oldest first."""
    path, fs = _folder(spark, home)
    if not fs.exists(path):
        return 0, []
    files = sorted(((f.getPath(), f.getLen()) for f in fs.listStatus(path) if not f.getPath().getName().startswith(".")),
                   key=lambda file: file[0].getName(), reverse=True)
    folders: list[str] = []
    for file, size in files:
        if not size:
            continue  # a version that was never filled holds nothing
        kind, folder = _read(fs, file).split(" ", 1)
        folders.insert(0, f"{home.rstrip('/')}/{folder}")
        if kind == _FULL:
            break
    return (int(files[0][0].getName()) if files else 0), folders


def new_folder(home: str) -> str:
    """A folder for one load, not yet published."""
    return f"{home.rstrip('/')}/load-{uuid.uuid4().hex}"


def publish(spark: SparkSession, home: str, folder: str, after: int, full: bool = False) -> None:
    """Publish ``folder`` as the version that follows ``after``.

    A ``full`` version replaces all earlier ones; any other adds to them.  Raises
    ``PublishConflict`` if another writer has published that version.
    """
    path, fs = _folder(spark, home)
    make = spark._jvm.org.apache.hadoop.fs.Path
    file, draft = make(path, f"{after + 1:010d}"), make(path, f".{uuid.uuid4().hex}")
    stream = fs.create(draft, False)
    stream.writeUTF(f"{_FULL if full else _MORE} {folder.rstrip('/').rsplit('/', 1)[1]}")
    stream.close()
    if fs.exists(file) or not fs.rename(draft, file):
        fs.delete(draft, False)
        raise PublishConflict(f"version {after + 1} of {home} exists already")
