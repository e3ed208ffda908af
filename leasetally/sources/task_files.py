"""File operations that run on executors, using PyArrow filesystems.

Spark's built-in file source skips empty files and names starting with '_' or '.', and holds the full file listing on
the driver. Addresses are Hadoop-style URIs: they include a scheme and are not percent-encoded.
"""

import re
import shutil
import sys
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENTRY_SCHEMA = "address string, is_folder boolean"
URI_PATTERN = re.compile(
    r"(?P<scheme>[\w+.-]+):(?://(?P<host>[^/]*))?(?P<path>/.*)", re.DOTALL
)
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_filesystem_cache: dict[str, tuple[fs.FileSystem, str]] = {}


def list_folders(
    batches: Iterable[pa.RecordBatch], folders_per_task: int
) -> Iterator[pa.RecordBatch]:
    """List files recursively. Subdirectories beyond `folders_per_task` are returned for other tasks to list."""
    pending_dirs = [
        address for batch in batches for address in batch["address"].to_pylist()
    ]
    for _ in range(len(pending_dirs) + folders_per_task):
        if not pending_dirs:
            break
        directory = pending_dirs.pop()
        filesystem, path = _resolve_filesystem(directory)
        files = []
        for entry in filesystem.get_file_info(fs.FileSelector(path)):
            (pending_dirs if entry.type == fs.FileType.Directory else files).append(
                f"{directory}/{entry.base_name}"
            )
        yield _build_entry_batch(files, False)
    yield _build_entry_batch(pending_dirs, True)


def read_file(address: str) -> bytes:
    filesystem, path = _resolve_filesystem(address)
    with filesystem.open_input_stream(path, compression=None) as stream:
        return stream.read()


def can_see(address: str) -> bool:
    """Return whether Arrow can access a path. Arrow lacks Hadoop's credentials and some of its filesystems."""
    try:
        filesystem, path = _resolve_filesystem(address)
        return filesystem.get_file_info(path).type != fs.FileType.NotFound
    except (OSError, pa.ArrowException):
        return False


def concat_part_files(parts_dir: str, header: str, target: str) -> None:
    """Concatenate `header` and any part files in `parts_dir` into a single file. Safe to retry."""
    (source_fs, source_path), (target_fs, target_path) = _resolve_filesystem(
        parts_dir
    ), _resolve_filesystem(target)
    entries = source_fs.get_file_info(
        fs.FileSelector(source_path, allow_not_found=True)
    )
    parent_dir = target_path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
    target_fs.create_dir(parent_dir)
    with target_fs.open_output_stream(temp_path, compression=None) as output_stream:
        output_stream.write(header.encode())
        for part_path in sorted(
            entry.path for entry in entries if entry.base_name.startswith("part-")
        ):
            with source_fs.open_input_stream(
                part_path, compression=None
            ) as input_stream:
                shutil.copyfileobj(input_stream, output_stream)
    target_fs.move(temp_path, target_path)


def _build_entry_batch(addresses: list[str], is_folder: bool) -> pa.RecordBatch:
    flags = pa.repeat(is_folder, len(addresses))
    return pa.record_batch(
        {"address": pa.array(addresses, pa.string()), "is_folder": flags}
    )


def _resolve_filesystem(address: str) -> tuple[fs.FileSystem, str]:
    scheme, host, path = URI_PATTERN.fullmatch(address).groups("")
    root_uri = f"{ARROW_SCHEMES.get(scheme, scheme)}://{quote(host, safe=':@')}/"
    if root_uri not in _filesystem_cache:
        _filesystem_cache[root_uri] = fs.FileSystem.from_uri(root_uri)
    filesystem, base_path = _filesystem_cache[root_uri]
    return filesystem, base_path.rstrip("/") + path
