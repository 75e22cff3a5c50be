"""File archives: tables that store a folder as one row per file, with `file_path` and `body`."""

import posixpath
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row

from clickmill.sources import files


def restore(archive: DataFrame, folder: str) -> str:
    """Write an archive's files into `folder` from the executors, and return the folder.

    Each file is written atomically, so a stream can safely monitor the folder. Existing files are
    skipped, which makes retries and reruns idempotent.
    """
    spark = archive.sparkSession
    files.make_folder(spark, folder)
    fs, root = files.resolve_arrow_path(spark, folder)

    def write_partition(rows: Iterable[Row]) -> None:
        for relative_path, body in rows:
            if {"", ".", ".."} & set(relative_path.split("/")):
                raise ValueError(
                    f"The archived path {relative_path!r} does not name a file inside the folder."
                )
            target_path = f"{root}/{relative_path}"
            if fs.get_file_info(target_path).is_file:
                continue
            parent = posixpath.dirname(target_path)
            temp_path = f"{parent}/.{uuid.uuid4().hex}"
            fs.create_dir(parent)
            with fs.open_output_stream(temp_path) as stream:
                stream.write(body.encode())
            fs.move(temp_path, target_path)

    archive.select("file_path", "body").foreachPartition(write_partition)
    return folder
