"""Distribute the library's source code to the executors, for operators that run Python there."""

import io
import threading
import zipfile
from importlib import resources

from pyspark.sql import SparkSession

from tickvault.files import Folder
from tickvault.scaling.scratch import get_application_folder

_ARCHIVE_NAME = "tickvault-sources.zip"
_SHIP_LOCK = threading.Lock()
_shipped_app_ids: set[str] = set()


def _build_source_archive() -> bytes:
    buffer = io.BytesIO()
    pending_folders = [("tickvault", resources.files("tickvault"))]
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        while pending_folders:
            path, folder = pending_folders.pop()
            for entry in folder.iterdir():
                if entry.is_dir():
                    pending_folders.append((f"{path}/{entry.name}", entry))
                elif entry.name.endswith(".py"):
                    archive.writestr(f"{path}/{entry.name}", entry.read_bytes())
    return buffer.getvalue()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, once per application."""
    sc = spark.sparkContext
    with _SHIP_LOCK:
        if sc.applicationId not in _shipped_app_ids:
            folder = Folder(spark, get_application_folder(spark))
            folder.write(_ARCHIVE_NAME, _build_source_archive())
            sc.addPyFile(f"{folder.path}/{_ARCHIVE_NAME}")
            _shipped_app_ids.add(sc.applicationId)
