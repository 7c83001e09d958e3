"""Make the library importable in the executors' Python workers."""

import io
import zipfile
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

from creaseline.sources.files import FileSystem
from creaseline.sources.scratch import new_scratch_path

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_ARCHIVE_NAME = f"{_PACKAGE_DIR.name}.zip"
_SHIP_LOCK = Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute the library to the executors once per application, unless it was submitted as an archive."""
    with _SHIP_LOCK:
        if not _PACKAGE_DIR.is_dir() or any(
            name.endswith(f"/{_ARCHIVE_NAME}") for name in spark.sparkContext.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(
            buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
        ) as archive:
            for path in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.write(path, path.relative_to(_PACKAGE_DIR.parent))
        fs = FileSystem(spark, new_scratch_path(spark, "code"))
        fs.write_bytes(_ARCHIVE_NAME, buffer.getvalue())
        spark.sparkContext.addPyFile(f"{fs.root}/{_ARCHIVE_NAME}")
