"""Distribute this package to the Python workers of a cluster that does not have it installed."""

import io
import zipfile
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

from spotwatt.scratch import new_scratch_path, remove_at_exit
from spotwatt.sources import folders

_PACKAGE_DIR = Path(__file__).parent
_shipped_app_ids: set[str] = set()
_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship the package to the executors once per application, unless it runs from an archive submitted with the job."""
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    module.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    module.read_bytes(),
                )
        archive_dir = folders.qualify_path(spark, new_scratch_path(spark, "code"))
        folders.write_bytes(
            spark, f"{archive_dir}/spotwatt-modules.zip", zip_buffer.getvalue()
        )
        remove_at_exit(spark, archive_dir)
        sc.addPyFile(f"{archive_dir}/spotwatt-modules.zip")
        _shipped_app_ids.add(sc.applicationId)
