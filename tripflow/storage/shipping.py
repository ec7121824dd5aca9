"""Distribution of this library to executors, for the few steps that run Python workers."""

import io
from pathlib import Path
from zipfile import ZipFile

from pyspark.sql import SparkSession

from tripflow.storage.files import Folder
from tripflow.storage.scratch import create_scratch_folder

_ARCHIVE_NAME = "tripflow-library.zip"


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on executors without installing it. Repeat calls are no-ops."""
    package = Path(__file__).parents[1]
    # If the library was imported from an archive, it was already distributed via `--py-files`.
    if not package.is_dir() or any(
        f.endswith(_ARCHIVE_NAME) for f in spark.sparkContext.listFiles
    ):
        return
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for source in sorted(package.rglob("*.py")):
            archive.writestr(
                source.relative_to(package.parent).as_posix(), source.read_bytes()
            )
    scratch_dir = create_scratch_folder(spark, "library")
    Folder(spark, scratch_dir).publish_bytes(_ARCHIVE_NAME, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{scratch_dir}/{_ARCHIVE_NAME}")
