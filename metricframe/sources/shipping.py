"""Make the package importable in the executors' Python workers, whether or not it is installed there."""

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from metricframe.sources.files import HadoopPath
from metricframe.sources.scratch import create_scratch_dir

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_ARCHIVE_NAME = f"{_PACKAGE_DIR.name}-tasks.zip"


def ship_package(spark: SparkSession) -> None:
    """Zip the package source and distribute it to the executors, once per application.

    Does nothing if the package was imported from an archive, since `--py-files` has already distributed it.
    """
    sc = spark.sparkContext
    if not _PACKAGE_DIR.is_dir() or any(
        name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module_path in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module_path.relative_to(_PACKAGE_DIR.parent).as_posix(),
                module_path.read_bytes(),
            )
    archive_path = HadoopPath(
        spark, f"{create_scratch_dir(spark, 'code')}/{_ARCHIVE_NAME}"
    )
    archive_path.write_bytes(buffer.getvalue())
    sc.addPyFile(archive_path.uri())
