"""Distribute this library to executors so that Python workers can import it."""

import io
import weakref
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from kerbline.sources.storage import new_scratch_path, write_bytes

_contexts_with_library = weakref.WeakSet()


def distribute_library(spark: SparkSession) -> None:
    """Zip the library and send it to the executors once per SparkContext.

    Skipped if the library was imported from an archive, since the executors already have it.
    """
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    if sc in _contexts_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    zip_path = f"{new_scratch_path(spark, package_dir.name)}.zip"
    write_bytes(spark, zip_path, buffer.getvalue())
    sc.addPyFile(zip_path)
    _contexts_with_library.add(sc)
