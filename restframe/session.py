"""One-time preparation of a Spark session for this library."""

from __future__ import annotations

import io
import os
import weakref
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from restframe.storage import is_local, scratch_path, write_file

_PACKAGE = Path(__file__).parent
_DEFAULT_SETTINGS = {
    # JSON allows duplicate keys and most parsers keep the last; by default Spark rejects the document.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # A Python worker holds several copies of each batch, outside Spark-managed memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Streaming state for already emitted records grows with the data, so keep it off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_sessions_with_package = weakref.WeakSet()


def prepare(spark: SparkSession) -> SparkSession:
    """Make the package importable on executors, and apply the default Spark settings it relies on.

    Settings already configured on the session are preserved. This function is idempotent.
    """
    sc = spark.sparkContext
    # A stream opens one state store per shuffle partition, and the default of 200 overloads a single machine.
    local_settings = (
        {"spark.sql.shuffle.partitions": sc.defaultParallelism}
        if is_local(spark)
        else {}
    )
    for name, value in (_DEFAULT_SETTINGS | local_settings).items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    if sc not in _sessions_with_package and _PACKAGE.is_dir():
        archive_path = f"{scratch_path(spark, _PACKAGE.name)}.zip"
        write_file(spark, archive_path, _zipped_package())
        sc.addPyFile(archive_path)
        # The planner for a Python streaming source runs in a separate process on the driver and gets no py-files.
        paths = (sc.environment.get("PYTHONPATH"), str(_PACKAGE.parent))
        sc.environment["PYTHONPATH"] = os.pathsep.join(filter(None, paths))
        _sessions_with_package.add(sc)
    return spark


def _zipped_package() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(_PACKAGE.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
