"""Make the package importable in executors' Python workers.

Operators that run Python on executors (pandas UDFs, ``mapInPandas``) call
:func:`ship_package` first. It zips this package once per driver process and
adds it with ``SparkContext.addPyFile``, which distributes it to every
executor through Spark's own file server. When the package is already
installed on the workers this is harmless.
"""

from __future__ import annotations

import os
import tempfile
import threading
import zipfile

from pyspark.sql import SparkSession

#: Rows go to Python workers in Arrow batches of about this size, unless the session sets a size of its own. A stage
#: holds a few copies of its batch, and several stages of a task run at once, each in a worker of its own.
BATCH_BYTES = 4 << 20
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_lock = threading.Lock()
_zip_path: str | None = None
_shipped: set[str] = set()


def _package_zip() -> str:
    global _zip_path
    if _zip_path is None:
        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        parent = os.path.dirname(pkg_dir)
        folder = tempfile.mkdtemp(prefix="lmkit-pkg-")
        path = os.path.join(folder, "lmkit.zip")
        with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
            for root, dirs, files in os.walk(pkg_dir):
                dirs[:] = [d for d in dirs if d != "__pycache__"]
                for name in files:
                    if name.endswith((".py", ".sql")):
                        full = os.path.join(root, name)
                        zf.write(full, os.path.relpath(full, parent))
        _zip_path = path
    return _zip_path


def ship_package(spark: SparkSession) -> None:
    """Add this package to the executors of ``spark`` (once per context), and
    bound the memory that its Python workers take for a batch of rows."""
    sc = spark.sparkContext
    if BATCH_BYTES_CONF not in spark.conf.getAll:
        spark.conf.set(BATCH_BYTES_CONF, str(BATCH_BYTES))
    key = sc.applicationId
    with _lock:
        if key in _shipped:
            return
        sc.addPyFile(_package_zip())
        _shipped.add(key)
