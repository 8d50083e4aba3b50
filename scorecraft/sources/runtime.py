"""Making the package importable in Python workers.

Jobs that run pandas code on executors (applyInPandas, mapInPandas) need
`scorecraft` there. When workers cannot import it (it is not installed on the
nodes), the package is zipped in memory, written once to the session's shared
folder and registered with `addPyFile`, which distributes it to every executor.
"""

from __future__ import annotations

import hashlib
import io
import os
import zipfile

from pyspark.sql import SparkSession

_SHIPPED = set()


def _package_zip() -> bytes:
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    parent = os.path.dirname(root)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in sorted(files):
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, parent))
    return buf.getvalue()


def ensure_importable(spark: SparkSession) -> None:
    """Register the package with the session's executors once."""
    from scorecraft.sources.storage import _hadoop_fs, shared_dir
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    payload = _package_zip()
    digest = hashlib.sha1(payload).hexdigest()[:12]
    path = f"{shared_dir(spark)}/scorecraft/code/scorecraft-{digest}.zip"
    fs, target = _hadoop_fs(spark, path)
    if not fs.exists(target):
        out = fs.create(target, True)
        out.write(bytearray(payload))
        out.close()
    spark.sparkContext.addPyFile(path)
    _SHIPPED.add(app)
