"""Making a Python package importable in Spark's Python workers.

Executor-side Python (the WARC reader's ``mapInPandas`` function) is pickled
by reference to its module, so workers must be able to import the package.
When it is not installed on the executors, ``ship_package`` zips the
package's source files and adds the archive with ``SparkContext.addPyFile``,
the programmatic form of ``--py-files``.  It runs once per application and
package.
"""

import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

_shipped: set[str] = set()


def ship_package(spark: SparkSession, package_dir: Path | None = None) -> None:
    """Add a zip of ``package_dir`` (default: this package) to the workers' Python path."""
    root = Path(package_dir) if package_dir is not None else Path(__file__).resolve().parent
    sc = spark.sparkContext
    key = f"{sc.applicationId}:{root}"
    if key in _shipped:
        return
    archive = Path(tempfile.mkdtemp(prefix=f"{root.name}-pyfiles-")) / f"{root.name}.zip"
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for source in sorted(root.rglob("*.py")):
            zf.write(source, source.relative_to(root.parent))
    sc.addPyFile(str(archive))
    _shipped.add(key)
