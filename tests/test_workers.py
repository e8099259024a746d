"""Shipping the package to Python workers."""

import zipfile

from cdxforge.workers import ship_package


def test_ship_package_adds_one_archive_per_application(spark):
    before = list(spark.sparkContext._python_includes)
    ship_package(spark)
    ship_package(spark)
    added = [p for p in spark.sparkContext._python_includes if p not in before]
    assert len(added) <= 1
    archives = [p for p in spark.sparkContext._python_includes if p.endswith("cdxforge.zip")]
    assert archives
    from pyspark import SparkFiles

    names = zipfile.ZipFile(SparkFiles.get(archives[0])).namelist()
    assert "cdxforge/__init__.py" in names and "cdxforge/sources/warc.py" in names
