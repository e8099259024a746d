"""cdxforge: Spark jobs that extract web pages from a crawl's capture index.

Given a list of domains and the directory-partitioned Parquet index of a web
crawl, the export selects the successful HTML captures of those domains, keeps
the newest capture of each distinct piece of content and writes CDX-style JSON
lines that say where each page sits in the archive files.  Around the export
sit reports on the list, the index and the written files, and a ranged reader
that fetches only the archive bytes an export names.

Everything is a composable ``DataFrame -> DataFrame`` or ``Column -> Column``
function; callers own the ``SparkSession``.
"""

__version__ = "0.1.0"
