"""Schemas of the capture index, the domain list and CDX records."""

from pyspark.sql import types as T

# The 19 data columns of the capture index, in their declared order.
INDEX_DATA_COLUMNS = (
    "url_surtkey",
    "url",
    "url_host_name",
    "url_host_registered_domain",
    "url_protocol",
    "url_port",
    "url_path",
    "url_query",
    "fetch_time",
    "fetch_status",
    "content_digest",
    "content_mime_type",
    "content_mime_detected",
    "content_charset",
    "content_languages",
    "warc_filename",
    "warc_record_offset",
    "warc_record_length",
    "warc_segment",
)

# Directory partition columns of the index.
INDEX_PARTITION_COLUMNS = ("crawl", "subset")

INDEX_COLUMNS = INDEX_DATA_COLUMNS + INDEX_PARTITION_COLUMNS

_INDEX_TYPES = {
    "url_port": T.IntegerType(),
    "fetch_time": T.TimestampType(),
    "fetch_status": T.ShortType(),
    "warc_record_offset": T.IntegerType(),
    "warc_record_length": T.IntegerType(),
}

# Declared schema of the index: everything nullable, nothing inferred.
INDEX_SCHEMA = T.StructType(
    [T.StructField(c, _INDEX_TYPES.get(c, T.StringType()), True) for c in INDEX_COLUMNS]
)

INDEX_DATA_SCHEMA = T.StructType([f for f in INDEX_SCHEMA.fields if f.name in INDEX_DATA_COLUMNS])

DOMAIN_LIST_SCHEMA = T.StructType([T.StructField("domain", T.StringType(), True)])

# JSON keys of a CDX record, in output order.
CDX_KEYS = (
    "urlkey",
    "timestamp",
    "url",
    "mime",
    "mime-detected",
    "status",
    "digest",
    "length",
    "offset",
    "filename",
    "languages",
    "encoding",
)

# The same fields as DataFrame column names (no hyphen).
CDX_COLUMNS = tuple(k.replace("-", "_") for k in CDX_KEYS)

# Fields that print as "" rather than null when missing.
CDX_OPTIONAL_KEYS = ("mime", "mime-detected", "languages", "encoding")

CDX_SCHEMA = T.StructType([T.StructField(k, T.StringType(), True) for k in CDX_KEYS])

CDX_FIELDS_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in CDX_COLUMNS])
