"""CDX field projection and JSON-line serialization.

A CDX record has twelve keys in a fixed order and every value is a JSON
string.  The line is built with ``to_json`` so quotes, backslashes and control
characters are always escaped while '/' and non-ASCII text stay as they are.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdxforge.schemas import CDX_COLUMNS, CDX_KEYS, CDX_OPTIONAL_KEYS

_EPOCH_NTZ = "1970-01-01 00:00:00"


def utc_wall_clock(c: Column, dtype: T.DataType) -> Column:
    """The UTC wall-clock time of ``c`` as TIMESTAMP_NTZ.

    A TIMESTAMP is an instant: its microseconds since the epoch are added to
    the NTZ epoch, which involves no time zone, so neither the session zone
    nor daylight-saving overlaps can shift the result.  A TIMESTAMP_NTZ
    column is taken to hold UTC wall-clock time already.
    """
    if isinstance(dtype, T.TimestampNTZType):
        return c
    if not isinstance(dtype, T.TimestampType):
        raise TypeError(f"expected a timestamp column, got {dtype.simpleString()}")
    epoch = F.lit(_EPOCH_NTZ).cast(T.TimestampNTZType())
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), epoch)


def utc_text(c: Column, dtype: T.DataType, date_sep: str = "", mid: str = "", time_sep: str = "") -> Column:
    """UTC wall-clock text ``yyyy<ds>MM<ds>dd<mid>HH<ts>mm<ts>ss``, fractions dropped.

    Built from the NTZ value's fields, which involve no time zone, so no
    session zone (or daylight-saving gap in it) can change the text.
    """
    ntz = utc_wall_clock(c, dtype)
    fmt = f"%04d{date_sep}%02d{date_sep}%02d{mid}%02d{time_sep}%02d{time_sep}%02d"
    return F.when(
        ntz.isNotNull(),
        F.format_string(
            fmt,
            F.year(ntz),
            F.month(ntz),
            F.dayofmonth(ntz),
            F.hour(ntz),
            F.minute(ntz),
            F.floor(F.second(ntz)).cast("int"),
        ),
    )


def cdx_timestamp(c: Column, dtype: T.DataType) -> Column:
    """14-digit UTC CDX timestamp ``yyyyMMddHHmmss``."""
    return utc_text(c, dtype)


def utc_date(c: Column, dtype: T.DataType) -> Column:
    """UTC calendar date of a timestamp, independent of the session zone."""
    return F.to_date(utc_wall_clock(c, dtype))


def cdx_fields_of(value: Callable[[str], Column], ts_type: T.DataType) -> list[Column]:
    """The twelve CDX fields as strings, where ``value`` gives an index column by name; NULL stays NULL."""
    sources = {
        "urlkey": value("url_surtkey"),
        "timestamp": cdx_timestamp(value("fetch_time"), ts_type),
        "url": value("url"),
        "mime": value("content_mime_type"),
        "mime_detected": value("content_mime_detected"),
        "status": value("fetch_status").cast("string"),
        "digest": value("content_digest"),
        "length": value("warc_record_length").cast("string"),
        "offset": value("warc_record_offset").cast("string"),
        "filename": value("warc_filename"),
        "languages": value("content_languages"),
        "encoding": value("content_charset"),
    }
    return [sources[name].cast("string").alias(name) for name in CDX_COLUMNS]


def cdx_field_columns(df: DataFrame) -> list[Column]:
    """The twelve CDX fields of capture rows as strings; NULL stays NULL."""
    return cdx_fields_of(F.col, df.schema["fetch_time"].dataType)


def project_cdx_fields(captures: DataFrame) -> DataFrame:
    """Select and rename the twelve CDX fields, as typed strings."""
    return captures.select(*cdx_field_columns(captures))


def cdx_json(fields: dict[str, Column]) -> Column:
    """One compact JSON object from the twelve CDX field columns.

    ``fields`` maps column names (``mime_detected`` style) to string columns.
    Optional fields print as "" when NULL, the others as JSON null.
    """
    parts = []
    for key, name in zip(CDX_KEYS, CDX_COLUMNS):
        value = fields[name]
        if key in CDX_OPTIONAL_KEYS:
            value = F.coalesce(value, F.lit(""))
        parts.append(value.alias(key))
    return F.to_json(F.struct(*parts), {"ignoreNullFields": "false"})


def serialize_cdx_fields(fields: DataFrame) -> DataFrame:
    """Turn a frame of the twelve CDX field columns into ``cdx_record`` lines."""
    return fields.select(cdx_json({c: F.col(c) for c in CDX_COLUMNS}).alias("cdx_record"))


def cdx_record_column(captures: DataFrame) -> Column:
    """The CDX JSON line of each capture row."""
    cols = cdx_field_columns(captures)
    return cdx_json(dict(zip(CDX_COLUMNS, cols)))


def serialize_cdx_json(captures: DataFrame) -> DataFrame:
    """CDX JSON lines for any capture rows, without filtering or dedup."""
    return captures.select(cdx_record_column(captures).alias("cdx_record"))


# Reference SQL (DuckDB) of the field projection and of the serialization of
# one partition's captures.
PROJECT_CDX_FIELDS_SQL = """
SELECT url_surtkey AS urlkey, strftime(timezone('UTC', fetch_time), '%Y%m%d%H%M%S') AS timestamp, url,
       content_mime_type AS mime, content_mime_detected AS mime_detected, CAST(fetch_status AS VARCHAR) AS status,
       content_digest AS digest, CAST(warc_record_length AS VARCHAR) AS length,
       CAST(warc_record_offset AS VARCHAR) AS offset, warc_filename AS filename,
       content_languages AS languages, content_charset AS encoding
FROM capture_index
"""

# The line of one capture row.
CDX_RECORD_SQL = """json_object(
  'urlkey', url_surtkey, 'timestamp', strftime(timezone('UTC', fetch_time), '%Y%m%d%H%M%S'), 'url', url,
  'mime', coalesce(content_mime_type, ''), 'mime-detected', coalesce(content_mime_detected, ''),
  'status', CAST(fetch_status AS VARCHAR), 'digest', content_digest,
  'length', CAST(warc_record_length AS VARCHAR), 'offset', CAST(warc_record_offset AS VARCHAR),
  'filename', warc_filename, 'languages', coalesce(content_languages, ''),
  'encoding', coalesce(content_charset, ''))::VARCHAR"""

SERIALIZE_CDX_JSON_SQL = f"""
SELECT {CDX_RECORD_SQL} AS cdx_record
FROM capture_index WHERE crawl = 'CC-MAIN-2025-30' AND subset = 'warc'
"""
