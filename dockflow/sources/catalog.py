"""City catalog files and station-name lists.

Both are small JSON documents, one per file. They arrive either as a table of
``(path, city, body)`` rows or as files on storage; both roads meet in the
same DataFrame steps. The element split reuses the log's two-step parsing, so
a stray non-object element cannot null a whole file.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions.payload import is_json_object, json_array_elements, json_field, json_fields
from dockflow.operators.catalog import union_catalogs
from dockflow.operators.filters import tag_city
from dockflow.schemas import CATALOG_FIELDS

_BOM = "\ufeff"  # byte-order mark


def _strip_bom(col: str):
    return F.regexp_replace(F.col(col), "^" + _BOM, "")


def catalog_json_scan(files: DataFrame, body: str = "body", city: str = "city") -> DataFrame:
    """Station rows of every catalog file, tagged with the file's city.

    One row per object of the JSON array in ``body``. A leading byte-order
    mark, white space and layout do not matter. A field that is absent, null
    or of the wrong JSON type is null; extra fields are ignored; repeated
    objects give repeated rows.
    """
    elements = files.select(
        F.col(city).alias("city"), F.explode(json_array_elements(_strip_bom(body))).alias("element")
    ).where(is_json_object("element"))
    parsed = elements.select("city", json_fields("element", CATALOG_FIELDS).alias("s"))
    return parsed.select("city", *[json_field("s", f).alias(f.name) for f in CATALOG_FIELDS.fields])


def read_catalog_files(spark: SparkSession, paths_by_city: Mapping[str, str | Iterable[str]]) -> DataFrame:
    """Read catalog files from storage as ``(path, city, body)`` rows.

    Each file is read whole (``wholetext``), so pretty-printed arrays work.
    """
    frames = []
    for city, paths in paths_by_city.items():
        plist = [paths] if isinstance(paths, str) else list(paths)
        text = spark.read.text(plist, wholetext=True)
        frames.append(tag_city(text.select(F.input_file_name().alias("path"), F.col("value").alias("body")), city))
    return union_catalogs(*frames).select("path", "city", "body")


def station_list_scan(lists: DataFrame, body: str = "body", path: str = "path") -> DataFrame:
    """One row per listed name: path, city (the folder after ``lists/``), pos, name.

    Names are decoded JSON strings (escapes resolved, nothing else changed);
    a name repeated in one list gives two rows.
    """
    names = F.from_json(_strip_bom(body), "array<string>")
    return lists.select(
        F.col(path).alias("path"),
        F.regexp_extract(F.col(path), r"(?:^|/)lists/([^/]+)/", 1).alias("city"),
        F.posexplode(names).alias("pos", "name"),
    ).select("path", F.nullif(F.col("city"), F.lit("")).alias("city"), "pos", "name")


def read_station_lists(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Read station-name list files from storage as ``(path, body)`` rows."""
    plist = [paths] if isinstance(paths, str) else list(paths)
    text = spark.read.text(plist, wholetext=True)
    return text.select(F.input_file_name().alias("path"), F.col("value").alias("body"))
