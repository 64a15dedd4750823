"""Uploaded receipt files.

Receipts are jpg, jpeg or png files. The extension test ignores case, which
Spark's ``pathGlobFilter`` cannot do, so files are listed by the
``binaryFile`` source and filtered with a column expression instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

IMAGE_EXTENSIONS = ("jpg", "jpeg", "png")


def is_image_path(path: Column) -> Column:
    """True when the text after the path's last dot is an image extension, any case."""
    ext = F.lower(F.substring_index(path, ".", -1))
    return F.coalesce((F.instr(path, ".") > 0) & ext.isin(*IMAGE_EXTENSIONS), F.lit(False))


def image_files(files: DataFrame) -> DataFrame:
    """Keep the rows of an uploaded-files table whose path names an image."""
    return files.filter(is_image_path(F.col("path")))


def receipt_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read every image file below ``folder`` as bytes, one row per file.

    Columns follow the uploaded-files table: ``path``, ``modification_time``,
    ``length`` and ``content``.
    """
    raw = (spark.read.format("binaryFile")
           .option("recursiveFileLookup", "true")
           .load(folder))
    return image_files(raw.select(
        "path",
        F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"),
        "length",
        "content",
    ))


def template_files(spark: SparkSession, folder: str) -> DataFrame:
    """Tax return templates stored as ``<user_id>.json`` files below ``folder``.

    Columns follow the templates table: ``user_id``, ``template`` (the file's
    UTF-8 text) and ``updated_at``. A missing folder raises Spark's
    path-not-found error rather than yielding no templates.
    """
    raw = (spark.read.format("binaryFile")
           .option("recursiveFileLookup", "true")
           .option("pathGlobFilter", "*.json")
           .load(folder))
    return raw.select(
        F.regexp_extract("path", r"([0-9]+)\.json$", 1).cast("bigint").alias("user_id"),
        F.decode("content", "UTF-8").alias("template"),
        F.col("modificationTime").cast("timestamp_ntz").alias("updated_at"))
