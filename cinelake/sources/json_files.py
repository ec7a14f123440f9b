"""Landed JSON documents: JSON Lines or indented arrays, read with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.functions.documents import only_texts, untyped_texts
from cinelake.functions.paths import date_from_path


def read_documents(spark: SparkSession, paths: list[str] | str, schema: T.StructType, json_array: bool) -> DataFrame:
    """Documents from JSON Lines (splittable) or from indented JSON array files.

    The declared schema keeps absent fields null and makes an empty array file
    give no rows instead of an error.  ``ingest_date`` comes from the
    ``yyyy/MM/dd`` part of each file's path.
    """
    reader = spark.read.schema(untyped_texts(schema)).option("mode", "PERMISSIVE").option("allowNonNumericNumbers", "false")
    if json_array:
        reader = reader.option("multiLine", "true")
    fields = [only_texts(F.col(f.name), f.dataType).alias(f.name) for f in schema]
    return reader.json(paths).select(*fields, date_from_path(F.col("_metadata.file_path")).alias("ingest_date"))
