"""Scan trees of JSON export files as one DataFrame.

Every ``*.json`` file at any depth under a folder is read (``**`` globs are
not recursive in Spark, so ``recursiveFileLookup`` with ``pathGlobFilter`` is
used), malformed records fail the read (``FAILFAST``), and each row keeps the
path of the file it came from, taken from the scan's ``_metadata`` column.

Layouts:
    lines     one record per line (also one-line arrays); splittable, the default
    document  every file is one JSON document (an indented object or array)
    auto      files of any layout: each is split into its records first
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, StringType, StructField, StructType, VariantType

from crmflow.functions import lenient
from crmflow.functions.paths import file_path_below
from crmflow.session import scratch_dir

JSON_GLOB = "*.json"
FILE_COLUMN = "filename"


class LandingReadError(RuntimeError):
    """A landed file or folder cannot be read as JSON records."""


def _reader(spark: SparkSession, schema: StructType | None, multi_line: bool, since: datetime | None = None):
    r = (spark.read.option("recursiveFileLookup", "true")
         .option("pathGlobFilter", JSON_GLOB)
         .option("mode", "FAILFAST")
         .option("multiLine", "true" if multi_line else "false"))
    if since is not None:
        r = r.option("timeZone", "UTC").option("modifiedAfter", since.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S"))
    if schema is not None:
        r = r.schema(schema)
    return r


def infer_schema(spark: SparkSession, paths: list[str] | str, multi_line: bool = False) -> StructType:
    """Distributed JSON schema inference over every record (fields sorted by name)."""
    try:
        return _reader(spark, None, multi_line).json(paths).schema
    except Exception as exc:
        if "UNABLE_TO_INFER_SCHEMA" in str(exc) or "PATH_NOT_FOUND" in str(exc):
            raise LandingReadError(f"no JSON records found under {paths}") from exc
        raise


def scan_json(spark: SparkSession, path: str, schema: StructType | None = None,
              layout: str = "lines", root: str | None = None) -> DataFrame:
    """Read all ``*.json`` files below ``path`` with a ``filename`` column.

    ``filename`` is the decoded file path, relative to ``root`` when given.
    Without a schema, one is inferred over all records. A folder without any
    matching file raises ``LandingReadError`` instead of giving zero rows.
    """
    if layout == "lines":
        if schema is None:
            schema = infer_schema(spark, path)
        df = _require_files(_reader(spark, schema, False).json(path), path)
        return df.select(*[F.col(f"`{c}`") for c in df.columns],
                         file_path_below(root or "").alias(FILE_COLUMN))
    if layout == "document":
        if schema is None:
            schema = infer_schema(spark, path, multi_line=True)
        df = _require_files(_reader(spark, schema, True).json(path), path)
        return df.select(*[F.col(f"`{c}`") for c in df.columns],
                         file_path_below(root or "").alias(FILE_COLUMN))
    if layout == "auto":
        return scan_mixed_layouts(spark, path, schema=schema, root=root)
    raise ValueError(f"unknown layout {layout!r}; use 'lines', 'document' or 'auto'")


def scan_modified(spark: SparkSession, path: str, schema: StructType, root: str, since: datetime | None) -> DataFrame:
    """Records of the files below ``path`` written after ``since`` (all if None), possibly none.

    Older files are listed but not read. Adds ``filename`` and ``modified_at``.
    """
    df = _reader(spark, schema, False, since).json(path)
    return df.select(*[F.col(f"`{c}`") for c in schema.names], file_path_below(root).alias(FILE_COLUMN),
                     F.col("_metadata.file_modification_time").alias("modified_at"))


def _require_files(df: DataFrame, path: str) -> DataFrame:
    """``df`` if its scan found at least one file; the file index is built when the frame is."""
    if not df.inputFiles():
        raise LandingReadError(f"no *.json file under {path}")
    return df


def top_level_keys(spark: SparkSession, path: str) -> list[str]:
    """Distinct top-level keys over all records below ``path``, sorted.

    Keys are found with a distributed ``json_object_keys`` and ``distinct``;
    only the key names (a short list) come back to the driver.
    """
    lines = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", JSON_GLOB).text(path)
             .where(F.trim("value") != ""))
    keys = lines.select(F.explode(F.json_object_keys("value")).alias("k")).distinct()
    return sorted(r.k for r in keys.collect())


def scan_shallow(spark: SparkSession, path: str, columns: list[str] | None = None,
                 root: str | None = None) -> DataFrame:
    """Read top-level keys only, each kept as its JSON text (all keys when ``columns`` is None).

    Values are read as VARIANT, so nothing below the top level is inferred and a
    JSON string keeps its quotes; JSON null gives NULL.
    """
    if columns is None:
        columns = top_level_keys(spark, path)
    df = _require_files(_reader(spark, variants(columns), False).json(path), path)
    return df.select(*json_texts(columns), file_path_below(root or "").alias(FILE_COLUMN))


def variants(columns: list[str]) -> StructType:
    return StructType([StructField(c, VariantType(), True) for c in columns])


def json_texts(columns: list[str]) -> list:
    """VARIANT columns as their JSON text."""
    return [lenient.as_json_text(f"`{c}`").alias(c) for c in columns]


# ---------------------------------------------------------------- mixed layouts

def _one_json_value(text):
    """True when ``text`` holds exactly one JSON value and nothing after it.

    Wrapped in brackets, one value is an array of length one; a second value
    after the first makes the wrapped text invalid (length NULL).
    """
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, F.lit(False))


def file_records(texts: DataFrame) -> DataFrame:
    """``texts`` (value: a whole file) with ``records``, the JSON text of each; NULL if the file can't be read.

    A file holds one JSON value a line, or a single one over many lines. An array,
    in either case, holds one record in each element.
    """
    lines = F.filter(F.split("value", "\n"), lambda s: F.trim(s) != "")
    values = (F.when(F.forall(lines, _one_json_value) & (F.size(lines) > 0), lines)
              .when(_one_json_value(F.col("value")), F.array("value")))
    elements = lambda v: F.when(F.ltrim(v).startswith("["), F.from_json(v, "array<string>")).otherwise(F.array(v))
    return texts.withColumn("records", F.flatten(F.transform(values, elements)))


def scan_mixed_layouts(spark: SparkSession, path: str, schema: StructType | None = None,
                       root: str | None = None) -> DataFrame:
    """Read a folder whose files mix line-delimited, array and single-object JSON.

    The tasks that read the files split them into records, which are stored one a
    line with their file's path and read again with one schema. So a file's layout
    never changes the rows or types, and no list of files reaches the driver.
    """
    texts = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", JSON_GLOB)
             .text(path, wholetext=True).select(file_path_below(root or "").alias(FILE_COLUMN), "value"))
    unreadable, seen, lines = F.col("records").isNull(), Observation(), scratch_dir(spark, "records")
    found = file_records(texts).observe(seen, F.count(F.lit(1)).alias("files"), F.count_if(unreadable).alias("bad"),
                                        F.min(F.when(unreadable, F.col(FILE_COLUMN))).alias("example"))
    name = F.to_json(F.struct(FILE_COLUMN))  # {"filename":"..."}, which the record joins before the last brace
    record = F.translate("record", "\r\n", "  ")  # line breaks stand between JSON tokens only
    (found.select(FILE_COLUMN, F.explode("records").alias("record"))
     .select(F.concat(F.regexp_replace(name, r"\}$", ""), F.lit(',"record":'), record, F.lit("}")))
     .write.text(lines))
    counts = seen.get
    if not counts["files"]:
        raise LandingReadError(f"no *.json file under {path}")
    if counts["bad"]:
        raise LandingReadError(f"unreadable JSON layout in {counts['bad']} file(s), e.g. {counts['example']}")
    reader = spark.read.option("mode", "FAILFAST")
    if schema is not None:
        reader = reader.schema(StructType([StructField(FILE_COLUMN, StringType()), StructField("record", schema)]))
    return reader.json(lines).select("record.*", FILE_COLUMN)


_NUMERIC_ORDER = ("LongType", "DecimalType", "DoubleType")


def merge_json_types(a: DataType, b: DataType) -> DataType:
    """Widen two inferred JSON types the way JSON inference does across records.

    Structs merge field by field, arrays by element, integers and fractions
    give double, and any other disagreement gives string.
    """
    if a == b:
        return a
    if isinstance(a, StructType) and isinstance(b, StructType):
        fields = {f.name: f.dataType for f in a.fields}
        for f in b.fields:
            fields[f.name] = merge_json_types(fields[f.name], f.dataType) if f.name in fields else f.dataType
        return StructType([StructField(n, t, True) for n, t in sorted(fields.items())])
    if isinstance(a, ArrayType) and isinstance(b, ArrayType):
        return ArrayType(merge_json_types(a.elementType, b.elementType), True)
    na, nb = type(a).__name__, type(b).__name__
    if na in _NUMERIC_ORDER and nb in _NUMERIC_ORDER:
        return DoubleType()
    if na == "NullType":
        return b
    if nb == "NullType":
        return a
    return StringType()
