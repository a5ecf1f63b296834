"""Read and write RFC 4180 CSV so that values round-trip losslessly."""

import re
import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airside.operators.lookup import lookup_join
from airside.operators.numbering import with_running_total
from airside.sources import storage

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}

# Multiline CSV is not splittable in Spark, so limit the file size to keep reads parallel.
ROWS_PER_FILE = 500_000

# Lines are joined to runs by block, so the block size bounds the join fan-out.
LINES_PER_BLOCK = 1024

# Matches a line of quoted or unquoted fields; the last field may continue on the next line.
_QUOTED, _PLAIN = '(?:"[^"]*+")', '[^",\r]*+'
_WELL_QUOTED = f'^\ufeff?(?:(?:{_QUOTED}++|{_PLAIN})[,\r])*+(?:{_QUOTED}*+(?:"[^"]*+)?|{_PLAIN})\\z'


def is_csv(path: str) -> bool:
    """Return whether a file or folder has a ``.csv`` extension."""
    return path.rstrip("/").lower().endswith(".csv")


def write_csv(df: DataFrame, path: str) -> None:
    """Write a folder of CSV files with headers, overwriting any existing output.

    Nulls are written as empty fields and empty strings as a pair of quotes.
    """
    _build_writer(df).mode("overwrite").csv(path)


def write_single_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame that is known to be small, such as a KPI row, as a single part file."""
    write_csv(df.coalesce(1), path)


def write_large_csv(df: DataFrame, file: str) -> None:
    """Write a DataFrame of any size to a single new file, preserving row order.

    Tasks write compressed part files in parallel; one stream decompresses and concatenates them.
    """
    spark = df.sparkSession
    with storage.working_folder(spark, "csv-parts") as folder:
        _build_writer(df.limit(0)).csv(f"{folder}/header", compression="none")
        _build_writer(df).csv(f"{folder}/records", compression="snappy", header=False)
        parts = [
            *_list_part_files(spark, f"{folder}/header"),
            *_list_part_files(spark, f"{folder}/records"),
        ]
        storage.concatenate(spark, parts, file)


def _build_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.options(
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        maxRecordsPerFile=ROWS_PER_FILE,
        **_DIALECT,
    )


def _list_part_files(spark: SparkSession, folder: str) -> list[str]:
    """List part files in numeric (partition, file) order, as both can exceed their zero padding."""

    def sort_key(name: str) -> list[int]:
        return [
            int(number)
            for number in re.match(r"part-(\d+)-.*c(\d+)\.csv", name).groups()
        ]

    return [
        f"{folder}/{name}"
        for name in sorted(storage.list_entries(spark, folder), key=sort_key)
    ]


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read CSV with an explicit schema, or with all columns as strings; types are never inferred.

    Regardless of input size, the job fails on a wrong field count, a stray quote, or a header or
    value that does not match the schema. The extra scan to validate quotes is skipped only for a
    folder with an explicit schema, such as an export being read back. A single file larger than
    one input split is read in parallel.
    """
    reader = spark.read.options(multiLine=True, **_read_options())
    if schema is not None:
        reader = reader.schema(schema).options(enforceSchema=False)
    df = reader.csv(path)
    file_size = storage.get_file_size(spark, path)
    if file_size or schema is None:
        _check_quotes(spark, path)
    if file_size <= spark._jconf.filesMaxPartitionBytes():
        return df
    if schema is not None:
        _check_header(spark, path, schema)
    return _parse_records_across_splits(spark, path, df.schema).select("fields.*")


def read_large_csv(
    spark: SparkSession, file: str, schema: StructType, position: str
) -> DataFrame:
    """Read one file of any size in parallel, adding a 1-based row number named by ``position``."""
    _check_header(spark, file, schema)
    records = _parse_records_across_splits(spark, file, schema)
    return records.select(F.col("position").alias(position), "fields.*")


def _check_header(spark: SparkSession, file: str, schema: StructType) -> None:
    header_rows = spark.read.text(file, lineSep="\n").head(1)
    header = [
        name.strip('"\r\ufeff')
        for line in header_rows
        for name in line.value.split(",")
    ]
    if header != schema.names:
        raise ValueError(f"{file} has the columns {header} instead of {schema.names}")


def _check_quotes(spark: SparkSession, path: str) -> None:
    """Raise on stray or unclosed quotes, which Spark reads as text or which merge records.

    A line starts inside a quoted field if an odd number of quotes precede it in its file.
    """
    line, quote = F.col("value"), F.lit('"')
    quote_count = F.octet_length(line) - F.octet_length(F.replace(line, quote))
    lines = spark.read.text(path, lineSep="\n").filter(line.contains(quote))
    stats = lines.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
        quote_count.alias("quotes"),
        line.rlike(_WELL_QUOTED).alias("fits_outside"),
        F.concat(quote, line).rlike(_WELL_QUOTED).alias("fits_inside"),
    )
    stats = storage.checkpoint_to_shared_folder(stats)
    totals = with_running_total(
        stats, "total", stats.quotes, stats.split, ["place"], ["file"]
    )
    misquoted = totals.filter(
        "NOT if((total - quotes) % 2 = 0, fits_outside, fits_inside)"
    )
    unclosed = (
        stats.groupBy("file")
        .agg(F.sum("quotes").alias("total"))
        .filter("total % 2 = 1")
    )
    for row in misquoted.select("file").union(unclosed.select("file")).head(1):
        raise ValueError(
            f"[MALFORMED_CSV_RECORD] {row.file} has a stray or unclosed quote"
        )


def _parse_records_across_splits(
    spark: SparkSession, file: str, schema: StructType
) -> DataFrame:
    """Return the ``position`` and parsed ``fields`` of every record after the header.

    Lines are assigned to records by a lookup join with the file's runs, which contain no text. If
    the runs are small enough to broadcast, only multiline records are shuffled for reassembly.
    """
    lines = _read_numbered_lines(spark, file)
    line_number = F.col("number")
    line = F.col("value")
    joined = lookup_join(lines, _find_line_runs(lines), ["block"], "inner")
    joined = joined.filter(
        "number >= start AND number < stop AND (is_quoted OR NOT is_blank)"
    )
    numbered = joined.withColumns(
        {
            "record": F.expr("first_record + if(is_quoted, 0, number - start)"),
            "is_whole": F.expr("NOT (is_quoted OR has_odd_quotes)"),
        }
    ).filter(F.col("record") > 1)

    sorted_lines = F.sort_array(F.collect_list(F.struct(line_number, line)))["value"]
    multiline = (
        numbered.filter("NOT is_whole")
        .groupBy("record")
        .agg(F.array_join(sorted_lines, "\n"))
    )
    records = numbered.filter("is_whole").select("record", line).union(multiline)
    options = {name: str(value) for name, value in _read_options().items()}
    fields = F.from_csv(F.rtrim(line, F.lit("\r")), schema.toDDL(), options)
    return records.select(
        (F.col("record") - 1).alias("position"), fields.alias("fields")
    )


def _read_numbered_lines(spark: SparkSession, file: str) -> DataFrame:
    """Read a file's lines with a 0-based ``number`` derived from the line count of each split.

    The lines are checkpointed because another scan might use different split boundaries.
    """
    split, line = F.col("split"), F.col("value")
    quote_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    lines = spark.read.text(file, lineSep="\n").select(
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
        (quote_count % 2 == 1).alias("has_odd_quotes"),
        line.isin("", "\r").alias("is_blank"),
        line,
    )
    lines = storage.checkpoint_to_shared_folder(lines)
    split_sizes = lines.groupBy(split).agg(
        F.count("*").alias("lines"), F.max("place").alias("last")
    )
    split_ends = with_running_total(
        storage.checkpoint_to_shared_folder(split_sizes),
        "end",
        F.col("lines"),
        split,
        [split],
    )
    offsets = split_ends.select(
        split, (F.col("end") - 1 - F.col("last")).alias("shift")
    )
    return (
        lines.join(F.broadcast(storage.checkpoint_to_shared_folder(offsets)), "split")
        .withColumn("number", F.col("place") + F.col("shift"))
        .withColumn("block", F.expr(f"number DIV {LINES_PER_BLOCK}"))
        .drop("place", "shift")
    )


def _find_line_runs(lines: DataFrame) -> DataFrame:
    """Group consecutive lines into ``[start, stop)`` runs, each with its ``first_record`` number.

    A run starts at each block boundary, blank line and line with an odd quote count. Its remaining
    lines are therefore either all inside a quoted field (``is_quoted``) or all single-line records.
    """
    split = F.col("split")
    start = F.col("start")
    has_odd_quotes = F.col("has_odd_quotes")
    run_starts = lines.filter(
        has_odd_quotes | F.col("is_blank") | (F.col("number") % LINES_PER_BLOCK == 0)
    )
    run_starts = storage.checkpoint_to_shared_folder(
        run_starts.drop("value").withColumnRenamed("number", "start")
    )
    next_start = F.lead(start).over(Window.partitionBy("block").orderBy(start))
    runs = with_running_total(
        run_starts, "quotes", has_odd_quotes.cast("int"), split, [start]
    ).withColumns(
        {
            "stop": F.coalesce(next_start, (F.col("block") + 1) * LINES_PER_BLOCK),
            "is_quoted": F.col("quotes") % 2 == 1,
        }
    )
    starts_record = F.expr("int(is_quoted = has_odd_quotes AND NOT is_blank)")
    remaining_records = F.expr("if(is_quoted, 0, stop - start - 1)")
    runs = with_running_total(
        storage.checkpoint_to_shared_folder(runs),
        "total",
        starts_record + remaining_records,
        split,
        [start],
    )
    first_record = (F.col("total") - remaining_records).alias("first_record")
    return storage.checkpoint_to_shared_folder(
        runs.select("block", start, "stop", "is_quoted", first_record)
    )


def _read_options() -> dict:
    # Spark reads quoted empty strings as null unless nullValue is set to something else.
    return {"nullValue": uuid.uuid4().hex, "mode": "FAILFAST", **_DIALECT}
