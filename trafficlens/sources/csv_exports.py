"""Firewall CSV exports: parsing, loading into the day-partitioned log table, exporting.

An export file is CSV with a header. Files differ: columns come in any order,
some are missing, some files add unknown columns, fields may be quoted with
doubled quotes and hold commas or line breaks, and lines end in LF or CRLF.
Spark's CSV reader binds columns by position under one schema, so files of
different layouts cannot share one read. Instead files are cut into records,
and records into fields by JVM regular expressions; each loader column takes
the field at its position in that file's own header.

Files in storage are read by many tasks each, whatever their size
(`trafficlens.sources.record_reader`). Files that stand whole in a table or a
stream, one row each, are cut into records where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.functions.numbers import loose_bigint
from trafficlens.functions.timestamps import parse_log_timestamp
from trafficlens.schema import LOADER_COLUMNS, LOADER_NAMES
from trafficlens.sources.record_reader import split_records
from trafficlens.sources.versions import latest_version, new_version_path
from trafficlens.workspace import fresh_folder

# One CSV record: fields with commas between. A quote opens a section (with
# doubled quotes and line ends inside) only at the start of a field; elsewhere it
# is plain text. One that never closes takes the rest. Possessive quantifiers
# keep the JVM regex engine from backtracking and deep recursion on long fields.
_PLAIN = r'(?:[^,\r\n]++|\r(?!\n|\z))*+'
_FIELD = rf'(?:"(?:[^"]++|"")*+(?:"{_PLAIN}|\z)|{_PLAIN})'
RECORD_PATTERN = rf'(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+'
# One field after its comma: quoted, or plain up to the next comma. Records get a
# leading comma, so every match consumes at least one character and an empty
# first field cannot make the matcher skip the comma that follows it.
FIELD_PATTERN = r',("(?:[^"]++|"")*+(?:"[^,]*+|\z)|[^,]*+)'
QUOTED_PATTERN = r'(?s)\A"((?:[^"]++|"")*+)"?(.*)\z'


def unquote(field: Column) -> Column:
    """A field's value: text in quotes with doubled quotes undone, and any text after them; empty is NULL."""
    part = lambda n: F.regexp_extract(field, QUOTED_PATTERN, n)
    value = F.concat(F.replace(part(1), F.lit('""'), F.lit('"')), part(2))
    return F.nullif(F.when(field.startswith('"'), value).otherwise(field), F.lit(""))


def record_fields(record: Column) -> Column:
    """The fields of one record as an array of values (NULL for empty fields)."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1), unquote)


def _files_with_header(files: DataFrame, name_col: str, content_col: str) -> DataFrame:
    records = F.regexp_extract_all(F.coalesce(F.col(content_col), F.lit("")), F.lit(RECORD_PATTERN), 0)
    with_records = files.select(F.col(name_col).alias("source_file"), records.alias("_records"))
    header = F.transform(record_fields(F.try_element_at(F.col("_records"), F.lit(1))), lambda h: F.coalesce(h, F.lit("")))
    return with_records.select("source_file", "_records", header.alias("_header"))


def _headers(files: DataFrame, name_col: str, content_col: str) -> DataFrame:
    """Each file's name, first record (`''` if it has none) and header, without splitting the rest of the file."""
    first = F.regexp_extract(F.coalesce(F.col(content_col), F.lit("")), RECORD_PATTERN, 0)
    named = files.select(F.col(name_col).alias("source_file"), first.alias("_first"))
    return named.withColumn("_header", F.transform(record_fields(F.col("_first")), lambda h: F.coalesce(h, F.lit(""))))


def rejection_reason(header: Column, n_records: Column, known: list[str] = LOADER_NAMES) -> Column:
    """Why a file is rejected, or NULL: empty, or a header naming columns outside the layout."""
    unknown = F.array_except(header, F.array(*map(F.lit, known)))
    return F.when(n_records == 0, F.lit("empty file")).when(
        F.size(unknown) > 0, F.concat(F.lit("unknown columns: "), F.array_join(unknown, ", "))
    )


def parse_exports(files: DataFrame, name_col: str = "file_name", content_col: str = "content") -> tuple[DataFrame, DataFrame]:
    """Parse export files into (rows, rejected files).

    rows: one row per data record of each accepted file, in the 26 loader
    columns plus `source_file`. Text is kept untrimmed; integer columns take
    whole numbers, also written with a zero fraction (`12.0`), and NULL for
    any other text. rejected: (source_file, reason) for files refused whole.
    """
    parsed = _files_with_header(files, name_col, content_col)
    reason = rejection_reason(F.col("_header"), F.size("_records"))
    checked = parsed.withColumn("_reason", reason)
    # Both outputs come from generators over conditional lists rather than
    # filters: a filter would be pushed below the projection that splits the
    # file and repeat that work in every expression reading the records.
    headers = _headers(files, name_col, content_col)
    rejected = headers.withColumn("_reason", rejection_reason(F.col("_header"), F.length("_first"))).select(
        F.inline(F.when(F.col("_reason").isNotNull(), F.array(F.struct("source_file", F.col("_reason").alias("reason")))))
    )
    body = F.slice(F.col("_records"), 2, F.greatest(F.size("_records") - 1, F.lit(0)))
    records = checked.select("source_file", *_positions(), F.explode(F.when(F.col("_reason").isNull(), body)).alias("_record"))
    return _bound(records), rejected


def _positions() -> list[Column]:
    return [F.array_position(F.col("_header"), F.lit(name)).cast("int").alias(f"_p_{name}") for name in LOADER_NAMES]


def _bound(records: DataFrame) -> DataFrame:
    """The loader columns of records (`_record`), each from its place in the record's file (`_p_*`)."""
    fields = records.select("*", record_fields(F.col("_record")).alias("_fields"))
    out = []
    for name, kind in LOADER_COLUMNS:
        pos = F.col(f"_p_{name}")
        raw = F.when(pos > 0, F.try_element_at(F.col("_fields"), pos))
        out.append((loose_bigint(raw) if kind == "bigint" else raw).alias(name))
    return fields.select(*out, "source_file")


def name_matches_log_files(name: Column) -> Column:
    """File names of log exports: containing `logi` in any case and ending exactly `.csv`."""
    return F.lower(name).contains("logi") & name.endswith(".csv")


def with_log_date(rows: DataFrame) -> DataFrame:
    """Add the day partition column from `date` and `time` (NULL when they do not form a timestamp)."""
    ts = parse_log_timestamp(F.concat(F.nullif("date", F.lit("")), F.lit(" "), F.nullif("time", F.lit(""))))
    return rows.withColumn("log_date", F.to_date(ts))


def append_to_log_table(rows: DataFrame, table_path: str) -> None:
    """Append rows to the day-partitioned log table, creating it when absent.

    Rows are sorted by day within each task before writing, so a task keeps one
    file open at a time instead of one per day; no shuffle is needed.
    """
    with_log_date(rows).sortWithinPartitions("log_date").write.mode("append").partitionBy("log_date").parquet(table_path)


def load_csv_exports(files: DataFrame, table_path: str, rejected_path: str | None = None) -> DataFrame:
    """Parse export files, append their rows to the log table, and return the rejected files.

    Rerunning appends the same rows again, as a plain append loader does.
    """
    rows, rejected = parse_exports(files)
    append_to_log_table(rows, table_path)
    if rejected_path:
        rejected.write.mode("append").parquet(rejected_path)
    return rejected


def read_logs_csv(spark: SparkSession, paths: str | list[str], glob: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Rows and rejected files of CSV exports at the given files, folders or globs, as `parse_exports` gives them.

    Every file is bound to the loader layout by its own header, so files of
    different layouts load together. A file of any size is read by many tasks.
    """
    headers, records = split_records(spark, paths, glob)
    named = headers.withColumn("_header", F.transform(record_fields(F.coalesce("header", F.lit(""))), lambda h: F.coalesce(h, F.lit(""))))
    reason = rejection_reason(F.col("_header"), F.length(F.coalesce("header", F.lit(""))))
    named = named.select("file", F.col("name").alias("source_file"), "_header", reason.alias("reason"))
    accepted = named.where("reason IS NULL").select("file", "source_file", *_positions())
    # One row per file, whatever their size.
    rows = _bound(records.withColumnRenamed("record", "_record").join(F.broadcast(accepted), "file"))
    return rows, named.where("reason IS NOT NULL").select("source_file", "reason")


# Names of log export files: `logi` in any letter case, ending exactly `.csv`.
LOG_FILE_GLOB = "*[lL][oO][gG][iI]*.csv"


def read_log_directory(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Rows and rejected files of every log export file in a folder (all of them, in parallel)."""
    return read_logs_csv(spark, folder, LOG_FILE_GLOB)


def replace_logs(rows: DataFrame, table_path: str) -> str:
    """Replace the day-partitioned log table's rows and schema with `rows`.

    The rows go to a new version folder (see `trafficlens.sources.versions`);
    nothing is deleted. Returns the new version's path.
    """
    path = new_version_path(table_path)
    with_log_date(rows).sortWithinPartitions("log_date").write.partitionBy("log_date").parquet(path)
    return path


def export_logs_csv(df: DataFrame, path: str, max_records_per_file: int = 1_000_000) -> None:
    """Write log rows as CSV files with a header that the export parser reads back unchanged.

    Fields with commas, quotes or line breaks are quoted with doubled quotes,
    NULL is an empty field, and spaces are kept (Spark trims them by default).
    Files hold at most `max_records_per_file` rows; 0 sets no bound. The path must not exist yet; nothing is overwritten.
    """
    (
        df.write.option("maxRecordsPerFile", str(max_records_per_file))
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("lineSep", "\n")
        .csv(path)
    )


# Texts that stand for a missing value where types are inferred, as pandas reads CSV files.
MISSING_VALUE_TEXTS = [
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]


def infer_and_cast(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Give text columns the narrowest type that fits all their values: bigint, double or string.

    One aggregate counts, per column, the values that fit each type; only that
    one small row reaches the driver, to choose the types.
    """
    counts = []
    for c in columns:
        counts += [
            F.count(F.col(c)).alias(f"{c}__n"),
            F.count(loose_bigint(F.col(c))).alias(f"{c}__int"),
            F.count(F.col(c).try_cast("double")).alias(f"{c}__dbl"),
        ]
    fit = rows.agg(*counts).collect()[0].asDict()
    casts = []
    for c in columns:
        n = fit[f"{c}__n"]
        if n > 0 and fit[f"{c}__int"] == n:
            casts.append(loose_bigint(F.col(c)).alias(c))
        elif n > 0 and fit[f"{c}__dbl"] == n:
            casts.append(F.col(c).try_cast("double").alias(c))
        else:
            casts.append(F.col(c))
    rest = [c for c in rows.columns if c not in columns]
    return rows.select(*casts, *rest)


def parse_exports_as_text(files: DataFrame, name_col: str = "file_name", content_col: str = "content") -> tuple[DataFrame, list[str]]:
    """Every column any header names, as text, one row per record; and that column list.

    The column list is the distinct header names over all files, a small set
    gathered by one aggregate. Names that differ only in case are one column,
    named by the first in sort order; a record with several of them gives the
    first value that isn't NULL. Texts such as `NA` and `null` are NULL.
    """
    headers = _headers(files, name_col, content_col)
    names_row = headers.agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("_header")))).alias("n")).collect()[0]
    spellings = [n for n in (names_row.n or []) if n]
    places: dict[str, list[int]] = {}
    for i, n in enumerate(spellings):
        places.setdefault(n.lower(), []).append(i)
    parsed = _files_with_header(files, name_col, content_col)
    positions = [F.array_position(F.col("_header"), F.lit(n)).cast("int").alias(f"_p{i}") for i, n in enumerate(spellings)]
    body = F.slice(F.col("_records"), 2, F.greatest(F.size("_records") - 1, F.lit(0)))
    records = parsed.select("source_file", *positions, F.explode(body).alias("_record"))
    fields = records.select("*", record_fields(F.col("_record")).alias("_fields"))

    def value(i: int) -> Column:
        field = F.when(F.col(f"_p{i}") > 0, F.try_element_at(F.col("_fields"), F.col(f"_p{i}")))
        return F.when(~field.isin(MISSING_VALUE_TEXTS), field)

    names = [spellings[own[0]] for own in places.values()]
    cols = [F.coalesce(*map(value, own)).alias(n) for n, own in zip(names, places.values())]
    return fields.select(*cols, "source_file"), names


def column_kinds(files: DataFrame, name_col: str = "file_name", content_col: str = "content") -> DataFrame:
    """For each column that any header names: how many of its values are missing, whole, decimal and text, and the type they fit.

    Names that differ only in case are one column. Whole numbers beyond 64 bits
    are decimal. Counts combine before they are sent, so the files may hold any
    number of records.
    """
    parsed = _files_with_header(files, name_col, content_col)
    records = parsed.select("_header", F.explode(F.slice("_records", 2, F.greatest(F.size("_records") - 1, F.lit(0)))).alias("_record"))
    # A record with fewer fields than its header gets NULLs; fields beyond the header have no column.
    pairs = F.arrays_zip(F.col("_header").alias("name"), record_fields(F.col("_record")).alias("value"))
    fields = records.select(F.inline(pairs)).where("name IS NOT NULL")
    value = F.col("value")
    kind = (
        F.when(value.isNull() | value.isin(MISSING_VALUE_TEXTS), "missing")
        .when(value.rlike(r"^[+-]?[0-9]+\z") & value.try_cast("bigint").isNotNull(), "whole")
        .when(value.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"), "decimal")
        .otherwise("text")
    )
    counted = fields.select(F.lower("name").alias("column_name"), kind.alias("kind")).groupBy("column_name").agg(
        *[F.count_if(F.col("kind") == k).alias(f"{k}_values") for k in ("missing", "whole", "decimal", "text")]
    )
    fits = F.when(F.col("text_values") > 0, "string").when(F.col("decimal_values") > 0, "double").when(F.col("whole_values") > 0, "bigint")
    # A column without records has no values of any kind.
    headers = _headers(files, name_col, content_col).where("_first <> ''").select(F.explode("_header").alias("n")).select(F.lower("n").alias("column_name")).distinct()
    joined = headers.join(counted, "column_name", "left").withColumn("inferred_type", fits)
    return joined.select("column_name", "inferred_type", *[F.coalesce(f"{k}_values", F.lit(0)).alias(f"{k}_values") for k in ("missing", "whole", "decimal", "text")])


def replace_logs_inferred(files: DataFrame, table_path: str) -> DataFrame:
    """Load all exports with types inferred from the data and replace the table with them.

    The files are split once, into a table of texts in the session's shared
    folder; types are inferred and cast from there. The new rows become the
    table's newest version; nothing is deleted.
    """
    rows, names = parse_exports_as_text(files)
    texts = fresh_folder(files.sparkSession, "export_texts")
    rows.write.parquet(texts)
    typed = infer_and_cast(files.sparkSession.read.schema(rows.schema).parquet(texts), names)
    typed.write.parquet(new_version_path(table_path))
    return latest_version(files.sparkSession, table_path)


def late_rows_by_file(rows: DataFrame) -> DataFrame:
    """Per export file: its first day (from the name), rows, and rows of earlier days.

    Files are named by the first day they cover, so a row whose day comes
    before that day arrived late. One aggregation per file.
    """
    first_day = F.to_date(F.nullif(F.regexp_extract(F.col("source_file"), r"([0-9]{4}-[0-9]{2}-[0-9]{2})", 1), F.lit("")))
    day = F.to_date(parse_log_timestamp(F.concat(F.nullif("date", F.lit("")), F.lit(" "), F.nullif("time", F.lit("")))))
    dated = rows.select("source_file", first_day.alias("first_day"), day.alias("day"))
    late = F.col("day") < F.col("first_day")
    return dated.groupBy("source_file", "first_day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_rows"),
        F.min(F.when(late, F.col("day"))).alias("earliest_late_day"),
    )
