"""Readers of the input tables.

Each reader selects columns by name, so extra or reordered columns in an
export never shift a value into the wrong field, and Parquet scans read only
the columns a job needs (Catalyst prunes the rest).
"""

from pyspark.sql import DataFrame, SparkSession

from scorecraft import config

SCORE_LOG_COLUMNS = ("log_id", "applicant_id", "model_type", "model_version", "pd",
                     "scored_at", "logged_at")
APPLICATION_COLUMNS = ("request_id", "received_at", "ingested_at", "channel", "model",
                       *(name for name, _ in config.APPLICANT_FEATURES))


def table_path(base_dir: str, name: str) -> str:
    """Location of table `name` (one Parquet file or folder) under `base_dir`."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def read_loan_book(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw loan export, its 28 columns selected by name."""
    return read_table(spark, base_dir, "loan_book").select(*config.LOAN_COLUMN_NAMES)


def read_loan_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """A raw loan export in CSV (plain or gzip), its 28 columns selected by header name.

    Every field is read as text with its white space kept (' 36 months' is a
    distinct raw value), so a malformed number never fails the read;
    numeric columns are then cast with `try_cast` (malformed gives NULL) after
    checking the text is a plain number, since `try_cast` alone accepts forms
    such as '12d' or 'NaN'. Other header columns are ignored; quotes inside
    quoted fields are doubled, as spreadsheet exports write them.
    """
    from pyspark.sql import functions as F
    raw = (spark.read.option("header", True).option("escape", '"').option("multiLine", False)
           .option("inferSchema", False).option("ignoreLeadingWhiteSpace", False)
           .option("ignoreTrailingWhiteSpace", False).csv(path))
    number = r"^\s*-?[0-9]+(\.[0-9]*)?([eE][-+]?[0-9]+)?\s*$"
    cols = []
    for name, kind in config.LOAN_COLUMNS:
        c = F.col(f"`{name}`")
        if kind == "double":
            cols.append(F.when(c.rlike(number), F.trim(c).try_cast("double")).alias(name))
        else:
            cols.append(c.cast("string").alias(name))
    return raw.select(*cols)


def read_score_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "score_log").select(*SCORE_LOG_COLUMNS)


def read_applications(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "applications").select(*APPLICATION_COLUMNS)
