"""Tables stored in text formats for people and external tools: URL lists and CSV."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scorelake.functions.expressions import literal, quoted
from scorelake.functions.text import format_plain_decimal
from scorelake.schema import FACT_COLUMNS, FACT_FIELDS, MISSING_TEXT, Field
from scorelake.sources.tables import Table

# RFC 4180 quoting. Spark's defaults would escape quotes with a backslash and trim every value.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "multiLine": True,
    "enforceSchema": False,
}
_GAME_CSV_OPTIONS = {**_CSV_OPTIONS, "nullValue": MISSING_TEXT}


class UrlList(Table):
    """A single-column table stored as text files with one URL per line. Null URLs are dropped."""

    def _write_files(self, df: DataFrame, folder: str) -> None:
        (url_column,) = df.columns
        # Strip line breaks: browsers ignore them inside a URL, but here they would split it across lines.
        df.dropna().select(F.regexp_replace(url_column, "[\r\n]", "")).write.text(
            folder
        )

    def _read_files(self, folders: list[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).text(folders)


class TextReport(Table):
    """A small report stored as a single text file, with columns ``line_no`` (1-based) and ``line``."""

    def _write_files(self, df: DataFrame, folder: str) -> None:
        df.selectExpr(
            r"array_join(sort_array(collect_list(struct(line_no, line))).line, '\n')"
        ).write.text(folder)

    def _read_files(self, folders: list[str], schema: StructType) -> DataFrame:
        text_df = self.spark.read.text(folders, wholetext=True)
        lines_df = text_df.selectExpr(
            r"posexplode(split(trim(TRAILING '\n' FROM value), '\n')) AS (i, line)"
        )
        return lines_df.selectExpr("i + 1 AS line_no", "line")


class CsvTable(Table):
    """CSV files with the DataFrame's column names as the header. Empty strings are read back as null."""

    def _write_files(self, df: DataFrame, folder: str) -> None:
        dtypes = {quoted(name): dtype for name, dtype in df.dtypes}
        exprs = (
            f"{format_plain_decimal(name)} AS {name}" if dtype == "double" else name
            for name, dtype in dtypes.items()
        )
        df.selectExpr(*exprs).write.options(**_CSV_OPTIONS).csv(folder)

    def _read_files(self, folders: list[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).options(**_CSV_OPTIONS).csv(folders)


class GameCsvTable(Table):
    """CSV files containing the 49 fact columns under their header names.

    Null, empty and non-finite values are written as ``N/A`` and read back as null. Other columns are dropped.
    """

    def append(self, df: DataFrame, part: str | None = None) -> DataFrame:
        return super().append(df.selectExpr(*FACT_COLUMNS), part)

    def replace(self, df: DataFrame) -> DataFrame:
        return super().replace(df.selectExpr(*FACT_COLUMNS))

    def _write_files(self, df: DataFrame, folder: str) -> None:
        df.selectExpr(*_header_aliased_columns()).write.options(
            **_GAME_CSV_OPTIONS
        ).csv(folder)

    def _read_files(self, folders: list[str], schema: StructType) -> DataFrame:
        csv_schema = ", ".join(
            f"{quoted(field.header)} {field.type}" for field in FACT_FIELDS
        )
        reader = self.spark.read.schema(csv_schema).options(**_GAME_CSV_OPTIONS)
        return reader.csv(folders, recursiveFileLookup=True).toDF(*FACT_COLUMNS)


class SeasonCsvTable(GameCsvTable):
    """Game CSV files partitioned by season."""

    def _write_files(self, df: DataFrame, folder: str) -> None:
        # Rebalancing coalesces a small season into one file and splits a large one across tasks.
        rebalanced_df = df.selectExpr("season", *_header_aliased_columns()).hint(
            "rebalance", "season"
        )
        rebalanced_df.write.partitionBy("season").options(**_GAME_CSV_OPTIONS).csv(
            folder
        )


def _header_aliased_columns() -> list[str]:
    return [
        f"{_csv_value_expr(field)} AS {quoted(field.header)}" for field in FACT_FIELDS
    ]


def _csv_value_expr(field: Field) -> str:
    if field.type == "string":
        return f"CASE WHEN {field.name} NOT IN ('', {literal(MISSING_TEXT)}) THEN {field.name} END"
    return format_plain_decimal(field.name) if field.type == "double" else field.name
