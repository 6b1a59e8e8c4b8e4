"""JDBC database access. Executors read and write the rows, while the driver only issues SQL statements."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from scorelake.functions.expressions import quoted
from scorelake.functions.text import finite
from scorelake.runtime import is_local
from scorelake.sources.filesystem import Folder

# Rows per database round trip (the JDBC batch size and fetch size).
CHUNK_ROWS = 1000
# The string prefix length, in UTF-16 code units, that every database can compare and index.
PREFIX_LENGTH = 400

_MAX_STAGING_ATTEMPTS = 3
# SQLSTATE classes caused by invalid row values: data exception, integrity constraint and check option violations.
_DATA_ERROR_SQLSTATE_CLASSES = ("22", "23", "44")


class Dialect(NamedTuple):
    """SQL templates for operations that Spark's JDBC dialects do not cover.

    ``prefix`` truncates a large text value to a comparable type. ``same_text`` tests for exact string equality,
    regardless of the database's case and padding rules.
    """

    rename: str = "ALTER TABLE {old} RENAME TO {bare}"
    prefix: str = f"CAST({{0}} AS VARCHAR({PREFIX_LENGTH}))"
    prefix_type: str = f"VARCHAR({PREFIX_LENGTH})"
    same_text: str = "{0} = {1} AND LENGTH({0}) = LENGTH({1})"
    row_after: str = "OFFSET {0} ROWS FETCH NEXT 1 ROWS ONLY"
    text: str = "'{0}'"
    doubled: str = "'"


_MYSQL = Dialect(
    rename="RENAME TABLE {old} TO {new}",
    prefix=f"LEFT({{0}}, {PREFIX_LENGTH})",
    same_text="CAST({0} AS BINARY) = CAST({1} AS BINARY)",
    row_after="LIMIT 1 OFFSET {0}",
    doubled="\\'",
)
# Keyed by JDBC URL subprotocol.
_DIALECTS = {
    **dict.fromkeys(
        ("db2", "teradata"), Dialect(rename="RENAME TABLE {old} TO {bare}")
    ),
    **dict.fromkeys(("mariadb", "mysql"), _MYSQL),
    "derby": Dialect(
        rename="RENAME TABLE {old} TO {bare}",
        same_text="LENGTH({0}) = LENGTH({1}) AND LOCATE({0}, {1}) = 1",
    ),
    "sqlserver": Dialect(
        rename="EXEC sp_rename '{old}', '{bare}'",
        prefix=f"CAST({{0}} AS NVARCHAR({PREFIX_LENGTH}))",
        prefix_type=f"NVARCHAR({PREFIX_LENGTH})",
        same_text=" = ".join(
            f"CAST(CAST({{{side}}} AS NVARCHAR(MAX)) AS VARBINARY(MAX))"
            for side in range(2)
        ),
        text="N'{0}'",
    ),
}


class RowsRejectedError(Exception):
    """Raised when the database rejects a statement because of invalid row values."""


def embedded_database_url(spark: SparkSession, folder: str) -> str:
    """Return the JDBC URL of an embedded, in-process Derby database stored in ``folder``."""
    if not is_local(spark):
        raise ValueError(
            "Executors cannot reach an embedded database; give the JDBC address of a shared one"
        )
    return (
        f"jdbc:derby:{unquote(urlsplit(Folder(spark, folder).uri()).path)};create=true"
    )


class Database:
    """A client for the database at ``url``. Database errors propagate and fail the job.

    ``properties`` holds the credentials and any other JDBC options. ``connections`` limits the number of concurrent
    tasks or statements per operation.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
    ):
        self.spark = spark
        self.url = url
        self.connections = connections
        self.dialect = _DIALECTS.get(url.split(":")[1], Dialect())
        self._properties = {
            "batchsize": str(CHUNK_ROWS),
            "fetchsize": str(CHUNK_ROWS),
            **(properties or {}),
        }
        self._spark_dialect = getattr(
            spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects"
        ).get(url)

    def quote(self, column: str) -> str:
        return self._spark_dialect.quoteIdentifier(column)

    def literal(self, text: str) -> str:
        for char in self.dialect.doubled:
            text = text.replace(char, 2 * char)
        return self.dialect.text.format(text)

    def holds(self, table: str) -> bool:
        jdbc_package = "org.apache.spark.sql.execution.datasources.jdbc"
        jvm = self.spark._jvm
        settings = jvm.PythonUtils.toScalaMap(
            {**self._properties, "url": self.url, "dbtable": table}
        )
        options = getattr(jvm, f"{jdbc_package}.JdbcOptionsInWrite")(settings)
        with self.connection() as connection:
            return getattr(jvm, f"{jdbc_package}.JdbcUtils").tableExists(
                connection, options
            )

    def read(
        self, source: str, predicates: Sequence[str] | None = None, **options: object
    ) -> DataFrame:
        """Read a table or an aliased subquery, with one partition per entry in ``predicates``."""
        reader = self.spark.read.options(**options)
        return reader.jdbc(
            self.url,
            source,
            predicates=predicates and list(predicates),
            properties=self._properties,
        )

    def create(
        self, table: str, template_df: DataFrame, column_types: str | None = None
    ) -> None:
        """Create an empty table. The DDL string ``column_types`` overrides Spark's default type mapping."""
        writer = (
            self.spark.createDataFrame([], template_df.schema.toNullable())
            .limit(0)
            .write
        )
        typed_writer = (
            writer.option("createTableColumnTypes", column_types)
            if column_types
            else writer
        )
        typed_writer.jdbc(self.url, table, "error", self._properties)

    def write(self, df: DataFrame, table: str) -> None:
        """Append ``df`` to ``table`` with one transaction per task. NaN and infinity are written as null."""
        columns = (
            f"{finite(quoted(c))} AS {quoted(c)}" if dtype == "double" else quoted(c)
            for c, dtype in df.dtypes
        )
        writer = df.selectExpr(*columns).write.option("numPartitions", self.connections)
        writer.jdbc(self.url, table, "append", self._properties)

    @contextmanager
    def staged(self, df: DataFrame, base_table: str) -> Iterator[str]:
        """Yield a staging table with exactly the rows of ``df``. It is dropped on exit unless the caller renamed it."""
        staging = generate_temp_table_name(base_table)
        self.create(staging, df)
        try:
            self._fill(staging, df)
            yield staging
        finally:
            if self.holds(staging):
                self.execute(f"DROP TABLE {staging}")

    def _fill(self, staging: str, df: DataFrame) -> None:
        """Load the staging table, retrying on a row count mismatch.

        If an executor is lost just after a task commits, Spark reruns the task and duplicates its rows.
        """
        expected = df.count()
        for _ in range(_MAX_STAGING_ATTEMPTS):
            self.write(df, staging)
            if self.value(f"SELECT COUNT(*) FROM {staging}") == expected:
                return
            self.execute(f"DELETE FROM {staging}")
        raise RuntimeError(
            f"The staging table did not hold exactly {expected} rows in {_MAX_STAGING_ATTEMPTS} tries"
        )

    def value(self, query: str) -> int | str | None:
        """Return the first column of the query's first row, or None if there are no rows."""
        with self.connection() as connection:
            result_set = connection.createStatement().executeQuery(query)
            return result_set.getObject(1) if result_set.next() else None

    def execute(self, *statements: str) -> int:
        """Run statements in one transaction and return the affected row count. May raise ``RowsRejectedError``."""
        with self.connection() as connection:
            connection.setAutoCommit(False)
            try:
                jdbc_statement = connection.createStatement()
                affected_rows = sum(
                    max(jdbc_statement.executeUpdate(statement), 0)
                    for statement in statements
                )
                connection.commit()
                return affected_rows
            except Py4JJavaError as error:
                if _is_data_error(self.spark, error.java_exception):
                    raise RowsRejectedError(
                        error.java_exception.getMessage()
                    ) from error
                raise
            finally:
                connection.rollback()

    def for_each[T](self, items: Iterable[T], func: Callable[[T], int]) -> int:
        """Run the database operation ``func`` on each item, with one thread per connection, and sum the results."""
        with ThreadPoolExecutor(self.connections) as pool:
            return sum(pool.map(func, items))

    @contextmanager
    def connection(self) -> Iterator[JavaObject]:
        properties = getattr(self.spark._jvm, "java.util.Properties")()
        for key, value in self._properties.items():
            properties.setProperty(key, value)
        connection = getattr(self.spark._jvm, "java.sql.DriverManager").getConnection(
            self.url, properties
        )
        try:
            yield connection
        finally:
            connection.close()


def generate_temp_table_name(base_table: str) -> str:
    """Generate a unique table name in the same schema as ``base_table``."""
    return f"{base_table}_{uuid.uuid4().hex[:8]}"


def create_index_sql(table: str, *columns: str) -> str:
    return f"CREATE INDEX {generate_temp_table_name('scorelake')} ON {table} ({', '.join(columns)})"


def _is_data_error(spark: SparkSession, error: JavaObject) -> bool:
    is_sql_exception = (
        getattr(spark._jvm, "java.lang.Class")
        .forName("java.sql.SQLException")
        .isInstance(error)
    )
    return is_sql_exception and (error.getSQLState() or "").startswith(
        _DATA_ERROR_SQLSTATE_CLASSES
    )
