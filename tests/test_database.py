"""Tests for reading, updating and loading tables in an embedded database."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from scorelake.runtime import create_small_df
from scorelake.sources import database as tables
from scorelake.sources.database import DatabaseTable
from scorelake.sources.jdbc import Database, embedded_database_url
from tests.support import get_physical_plan, values

CASE_INSENSITIVE_COLLATION = ";territory=en_US;collation=TERRITORY_BASED:PRIMARY"


class RecordingDatabase(Database):
    """Database that records executed statements and the number of rows passed to write tasks."""

    def __init__(self, spark, folder, options=""):
        super().__init__(
            spark,
            embedded_database_url(spark, str(folder / "database")) + options,
            connections=4,
        )
        self.statements, self.sent = [], 0

    def execute(self, *statements):
        self.statements += statements
        return super().execute(*statements)

    def write(self, df, table):
        self.sent += df.count()
        super().write(df, table)

    def table_count(self):
        return self.value(
            "SELECT COUNT(*) FROM SYS.SYSTABLES WHERE CAST(TABLETYPE AS CHAR) = 'T'"
        )


@pytest.fixture
def database(spark, tmp_path):
    return RecordingDatabase(spark, tmp_path)


def create_populated_table(database, columns_ddl, rows, *extra_statements):
    """Create and populate ``t`` with raw SQL, as an external owner would; the database uppercases the column names."""
    rows = (
        ", ".join(database.literal(v) if isinstance(v, str) else str(v) for v in row)
        for row in rows
    )
    database.execute(
        f"CREATE TABLE t ({columns_ddl})",
        *(f"INSERT INTO t VALUES ({row})" for row in rows),
        *extra_statements,
    )
    return DatabaseTable(database, "t")


def pairs(spark, rows):
    return create_small_df(
        spark,
        (dict(url=url, status=status) for url, status in rows),
        "url string, status int",
    )


def stored(table):
    return values(table.read(), "URL", "STATUS")


@pytest.mark.parametrize("kind", ["VARCHAR(900)", "CLOB"])
def test_filtered_read_is_evenly_partitioned_by_text_key(spark, tmp_path, kind):
    rows = [
        (f"https://{'aA'[n % 2]}.example/it's/{n // 4:03}", int(n % 3 == 0))
        for n in range(240)
    ]
    table = create_populated_table(
        RecordingDatabase(spark, tmp_path, CASE_INSENSITIVE_COLLATION),
        f"url {kind}, status INT",
        rows,
    )
    table.database.execute("INSERT INTO t VALUES (NULL, 0)")
    pending_df = table.read_text_ranges("url", status=0)
    assert values(pending_df, "URL") == [
        None,
        *sorted(url for url, status in rows if status == 0),
    ]
    assert "*EqualTo(STATUS,0)" in get_physical_plan(
        pending_df
    ) and "[numPartitions=4]" in get_physical_plan(pending_df)
    assert (
        max(values(pending_df.groupBy(F.spark_partition_id()).count(), "count")) <= 45
    )
    assert table.read_text_ranges("url", status=7).isEmpty()


def test_lookup_fetches_only_candidate_rows_exactly_once(spark, tmp_path, monkeypatch):
    names = [
        "Owls",
        "Owls",
        "owls",
        "O'Hares",
        " Elks",
        "long " * 90,
        *(f"other {n}" for n in range(50)),
    ]
    table = create_populated_table(
        RecordingDatabase(spark, tmp_path, CASE_INSENSITIVE_COLLATION),
        "url VARCHAR(900), status INT",
        [(n, 0) for n in names],
    )
    keys_df = pairs(
        spark,
        (
            (name, 0)
            for name in ["Owls", "owls", "O'Hares", "long " * 90, "absent", None]
        ),
    )
    monkeypatch.setattr(tables, "KEYS_PER_QUERY", 2)
    assert values(
        table.read_matching("url", keys_df.select("url"), [" %"]), "URL"
    ) == sorted(names[:6])
    assert table.read_matching("url", keys_df.select("url").limit(0)).isEmpty()
    assert values(
        table.read_matching("url", spark.range(9).selectExpr("string(id)")), "URL"
    ) == sorted(names)


def test_task_retry_does_not_insert_duplicates(spark, tmp_path):
    class DuplicateOnFirstWriteDatabase(RecordingDatabase):
        def write(self, df, table):
            super().write(df if self.sent else df.union(df.limit(3)), table)

    table = DatabaseTable(DuplicateOnFirstWriteDatabase(spark, tmp_path), "numbers")
    table.append(spark.range(10))
    assert table.database.sent == 23
    with pytest.raises(SparkRuntimeException):
        table.append(
            spark.range(8).selectExpr(
                "if(id = 7, raise_error('lost for good'), id) AS id"
            )
        )
    assert values(table.read(), "id") == list(range(10))


@pytest.mark.parametrize("write", [DatabaseTable.append, DatabaseTable.replace])
def test_failure_in_final_step_preserves_existing_table(spark, tmp_path, write):
    class FailOnFinalStepDatabase(RecordingDatabase):
        def execute(self, *statements):
            return super().execute(
                *statements, *["DROP TABLE absent"] * (len(statements) > 1)
            )

    table = DatabaseTable(FailOnFinalStepDatabase(spark, tmp_path), "numbers")
    table.append(spark.range(20))
    with pytest.raises(Exception, match="ABSENT"):
        write(table, spark.range(50, 53))
    assert (
        values(table.read_ranges("id"), "id") == list(range(20))
        and table.database.table_count() == 1
    )
