"""Staged writes and partitioned reads for relational database tables."""

from collections.abc import Sequence
from itertools import batched, pairwise

from pyspark.sql import DataFrame

from scorelake.functions.expressions import quoted, string_array
from scorelake.sources.jdbc import PREFIX_LENGTH, Database, generate_temp_table_name

# Strings of up to this many code points always fit in the prefix, at two UTF-16 code units each at most.
MAX_SHORT_TEXT_LENGTH = PREFIX_LENGTH // 2
# Key lookup limits: the keys per IN list, and the queries per lookup on an indexed column.
KEYS_PER_QUERY = 500
MAX_INDEXED_QUERIES = 200

# The JDBC types LONGVARCHAR, LONGNVARCHAR, CLOB and NCLOB, which some databases cannot compare or sort.
_LARGE_TEXT_TYPES = (-1, -16, 2005, 2011)


class DatabaseTable:
    """A database table or view. Column names are resolved case-insensitively."""

    def __init__(self, database: Database, name: str):
        self.database = database
        self.name = name

    def exists(self) -> bool:
        return self.database.holds(self.name)

    def spelled(self, *columns: str) -> list[str]:
        """Return ``columns`` as quoted SQL identifiers, using the table's casing."""
        actual_names = {name.lower(): name for name in self.read().columns}
        return [
            self.database.quote(actual_names.get(name.lower(), name))
            for name in columns
        ]

    def is_large_text(self, column: str) -> bool:
        with self.database.connection() as connection:
            query = f"SELECT {self.spelled(column)[0]} FROM {self.name} WHERE 1 = 0"
            return (
                connection.createStatement()
                .executeQuery(query)
                .getMetaData()
                .getColumnType(1)
                in _LARGE_TEXT_TYPES
            )

    def is_indexed(self, column: str) -> bool:
        """Return whether an equality lookup on ``column`` can use an index."""
        with self.database.connection() as connection:
            metadata, name = connection.getMetaData(), self.name
            if (
                metadata.storesUpperCaseIdentifiers()
                or metadata.storesLowerCaseIdentifiers()
            ):
                name = (
                    name.upper()
                    if metadata.storesUpperCaseIdentifiers()
                    else name.lower()
                )
            schema, _, table = name.rpartition(".")
            indexes = metadata.getIndexInfo(None, schema or None, table, False, True)
            leading_columns = set()
            while indexes.next():
                if indexes.getInt("ORDINAL_POSITION") == 1:
                    leading_columns.add(
                        (indexes.getString("COLUMN_NAME") or "").lower()
                    )
        return column.lower() in leading_columns and not self.is_large_text(column)

    def append(self, rows: DataFrame) -> None:
        """Insert ``rows`` atomically, creating the table if needed. NaN and infinity are written as null.

        A single statement copies the rows from a staging table. ``database_loads`` avoids this step for large loads.
        """
        if not self.exists():
            self.replace(rows)
            return
        with self.database.staged(rows, self.name) as staging:
            self.database.execute(
                self.insert_from(staging, rows.columns), f"DROP TABLE {staging}"
            )

    def insert_from(self, source: str, columns: Sequence[str]) -> str:
        """Build the INSERT ... SELECT statement that copies ``columns`` from the Spark-created table ``source``."""
        select_list = ", ".join(map(self.database.quote, columns))
        return f"INSERT INTO {self.name} ({', '.join(self.spelled(*columns))}) SELECT {select_list} FROM {source}"

    def replace(self, rows: DataFrame) -> None:
        """Replace the table's data and schema by renaming a loaded staging table. The old table is dropped last."""
        database = self.database
        backup = generate_temp_table_name(self.name) if self.exists() else None
        with database.staged(rows, self.name) as staging:
            try:
                database.execute(
                    *([self.rename(self.name, backup)] if backup else []),
                    self.rename(staging, self.name),
                )
            except Exception:
                # Some databases auto-commit each rename, so restore the backup explicitly.
                if backup and database.holds(backup):
                    database.execute(self.rename(backup, self.name))
                raise
        if backup:
            database.execute(f"DROP TABLE {backup}")

    def rename(self, old: str, new: str) -> str:
        return self.database.dialect.rename.format(
            old=old, new=new, bare=new.rpartition(".")[2]
        )

    def read(self, partition_by: Sequence[str] = ()) -> DataFrame:
        """Read the table, partitioned by the sum of the integer columns ``partition_by`` modulo the connection count.

        Modulo partitioning on several columns avoids the skew of range partitioning on one column, such as a date.
        """
        if not partition_by:
            return self.database.read(self.name)
        count = self.database.connections
        sum_expr = " + ".join(
            f"{{fn MOD(COALESCE({name}, 0), {count})}}"
            for name in self.spelled(*partition_by)
        )
        return self.database.read(
            self.name,
            [f"ABS({{fn MOD({sum_expr}, {count})}}) = {i}" for i in range(count)],
        )

    def read_ranges(self, column: str) -> DataFrame:
        """Read the table, range-partitioned across connections on an indexed integer or date column."""
        (name,), database = self.spelled(column), self.database
        low, high = database.read(
            f"(SELECT MIN({name}) AS low, MAX({name}) AS high FROM {self.name}) extent"
        ).first()
        if low is None:
            return self.read()
        partition_options = {
            "lowerBound": low,
            "upperBound": high,
            "numPartitions": database.connections,
        }
        return database.read(self.name, partitionColumn=column, **partition_options)

    def read_text_ranges(self, column: str, **filters: int) -> DataFrame:
        """Read the rows matching the equality ``filters``, evenly range-partitioned on a text ``column``.

        The database applies the filters and both selects and compares the bounds, so this works with any collation.
        """
        database = self.database
        key = self._comparable(column)
        bounds = []
        conditions = [
            f"{name} = {value:d}"
            for name, value in zip(self.spelled(*filters), filters.values())
        ]
        source = f"FROM {self.name} WHERE {' AND '.join([*conditions, f'{key} IS NOT NULL'])}"
        offset = (
            max(int(database.value(f"SELECT COUNT(*) {source}")) - 1, 0)
            // database.connections
        )
        while len(bounds) < database.connections - 1:
            remaining = f"{source} AND {key} > {bounds[-1]}" if bounds else source
            bound = database.value(
                f"SELECT {key} {remaining} ORDER BY 1 {database.dialect.row_after.format(offset)}"
            )
            if bound is None:
                break
            bounds.append(database.literal(bound))
        predicates = [
            f"{key} > {low} AND {key} <= {high}" for low, high in pairwise(bounds)
        ]
        predicates += (
            [f"{key} <= {bounds[0]} OR {key} IS NULL", f"{key} > {bounds[-1]}"]
            if bounds
            else []
        )
        df = database.read(self.name, predicates or None)
        return df.filter(
            " AND ".join(
                f"{quoted(name)} = {value:d}" for name, value in filters.items()
            )
            or "true"
        )

    def read_matching(
        self, column: str, keys_df: DataFrame, like_patterns: Sequence[str] = ()
    ) -> DataFrame:
        """Read a superset of the rows whose text ``column`` is in ``keys_df`` or matches a LIKE pattern.

        No row is returned twice. The database may compare strings more loosely than Spark, so join the result to get
        exact matches. Keys are pushed down in batches of ``KEYS_PER_QUERY``. If there are too many keys to push down
        efficiently, this falls back to a range-partitioned full scan.
        """
        database, key, (name,) = (
            self.database,
            self._comparable(column),
            self.spelled(column),
        )
        max_keys = KEYS_PER_QUERY * (
            MAX_INDEXED_QUERIES if self.is_indexed(column) else database.connections
        )
        short_keys = (
            keys_df.toDF("key")
            .dropna()
            .selectExpr(f"if(length(key) <= {MAX_SHORT_TEXT_LENGTH}, key, NULL)")
        )
        keys = {text for (text,) in short_keys.distinct().take(max_keys + 1)}
        if len(keys) > max_keys:
            return self.read_text_ranges(column)
        conditions = [
            f"{name} LIKE {database.literal(pattern)}" for pattern in like_patterns
        ]
        conditions += (
            [f"{{fn LENGTH({name})}} > {MAX_SHORT_TEXT_LENGTH}"] if None in keys else []
        )
        residual = " OR ".join(conditions) or "1 = 0"
        batches = list(batched(sorted(keys - {None}), KEYS_PER_QUERY))
        predicates = [
            f"{key} IN ({', '.join(map(database.literal, batch))}) AND NOT ({residual})"
            for batch in batches
        ]
        # A loose collation can match a row in several batches. Deduplicate by filtering each batch to its key range.
        low, high = (
            f"get({string_array(batch[i] for batch in batches)}, spark_partition_id())"
            for i in (0, -1)
        )
        in_range = (
            f"coalesce({quoted(column)} >= {low} AND {quoted(column)} <= {high}, true)"
        )
        return (
            database.read(self.name, [*predicates, residual])
            .filter(in_range)
            .coalesce(database.connections)
        )

    def _comparable(self, column: str) -> str:
        (name,) = self.spelled(column)
        return (
            self.database.dialect.prefix.format(name)
            if self.is_large_text(column)
            else name
        )
