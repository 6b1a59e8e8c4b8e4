"""Parallel readers for text files of any size, or folders of them, using one task per file split.

A file that fits in one split is read whole, without a shuffle. Lines of larger files are ordered by split offset and
position within the split. To assign line numbers and find CSV record boundaries, only a small summary of each split
or chunk is shuffled into a per-file partition.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorelake.functions.csv_text import ends_in_quotes
from scorelake.functions.text import strip_text
from scorelake.operators.game_files import with_headers
from scorelake.operators.rows import add_partition_offsets
from scorelake.runtime import materialize
from scorelake.sources.filesystem import escape_glob
from scorelake.sources.tables import Table

LINES_PER_CHUNK = 5000
# Files up to this size, or the split size if that is smaller, are read as a single value.
WHOLE_FILE_BYTES = 16 << 20
# The maximum size of a value. A quote left open for longer raises an error instead of exhausting a task's memory.
MAX_RECORD_BYTES = (1 << 31) - 1

_FILE_METADATA_COLUMNS = (
    "url_decode(replace(_metadata.file_path, '+', '%2B')) AS path",
    """timestampadd(MICROSECOND, unix_micros(_metadata.file_modification_time), TIMESTAMP_NTZ '1970-01-01')
       AS modified_at""",
)


def _read_text(
    spark: SparkSession, source: str | Sequence[str], **options: object
) -> DataFrame:
    if isinstance(source, str):
        paths = Table(spark, source).folders() or [source]
    else:
        paths = list(map(escape_glob, source))
    return spark.read.text(paths, recursiveFileLookup=True, **options)


def _with_file_metadata(lines: DataFrame) -> DataFrame:
    return lines.selectExpr(
        *_FILE_METADATA_COLUMNS,
        "_metadata.file_block_start AS split",
        "make_valid_utf8(value) AS line",
    )


def read_url_lists(spark: SparkSession, path: str) -> DataFrame:
    """Read the URL lists at or under ``path`` as rows of ``path``, 1-based ``line_no`` and ``game_url``.

    Lines are stripped, blank lines are dropped, and a file's leading byte-order mark is ignored.
    """
    urls = _with_file_metadata(_read_text(spark, path)).selectExpr(
        "path", "split", f"{strip_text('line')} AS game_url"
    )
    indexed = materialize(
        urls.filter("game_url <> ''").withColumn(
            "line_no", F.monotonically_increasing_id()
        )
    )
    return add_partition_offsets(indexed, "split", "line_no", within=["path"]).select(
        "path", "line_no", "game_url"
    )


def read_csv_files(
    spark: SparkSession,
    source: str | Sequence[str],
    lines_per_piece: int = LINES_PER_CHUNK,
) -> DataFrame:
    """Read one or more CSV files or folders as rows of ``path``, ``content``, ``modified_at`` and ``records_before``.

    A large file is split into multiple rows, each with the file's header and a chunk of its records. For a stored
    table, only files from committed writes are read.
    """
    max_bytes = min(WHOLE_FILE_BYTES, spark._jconf.filesMaxPartitionBytes())
    small_df = _read_text(spark, source, wholetext=True).filter(
        f"_metadata.file_size <= {max_bytes}"
    )
    files = small_df.selectExpr(
        _FILE_METADATA_COLUMNS[0],
        "make_valid_utf8(value) AS content",
        _FILE_METADATA_COLUMNS[1],
        "0L AS records_before",
    )
    large_df = _read_text(spark, source, lineSep="\n").filter(
        f"_metadata.file_size > {max_bytes}"
    )
    return (
        files
        if large_df.isEmpty()
        else files.unionByName(
            with_headers(
                _split_into_chunks(_with_file_metadata(large_df), lines_per_piece)
            )
        )
    )


def _split_into_chunks(lines: DataFrame, lines_per_piece: int) -> DataFrame:
    """Group lines into (path, modified_at, piece, content) chunks without splitting multiline quoted records."""
    chunk_id = f"struct(split, monotonically_increasing_id() DIV {lines_per_piece} AS part) AS piece"
    indexed = lines.selectExpr(
        "path",
        "modified_at",
        chunk_id,
        "monotonically_increasing_id() AS place",
        "line",
    )
    sorted_lines = "sort_array(collect_list(struct(place, line))).line AS lines"
    chunks = materialize(
        indexed.groupBy("path", "modified_at", "piece").agg(F.expr(sorted_lines))
    )
    fragments = chunks.join(
        _find_record_boundaries(chunks), ["path", "piece"]
    ).selectExpr(
        "path",
        "modified_at",
        "piece AS origin",
        "stack(2, owner, slice(lines, 1, head), piece, slice(lines, head + 1, size(lines))) AS (piece, lines)",
    )
    content = r"concat(array_join(flatten(sort_array(collect_list(struct(origin, lines))).lines), '\n'), '\n')"
    grouped = fragments.filter("size(lines) > 0").groupBy(
        "path", "modified_at", "piece"
    )
    return materialize(grouped.agg(F.expr(f"{content} AS content")))


def _find_record_boundaries(chunks: DataFrame) -> DataFrame:
    """Find how many leading lines of each chunk continue a record (``head``) and the chunk it began in (``owner``).

    Each chunk is scanned from both possible start states: outside and inside quotes. It either resets the quote
    state to a fixed value, preserves it or flips it. The actual state is therefore that of the last reset, toggled
    once for each later flip. Every file starts outside quotes, regardless of how the previous file ends.
    """
    summaries = chunks.selectExpr(
        "path",
        "piece",
        "size(lines) AS n_lines",
        "aggregate(lines, 0L, (total, line) -> total + octet_length(line) + 1) AS n_bytes",
        *(
            f"int(aggregate(lines, {start_state}, (inside, line) -> {ends_in_quotes('line', 'inside')})) AS {name}"
            for name, start_state in (
                ("from_outside", "false"),
                ("from_inside", "true"),
            )
        ),
        f"int(array_position(transform(lines, line -> {ends_in_quotes('line', 'true')}), false)) AS closed_at",
    )
    window = Window.partitionBy("path").orderBy("piece")
    flip_count = F.count_if(F.col("from_outside") > F.col("from_inside")).over(window)
    reset = F.last(
        F.expr("if(from_outside = from_inside, from_inside + flips, NULL)"),
        ignorenulls=True,
    ).over(window)
    record_start = F.expr("if(NOT inside OR closed_at > 0, piece, NULL)")
    head_expr = f"""CASE WHEN NOT inside THEN 0 WHEN closed_at > 0 THEN closed_at
        WHEN sum(n_bytes) OVER (PARTITION BY path, owner ORDER BY piece) <= {MAX_RECORD_BYTES} THEN n_lines
        ELSE raise_error(concat('A quote after byte ', owner.split, ' of ', path, ' is not closed')) END"""
    return (
        summaries.withColumn("flips", flip_count)
        .withColumn(
            "ends_inside", (F.coalesce(reset, F.lit(0)) + F.col("flips")) % 2 == 1
        )
        .withColumn("inside", F.lag("ends_inside", default=False).over(window))
        .withColumn(
            "owner",
            F.last(record_start, True).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .selectExpr("path", "piece", "owner", f"{head_expr} AS head")
    )
