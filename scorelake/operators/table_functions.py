"""Expose the page extractors as SQL table functions."""

from pyspark.sql import SparkSession

from scorelake.functions.expressions import bind_variable
from scorelake.functions.html_readers import table_reader
from scorelake.operators.box_scores import BOX_SCORE_READER, box_score_expr, team_rows
from scorelake.operators.html_tables import chosen_columns, grid_of
from scorelake.operators.schedules import SCHEDULE_READER, schedule_games_expr
from scorelake.operators.snapshots import PER_GAME_COLUMNS, PER_GAME_TABLE
from scorelake.runtime import limit_arrow_batch_size


def register_table_functions(spark: SparkSession) -> None:
    """Define ``box_score_rows(html)``, ``schedule_rows(html)`` and ``per_game_rows(html)`` in the session.

    They yield the same rows and columns as the DataFrame extractors, and need no join or shuffle::

        SELECT p.url, t.team, t.pts FROM pages AS p, LATERAL box_score_rows(p.html) AS t

    A page that yields nothing drops out. Spark 4.1 drops it from a ``LEFT JOIN LATERAL`` as well.
    """
    limit_arrow_batch_size(spark)
    extractors = {
        "box_score_rows": (
            BOX_SCORE_READER,
            bind_variable("box", box_score_expr("page"), team_rows("box")),
        ),
        "schedule_rows": (SCHEDULE_READER, schedule_games_expr("page")),
        "per_game_rows": (
            table_reader([PER_GAME_TABLE]),
            chosen_columns(grid_of("page[0]"), PER_GAME_COLUMNS),
        ),
    }
    for name, (reader, rows_expr) in extractors.items():
        spark.udf.register(f"parse_{name}", reader.udf())
        spark.sql(
            f"""CREATE OR REPLACE TEMPORARY FUNCTION {name}(html STRING) RETURNS TABLE
            RETURN SELECT * FROM inline({bind_variable("page", f"parse_{name}(html)", rows_expr)})"""
        )
