"""Format predictions and metrics as per-game records, fixed-width reports and daily digests."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.functions.dates import format_iso_date
from scorelake.functions.expressions import (
    deduplicate_keep_last,
    bind_variable,
    literal,
    struct,
    string_array,
)
from scorelake.functions.labels import (
    format_fixed_point,
    fixed_width,
    matchup_label,
    format_model_title,
    score_prefix,
)
from scorelake.schema import GAME_KEY, SIDES

RECIPIENTS = ("desk@example.com", "editor@example.com")

# Headings and widths for the game report.
_REPORT_WIDTH = 60
_REPORT_FIELDS = {"Team": 25, "Model": 25, "Predicted Score": 15}
_SCORE_WIDTH = 10
# Headings and widths for the metrics table.
_METRICS_WIDTH = 120
_METRICS_FIELDS = {
    "Model": 30,
    "Dataset": 40,
    "MAE": 10,
    "MSE": 15,
    "RMSE": 15,
    "R² Score": 10,
}


def pivot_predictions(predictions: DataFrame, model_slugs: Sequence[str]) -> DataFrame:
    """Pivot predictions to one row per game, with a ``<side>_<slug>`` column for each side and given model."""
    score_cols = (
        F.expr(
            f"max(predicted_score) FILTER (WHERE side = {side_index} AND model = {literal(slug)})"
        ).alias(f"{side}_{slug.replace('-', '_')}")
        for side_index, side in enumerate(SIDES)
        for slug in model_slugs
    )
    return predictions.groupBy(*GAME_KEY).agg(
        F.expr(f"{matchup_label(*SIDES)} AS game"), *score_cols
    )


def build_score_maps(predictions: DataFrame) -> DataFrame:
    """Return one row per game with ``scores``, a map from ``<club>_score_<model>`` to the predicted score."""
    entry_struct = f"struct(side, concat({score_prefix('team_name')}, model) AS label, predicted_score)"
    games = predictions.groupBy(*GAME_KEY).agg(
        F.expr(f"sort_array(collect_list({entry_struct})) AS entries")
    )
    scores_expr = bind_variable(
        "kept",
        deduplicate_keep_last("entries", "label"),
        "map_from_arrays(kept.label, kept.predicted_score)",
    )
    return games.selectExpr(*GAME_KEY, f"{scores_expr} AS scores")


def explode_score_maps(score_maps: DataFrame) -> DataFrame:
    """Explode the output of ``build_score_maps`` into one row per game, side and label matching that side's club."""
    prefix = score_prefix("team_name")
    sides = score_maps.selectExpr(
        "*", f"posexplode(array({', '.join(SIDES)})) AS (side, team_name)"
    )
    exploded = sides.selectExpr(
        "* EXCEPT (scores)", "explode_outer(scores) AS (label, predicted_score)"
    )
    model_expr = f"substring(label, length({prefix}) + 1) AS model"
    club_scores = exploded.filter(f"startswith(label, {prefix})")
    return club_scores.selectExpr(
        *GAME_KEY, "side", "label", "team_name", model_expr, "predicted_score"
    )


def _collect_sorted(text_expr: str, *order: str) -> str:
    """Build an aggregate that collects ``text_expr`` into an array sorted by ``order``, regardless of input order."""
    return f"sort_array(collect_list(struct({', '.join(order)}, {text_expr} AS text))).text"


def game_reports(predictions: DataFrame) -> DataFrame:
    """Build a fixed-width ``report`` per game, listing visitor scores and then home scores, each sorted by model."""
    club_width, model_width, _ = _REPORT_FIELDS.values()
    club = fixed_width("team_name", club_width)
    model = fixed_width(format_model_title("model"), model_width)
    score = fixed_width(format_fixed_point("predicted_score", 1), _SCORE_WIDTH, "right")
    lines_expr = _collect_sorted(
        f"concat_ws(' ', {club}, {model}, {score})", "side", "model"
    )

    border = literal("=" * _REPORT_WIDTH)
    title = fixed_width(
        f"concat('Game: ', {matchup_label(*SIDES)})", _REPORT_WIDTH, "centre"
    )
    header = literal(
        " ".join(heading.ljust(width) for heading, width in _REPORT_FIELDS.items())
    )
    separator = literal(" ".join("-" * width for width in _REPORT_FIELDS.values()))
    report_expr = rf"concat_ws('\n', {border}, {title}, {border}, {header}, {separator}, lines, {border})"
    games = predictions.groupBy(*GAME_KEY).agg(F.expr(f"{lines_expr} AS lines"))
    return games.selectExpr(*GAME_KEY, f"{report_expr} AS report")


def build_daily_digest(
    reports: DataFrame, recipients: Sequence[str] = RECIPIENTS
) -> DataFrame:
    """Build one message per site and day with reports. Each group collects only the text for its own message."""
    daily_reports = reports.groupBy("site", "game_date").agg(
        F.expr(f"{_collect_sorted('report', 'game_seq', *SIDES)} AS reports")
    )
    date_expr = format_iso_date("game_date")
    return daily_reports.selectExpr(
        "site",
        "game_date",
        "size(reports) AS games",
        f"{literal(', '.join(recipients))} AS recipients",
        f"concat('Game Predictions - ', {date_expr}) AS subject",
        rf"concat_ws('\n\n', concat('Game Predictions for ', {date_expr}), reports, '') AS body",
    )


def format_metrics_report(
    metrics: DataFrame, display_names: Mapping[str, str], dataset: str
) -> DataFrame:
    """Format metrics as the numbered lines of a text table, with one line per ``model`` slug.

    Slugs in ``display_names`` come first, in that order and under those names. Other slugs follow unchanged.
    """
    position = f"int(array_position({string_array(display_names)}, model))"
    display_name = (
        f"coalesce(get({string_array(display_names.values())}, {position} - 1), model)"
    )
    fields = (
        display_name,
        literal(dataset),
        *(format_fixed_point(metric, 4) for metric in ("mae", "mse", "rmse", "r2")),
    )
    line_expr = (
        f"concat({', '.join(map(fixed_width, fields, _METRICS_FIELDS.values()))})"
    )
    header = "".join(heading.ljust(width) for heading, width in _METRICS_FIELDS.items())
    body = metrics.selectExpr(
        f"{_collect_sorted(line_expr, f'{position} = 0', position, 'model')} AS lines"
    )
    lines_expr = f"concat({string_array([header, '=' * _METRICS_WIDTH])}, lines)"
    return body.selectExpr(
        f"inline(transform({lines_expr}, (line, i) -> {struct(line_no='i + 1', line='line')}))"
    )
