"""SQL expressions for club, model and game labels, and for fixed-width formatting."""

from scorelake.functions.expressions import bind_variable, literal
from scorelake.functions.text import WHITE_SPACE, strip_text

# LIKE patterns for names from which ``clean_club_name`` strips whitespace, not just a trailing asterisk.
PADDED_NAME_PATTERNS = tuple(
    pattern.format(char) for char in WHITE_SPACE for pattern in ("{}%", "%{}", "%{}*")
)

_TRAILING_STAR_PATTERN = r"\*\z"
_LETTER_RUN_PATTERN = r"\p{L}+|\P{L}+"


def extract_team_code(table_id: str) -> str:
    """Extract the team code from a table id, e.g. ``BOS`` from ``box-bos-game-basic``."""
    return f"upper(split_part({table_id}, '-', 2))"


def clean_club_name(text: str) -> str:
    """Strip surrounding whitespace and the trailing asterisk that season pages append to some club names."""
    return strip_text(
        f"regexp_replace({strip_text(text)}, {literal(_TRAILING_STAR_PATTERN)}, '')"
    )


def format_model_title(slug: str) -> str:
    """``Multi-Layer Perceptron`` from ``multi-layer_perceptron``: each run of letters is capitalised."""
    runs = f"regexp_extract_all(replace({slug}, '_', ' '), {literal(_LETTER_RUN_PATTERN)}, 0)"
    return f"array_join(transform({runs}, run -> concat(upper(substr(run, 1, 1)), lower(substr(run, 2)))), '')"


def matchup_label(visitor: str, home: str) -> str:
    return f"concat({visitor}, ' vs ', {home})"


def score_prefix(club: str) -> str:
    """Return the prefix that precedes the model slug in a club's score label."""
    return f"concat({club}, '_score_')"


def format_fixed_point(value: str, decimals: int) -> str:
    return f"format_string('%.{decimals}f', {value})"


def fixed_width(text: str, width: int, align: str = "left") -> str:
    """Pad ``text`` with spaces to ``width`` code points, without truncating.

    ``align`` is ``left``, ``right`` or ``centre``; when centring, any extra space goes on the right.
    """
    if align == "centre":
        text = (
            f"concat(space(int(greatest({width} - length({text}), 0) DIV 2)), {text})"
        )
    pad_function = {"left": "rpad", "centre": "rpad", "right": "lpad"}[align]
    return bind_variable(
        "unpadded",
        text,
        f"{pad_function}(unpadded, greatest(length(unpadded), {width}))",
    )
