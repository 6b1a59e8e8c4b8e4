"""Helpers for building small synthetic HTML pages for tests."""


def cells(**texts):
    return "".join(f'<td data-stat="{stat}">{text}' for stat, text in texts.items())


def totals(team, row, table_type="basic"):
    return f'<table id="box-{team}-game-{table_type}"><tbody><tr><td>player</tbody><tfoot><tr><th>Totals{row}</table>'


def commented_table(table_id, *rows):
    return f'<!-- <table id="{table_id}">{"".join(f"<tr>{row}" for row in rows)}</table> -->'


def line(team, *points):
    return f'<th data-stat="team">{team}' + "".join(f"<td>{pts}" for pts in points)


def box_page(*tables, clubs=("Owls", "Rooks"), when="7:30 PM, April 1, 2001"):
    links = "".join(f"<strong><a> {club} </a></strong>" for club in clubs)
    meta = f'<div class="scorebox_meta"><div>{when}</div></div>'
    return f'<div class="wide scorebox">{links}{meta}</div>{"".join(tables)}'


def simple_box_page(**points):
    return box_page(*(totals(team, cells(pts=pts)) for team, pts in points.items()))


def team_table(table_id, headers, *rows):
    header_cells = "".join(
        f'<th data-stat="{stat}">{name}' for stat, name in headers.items()
    )
    return f'<table id="{table_id}"><thead><tr>{header_cells}<tbody>{"".join(f"<tr>{row}" for row in rows)}</table>'


def schedule_page(*games):
    rows = (
        f'<tr><th data-stat="date_game">{game_date}{cells(visitor_team_name=visitor, home_team_name=home)}'
        for game_date, visitor, home in games
    )
    return f"<table>{''.join(rows)}</table>"
