"""Pure-Python reference implementations of game file parsing and the jobs that combine files, pages and the ledger."""

import csv
import io
import re
from collections import defaultdict

from scorelake.plans.sql import load_query_sql
from scorelake.schema import FACT_COLUMNS, FACT_FIELDS, HEADERS
from tests import plain_pages
from tests.support import read_table, run_sql

STANDARD_HEADERS = list(HEADERS.values())


def split(content):
    """Parse CSV content into its header and the remaining records."""
    records = [
        fields
        for fields in csv.reader(
            io.StringIO(content.removeprefix("\N{BOM}"), newline="")
        )
        if fields
    ]
    return (records[0], records[1:]) if records else (None, [])


def value(text, data_type):
    if text in (None, "", "N/A"):
        return None
    if data_type == "date":
        return (
            plain_pages.day(text, "%Y-%m-%d")
            if re.fullmatch("[0-9-]{10}", text)
            else None
        )
    return text if data_type == "string" else plain_pages.number(text, data_type)


def good_records(content):
    header, records = split(content)
    for record_no, fields in enumerate(
        (fields for fields in records if fields != header), 1
    ):
        raw_values = dict(reversed(list(zip(header, fields))))
        row = {
            field.name: value(raw_values.get(field.header), field.type)
            for field in FACT_FIELDS
        }
        if len(fields) == len(header) and None not in key(row):
            yield {"record_no": record_no, **row}


def key(row):
    return row["game_url"], row["team"]


def columns(row, *extra_columns):
    return {name: row[name] for name in (*FACT_COLUMNS, *extra_columns)}


def merge_game_files(folder):
    files = read_table(folder, "game_csv_files")
    return [
        {"path": file["path"], **row}
        for file in files
        for row in good_records(file["content"])
    ]


def validate_game_files(folder):
    for file in read_table(folder, "game_csv_files"):
        header, records = split(file["content"])
        layout = (
            "other"
            if sorted(header or []) != sorted(STANDARD_HEADERS)
            else ("reordered", "standard")[header == STANDARD_HEADERS]
        )
        valid_count = len(list(good_records(file["content"])))
        yield dict(
            path=file["path"],
            layout=layout if header else "empty",
            missing_headers=[
                name for name in STANDARD_HEADERS if header and name not in header
            ],
            extra_headers=[
                name for name in header or [] if name not in STANDARD_HEADERS
            ],
            repeated_headers=records.count(header),
            good_records=valid_count,
            bad_records=len(records) - records.count(header) - valid_count,
        )


def infer_csv_types(folder):
    values_by_header = defaultdict(list)
    for file in read_table(folder, "game_csv_files"):
        header, records = split(file["content"])
        for name in set(header or []):
            values_by_header[name] += [
                row[header.index(name)]
                for row in records
                if row != header and len(row) == len(header)
            ]
    for name, raw_values in values_by_header.items():
        present = [text for text in raw_values if text not in ("", "N/A")]
        non_numeric = sum(plain_pages.number(text) is None for text in present)
        fits_bigint = (
            present
            and not non_numeric
            and all("." not in t and -(2**63) <= int(t) < 2**63 for t in present)
        )
        data_type = "string" if non_numeric else "bigint" if fits_bigint else "double"
        missing = len(raw_values) - len(present)
        yield dict(
            header=name,
            inferred_type=data_type,
            present=len(present),
            missing=missing,
            non_numeric=non_numeric,
        )


def load_game_facts(folder):
    return [
        columns(row)
        for row in (*read_table(folder, "team_games"), *merge_game_files(folder))
    ]


def get_latest_records(folder):
    files = sorted(
        read_table(folder, "game_csv_files"),
        key=lambda file: (file["modified_at"], file["path"]),
    )
    return {
        key(row): row | file for file in files for row in good_records(file["content"])
    }


def get_current_games(folder):
    return {
        key(row): row for row in run_sql(folder, load_query_sql("current_team_games"))
    }


def upsert_game_facts(folder):
    target = {
        fact_key: row | {"action": "kept"}
        for fact_key, row in get_current_games(folder).items()
    }
    for fact_key, row in get_latest_records(folder).items():
        if fact_key not in target or row["modified_at"] > target[fact_key]["loaded_at"]:
            action = "updated" if fact_key in target else "inserted"
            target[fact_key] = row | {"loaded_at": row["modified_at"], "action": action}
    return [columns(row, "loaded_at", "action") for row in target.values()]


def get_statuses_by_url(folder):
    statuses_by_url = defaultdict(set)
    for row in read_table(folder, "game_urls"):
        statuses_by_url[row["game_url"]].add(row["scraped_status"])
    return dict(statuses_by_url)


def ledger_fact_audit(folder):
    ledger = get_statuses_by_url(folder)
    fact_teams = defaultdict(set)
    file_teams = defaultdict(set)
    for teams, rows in (fact_teams, read_table(folder, "team_games")), (
        file_teams,
        merge_game_files(folder),
    ):
        for row in rows:
            teams[row["game_url"]].add(row["team"])
    for url in {*ledger, *fact_teams, *file_teams}:
        state = (
            "absent" if url not in ledger else "pending" if 0 in ledger[url] else "done"
        )
        n_fact_teams = len(fact_teams[url])
        n_file_teams = len(file_teams[url])
        findings = {
            "not_in_ledger": state == "absent",
            "done_without_rows": state == "done" and n_fact_teams + n_file_teams == 0,
            "pending_with_rows": state == "pending" and n_fact_teams + n_file_teams > 0,
            "not_loaded": n_file_teams > n_fact_teams,
        }
        if finding := plain_pages.first(
            name for name, applies in findings.items() if applies
        ):
            yield dict(
                game_url=url,
                finding=finding,
                ledger_state=state,
                fact_teams=n_fact_teams,
                file_teams=n_file_teams,
            )


def scrape_pending_games(folder):
    pages = {
        page["url"]: plain_pages.parse_box_score(page["html"])
        for page in plain_pages.get_accepted_fetches(folder)
    }
    retry_exhausted_urls = {
        row["url"] for row in read_table(folder, "box_fetches") if row["attempt"] >= 3
    }
    for url, statuses in get_statuses_by_url(folder).items():
        status = 0 if 0 in statuses else max(statuses)
        error = None
        team_rows = 0
        if 0 in statuses and url in pages:
            status = 2 if pages[url].error else 1
            error = pages[url].error
            team_rows = len(list(pages[url].rows()))
        elif 0 in statuses and url in retry_exhausted_urls:
            status, error = 2, "fetch_failed"
        yield dict(
            game_url=url, scraped_status=status, error=error, team_rows=team_rows
        )


def backfill_site_to_facts(folder):
    schedule_urls = {
        row["schedule_url"] for row in plain_pages.discover_schedule_urls(folder)
    }
    fetch_ids = {
        row["fetch_id"]
        for row in read_table(folder, "schedule_pages")
        if row["url"] in schedule_urls
    }
    game_urls = {
        row["game_url"]
        for row in plain_pages.discover_boxscore_urls(folder)
        if row["fetch_id"] in fetch_ids
    }
    ledger = dict.fromkeys(game_urls, {0}) | get_statuses_by_url(folder)
    facts = {
        fact_key: row | {"origin": "stored"}
        for fact_key, row in get_current_games(folder).items()
    }
    for row in plain_pages.extract_team_games(folder):
        if 0 in ledger.get(row["game_url"], ()):
            facts[key(row)] = row | {"origin": "scraped"}
    return [columns(row, "side", "team_name", "origin") for row in facts.values()]


def merge_files_and_scraped_games(folder):
    """Return the facts after upserting pending files and then scraped games, with team names resolved."""
    existing = get_current_games(folder)
    ledger = get_statuses_by_url(folder)
    team_names = defaultdict(set)
    for row in existing.values():
        team_names[plain_pages.site(row["game_url"]), row["team"]].add(row["team_name"])
    upserts = {
        key(row): row for row in upsert_game_facts(folder) if row["action"] != "kept"
    }
    upserts |= {
        key(row): row
        for row in plain_pages.extract_team_games(folder)
        if 0 in ledger.get(row["game_url"], ())
    }
    for fact_key, row in upserts.items():
        site = plain_pages.site(row["game_url"])
        candidates = (
            team_names[site, row["team"]]
            & {row["home_team"], row["away_team"]} - {None}
            if site
            else set()
        )
        name = existing.get(fact_key, {}).get("team_name")
        upserts[fact_key] = row | {
            "team_name": (
                candidates.pop() if name is None and len(candidates) == 1 else name
            )
        }
    return list((existing | upserts).values())
