"""Reference feed parser that reads one character at a time, independently of the library's regular expressions."""

from datetime import date, datetime

from wattloom.sources.feeds import FEEDS


def split_line(line: str) -> list[str]:
    fields, state = [""], "start"
    for char in line:
        if state == "quoted":
            state = "closed" if char == '"' else "quoted"
            fields[-1] += char * (char != '"')
        elif char == ",":
            fields.append("")
            state = "start"
        elif char == '"' and state != "plain":
            fields[-1] += char * (state == "closed")
            state = "quoted"
        elif char == '"' or state == "closed":
            raise ValueError(line)
        else:
            fields[-1] += char
            state = "plain"
    if state == "quoted":
        raise ValueError(line)
    return fields


def _parse_value(text: str, sql_type: str):
    if text in ("", "NA", "N/A", "NaN", "NULL", "null"):
        return None
    if sql_type == "string":
        return text
    if sql_type == "double" and set(text) <= set("0123456789+-.eE"):
        return float(text)
    if (
        sql_type == "bigint"
        and set(text) <= set("0123456789+-")
        and -(2**63) <= int(text) < 2**63
    ):
        return int(text)
    if sql_type == "timestamp_ntz" and len(text) == 19:
        return datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(minute=0, second=0)
    if sql_type == "date":
        return (
            datetime.strptime(text, "%m/%d/%Y").date()
            if "/" in text
            else date.fromisoformat(text)
        )
    raise ValueError(text)


def parse_file(feed: str, text: str) -> tuple[list[tuple], int] | None:
    """Return the accepted rows and the number of rejected lines, or `None` if the entire file is rejected."""
    lines = [
        line
        for line in text.removeprefix("\ufeff").replace("\r\n", "\n").split("\n")
        if line
    ]
    try:
        fields = FEEDS[feed].fields
        header = split_line(lines[0])
    except (KeyError, IndexError, ValueError):
        return None
    if any(header.count(field.header) != 1 for field in fields):
        return None
    rows = []
    for line in lines[1:]:
        try:
            record = dict(zip(header, split_line(line), strict=True))
            rows.append(
                tuple(
                    _parse_value(record[field.header], field.sql_type)
                    for field in fields
                )
            )
        except ValueError:
            continue
    return rows, len(lines) - 1 - len(rows)


def sort_by_delivery(files: list[dict], feed: str | None = None) -> list[dict]:
    feed_files = (file for file in files if feed in (None, file["feed"]))
    return sorted(feed_files, key=lambda file: (file["delivered_at"], file["file_id"]))


def accepted_rows(file: dict) -> list[tuple]:
    return (parse_file(file["feed"], file["csv_text"]) or ([], 0))[0]


def ledger(files: list[dict]) -> list[tuple]:
    seen, entries = set(), []
    for file in sort_by_delivery(files):
        dedup_key = (file["feed"], file["csv_text"])
        parsed = parse_file(file["feed"], file["csv_text"])
        if dedup_key in seen:
            outcome = "duplicate", 0, 0
        else:
            outcome = (
                ("rejected", 0, 0)
                if parsed is None
                else ("loaded", len(parsed[0]), parsed[1])
            )
        seen.add(dedup_key)
        entries.append((file["file_id"], file["feed"], *outcome))
    return entries
