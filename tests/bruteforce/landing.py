"""Reference implementations that process landed pages one record at a time."""

import re
from itertools import pairwise
from types import SimpleNamespace

from tests.bruteforce.basics import (
    NOT_JSON,
    Client,
    group,
    member,
    number,
    parse,
    with_cursor,
    records,
    request,
    titles,
    token,
    whole,
)

_JSON_TYPE_NAMES = {
    str: "string",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}
_STORED_COLUMNS = ("name", "kind", "score", "members")


def _pages(data):
    return {row["landing_id"]: row for row in data["landed_pages"]}.values()


def _get_valid_titles(pages):
    titles_per_page = (titles(row["value"], page=row) for row in pages)
    return [
        title for page_titles in titles_per_page for title in page_titles if title.valid
    ]


def _get_latest_titles(valid_titles, key=lambda title: title.code):
    return {
        group_key: max(
            versions, key=lambda t: (t.updated_at, t.page["landing_id"], t.position)
        )
        for group_key, versions in group(valid_titles, key).items()
    }


def _values(title, fields):
    return tuple(getattr(title, field) for field in fields)


def _is_parseable(row):
    return records(row["value"]) is not None


def _build_snapshots(data):
    for (chain_id, run_date), rows in sorted(
        group(_pages(data), lambda r: (r["chain_id"], r["run_date"])).items()
    ):
        copies_by_index = group(rows, lambda row: row["page_index"])
        deduplicated_pages = {
            index: max(
                copies,
                key=lambda r: (_is_parseable(r), r["fetched_at"], r["landing_id"]),
            )
            for index, copies in copies_by_index.items()
        }
        parseable_pages = {
            index: row
            for index, row in deduplicated_pages.items()
            if _is_parseable(row)
        }
        pagination = member(
            parse(parseable_pages.get(0, {}).get("value")), "pagination"
        )
        total_pages = max(whole(member(pagination, "total_pages")) or 0, 0) or None
        missing_indexes = [
            index
            for index in range(total_pages or 1)
            if not total_pages or index not in parseable_pages
        ]
        yield SimpleNamespace(
            key=(chain_id, run_date),
            copies=copies_by_index,
            kept=deduplicated_pages,
            readable=parseable_pages,
            expected=total_pages,
            missing=missing_indexes,
            total_records=whole(member(pagination, "total_records")),
        )


def page_tokens(data):
    paths = (
        "pagination.has_next_page",
        "pagination.total_pages",
        "data.length()",
        "data[0].name",
    )
    for row in _pages(data):
        yield row["landing_id"], *(
            token(row["value"], f"$.{p}") for p in (*paths, "data[-1].code")
        )


def typed_titles(data):
    fields = "position code name kind episodes score members aired_from studio_name genres updated_at"
    for row in _pages(data):
        yield from (
            (row["landing_id"], *_values(t, fields.split()))
            for t in titles(row["value"])
        )


def _iter_leaves(path, value):
    if isinstance(value, dict) and value:
        for name, child in value.items():
            yield from _iter_leaves(f"{path}.{name}", child)
    elif isinstance(value, list) and value:
        for index, child in enumerate(value):
            yield from _iter_leaves(f"{path}[{index}]", child)
    else:
        json_type = _JSON_TYPE_NAMES.get(type(value), "number")
        yield path, json_type, {"string": value, "boolean": str(value).lower()}.get(
            json_type
        ), number(value)


def record_leaves(data):
    for row in _pages(data):
        for position, record in enumerate(records(row["value"]) or []):
            yield from (
                (row["landing_id"], position, *leaf)
                for leaf in _iter_leaves("$", record)
            )


def _infer_child_paths(path, parents):
    values_by_path = {}
    for parent in parents:
        if isinstance(parent, list):
            values_by_path.setdefault(f"{path}[]", []).extend(parent)
        elif isinstance(parent, dict):
            for name, value in parent.items():
                values_by_path.setdefault(
                    path + "." + re.sub(r"([.\[\\])", r"\\\1", name), []
                ).append(value)
    for child_path, values in values_by_path.items():
        by_type = group(
            values,
            lambda value: _JSON_TYPE_NAMES.get(type(value), "double").replace(
                "object", "struct"
            ),
        )
        data_type = max(
            ("struct", "array", "string", "double", "boolean"),
            key=lambda name: len(by_type[name]),
        )
        matching_values, null_count = by_type[data_type], len(by_type["null"])
        if not matching_values:
            data_type = "string"
        elif all(whole(value) is not None for value in matching_values):
            data_type = "bigint"
        if values:
            yield child_path, data_type, len(matching_values), len(values) - len(
                matching_values
            ) - null_count, null_count
            yield from _infer_child_paths(child_path, matching_values)


def inferred_table(data):
    all_records = (
        record for row in _pages(data) for record in records(row["value"]) or []
    )
    return _infer_child_paths(
        "$", [record for record in all_records if isinstance(record, dict)]
    )


def high_water_marks(data):
    complete_snapshots = (
        snapshot for snapshot in _build_snapshots(data) if not snapshot.missing
    )
    valid_titles = _get_valid_titles(
        page for snapshot in complete_snapshots for page in snapshot.kept.values()
    )
    return {
        chain_id: title.updated_at
        for chain_id, title in _get_latest_titles(
            valid_titles, lambda title: title.page["chain_id"]
        ).items()
    }


def rejected_records(data):
    for row in _pages(data):
        text, reasons = row["value"], {}
        if not _is_parseable(row):
            is_json = parse(text) is not NOT_JSON
            reasons[-1] = (
                "no_data_array" if is_json else "not_json" if text else "empty_body"
            )
        for record, title in zip(records(text) or [], titles(text)):
            if not isinstance(record, dict):
                reasons[title.position] = "not_object"
            elif not title.valid:
                reasons[title.position] = "bad_updated_at" if title.code else "bad_code"
        for position, reason in reasons.items():
            yield row["landing_id"], position, row["chain_id"], row["run_date"], reason


def schema_drift(data):
    for host, rows in group(_pages(data), lambda row: row["host"]).items():
        dated_records = [
            (row["run_date"], record)
            for row in rows
            for record in records(row["value"]) or []
        ]
        objects = [
            (run_date, record)
            for run_date, record in dated_records
            if isinstance(record, dict)
        ]
        fields = [
            (name, _JSON_TYPE_NAMES.get(type(value), "number"), run_date)
            for run_date, record in objects
            for name, value in record.items()
        ]
        by_name_and_type = group(fields, lambda field: field[:2])
        for (name, json_type), occurrences in by_name_and_type.items():
            run_dates = [run_date for _, _, run_date in occurrences]
            is_new = min(run_dates) > min(run_date for run_date, _ in objects)
            has_type_conflict = (
                sum(n == name and t != "null" for n, t in by_name_and_type) > 1
            )
            stats = len(occurrences), len(occurrences) / len(objects)
            yield host, name, json_type, *stats, min(run_dates), max(
                run_dates
            ), is_new, has_type_conflict


def exact_distinct_titles(data):
    for host, host_titles in group(
        _get_valid_titles(_pages(data)), lambda title: title.page["host"]
    ).items():
        cumulative_codes = set()
        for run_date, daily_titles in sorted(
            group(host_titles, lambda title: title.page["run_date"]).items()
        ):
            codes = {title.code for title in daily_titles}
            cumulative_codes |= codes
            yield host, run_date, len(daily_titles), len(codes), len(cumulative_codes)


def upsert_titles(data):
    columns = ("code", *_STORED_COLUMNS, "updated_at")
    target = {
        row["code"]: (*(row[c] for c in columns), "kept") for row in data["title_store"]
    }
    for code, title in _get_latest_titles(_get_valid_titles(_pages(data))).items():
        if code not in target or target[code][-2] < title.updated_at:
            target[code] = *_values(title, columns), (
                "updated" if code in target else "inserted"
            )
            if title.deleted:
                del target[code]
    return target.values()


def normalize_titles(data):
    for code, t in _get_latest_titles(_get_valid_titles(_pages(data))).items():
        if t.deleted:
            continue
        for relation, items in (
            ("genre", t.genres or []),
            ("related", t.related or []),
        ):
            yield from (
                (code, relation, index, item, None)
                for index, item in enumerate(items)
                if item
            )
        if t.studio_code:
            yield code, "studio", 0, t.studio_code, t.studio_name


def title_history(data):
    tracked_columns = ("name", "kind", "score", "deleted")
    states = _get_latest_titles(
        _get_valid_titles(_pages(data)),
        key=lambda title: (title.code, title.updated_at),
    )
    for code, history in group(
        (states[key] for key in sorted(states)), lambda t: t.code
    ).items():
        changes = [
            curr
            for prev, curr in pairwise(history)
            if _values(prev, tracked_columns) != _values(curr, tracked_columns)
        ]
        for version, (t, next_state) in enumerate(
            pairwise([history[0], *changes, None]), start=1
        ):
            yield code, version, *_values(
                t, tracked_columns
            ), t.updated_at, next_state and next_state.updated_at


def snapshot_changes(data):
    complete_snapshots = [
        snapshot for snapshot in _build_snapshots(data) if not snapshot.missing
    ]
    for prev, curr in pairwise(complete_snapshots):
        if prev.key[0] != curr.key[0]:
            continue
        old, new = (
            _get_latest_titles(_get_valid_titles(s.kept[i] for i in range(s.expected)))
            for s in (prev, curr)
        )
        for code in {*old, *new}:
            if code not in old or code not in new:
                yield *curr.key, code, prev.key[1], (
                    "added" if code in new else "removed"
                ), []
            elif changed_columns := [
                c
                for c in _STORED_COLUMNS
                if getattr(old[code], c) != getattr(new[code], c)
            ]:
                yield *curr.key, code, prev.key[1], "changed", sorted(changed_columns)


def snapshot_completeness(data):
    for snapshot in _build_snapshots(data):
        valid_titles = _get_valid_titles(snapshot.kept.values())
        distinct_count = len({title.code for title in valid_titles})
        yield (
            *snapshot.key,
            snapshot.expected,
            len(snapshot.readable),
            len(snapshot.kept) - len(snapshot.readable),
            snapshot.expected and len(snapshot.missing),
            not snapshot.missing,
            snapshot.total_records,
            sum(len(records(row["value"])) for row in snapshot.readable.values()),
            distinct_count,
            len(valid_titles) - distinct_count,
        )


def backfill_pages(data):
    start_requests = {row["chain_id"]: request(row) for row in data.starts()}
    for chain_id, snapshot in {s.key[0]: s for s in _build_snapshots(data)}.items():
        for index in snapshot.missing:
            text, outcome = None, "no_request"
            if chain_id in start_requests:
                text = (
                    Client(data)
                    .fetch(
                        with_cursor(
                            start_requests[chain_id], "params", "page", str(index + 1)
                        )
                    )
                    .text
                )
                outcome = "unanswered" if text is None else "unreadable"
            if records(text) is not None:
                outcome = "filled"
            yield chain_id, index, snapshot.key[1], outcome, text


def compact_landing(data):
    for snapshot in _build_snapshots(data):
        for index, row in snapshot.kept.items():
            page_metadata = row["landing_id"], row["fetched_at"], _is_parseable(row)
            yield *snapshot.key, index, *page_metadata, len(
                snapshot.copies[index]
            ), row["value"]
