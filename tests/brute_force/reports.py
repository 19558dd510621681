"""Reference implementations of job reports and catalogue queries."""

import json
from collections import Counter, defaultdict
from itertools import combinations

from tests.brute_force.deliveries import grouped
from tests.brute_force.rules import digits, normalize_number, token


def article(row):
    return row["dlnr"], row["artnr"]


def job_history(data):
    columns = (
        "job_id",
        "started_at",
        "finished_at",
        "status",
        "dry_run",
        "message",
        "error_count",
    )
    return [
        tuple(data.jobs[job_id][name] for name in columns)
        for job_id in sorted(data.jobs)[-50:]
    ]


def stream_job_states(data):
    columns = (
        "job_id",
        "seq",
        "started_at",
        "finished_at",
        "status",
        "dry_run",
        "message",
        "progress",
        "error_count",
    )
    return [tuple(state[name] for name in columns) for state in data.jobs.values()]


def job_error_report(data):
    jobs_by_error = defaultdict(set)
    for job_id, state in data.jobs.items():
        for error in filter(None, state["errors"] or ()):
            level = "error" if error["level"] is None else error["level"]
            jobs_by_error[
                level,
                error["table_name"] or "",
                (error["message"] or "").split("\n")[0],
            ].add(job_id)
    for error_key, ids in jobs_by_error.items():
        yield *error_key, len(ids), sum(
            data.jobs[job_id]["status"] == "completed" for job_id in ids
        ), max(ids)


def _iter_batch_jobs(data):
    for job_id, state in sorted(data.jobs.items()):
        try:
            progress = json.loads(state["progress"] or "")
        except ValueError:
            continue
        if isinstance(progress, dict) and progress.get("kind") == "supplier_batch":
            yield job_id, state["status"], progress


def resume_work_list(data):
    for job_id, status, progress in _iter_batch_jobs(data):
        plan = progress.get("supplier_plan") or [
            {"id": supplier_id} for supplier_id in progress.get("suppliers") or ()
        ]
        pending = [
            entry
            for entry in plan[max(progress.get("index") or 0, 0) :]
            if entry and entry.get("id") is not None
        ]
        steps = [
            entry
            for entry in pending
            if "_logistics" not in entry["id"].lower() and status != "completed"
        ]
        truncate_first = bool(progress.get("truncate_first"))
        truncated = bool(progress.get("truncated_at_start"))
        for step, entry in enumerate(steps, 1):
            flags = (
                step == 1 and truncate_first and not truncated,
                not truncate_first or (step == 1 and truncated),
            )
            yield job_id, step, entry["id"], entry.get("kind") or "folder", *flags


def supplier_volume_changes(data):
    prev_counts = {}
    for job_id, _, progress in _iter_batch_jobs(data):
        for supplier_id, entry in (progress.get("by_supplier") or {}).items():
            if isinstance(entry, dict) and type(entry.get("rows")) is int:
                prev_count = prev_counts.get(supplier_id)
                yield job_id, supplier_id, entry[
                    "rows"
                ], prev_count, prev_count is not None and 2 * entry["rows"] < prev_count
                prev_counts[supplier_id] = entry["rows"]


def build_search_index(data):
    articles = set(map(article, data.stored["t200"]))
    direct_entries = {(token(artnr), dlnr, artnr) for dlnr, artnr in articles}
    ref_counts = Counter(
        (token(row["refnr"]), *article(row))
        for row in data.stored["t203"]
        if article(row) in articles
    )
    return [
        (*entry, entry in direct_entries, ref_counts[entry])
        for entry in direct_entries | ref_counts.keys()
        if entry[0]
    ]


def stale_search_columns(data):
    for table, number_col, vectors_col in (
        ("t200", "artnr", "artnr_raw_vectors"),
        ("t203", "refnr", "short_name_vectors"),
    ):
        for dlnr, rows in grouped(data.stored[table], lambda row: row["dlnr"]).items():
            status_counts = Counter()
            for row in rows:
                normalized = normalize_number(row[number_col])
                stored = (row[f"{number_col}_raw"], row[vectors_col])
                if stored != (
                    normalized,
                    None if normalized is None else normalized.lower().split(),
                ):
                    status_counts[
                        (
                            "missing"
                            if normalized is not None and None in stored
                            else "stale"
                        )
                    ] += 1
            yield table, dlnr, len(rows), status_counts["missing"], status_counts[
                "stale"
            ]


def orphaned_stored_rows(data):
    articles = set(map(article, data.stored["t200"]))
    for table in ("t203", "t400"):
        for dlnr, foreign_keys in grouped(
            map(article, data.stored[table]), lambda key: key[0]
        ).items():
            null_count = sum(None in key for key in foreign_keys)
            yield table, dlnr, len(foreign_keys), null_count, sum(
                key not in articles for key in foreign_keys
            ) - null_count


def _get_search_tokens(data):
    return {
        row["search_id"]: token(row["term"] and row["term"].strip())
        for row in data.table("number_searches")
    }


def search_part_numbers(data):
    index = grouped(build_search_index(data), lambda entry: entry[0])
    for search_id, search_token in _get_search_tokens(data).items():
        direct_hits = sorted(entry[1:3] for entry in index[search_token] if entry[3])
        ref_hits = sorted(entry[1:3] for entry in index[search_token] if entry[4])
        yield search_id, search_token, len(direct_hits), len(ref_hits), *[
            *direct_hits,
            *ref_hits,
            (None, None),
        ][0]


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted((a, b), key=len)
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def fuzzy_number_search(data):
    search_counts = Counter(filter(None, _get_search_tokens(data).values()))
    article_counts = Counter(
        filter(None, (token(row["artnr"]) for row in data.stored["t200"]))
    )
    return [
        (s, a, search_counts[s], article_counts[a])
        for s in search_counts.keys() - article_counts.keys()
        for a in article_counts
        if one_edit_apart(s, a)
    ]


def match_references_to_articles(data):
    articles_by_token = grouped(data.stored["t200"], lambda row: token(row["artnr"]))
    matches = Counter(
        (*article(row), *article(candidate), token(row["refnr"]))
        for row in data.stored["t203"]
        if None not in (*article(row), token(row["refnr"]))
        for candidate in articles_by_token[token(row["refnr"])]
        if candidate["dlnr"] != row["dlnr"]
    )
    return [(*match, count) for match, count in matches.items()]


def article_sheets(data):
    def get_description_key(record):
        beznr = record.row["beznr"]
        return (
            record.row["dlnr"],
            record.row["sprachnr"],
            int(beznr) if digits(beznr) else beznr,
        )

    descriptions = data.newest("t030", get_description_key, planned=True)
    child_records = data.rows(
        "t203", "t209", "t210", "t211", "t400", valid=True, planned=True
    )
    child_index = grouped(
        child_records, lambda record: (record.table, *article(record.row))
    )
    for row in data.newest("t200", planned=True).values():
        child_rows = {
            table: [r.row for r in child_index[table, *article(row)]]
            for table in ("t203", "t209", "t210", "t211", "t400")
        }
        yield (
            *article(row),
            row["price"],
            row["beznr"],
            descriptions.get((row["dlnr"], "001", row["beznr"]), {}).get("bez"),
            min((entry["genartnr"] for entry in child_rows["t211"]), default=None),
            len({(entry["khernr"], entry["refnr"]) for entry in child_rows["t203"]}),
            len(
                {
                    entry["eannr"]
                    for entry in child_rows["t209"]
                    if entry["eannr"].strip()
                }
            ),
            len({entry["kritnr"] for entry in child_rows["t210"]}),
            len(
                {
                    entry["vknzielnr"]
                    for entry in child_rows["t400"]
                    if entry["vknzielart"] == "002"
                }
            ),
        )


def vehicle_coverage(data):
    vehicles = data.newest("t120", lambda record: record.row["typenr"], planned=True)
    linkages = [
        r.row
        for r in data.rows("t400", valid=True, planned=True)
        if r.row["vknzielart"] == "002"
    ]
    for (typenr, genartnr), rows in grouped(
        linkages, lambda row: (row["vknzielnr"], row["genartnr"])
    ).items():
        name = vehicles.get(typenr, {}).get("name")
        yield typenr, genartnr, name, len(set(map(article, rows))), len(
            {row["dlnr"] for row in rows}
        )


def resolve_supersession_chains(data):
    rows = [
        r.text
        for r in data.rows("t204")
        if r.text["artnr"].strip() and r.text["ersatznr"].strip()
    ]
    successors = {
        key: min((r["sort"], r["ersatznr"]) for r in group)[1]
        for key, group in grouped(rows, article).items()
    }
    for (dlnr, artnr), successor in successors.items():
        current, seen = artnr, set()
        while (dlnr, current) in successors and current not in seen:
            seen.add(current)
            current = successors[dlnr, current]
        yield dlnr, artnr, successor, *(
            (None, None, True) if current in seen else (current, len(seen), False)
        )


def interchange_groups(data):
    groups, first_article_by_ref = {}, {}
    for row in (record.text for record in data.rows("t203")):
        article_group = groups.setdefault(article(row), {article(row)})
        if row["khernr"].strip() and token(row["refnr"]):
            ref_group = groups[
                first_article_by_ref.setdefault(
                    (row["khernr"], token(row["refnr"])), article(row)
                )
            ]
            smaller, larger = sorted((article_group, ref_group), key=len)
            if smaller is not larger:
                larger |= smaller
                groups.update(dict.fromkeys(smaller, larger))
    components = {id(group): group for group in groups.values()}.values()
    return [
        (*member, *root, len(group))
        for group in components
        for root in [min(group)]
        for member in group
    ]


def similar_fitment_articles(data):
    fitments = defaultdict(set)
    for row in data.stored["t400"]:
        if row["vknzielart"] == "002" and None not in (
            row["genartnr"],
            *article(row),
            row["vknzielnr"],
        ):
            fitments[row["genartnr"], *article(row)].add(row["vknzielnr"])
    for candidates in grouped(
        sorted(key for key in fitments if len(fitments[key]) >= 5), lambda key: key[0]
    ).values():
        for a, b in combinations(candidates, 2):
            intersection_size = len(fitments[a] & fitments[b])
            union_size = len(fitments[a] | fitments[b])
            if a[1] != b[1] and 5 * intersection_size >= 4 * union_size:
                yield *a, *b[1:], intersection_size / union_size
