"""Small tables of odd rows. All of it, the corrupted text included, is made up for the tests.

Values are drawn from short lists, so ties, repeats and nulls are everywhere, and in each table one
key holds about a third of the rows.
"""

import json
import random
from itertools import count, product

from tests.building import at, cell, numbered_lines, page

# The last two sort differently by UTF-8 bytes than by UTF-16 code units.
LANGUAGES = [
    "Python",
    "Python",
    "Python",
    "Go",
    "Go",
    "go",
    "Go ",
    "C++",
    "",
    "Ａ",
    "𝔸",
]
YEARS = [2025, 2025, 2025, 2024, 2024, 2023, 2021, 2018, 1970, 0]
OWNERS = [
    "acme",
    "acme",
    "acme",
    "acme",
    "Acme",
    "bo",
    "cy",
    "Émile",
    "dee dee",
    "",
    "z",
]
TOPICS = [
    "ml",
    "ml",
    "ml",
    "web",
    "web",
    "cli",
    "db",
    "ML",
    "ml ",
    "café",
    "café",
    "",
    None,
]
COUNTS = [0, 0, 1, 1, 7, 99, 100, 101, 1000, 12_345, 100_000, 5_000_000_000, -3, None]
DESCRIPTIONS = ["A web kit", 'Says "hi"\\', "two\nlines\r\n", "tab\t🚀 ", " ", "", None]
TIMES = [
    "2025-03-04T05:06:07Z",
    "2024-12-31T23:59:59Z",
    "2023-13-45T00:00:00Z",
    "soon",
    "",
    None,
]

MISTYPED_NUMBERS = [
    "49",
    "49.5",
    "-7.9",
    49.75,
    1e3,
    "n/a",
    "1,200",
    "1.2k",
    "",
    " 5",
    True,
    1e30,
]
MISTYPED_TOPICS = ["ml,web", '["ml"]', "", 5, {"ml": 1}]
NON_RECORD_LINES = [
    "",
    " \t",
    "export started",
    "[]",
    '[{"id":1}]',
    "42",
    "null",
    '{"id":1}{"id":2}',
]
BODIES_WITHOUT_ITEMS = [
    '{"total_count":3,"items":[]}',
    '{"items":null}',
    "{}",
    "[]",
    "<p>",
    None,
]
REPO_LIST_JSON = '[{"language":"Go","stargazers_count":3}, {"language":"Go"}, {"stargazers_count":"n/a"}]'
LIST_BODIES = [
    REPO_LIST_JSON,
    REPO_LIST_JSON,
    ' [1,null,"a",[2]] ',
    "[]",
    "[{}",
    "[1]]",
    "{}",
    "",
    None,
]


def generate_edge_case_tables(seed=1):
    rng = random.Random(seed)
    return {
        "repos": [_random_repo(rng, repo_id) for repo_id in range(-5, 395)],
        "repo_lines": numbered_lines(_random_export_line(rng) for _ in range(400)),
        "repo_snapshots": _with_duplicates(
            rng, [_write(rng, write_id) for write_id in range(500)]
        ),
        "search_pages": _with_duplicates(rng, list(_random_search_pages(rng))),
        "user_lookups": _with_duplicates(
            rng, [_random_user_lookup(rng, lookup_id) for lookup_id in range(60)]
        ),
        "search_grid": [
            cell(1, "compact", "Python", 2025, max_pages=3),
            cell(2, "compact", "Go", 2025, max_pages=1),
            cell(3, "compact", "Zig", 2026, max_pages=3),
            cell(4, "detailed", "Python", 2025, max_pages=2),
            cell(5, "detailed", "Go", 2020, max_pages=4),
            cell(6, "detailed", "Go", 2025, max_pages=0),
        ],
    }


def _with_duplicates(rng, rows):
    all_rows = rows + rng.choices(rows, k=len(rows) // 4)
    return rng.sample(all_rows, len(all_rows))


def _drop_random_keys(rng, record):
    return {key: value for key, value in record.items() if rng.random() < 0.9}


def _random_id(rng):
    return rng.choice([7, 7, 7, None, *rng.choices(range(360, 430), k=5)])


def _random_repo_name(rng):
    owner = rng.choice(OWNERS)
    return rng.choice([f"{owner}/kit", f"{owner}/a/b", f"{owner}/lab", owner, None])


def _random_topics(rng):
    return rng.choices(TOPICS, k=rng.randrange(8)) if rng.random() < 0.9 else None


def _random_counts(rng, *names):
    return {name: rng.choice(COUNTS) for name in names}


def _random_repo(rng, repo_id):
    return {
        "id": repo_id,
        "name": _random_repo_name(rng),
        "language": rng.choice([*LANGUAGES, None]),
        "created_year": rng.choice([*YEARS, None]),
        "topics": _random_topics(rng),
        "description": rng.choice(DESCRIPTIONS),
        **_random_counts(rng, "stars", "forks", "watchers", "open_issues", "size"),
    }


def _random_export_line(rng):
    record = _drop_random_keys(
        rng, _random_repo(rng, _random_id(rng)) | {"_id": {"$oid": "0"}, "Stars": False}
    )
    if rng.random() < 0.4:
        record[rng.choice(["id", "created_year", "stars", "size"])] = rng.choice(
            MISTYPED_NUMBERS
        )
    if rng.random() < 0.1:
        record["topics"] = rng.choice(MISTYPED_TOPICS)
    line = json.dumps(
        record, ensure_ascii=rng.random() < 0.5, sort_keys=rng.random() < 0.2
    )
    truncated_line = line[: rng.randrange(len(line))]
    return rng.choice(
        [
            *[line] * 6,
            f" \t{line} ",
            f"{line},",
            truncated_line,
            rng.choice(NON_RECORD_LINES),
        ]
    )


def _write(rng, write_id):
    repo_id = _random_id(rng)
    owner = rng.choice(
        [f"owner-{repo_id}"] * 8
        + [f"owner-{(repo_id or 0) + 1}", rng.choice(OWNERS), None]
    )
    # Timestamps fall around day, week and month boundaries, with no writes in May.
    day = rng.choice([0, 1, 7, 30, 31, 45, 92, 121])
    second = rng.choice([-1, 0, 0, 59, 60, 3600])
    return {
        "write_id": write_id,
        "id": repo_id,
        "name": "kit",
        "full_name": owner and f"{owner}/kit",
        "owner": owner,
        "description": rng.choice(DESCRIPTIONS),
        "language": rng.choice(LANGUAGES[:6] if rng.random() < 0.8 else LANGUAGES),
        "topics": _random_topics(rng),
        "created_at": rng.choice(
            [at(days=-60), at(days=-60, seconds=-1), at(days=-425), None]
        ),
        "updated_at": rng.choice([at(days=day - 365), at(days=-700), at(), None]),
        "year": rng.choice(YEARS),
        "collected_at": at(days=day, seconds=second),
        **_random_counts(rng, "stars", "forks", "watchers", "open_issues"),
    }


def _random_search_item(rng):
    item = {
        "id": _random_id(rng),
        "name": rng.choice(["kit", None]),
        "full_name": _random_repo_name(rng),
        "owner": rng.choice([{"login": "acme"}, {"login": None}, {}, None]),
        "html_url": "https://code.example/kit",
        "description": rng.choice(DESCRIPTIONS),
        "language": rng.choice([*LANGUAGES, None]),
        "created_at": rng.choice(TIMES),
        "updated_at": rng.choice(TIMES),
        "topics": _random_topics(rng),
        "license": {"id": "none", "size": None},
        **_random_counts(rng, "stargazers_count", "forks_count", "watchers_count"),
        **_random_counts(rng, "open_issues_count", "size"),
    }
    return _drop_random_keys(rng, item)


def _random_search_pages(rng):
    request_ids = count(1)
    cells = list(product(["compact", "detailed"], ["Python", "Go"], [2025, 2020]))
    for run_id, (crawler, language, year), page_number in product(
        [1, 1, 2, 3, 4], cells, range(1, 5)
    ):
        for attempt in range(1, rng.choice([1, 2, 2, 2, 3, 3])):
            yield page(
                next(request_ids),
                page_number,
                [_random_search_item(rng) for _ in range(rng.randrange(1, 6))],
                run_id=run_id,
                crawler=crawler,
                query_language=language,
                query_year=year,
                attempt=attempt,
                fetched_at=at(
                    minutes=rng.randrange(-40, 40), seconds=rng.choice([0, 0, 1])
                ),
                **_random_response_overrides(rng),
            )


def _random_response_overrides(rng):
    failed_response = {"status": rng.choice([206, 403, 422, 500, None])}
    truncated_body = '{"total_count":9,"items":[{"id":1},{"id":2}]'
    body_without_count = rng.choice(
        ['{"items":[{"id":7}]}', '{"total_count":null,"items":[{}]}']
    )
    bodies = [truncated_body, body_without_count, rng.choice(BODIES_WITHOUT_ITEMS)]
    return rng.choice(
        [
            *[{}] * 8,
            failed_response,
            failed_response,
            *[{"body": body} for body in bodies],
        ]
    )


def _random_user_lookup(rng, lookup_id):
    return {
        "lookup_id": lookup_id,
        "login": rng.choice([*OWNERS, "ÉMILE", *[f"idle-{i}" for i in range(6)]]),
        "fetched_at": at(seconds=rng.randrange(4)),
        "status": rng.choice([200, 200, 200, 200, 403, 404, None]),
        "body": rng.choice([f'{{"followers": {lookup_id}}}', "{cut", None]),
        "repos_status": rng.choice([200, 200, 200, 200, 403, None]),
        "repos_body": rng.choice(LIST_BODIES),
    }
