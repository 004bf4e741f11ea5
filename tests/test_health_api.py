"""Test health API pagination. All responses are synthetic, and some are deliberately malformed."""

import json

from tallyard.plans.loads import load_health_pull
from tallyard.sources.health_api import HealthPull
from tallyard.sources.schemas import HEALTH_RECORD_SCHEMA
from tests.support import by_key, day, frame, values


def make_record(snapshot_id: str = "C1", **overrides) -> dict:
    null_record = dict.fromkeys(HEALTH_RECORD_SCHEMA.names)
    return (
        null_record
        | {"snapshot_id": snapshot_id, "health_score": 50, "open_tickets": 1}
        | overrides
    )


def page(page_number, next_cursor=None, results=()) -> str:
    return json.dumps(
        {"page": page_number, "next_cursor": next_cursor, "results": results}, indent=1
    )


def pages(count: int) -> dict[str, str]:
    return {
        f"cursor_{n:02}.json": page(
            n, f"cursor_{n + 1:02}" if n < count else None, [make_record(f"C{n}")]
        )
        for n in range(1, count + 1)
    }


def pull(spark, *walks: dict[str, str] | str) -> HealthPull:
    walks = [
        {"cursor_01.json": walk} if isinstance(walk, str) else walk for walk in walks
    ]
    rows = [
        (walk_id, *response)
        for walk_id, walk in enumerate(walks)
        for response in walk.items()
    ]
    return HealthPull(frame(spark, "cs_health_responses", rows))


def final_request_outcomes(health_pull: HealthPull) -> list[tuple]:
    last_requests = {
        walk_id: rest
        for walk_id, *rest in values(
            health_pull.requests, "walk_id", "step", "status", "outcome"
        )
    }
    return [tuple(request) for request in last_requests.values()]


def test_folder_load_follows_cursors_and_retry_urls(spark, tmp_path):
    responses = {
        "cursor_01.json": page(
            1,
            "z",
            [
                make_record("C2", open_tickets=2.9),
                make_record(" C1", snapshot_month="2026-06"),
            ],
        ),
        "z.json": json.dumps(
            {"error": "slow_down", "status": 429, "retry_url": "a.json"}
        ),
        "a.json": page(2, "", [make_record("C2", snapshot_month="2026-06-01")]),
        "stale.json": page(9, None, [make_record("C9")]),
        "7/cursor_01.json": page(1, "a", [make_record("C7")]),
        "8/cursor_01.json": "",
        "9/cursor_01.json": page(1) + ",null] junk",
    }
    for name, body in responses.items():
        (tmp_path / "api" / name).parent.mkdir(exist_ok=True)
        (tmp_path / "api" / name).write_text(body)

    tables = load_health_pull(
        spark, HealthPull.from_folder(spark, f"{tmp_path}/api/"), f"{tmp_path}/raw"
    )
    columns = [
        "arrival_no",
        "snapshot_id",
        "snapshot_month",
        "open_tickets",
        "source_page",
        "source_request",
    ]
    assert values(tables["cs_health_snapshots"], *columns) == [
        (1, "C2", None, 2, 1, "cursor_01.json"),
        (2, " C1", None, 1, 1, "cursor_01.json"),
        (3, "C2", day("2026-06-01"), 1, 2, "a.json"),
    ]
    assert values(
        tables["health_request_log"], "walk_id", "step", "status", "row_count", "detail"
    ) == [
        (0, 1, "200", 2, "page=1"),
        (0, 2, "429", 0, "slow_down"),
        (0, 3, "200", 1, "page=2"),
        (7, 1, "200", 1, "page=1"),
        (7, 2, "unreadable", 0, None),
        (8, 1, "unreadable", 0, None),
        (9, 1, "unreadable", 0, None),
    ]
    assert values(tables["failed_health_walks"]) == [
        (7, "broken"),
        (8, "broken"),
        (9, "broken"),
    ]


def test_pagination_termination_outcomes(spark):
    cases = [
        (pages(100), (100, "200", "complete")),
        (pages(101), (100, "200", "loop")),
        (page(1, "cursor_01"), (100, "200", "loop")),
        ('{"page": 1, "results": []}', (1, "200", "complete")),
        ('{"error": null, "page": 1, "results": []}', (1, "error", "broken")),
        ('{"error": "odd", "status": 200}', (1, "200", "broken")),
        ({"cursor_02.json": page(2)}, (1, "unreadable", "broken")),
        (page("1"), (1, "unreadable", "broken")),
        (page(1, results="[]"), (1, "unreadable", "broken")),
        (page(1, results=None), (1, "unreadable", "broken")),
        (page(1, results={"a": 1}), (1, "unreadable", "broken")),
        (
            '{"results": {"a": [1]}, "error": "odd", "status": 500}',
            (1, "500", "broken"),
        ),
        (page(1)[:-1], (1, "unreadable", "broken")),
        (page(1) + ",null] junk", (1, "unreadable", "broken")),
        (f"{page(1)},{page(2)}]", (1, "unreadable", "broken")),
    ]
    assert final_request_outcomes(pull(spark, *(walk for walk, _ in cases))) == [
        expected for _, expected in cases
    ]


def test_invalid_record_fails_only_its_own_walk(spark):
    incomplete_record = {
        name: value for name, value in make_record().items() if name != "renewal_risk"
    }
    invalid_records = [
        incomplete_record,
        make_record(health_score=None),
        make_record(health_score="50"),
        make_record(open_tickets=True),
        None,
        5,
    ]
    health_pull = pull(
        spark,
        page(1, results=[make_record()]),
        *(page(1, results=[make_record(), record]) for record in invalid_records),
    )
    assert values(health_pull.snapshots, "walk_id") == [(0,)]
    assert by_key(health_pull.failed_walks, "walk_id", "reason") == dict.fromkeys(
        range(1, 7), "bad_record"
    )


def test_duplicate_json_key_outside_schema_is_ignored(spark):
    health_pull = pull(
        spark,
        page(1, results=[make_record(x=1, y=2), make_record("C2")]).replace(
            '"y"', '"x"'
        ),
    )
    assert values(health_pull.requests, "status", "row_count", "outcome") == [
        ("200", 2, "complete")
    ]
    assert values(health_pull.snapshots, "snapshot_id") == [("C1",), ("C2",)]


def test_stale_responses_do_not_affect_pagination_outcomes(spark):
    stale_responses = {f"old{n}.json": page(n, "cursor_01") for n in range(1500)}
    walks = [
        pages(100) | stale_responses,
        pages(200) | stale_responses,
        stale_responses,
        pages(2),
    ]
    assert final_request_outcomes(pull(spark, *walks)) == [
        (100, "200", "complete"),
        (100, "200", "loop"),
        (1, "unreadable", "broken"),
        (2, "200", "complete"),
    ]
