"""Small synthetic source datasets that frequently hit the edge cases of every rule.

Values are sampled from short lists, so ties, nulls, padding, boundary dates, cycles and orphaned
foreign keys are common. Some CSV, JSON and API payloads are intentionally malformed.
"""

import csv
import io
import json
from random import Random

from tallyard.sources.schemas import CSV_SOURCES

DAYS = [
    "2024-06-30",
    "2025-03-31",
    "2025-06-29",
    "2025-06-30",
    "2025-07-01",
    "2025-10-15",
    "2025-12-31",
    "2026-03-31",
    "2026-04-01",
    "2026-04-02",
    "2026-06-29",
    "2026-06-30",
    "2026-07-01",
    "2026-12-27",
    "2026-12-28",
]
EVENT_DAYS = [
    "2025-12-31",
    "2026-01-01",
    "2026-02-28",
    "2026-03-01",
    "2026-03-09",
    "2026-03-10",
    "2026-03-31",
    "2026-04-01",
    "2026-04-09",
    "2026-05-20",
    "2026-06-30",
    "2026-07-01",
]
TIMES = [
    "00:00:00",
    "00:00:00.000001",
    "10:00:00.250",
    "10:00:00.750",
    "23:59:59.999999",
]
MONTHS = [
    "2025-06-01",
    "2025-07-01",
    "2026-01-01",
    "2026-05-15",
    "2026-06-01",
    "2026-06-02",
    "2026-07-01",
]
STAGES = [
    "1-Discovery",
    "2-Qualified",
    "3-Proposal",
    "4-Negotiation",
    "5-Closed Won",
    "6-Closed Lost",
    "On Hold",
]
CURRENCIES = ["USD", "USD", "EUR", "EUR", "GBP", "usd"]
NAMES = [
    "Acme",
    "Büro & Söhne",
    'The "Big" One, Inc',
    "Two\nLines",
    "Tab\t",
    "Carriage\r\nReturn",
    "Back\\slash",
    "😀",
    "Plain",
    "Simple",
    "Ordinary",
    "Contests Ltd",
    "Demo-Lab",
    "étest",
    "test_bed",
    "DO NOT USE",
]


def generate_edge_case_sources(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every source, keyed by source name."""
    rng = Random(seed)

    def choose_or_null(*choices):
        return None if rng.random() < 0.07 else rng.choice(choices)

    def make_text(*choices):
        value = choose_or_null(*choices)
        return value and rng.choices([value, f" {value}  ", "", " "], [88, 8, 2, 2])[0]

    def make_foreign_key(prefix: str, count: int):
        return make_text(f"{prefix}{rng.randint(1, count + 1)}")

    def make_primary_key(prefix: str, number: int) -> str:
        return f" {prefix}{number}" if number % 17 == 0 else f"{prefix}{number}"

    def make_timestamp(days: list[str]):
        return choose_or_null(f"{rng.choice(days)} {rng.choice(TIMES)}")

    def make_amount():
        return choose_or_null(100, 100, 250.5, 0.01, 99999.99, 1234.56, 0, -100)

    row_factories = {
        "crm_accounts": lambda n: {
            "account_id": make_primary_key("A", n),
            "account_name": make_text(*NAMES),
            "domain": make_text(
                *[f"d{n}.example"] * 9,
                "X.example",
                "x.example",
                "unknown.example",
                "Example.Test",
            ),
            "region": make_text("EMEA", "AMER", "Unknown", "\uff5e", "😀"),
            "segment": make_text("SMB", "smb"),
            "industry": make_text("Freight"),
            "owner_user_id": make_foreign_key("E", 6),
            "created_at": make_timestamp(DAYS),
            "is_deleted": choose_or_null(*[False] * 9, True),
            "parent_account_id": (
                make_foreign_key("A", 50) if rng.random() < 0.65 else None
            ),
            "billing_currency": make_text(*CURRENCIES),
        },
        "crm_users": lambda n: {
            "user_id": make_primary_key("E", n),
            "full_name": make_text(*NAMES),
            "email": make_text("ÉVA@ourco.example"),
            "role": make_text("Account Executive"),
            "manager_user_id": make_foreign_key("E", 6),
            "region": make_text("EMEA"),
            "team": make_text("Care"),
            "hire_date": choose_or_null(*DAYS),
            "is_active": choose_or_null(True, False),
        },
        "crm_opportunities": lambda n: {
            "opportunity_id": make_primary_key("O", n),
            "account_id": make_foreign_key("A", 50),
            "opportunity_name": make_text(*NAMES),
            "owner_user_id": make_foreign_key("E", 6),
            "opportunity_type": make_text(
                "New Business", "New Business", "Expansion", "Renewal"
            ),
            "amount": make_amount(),
            "currency": make_text(*CURRENCIES),
            "created_date": choose_or_null(*DAYS[:-2]),
            "close_date": choose_or_null(*DAYS[2:]),
            "stage_name": make_text(*STAGES),
            "is_closed": choose_or_null(True, True, False),
            "is_won": choose_or_null(True, False),
            "forecast_category": make_text("Commit", "Closed"),
            "lead_source": make_text("Inbound", "Partner"),
        },
        "crm_stage_history": lambda n: {
            "history_id": make_primary_key("H", n),
            "opportunity_id": make_foreign_key("O", rng.choice([20, 400])),
            "from_stage": make_text(*STAGES),
            "to_stage": make_text(*STAGES),
            "changed_at": make_timestamp(DAYS),
            "changed_by_user_id": make_foreign_key("E", 6),
        },
        "billing_subscriptions": lambda n: {
            "subscription_id": make_primary_key("S", n),
            "account_id": make_foreign_key("A", rng.choice([3, 50, 50])),
            "source_opportunity_id": make_foreign_key("O", 400),
            "product_name": make_text("Core Platform", "API Access"),
            "arr": make_amount(),
            "currency": make_text(*CURRENCIES),
            "term_start_date": choose_or_null(*DAYS[:-2]),
            "term_end_date": choose_or_null(*DAYS[3:], *DAYS[-3:], "9999-12-31"),
            "billing_frequency": make_text("Annual"),
            "status": make_text("Active", "Amended", "active"),
            "replaced_by_subscription_id": (
                make_foreign_key("S", 300) if rng.random() < 0.4 else None
            ),
        },
        "fx_rates_daily": lambda n: {
            "rate_date": choose_or_null(*DAYS[:-3]),
            "currency": make_text("EUR", "GBP"),
            "rate_to_usd": 1 + n / 1000,
        },
    }
    row_counts = dict(zip(row_factories, [50, 6, 400, 600, 300, 20]))
    tables = {
        name: [make_row(n) for n in range(1, row_counts[name] + 1)]
        for name, make_row in row_factories.items()
    }
    tables["fx_rates_daily"] = [
        {
            "rate_date": day,
            "currency": currency,
            "rate_to_usd": round(rng.uniform(0.5, 1.5), 6),
        }
        for currency, days in {
            "USD": DAYS[:-3],
            "EUR": DAYS[1:-3:2],
            "GBP": DAYS[5:9],
        }.items()
        for day in days
    ]

    def make_event() -> dict:
        return {
            "event_id": make_primary_key("V", rng.randint(1, 900)),
            "account_id": make_foreign_key("A", 50),
            "user_email": make_text(
                "a@x.example", "A@X.example", "é@x.example", "b@x.example"
            ),
            "event_name": make_text("login", "export", "Unknown"),
            "event_ts": make_timestamp(EVENT_DAYS),
            "session_id": make_foreign_key("s", 30),
        }

    def make_snapshot() -> dict:
        return {
            "snapshot_id": make_primary_key("C", rng.randint(1, 300)),
            "account_id": make_foreign_key("A", 50),
            "snapshot_month": choose_or_null(*MONTHS),
            "health_score": rng.choice([10.0, 55.5, 100.0]),
            "csm_user_id": make_foreign_key("E", 6),
            "renewal_risk": make_text("High", "Medium", "Low", "high"),
            "open_tickets": rng.randint(0, 3),
        }

    def sample_ingestion_ids(count: int) -> list[int]:
        return rng.sample(range(10 * count), count)

    tables["product_usage_events"] = [
        {"ingestion_row_id": n, **make_event()} for n in sample_ingestion_ids(1200)
    ]
    tables["cs_health_snapshots"] = [
        {
            "ingestion_row_id": n,
            **make_snapshot(),
            "source_page": 1,
            "source_request": " cursor_01.json",
        }
        for n in sample_ingestion_ids(250)
    ]

    def make_csv_file(file_no: int) -> dict:
        source = rng.choice([*CSV_SOURCES, "crm_opportunities", "crm_opportunities"])
        columns = CSV_SOURCES[source].names
        header = rng.sample(
            columns, len(columns) - (source != "fx_rates_daily") * rng.randint(0, 1)
        )
        buffer = io.StringIO()
        writer = csv.DictWriter(
            buffer,
            header,
            extrasaction="ignore",
            lineterminator=rng.choice(["\n", "\r\n", "\r\n\r\n"]),
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        writer.writeheader()
        max_id = row_counts[source]
        writer.writerows(
            row_factories[source](rng.randint(max_id - 5, max_id + 3))
            for _ in range(rng.randint(0, 6))
        )
        content = buffer.getvalue()
        malformed = [
            content[: len(content) * 3 // 4].rstrip("\r"),
            f"notes,{content}",
            content.replace("250.5", "$250"),
        ]
        return {
            "file_name": f"{source}-{file_no}.csv",
            "source_name": source,
            "exported_on": rng.choice(
                ["2026-06-29", "2026-06-30", "2026-07-01", "2026-07-02", "2026-07-03"]
            ),
            "content": rng.choice(malformed) if rng.random() < 0.3 else content,
        }

    def make_log_line(line_id: int) -> dict:
        event = make_event()
        tz_suffix = rng.choice(["", "Z", "+05:30", "-02:00", " UTC"])
        event["event_ts"] = (
            event["event_ts"] and event["event_ts"].replace(" ", "T") + tz_suffix
        )
        event["event_id"] = make_text(event["event_id"])
        line, file_no = json.dumps(event), line_id % 5
        malformed = [
            "",
            "[]",
            line[:-9],
            line + line,
            line.replace("session_id", "session"),
        ]
        is_malformed = file_no == 0 and rng.random() < 0.4
        line = rng.choice(malformed) if is_malformed else line
        return {
            "line_id": line_id,
            "file_name": f"usage-{file_no}.jsonl",
            "line_text": line,
        }

    def make_response(walk_id: int, page_no: int) -> dict:
        next_cursor = f"cursor_0{rng.randint(1, 6)}"
        results = [
            make_snapshot() | {"snapshot_id": make_foreign_key("C", 400)}
            for _ in range(rng.randint(0, 3))
        ]
        cursor = rng.choice([next_cursor, next_cursor, None, ""])
        page = json.dumps({"page": page_no, "next_cursor": cursor, "results": results})
        error_body = json.dumps(
            {
                "error": "busy",
                "status": rng.choice([429, 200]),
                "retry_url": f"{next_cursor}.json",
            }
        )
        malformed = [
            page[:-3],
            page.replace("55.5", "null"),
            page.replace("csm_user", "csm"),
            '{"error": "gone"}',
        ]
        body = rng.choices([page, error_body, rng.choice(malformed)], [7, 2, 1])[0]
        return {"walk_id": walk_id, "request": f"cursor_0{page_no}.json", "body": body}

    tables["csv_export_files"] = [make_csv_file(file_no) for file_no in range(90)]
    tables["usage_log_lines"] = [
        make_log_line(line_id) for line_id in sample_ingestion_ids(300)
    ]
    tables["cs_health_responses"] = [
        make_response(walk_id, page_no)
        for walk_id in range(40)
        for page_no in range(1, 6)
    ]
    return tables
