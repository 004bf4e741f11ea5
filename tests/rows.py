"""Factories for synthetic source rows, with defaults that tests can override."""

import json

from tallyard.sources.schemas import EVENT_SCHEMA


def account(account_id: str = "A", **overrides) -> dict:
    return {
        "account_id": account_id,
        "account_name": "Acme",
        "domain": "acme.example",
        "is_deleted": False,
    } | overrides


def term(
    subscription_id: str,
    account_id: str,
    arr,
    start="2025-01-01",
    end="2026-12-01",
    **overrides
) -> dict:
    defaults = {"currency": "USD", "term_start_date": start, "term_end_date": end}
    return (
        {"subscription_id": subscription_id, "account_id": account_id, "arr": arr}
        | defaults
        | overrides
    )


def deal(opportunity_id: str, **overrides) -> dict:
    defaults = {
        "account_id": "A",
        "opportunity_type": "New Business",
        "amount": 100,
        "currency": "USD",
    }
    return (
        {
            "opportunity_id": opportunity_id,
            "created_date": "2026-05-01",
            "is_closed": False,
        }
        | defaults
        | overrides
    )


def move(history_id: str, opportunity_id: str, stage: str, changed_at: str) -> dict:
    return {
        "history_id": history_id,
        "opportunity_id": opportunity_id,
        "to_stage": stage,
        "changed_at": changed_at,
    }


def event_line(**overrides) -> str:
    return json.dumps(dict.fromkeys(EVENT_SCHEMA.names) | overrides)
