"""Explicit schemas and keys for all sources. Schema inference is never used."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
COUNT = LongType()
NUMBER = DoubleType()
MONEY = DecimalType(18, 2)


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


EVENT_SCHEMA = schema_of(
    event_id=TEXT,
    account_id=TEXT,
    user_email=TEXT,
    event_name=TEXT,
    event_ts=TIMESTAMP,
    session_id=TEXT,
)

HEALTH_RECORD_SCHEMA = schema_of(
    snapshot_id=TEXT,
    account_id=TEXT,
    snapshot_month=DATE,
    health_score=NUMBER,
    csm_user_id=TEXT,
    renewal_risk=TEXT,
    open_tickets=IntegerType(),
)

_ARRIVAL_ORDER_SCHEMA = schema_of(ingestion_row_id=LongType())
_PAGE_LINEAGE_SCHEMA = schema_of(source_page=IntegerType(), source_request=TEXT)

# Sources exported as CSV files.
CSV_SOURCES = {
    "crm_accounts": schema_of(
        account_id=TEXT,
        account_name=TEXT,
        domain=TEXT,
        region=TEXT,
        segment=TEXT,
        industry=TEXT,
        owner_user_id=TEXT,
        created_at=TIMESTAMP,
        is_deleted=BOOLEAN,
        parent_account_id=TEXT,
        billing_currency=TEXT,
    ),
    "crm_users": schema_of(
        user_id=TEXT,
        full_name=TEXT,
        email=TEXT,
        role=TEXT,
        manager_user_id=TEXT,
        region=TEXT,
        team=TEXT,
        hire_date=DATE,
        is_active=BOOLEAN,
    ),
    "crm_opportunities": schema_of(
        opportunity_id=TEXT,
        account_id=TEXT,
        opportunity_name=TEXT,
        owner_user_id=TEXT,
        opportunity_type=TEXT,
        amount=MONEY,
        currency=TEXT,
        created_date=DATE,
        close_date=DATE,
        stage_name=TEXT,
        is_closed=BOOLEAN,
        is_won=BOOLEAN,
        forecast_category=TEXT,
        lead_source=TEXT,
    ),
    "crm_stage_history": schema_of(
        history_id=TEXT,
        opportunity_id=TEXT,
        from_stage=TEXT,
        to_stage=TEXT,
        changed_at=TIMESTAMP,
        changed_by_user_id=TEXT,
    ),
    "billing_subscriptions": schema_of(
        subscription_id=TEXT,
        account_id=TEXT,
        source_opportunity_id=TEXT,
        product_name=TEXT,
        arr=MONEY,
        currency=TEXT,
        term_start_date=DATE,
        term_end_date=DATE,
        billing_frequency=TEXT,
        status=TEXT,
        replaced_by_subscription_id=TEXT,
    ),
    "fx_rates_daily": schema_of(
        rate_date=DATE, currency=TEXT, rate_to_usd=DecimalType(12, 6)
    ),
}

# Landed sources: typed but not yet cleaned.
LANDED_SOURCES = {
    **CSV_SOURCES,
    "product_usage_events": StructType([*_ARRIVAL_ORDER_SCHEMA, *EVENT_SCHEMA]),
    "cs_health_snapshots": StructType(
        [*_ARRIVAL_ORDER_SCHEMA, *HEALTH_RECORD_SCHEMA, *_PAGE_LINEAGE_SCHEMA]
    ),
}

# Raw text inputs awaiting ingestion.
PENDING_DELIVERIES = {
    "csv_export_files": schema_of(
        file_name=TEXT, source_name=TEXT, exported_on=DATE, content=TEXT
    ),
    "usage_log_lines": schema_of(line_id=LongType(), file_name=TEXT, line_text=TEXT),
    "cs_health_responses": schema_of(walk_id=LongType(), request=TEXT, body=TEXT),
}

SCHEMAS = {**LANDED_SOURCES, **PENDING_DELIVERIES}

# Key columns that identify a record in each landed source.
SOURCE_KEYS = {
    "crm_accounts": ["account_id"],
    "crm_users": ["user_id"],
    "crm_opportunities": ["opportunity_id"],
    "crm_stage_history": ["history_id"],
    "billing_subscriptions": ["subscription_id"],
    "fx_rates_daily": ["rate_date", "currency"],
    "product_usage_events": ["event_id"],
    "cs_health_snapshots": ["snapshot_id"],
}
