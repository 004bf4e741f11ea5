"""Categorical values used by the CRM, billing and customer-success systems."""

# Deal stages, in funnel order.
OPEN_STAGES = ("1-Discovery", "2-Qualified", "3-Proposal", "4-Negotiation")
FIRST_STAGE = OPEN_STAGES[0]
WON_STAGE = "5-Closed Won"
LOST_STAGE = "6-Closed Lost"
CLOSED_STAGES = (WON_STAGE, LOST_STAGE)

# Deal types. Renewals are covered by retention metrics, so they are excluded from growth.
NEW_BUSINESS = "New Business"
EXPANSION = "Expansion"
RENEWAL = "Renewal"
GROWTH_TYPES = (NEW_BUSINESS, EXPANSION)

# Subscription statuses.
ACTIVE_STATUS = "Active"
AMENDED_STATUS = "Amended"

# Renewal risk levels that require attention.
HIGH_RISK = "High"
ELEVATED_RISKS = (HIGH_RISK, "Medium")

# Domains and name substrings that identify internal or test accounts.
INTERNAL_DOMAINS = ("example.test", "ourco.example")
TEST_WORDS = ("test", "demo")
INTERNAL_PHRASES = ("do not use", "internal")

# Placeholder that sales reps enter when an account's domain is unknown.
PLACEHOLDER_DOMAIN = "unknown.example"

# Shown in reports in place of a missing label.
UNKNOWN = "Unknown"
