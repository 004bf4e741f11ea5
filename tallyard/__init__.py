"""Revenue, sales-funnel and customer-engagement analytics on Apache Spark."""

from tallyard.periods import Calendar, OutageWindows, Period, Span
from tallyard.plans.warehouse import Warehouse
from tallyard.session import build_session

__all__ = ["Calendar", "OutageWindows", "Period", "Span", "Warehouse", "build_session"]
