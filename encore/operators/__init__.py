"""Reusable DataFrame operators: ordered de-duplication, validation with a
quarantine, sessions, top-n per group, rolling distinct users and key-based
table maintenance."""

from encore.operators.dedup import keep_first
from encore.operators.quality import split_valid
from encore.operators.sessions import gaps_and_sessions, session_rollup
from encore.operators.rolling import calendar, trailing_distinct
from encore.operators.tables import insert_new_members, update_from, upsert_by_key

__all__ = [
    "calendar",
    "gaps_and_sessions",
    "insert_new_members",
    "keep_first",
    "session_rollup",
    "split_valid",
    "trailing_distinct",
    "update_from",
    "upsert_by_key",
]
