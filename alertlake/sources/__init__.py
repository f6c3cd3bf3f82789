"""Readers of raw alert and zone features and of raw API responses."""

from alertlake.sources.features import (
    read_alert_features,
    read_alert_json,
    read_batches,
    read_zone_features,
    read_zone_json,
    slice_days,
)
from alertlake.sources.payloads import (
    classify_payloads,
    choose_daily_responses,
    unwrap_features,
    rejected_payloads,
    bad_payload_report,
    features_from_json_text,
)

__all__ = [
    "read_alert_features",
    "read_alert_json",
    "read_batches",
    "read_zone_features",
    "read_zone_json",
    "slice_days",
    "classify_payloads",
    "choose_daily_responses",
    "unwrap_features",
    "rejected_payloads",
    "bad_payload_report",
    "features_from_json_text",
]
