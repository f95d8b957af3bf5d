"""Readers and writers for the bid log, the rosters and the feature tables."""

from bidwatch.sources.bid_log import (
    BID_LOG_SCHEMA,
    bid_copies,
    clean_bid_log,
    quarantined_bids,
    read_bid_log,
    write_clean_log,
)
from bidwatch.sources.csv_io import csv_scan_named, csv_scan_text, write_csv
from bidwatch.sources.feature_tables import feature_columns, read_feature_table
from bidwatch.sources.rosters import (
    TEST_ROSTER_SCHEMA,
    TRAIN_ROSTER_SCHEMA,
    clean_test_roster,
    clean_train_roster,
    read_test_roster,
    read_train_roster,
    rejected_labels,
    require_both_classes,
)

__all__ = [
    "BID_LOG_SCHEMA",
    "TEST_ROSTER_SCHEMA",
    "TRAIN_ROSTER_SCHEMA",
    "bid_copies",
    "clean_bid_log",
    "clean_test_roster",
    "clean_train_roster",
    "csv_scan_named",
    "csv_scan_text",
    "feature_columns",
    "quarantined_bids",
    "read_bid_log",
    "read_feature_table",
    "read_test_roster",
    "read_train_roster",
    "rejected_labels",
    "require_both_classes",
    "write_clean_log",
    "write_csv",
]
