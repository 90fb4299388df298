"""Readers for the feed's inputs."""

from stationflow.sources.events import events_station_view
from stationflow.sources.message_log import (
    read_envelopes,
    read_message_log,
    read_queue_stream,
    stream_message_log,
)
from stationflow.sources.seed_csv import scan_station_csv, seed_records
from stationflow.sources.tables import load_table

__all__ = [
    "events_station_view",
    "load_table",
    "read_envelopes",
    "read_message_log",
    "read_queue_stream",
    "scan_station_csv",
    "seed_records",
    "stream_message_log",
]
