"""Sources and sinks: the message log, CSV drops and versioned tables."""

from panelcast.sources.csv import read_observation_csv
from panelcast.sources.log import append_to_log, read_log, read_log_stream, spread_for_decoding
from panelcast.sources.tables import VersionedTable

__all__ = [
    "VersionedTable",
    "append_to_log",
    "read_log",
    "read_log_stream",
    "read_observation_csv",
    "spread_for_decoding",
]
