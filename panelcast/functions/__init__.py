"""Column expressions: each takes and returns a ``Column`` and stays JVM-side."""

from panelcast.functions.cleaning import (
    clamp_non_negative,
    exclude_aggregates,
    is_iso3,
    normalize_code,
    pair_max,
    pct_change,
    scrub_code,
    scrub_measure,
    scrub_number,
)
from panelcast.functions.codec import decode_observation, encode_observation
from panelcast.functions.labels import count_label, percent_label
from panelcast.functions.split import train_bucket, train_flag

__all__ = [
    "clamp_non_negative",
    "count_label",
    "decode_observation",
    "encode_observation",
    "exclude_aggregates",
    "is_iso3",
    "normalize_code",
    "pair_max",
    "pct_change",
    "percent_label",
    "scrub_code",
    "scrub_measure",
    "scrub_number",
    "train_bucket",
    "train_flag",
]
