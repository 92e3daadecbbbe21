"""Column expressions shared by the jobs; all run inside the JVM."""

from voucherlake.functions.geo import (EARTH_RADIUS_KM, haversine, within_radius,
                                       canonical_latitude, canonical_longitude)
from voucherlake.functions.cleaning import (blank_to_null, blank_to_null_columns, parse_coordinate,
                                            coordinate_reject_reason, age_in_band, gender_matches,
                                            domains_to_text, with_ingest_time, domain_key)
from voucherlake.functions.json import encode_events, decode_events

__all__ = [
    "EARTH_RADIUS_KM", "haversine", "within_radius", "canonical_latitude", "canonical_longitude",
    "blank_to_null", "blank_to_null_columns", "parse_coordinate", "coordinate_reject_reason",
    "age_in_band", "gender_matches", "domains_to_text", "with_ingest_time", "domain_key",
    "encode_events", "decode_events",
]
