"""Built-in jobs with exact results, each paired with the brute-force reference of the same name."""

from pkgutil import resolve_name

_INEXACT_JOBS = (
    "landing.distinct_titles",
    "traffic.host_latencies",
    "images.learned_detections",
    "configured.ingest_live",
)
