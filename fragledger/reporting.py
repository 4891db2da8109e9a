"""Structured progress logging, in the format parsed by :mod:`fragledger.operators.logs`."""

import json
import logging
from datetime import datetime, timezone

LOGGER = logging.getLogger("fragledger")


def report(event: str, **details: object) -> None:
    """Log one JSON line with the UTC timestamp, event type and details."""
    now = datetime.now(timezone.utc).replace(tzinfo=None).isoformat(timespec="seconds")
    LOGGER.info(json.dumps({"ts": f"{now}Z", "event": event} | details, default=str))
