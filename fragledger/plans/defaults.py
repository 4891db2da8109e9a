"""Default query parameters, fixed so that results are reproducible."""

from datetime import datetime, timezone

AS_OF = datetime(2025, 12, 8, tzinfo=timezone.utc)
LEFT_CLAN, RIGHT_CLAN = "Brasalume", "Corvalente"
WATCHED_CLANS = ("Brasalume", "BRASALUME", "Corvalente", "Sem Bandeira")
