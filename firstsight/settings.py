"""Default settings for a monitored site. Jobs accept the settings they need as parameters."""

from dataclasses import dataclass
from datetime import datetime

# Event timestamps are in the site's local time zone and are stored without a UTC offset.
DEFAULT_ZONE = "Europe/Moscow"

# Placeholder addresses recorded for local (non-network) logons.
LOCAL_ADDRESSES = ("127.0.0.1", "::1", "-")

# Fallback run time for jobs called without a clock. Never used by the CLI or ``Deployment``.
DEFAULT_RUN_TIME = datetime(2025, 3, 31, 12, 0)


@dataclass(frozen=True)
class Domains:
    """Lowercase domains of internal accounts, which appear as ``name``, ``logon\\name`` or ``name@mail``."""

    mail: str
    logon: str


DEFAULT_DOMAINS = Domains(mail="quorvale.example", logon="quorvale")
