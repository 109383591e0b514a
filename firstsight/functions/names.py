"""Normalize account names, hostnames and addresses to a canonical form."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    nullif,
    regexp_replace,
    substring_index,
    trim,
    when,
)

from firstsight.settings import Domains

PLACEHOLDERS = ("", "-")
IPV4_WITH_OPTIONAL_PORT = r"\A(\d{1,3}\.\d{1,3}\.\d{1,3})\.\d{1,3}(?::\d+)?\z"


def normalize_text(text: Column | str) -> Column:
    """Trim surrounding spaces and convert to lowercase."""
    return lower(trim(text))


def is_named(name: Column) -> Column:
    """Check that a name is neither null nor one of the placeholders that devices log."""
    return name.isNotNull() & ~name.isin(*PLACEHOLDERS)


def bare_account(name: Column | str) -> Column:
    """Normalize an account name and strip any domain."""
    return substring_index(substring_index(normalize_text(name), "\\", -1), "@", 1)


def company_account(name: Column | str, domains: Domains) -> Column:
    """Normalize an account name and strip only the company domain, since other domains identify different users."""
    domain_pattern = rf"\A{re.escape(domains.logon)}\\|@{re.escape(domains.mail)}\z"
    return regexp_replace(normalize_text(name), domain_pattern, "")


def short_host(name: Column | str) -> Column:
    return substring_index(normalize_text(name), ".", 1)


def mail_domain(address: Column) -> Column:
    """Return the normalized domain after an address's last ``@``, or null if there is none."""
    return when(
        address.contains("@"),
        nullif(normalize_text(substring_index(address, "@", -1)), lit("")),
    )


def network_of(address: Column | str) -> Column:
    """Return the /24 network of an IPv4 address. Other values are returned unchanged."""
    return regexp_replace(address, IPV4_WITH_OPTIONAL_PORT, "$1.0/24")
