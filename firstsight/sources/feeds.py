"""Feed definitions. A feed is an event table filtered by a set of conditions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from firstsight.functions.frames import union_by_name
from firstsight.functions.keys import all_of
from firstsight.sources.stores import EventStore, FolderStore


@dataclass(frozen=True)
class Feed:
    """A filtered event table. ``conditions`` maps each column to its allowed string values."""

    table: str
    conditions: Mapping[str, Sequence[str]] = field(default_factory=dict)
    database: str = "default"

    def accepts(self, columns: Sequence[str]) -> Column:
        """Build the filter predicate for a table with these columns. Nulls and missing columns never match."""
        return all_of(
            (
                col(column).cast("string").isin(list(allowed_values))
                if column in columns
                else lit(False)
            )
            for column, allowed_values in self.conditions.items()
        )

    def rows(self, store: EventStore) -> DataFrame:
        events = store.table(self.table, self.database)
        return events.where(self.accepts(events.columns)) if self.conditions else events

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return self.rows(FolderStore(spark, data_dir))


def union_feeds(store: EventStore, *feeds: Feed) -> DataFrame:
    """Union the feeds by column name, tagging each row with its ``source_table``."""
    return union_by_name(
        feed.rows(store).withColumn("source_table", lit(feed.table)) for feed in feeds
    )


GRANTED = "Access granted"
DENIED = "Access denied"

MAIL = Feed("mail_tracking", {"event_id": ["RECEIVED", "SEND"]})
WINDOWS_EVENTS = Feed("windows_logons")
WINDOWS_LOGONS = Feed("windows_logons", {"event_class_id": ["LOGON"]})
WINDOWS_FAILURES = Feed("windows_logons", {"event_class_id": ["LOGON_FAILED"]})
UNIX_EVENTS = Feed("unix_logons")
UNIX_ATTEMPTS = Feed("unix_logons", {"event_class_id": ["USER_AUTH"]})
UNIX_LOGONS = Feed(
    "unix_logons", {"event_class_id": ["USER_AUTH"], "outcome": ["success"]}
)
VPN_ATTEMPTS = Feed("vpn_access", {"operation": [GRANTED, DENIED]})
VPN_GRANTS = Feed("vpn_access", {"operation": [GRANTED]})
VPN_DENIALS = Feed("vpn_access", {"operation": [DENIED]})
ACCOUNT_ACTIONS = Feed("account_actions")
UNIT_CHANGES = Feed("ou_changes")
GROUP_ACTIONS = Feed("group_actions")
MEMBER_ACTIONS = Feed("group_member_actions")
MEMBER_GRANTS = Feed("group_member_actions", {"operation": ["member_added"]})

# Key columns that the standard rules check for novelty. The actor column comes first.
MAIL_PAIR = ["sender_address", "recipient_address"]
ACCOUNT_HOST = ["target_user_name", "device_host"]
ACCOUNT_HOST_TYPE = [*ACCOUNT_HOST, "logon_type"]
ACCOUNT_ADDRESS = ["target_user_name", "attacker_address"]
