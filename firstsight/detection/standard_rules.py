"""Built-in rules that can run without a rule file."""

from firstsight.plans.rulebook import Rule
from firstsight.sources.feeds import ACCOUNT_ADDRESS, ACCOUNT_HOST, MAIL_PAIR

MAIL_CONTEXT = [
    "server_hostname",
    "client_hostname",
    "message_id",
    "event_id",
    "device_product",
]

NEW_RECIPIENT = Rule(
    "new_recipient",
    "mail",
    "First letter to this address",
    MAIL_PAIR,
    "sender_address",
    MAIL_CONTEXT,
)
NEW_HOST = Rule(
    "new_host",
    "logons",
    "First logon to this machine",
    ACCOUNT_HOST,
    "target_user_name",
)
NEW_ADDRESS = Rule(
    "new_address",
    "remote",
    "First access from this address",
    ACCOUNT_ADDRESS,
    "target_user_name",
)
