"""Synthetic edge-case data for a complete test site.

Values are sampled from short lists so that keys repeat. They include nulls, blanks, delimiters and strings that
differ only in case, padding or Unicode normalization form. Timestamps cluster on and around every period boundary.
"""

import random
from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime, timedelta

from firstsight.clock import TICK
from tests.tables import Site, at, make_product_config

ROWS_PER_TABLE = 900

COMPOSED, DECOMPOSED = "zoë", "zoë"
# The last two values sort in opposite orders by code point and by UTF-16 code unit.
ACCOUNTS = [
    *[
        "ann",
        "bob",
        "cy",
        "dee",
        "eli",
        "fay",
        None,
        "",
        "-",
        "ANN",
        " ann",
        "QUORVALE\\ann",
        "ann@quorvale.example",
    ],
    *[
        "other\\bob",
        COMPOSED,
        DECOMPOSED,
        COMPOSED.upper(),
        "o'neil|x;y",
        "null",
        "～",
        "\U0001f600",
    ],
]
HOSTS = [
    "h1",
    "h2",
    "h3",
    "h4",
    "h5",
    "h6",
    "h7",
    None,
    "",
    "-",
    "H1",
    "h1 ",
    "h1.quorvale.example",
    ".x",
    "ann",
]
INTERNAL_ADDRESSES = [
    *(f"10.0.0.{octet}" for octet in range(1, 8)),
    None,
    "-",
    "127.0.0.1",
    "::1",
    "",
]
EXTERNAL_ADDRESSES = [
    *(
        f"198.51.{octet3}.{octet4}"
        for octet3 in (100, 101, 102, 103)
        for octet4 in (1, 2, 3)
    ),
    *[
        None,
        "unknown",
        "198.51.100.1:443",
        "198.51.100.1:",
        "198.51.100.1\n",
        "198.051.100.1",
        "2001:db8::1",
        "",
    ],
]
MAILBOXES = [
    *(
        f"{name}@quorvale.example"
        for name in ("ann", "bob", "cy", "dee", "eli", "fay", COMPOSED, DECOMPOSED)
    ),
    *[
        None,
        "",
        "ANN@QUORVALE.EXAMPLE ",
        "nobody",
        "cut@",
        '"a@b"@far.example',
        "x@FAR.example",
    ],
    *(f"x@firm{i}.example" for i in range(40)),
]
GROUPS = [*(f"g{i}" for i in range(14)), None, "keepers' circle", "ann"]
PRODUCTS = ["alpha", "beta", None]

CHANGE_VALUES = {"attacker_user_name": ACCOUNTS, "device_host": HOSTS}
LOGON = {
    **CHANGE_VALUES,
    "target_user_name": ACCOUNTS,
    "logon_type": ["2", "3", None, ""],
    "attacker_address": INTERNAL_ADDRESSES,
    "target_address": INTERNAL_ADDRESSES,
}
VALUES_BY_TABLE = {
    "mail_tracking": {
        "event_id": ["SEND", "RECEIVED", "send", "DELIVER", None],
        "sender_address": MAILBOXES,
        "recipient_address": MAILBOXES,
        "server_hostname": HOSTS,
        "client_hostname": HOSTS,
        "message_id": ["m1", "m2", None, "m" * 1000],
        "total_bytes": [100, 90_000, None, 0],
    },
    "windows_logons": {
        **LOGON,
        "event_class_id": ["LOGON", "LOGON_FAILED", "LOGOFF", None],
    },
    "unix_logons": {
        **LOGON,
        "event_class_id": ["USER_AUTH", "user_auth", None],
        "outcome": ["success", "failure"],
    },
    "vpn_access": {
        "operation": ["Access denied", "Access granted", "access granted", None],
        "target_user_name": ACCOUNTS,
        "attacker_address": EXTERNAL_ADDRESSES,
        "target_address": INTERNAL_ADDRESSES,
        "source_region": ["north", "south", "east", None],
        "device_host": HOSTS,
    },
    "account_actions": {
        **CHANGE_VALUES,
        "operation": ["password_reset", "account_created"],
        "target_user_name": ACCOUNTS,
    },
    "ou_changes": {
        **CHANGE_VALUES,
        "operation": ["unit_moved"],
        "target_user_name": ACCOUNTS,
        "new_ou": ["u1", "u2", None],
    },
    "group_actions": {
        **CHANGE_VALUES,
        "operation": ["group_changed", None],
        "group_name": GROUPS,
    },
    "group_member_actions": {
        **CHANGE_VALUES,
        "operation": ["member_removed", "member_added", None],
        "group_name": GROUPS,
        "target_user_name": [*ACCOUNTS[:9], *GROUPS],
        "member_kind": ["account", "group", None],
    },
}

BOUNDARY_TIMES = [
    *[
        "01-31 00:00",
        "02-10 00:00",
        "02-24 12:00",
        "02-26 02:00",
        "02-26 12:00",
        "02-27 12:00",
        "02-28 00:00",
    ],
    *[
        "02-28 10:00",
        "02-28 11:45",
        "02-28 12:00",
        "03-01 00:00",
        "03-10 00:00",
        "03-17 00:00",
        "03-24 00:00",
    ],
    *[
        "03-26 00:00",
        "03-27 00:00",
        "03-29 00:00",
        "03-30 12:00",
        "03-30 18:00",
        "04-01 00:00",
    ],
    *[
        "00:00",
        "06:00",
        "09:00",
        "10:00",
        "10:30",
        "11:00",
        "11:30",
        "11:35",
        "11:45",
        "11:55",
        "11:58",
        "12:00",
    ],
]
TIME_OFFSETS = [
    timedelta(0),
    TICK,
    *(timedelta(minutes=minutes) for minutes in (0.5, 1, 5, 10, 30, 60, 24 * 60)),
]
DAY = timedelta(days=1)
ARRIVAL_LAGS = [
    timedelta(seconds=2),
    timedelta(0),
    timedelta(seconds=-1.5),
    DAY - TICK,
    DAY,
    DAY + TICK,
    20 * DAY,
]

RULES = [
    "Mail;M1;New pair;;Списочная;sender_address, recipient_address;sender_address;"
    "message_id, sender_address, recipient_address, event_id;found;mail;",
    'Mail;M2;"Wide; ""mailing""";;AGGREGATE;recipient_address,sender_address;sender_address;'
    "sender_address,recipient_address;;;2",
    " Logons ; L1 ; New host ;; listlike ; dhost , duser ; duser ; duser, dhost, saddr, duser, ; found ; logons ; ",
    "Logons;L2;New route;;match_df_to_anomaly_listlike;saddr,daddr,logon_type;saddr;saddr,daddr,logon_type;found;;",
    "Logons;L3;Any account;;aggregate;duser;duser;duser;;;1",
    "",
    "Remote;V1;New address;;listlike;duser,saddr;duser;duser,saddr,operation;found;remote;",
    "Groups;G1;New group;;listlike;suser,group_name;suser;suser,group_name,dhost;found;logons;",
    "Groups;G1;Used code;;listlike;suser;suser;suser;;;",
    "Groups;G2;One table only;;listlike;suser,duser;suser;suser,duser;;;",
    "Mail;M3;Not text;;listlike;total_bytes;total_bytes;total_bytes;;;",
    "Mail;M4;Zero;;aggregate;event_id;event_id;event_id;;;000",
    "Doors;D1;No source;;listlike;duser;duser;duser;;;",
    "Mail;M5;Too long;;listlike;event_id;event_id;event_id;;;;",
]
CONFIGS = {
    "realtime": {
        "Mail": {
            "Hub": make_product_config(
                "events", mail_tracking={"event_id": ["SEND", "RECEIVED"]}
            )
        },
        "Logons": {
            "Both": make_product_config(
                "events", windows_logons={}, unix_logons={"event_class_id": "USER_AUTH"}
            ),
            "Beta": make_product_config(
                "pilot", unix_logons={"device_product": "beta"}
            ),
            "Fresh": make_product_config(
                "fresh", windows_logons={"device_product": "gamma"}
            ),
            "Silent": make_product_config(
                "silent",
                unix_logons={"no_such_column": "x"},
                windows_logons={"logon_type": []},
            ),
        },
        "Remote": {
            "Gate": make_product_config(
                "events", vpn_access={"operation": ["Access granted"]}
            )
        },
        "Groups": {
            "Directory": make_product_config(
                "events", group_actions={}, group_member_actions={}
            ),
            "Keepers": make_product_config(
                "audit", group_member_actions={"group_name": "keepers' circle"}
            ),
        },
        "Accounts": {
            "Directory": make_product_config(
                "events", account_actions={}, ou_changes={}
            )
        },
        "Doors": {"Reader": make_product_config("events", door_swipes={})},
    },
    "month": {
        "Logons": {"Universal": make_product_config("months", shared={})},
        "Groups": {"Universal": make_product_config("months", shared={})},
        "Mail": {"Hub": make_product_config("months", mail={})},
    },
    "write": {"Logons": {"Beta": make_product_config("alerts", pilot={})}},
}
WATERMARK_FILES = [
    ("events", "mail_tracking", '{"last_occurrence":"2025-03-31T07:00:00.000001Z"}\n'),
    ("events", "mail_tracking", '{"last_occurrence":"2025-03-31T09:00:00+03:00"}'),
    ("events", "windows_logons", '{"last_occurrence":"2025-03-30T10:00:00.000-05:00"}'),
    ("events", "unix_logons", '{"last_occurrence":"2025-03-31T11:'),
    ("pilot", "unix_logons", '{"last_occurrence":"2025-03-31T13:00:00+03:00"}'),
    ("events", "vpn_access", '{"last_occurrence":"soon"}'),
    ("events", "group_actions", ""),
    ("audit", "group_member_actions", '{"last_occurrence":null}'),
    ("retired", "ou_changes", '{"last_occurrence":"2025-03-01T00:00:00Z"}'),
]


def _weighted_choice(rng: random.Random, values: Sequence):
    """Sample one value with weight 1/rank, so earlier values are more likely."""
    return rng.choices(values, [1 / rank for rank in range(1, len(values) + 1)])[0]


def _generate_timestamp(rng: random.Random) -> datetime:
    if rng.random() < 0.15:
        return at("11:55") + timedelta(seconds=rng.randrange(300))
    return at(rng.choice(BOUNDARY_TIMES)) + rng.choice([-1, 1]) * _weighted_choice(
        rng, TIME_OFFSETS
    )


def _generate_events(
    rng: random.Random, values_by_column: Mapping[str, Sequence]
) -> Iterator[dict]:
    for record_id in rng.sample(range(ROWS_PER_TABLE), ROWS_PER_TABLE):
        ts = _generate_timestamp(rng)
        end_time = _weighted_choice(
            rng, [*(ts - lag for lag in ARRIVAL_LAGS), None, at("03-30 12:00")]
        )
        row = {
            column: _weighted_choice(rng, choices)
            for column, choices in values_by_column.items()
        }
        # Product "gamma", account "newcomer" and host "retired" each appear on only one side of a midnight boundary.
        product = _weighted_choice(
            rng, [*PRODUCTS, "gamma"] if ts > at("00:00") else PRODUCTS
        )
        if rng.random() < 0.05 and not at("03-29 00:00") < ts <= at("00:00"):
            row.update(
                {"target_user_name": "newcomer"}
                if ts > at("00:00")
                else {"device_host": "retired"}
            )
        row.update(
            record_id=record_id, ts=ts, end_time=end_time, device_product=product
        )
        yield from [row] * rng.choices([1, 2, 5], [90, 9, 1])[0]


def _generate_reviews(rng: random.Random) -> Iterator[dict]:
    for review_id in range(ROWS_PER_TABLE):
        yield {
            "review_id": review_id,
            "record_id": rng.randrange(ROWS_PER_TABLE // 2, ROWS_PER_TABLE + 20),
            "reviewed_at": at(
                rng.choice(["03-10 00:00", "03-17 00:00", "12:00", "12:00:00.000001"])
            ),
            "verdict": _weighted_choice(
                rng, ["benign", "malicious", "unclear", None, "MALICIOUS"]
            ),
        }


def _generate_exemptions(rng: random.Random) -> Iterator[dict]:
    for exemption_id in rng.sample(range(300), 300):
        yield {
            "exemption_id": exemption_id,
            "anomaly_code": rng.choice(["M1", "M2", "L1", "L3", "V1", "l1", None]),
            "actor": _weighted_choice(rng, rng.choice([ACCOUNTS, MAILBOXES])),
            "valid_until": _generate_timestamp(rng) if rng.random() < 0.9 else None,
        }


def configure(site: Site) -> Site:
    columns = ("file_name", "database_name", "source_table", "file_text")
    site.add(
        "saved_marks",
        (
            dict(zip(columns, (f"{i}.json", *file)))
            for i, file in enumerate(WATERMARK_FILES)
        ),
    )
    return site.configure(RULES, **CONFIGS).completed()


def populate(site: Site, seed: int = 1) -> Site:
    """Populate all tables. Each event table is written as two files, with duplicates spread randomly across them."""
    rng = random.Random(seed)
    for table, values_by_column in VALUES_BY_TABLE.items():
        rows = list(_generate_events(rng, values_by_column))
        rng.shuffle(rows)
        site.add(table, rows[::2]).add(table, rows[1::2])
    return configure(
        site.add("mail_reviews", _generate_reviews(rng)).add(
            "rule_exemptions", _generate_exemptions(rng)
        )
    )
