"""Novelty rules on normalised keys, so name variants and addresses in a known subnet do not trigger alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    struct,
    when,
)

from firstsight.clock import DEFAULT_CLOCK, Period, RunClock, filter_by_periods
from firstsight.functions.frames import drop_null_rows
from firstsight.functions.names import (
    bare_account,
    company_account,
    normalize_text,
    is_named,
    mail_domain,
    network_of,
    short_host,
)
from firstsight.functions.times import timestamp_ntz_lit
from firstsight.operators.joins import null_safe_join
from firstsight.operators.novelty import summarize_key_presence
from firstsight.scratch import materialize
from firstsight.settings import DEFAULT_DOMAINS, Domains
from firstsight.sources.feeds import (
    ACCOUNT_ADDRESS,
    ACCOUNT_HOST,
    GRANTED,
    MAIL,
    UNIX_ATTEMPTS,
    UNIX_LOGONS,
    VPN_ATTEMPTS,
    VPN_GRANTS,
    WINDOWS_EVENTS,
    WINDOWS_LOGONS,
    union_feeds,
)
from firstsight.sources.stores import FolderStore


def logon_new_hosts_canonical(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Return new account-host pairs across Windows and Unix logons, comparing normalised names."""
    logons_df = union_feeds(FolderStore(spark, data_dir), WINDOWS_EVENTS, UNIX_ATTEMPTS)
    # Aggregate by raw key first so that normalisation runs once per distinct key instead of once per event.
    raw_keys_df = summarize_key_presence(
        logons_df, ACCOUNT_HOST, clock.baseline, clock.today
    )
    pairs_df = raw_keys_df.groupBy(
        bare_account("target_user_name").alias("account"),
        short_host("device_host").alias("host"),
    ).agg(
        F.min("ts").alias("ts"),
        count("ts").alias("spellings"),
        count("last_seen").alias("known_spellings"),
    )
    # Use a single expression to prevent the name check from being pushed below the aggregations and run per event.
    is_new = when(
        col("known_spellings") == 0, is_named(col("account")) & is_named(col("host"))
    )
    return pairs_df.where(is_new).drop("known_spellings")


def vpn_new_networks(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Return new account-network pairs from VPN attempts, with each network's baseline account count."""
    attempts_df = drop_null_rows(VPN_ATTEMPTS.read(spark, data_dir), ACCOUNT_ADDRESS)
    granted_today = bool_or(clock.today.holds() & (col("operation") == GRANTED)).alias(
        "granted"
    )
    keys = ["target_user_name", network_of("attacker_address").alias("network")]
    presence_df = materialize(
        summarize_key_presence(
            attempts_df, keys, clock.baseline, clock.today, granted_today
        ),
        "networks",
    )
    account_counts_df = presence_df.groupBy("network").agg(
        count("last_seen").alias("baseline_accounts")
    )
    return null_safe_join(
        presence_df.where(isnull("last_seen")).drop("last_seen"),
        account_counts_df,
        ["network"],
    )


def mail_new_outside_domains(
    spark: SparkSession,
    data_dir: str,
    clock: RunClock = DEFAULT_CLOCK,
    domains: Domains = DEFAULT_DOMAINS,
) -> DataFrame:
    """Return external domains that exchanged mail with the company today but not during the baseline period."""
    sender = col("sender_address")
    recipient = col("recipient_address")
    is_inbound = col("recipient_domain") == domains.mail
    external_mail_df = (
        MAIL.read(spark, data_dir)
        .withColumns(
            {
                "sender_domain": mail_domain(sender),
                "recipient_domain": mail_domain(recipient),
            }
        )
        .where(is_inbound != (col("sender_domain") == domains.mail))
        .withColumn(
            "outside_domain",
            when(is_inbound, col("sender_domain")).otherwise(col("recipient_domain")),
        )
    )
    records_df = filter_by_periods(external_mail_df, clock.today).select(
        "outside_domain",
        "record_id",
        "ts",
        is_inbound.alias("inbound"),
        normalize_text(when(is_inbound, recipient).otherwise(sender)).alias(
            "inside_address"
        ),
    )
    records_df = records_df.distinct()
    today_domains_df = records_df.groupBy("outside_domain").agg(
        F.min("ts").alias("ts"),
        count_if("inbound").alias("inbound_records"),
        count_if(~col("inbound")).alias("outbound_records"),
        count_distinct("inside_address").alias("inside_addresses"),
    )
    baseline_domains_df = (
        filter_by_periods(external_mail_df, clock.baseline)
        .select("outside_domain")
        .distinct()
    )
    return today_domains_df.join(baseline_domains_df, "outside_domain", "left_anti")


def dormant_account_return(
    spark: SparkSession,
    data_dir: str,
    clock: RunClock = DEFAULT_CLOCK,
    domains: Domains = DEFAULT_DOMAINS,
) -> DataFrame:
    """Return dormant or new accounts with a logon or VPN access today but none during the baseline period."""
    logons_df = union_feeds(
        FolderStore(spark, data_dir), WINDOWS_LOGONS, UNIX_LOGONS, VPN_GRANTS
    )
    history_period = Period(end=clock.baseline.end)
    raw_keys_df = summarize_key_presence(
        logons_df, ["target_user_name", "source_table"], history_period, clock.today
    )
    accounts_df = raw_keys_df.groupBy(
        company_account("target_user_name", domains).alias("account")
    ).agg(
        F.min(when(isnotnull("ts"), struct("ts", "source_table"))).alias("first_today"),
        F.max("last_seen").alias("last_seen"),
    )
    was_inactive = isnull("last_seen") | (
        col("last_seen") < timestamp_ntz_lit(clock.baseline.start)
    )
    return accounts_df.where(
        when(isnotnull("first_today") & was_inactive, is_named(col("account")))
    ).select(
        "account",
        "first_today.*",
        "last_seen",
        when(isnull("last_seen"), "first_seen").otherwise("returned").alias("status"),
    )
