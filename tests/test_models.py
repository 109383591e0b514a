"""Tests that evaluate ML models on held-out data or against chance-level baselines."""

from collections import Counter
from itertools import combinations, pairwise
from statistics import fmean

import pytest

from firstsight.clock import Period, filter_by_periods
from firstsight.models.outliers import account_day_outliers
from firstsight.models.peers import expected_hosts_model, peer_group_model
from firstsight.models.triage import (
    DEFAULT_SCORE,
    build_alert_features,
    alert_triage_model,
    detect_mail_alerts,
)
from firstsight.scratch import materialize
from firstsight.sinks.tables import VersionedTable
from firstsight.sources.feeds import ACCOUNT_HOST, MAIL
from tests.compare import sort_rows, collect_rows, fetch_sql_rows
from tests.tables import make_vpn_event, at, make_mail_event, logon, make_product_config

LOGON_PAIRS_SQL = """SELECT DISTINCT target_user_name, device_host FROM windows_logons
    WHERE event_class_id = 'LOGON' AND target_user_name IS NOT NULL AND device_host IS NOT NULL"""
LABELS_SQL = """SELECT record_id, arg_max(verdict, (reviewed_at, review_id)) = 'malicious'
    FROM mail_reviews WHERE verdict IN ('benign', 'malicious') GROUP BY ALL"""


def get_hosts_by_account(data_dir: str) -> dict[str, set[str]]:
    hosts_by_account = {}
    for account, host in fetch_sql_rows(
        f"{LOGON_PAIRS_SQL} AND ts BETWEEN '2025-02-28 12:00:00' AND '2025-03-31'",
        data_dir,
    ):
        hosts_by_account.setdefault(account, set()).add(host)
    return hosts_by_account


def test_triage_ranks_held_out_malicious_alerts_above_benign_ones(
    spark, large_sample_dir, output
):
    scores = dict(
        collect_rows(
            alert_triage_model(spark, large_sample_dir, output=output),
            "record_id",
            "score",
        )
    )
    labels = {
        record_id: label
        for record_id, label in fetch_sql_rows(LABELS_SQL, large_sample_dir)
        if record_id in scores
    }
    malicious_scores, benign_scores = (
        [scores[record_id] for record_id in labels if labels[record_id] is label]
        for label in (True, False)
    )
    auc = fmean(
        (malicious > benign) + (malicious == benign) / 2
        for malicious in malicious_scores
        for benign in benign_scores
    )
    assert auc >= 0.75
    assert 0 <= min(scores.values()) <= max(scores.values()) <= 1
    assert VersionedTable(
        spark, f"{output}/quality"
    ).read().first().auc == pytest.approx(auc, abs=0.005)


def test_alert_features_do_not_leak_future_data(spark, odd_dir):
    mail_df = MAIL.read(spark, odd_dir)
    past_mail_df = filter_by_periods(mail_df, Period(end=at("09:00")))
    alerts_df = materialize(detect_mail_alerts(past_mail_df))
    assert (
        collect_rows(build_alert_features(alerts_df, past_mail_df))
        == collect_rows(build_alert_features(alerts_df, mail_df))
        != []
    )


def test_triage_without_labels_returns_deduplicated_alerts_with_default_score(
    spark, site
):
    alert_events = [
        make_mail_event("03-20 09:00", None, "cy"),
        make_mail_event("03-20 10:00", None, "cy", end_time=None),
    ]
    known_pair_events = [
        make_mail_event(time, "ann", "bob") for time in ("03-10 09:00", "03-20 09:00")
    ]
    site.add(
        "mail_tracking",
        [
            *known_pair_events,
            *alert_events,
            *alert_events,
            make_mail_event("03-21 09:00", None, "cy"),
        ],
    ).completed()
    expected = sort_rows(
        (row["record_id"], row["ts"], DEFAULT_SCORE) for row in alert_events
    )
    assert collect_rows(alert_triage_model(spark, site.path)) == expected


def test_peer_group_similarity_is_at_least_twice_overall_similarity(
    spark, large_sample_dir
):
    hosts_by_account = {
        account: hosts
        for account, hosts in get_hosts_by_account(large_sample_dir).items()
        if len(hosts) >= 3
    }
    assignments = collect_rows(peer_group_model(spark, large_sample_dir))
    assert [row[:2] for row in assignments] == sort_rows(
        (account, len(hosts)) for account, hosts in hosts_by_account.items()
    )
    host_sets_by_group = {}
    for account, _, group in assignments:
        host_sets_by_group.setdefault(group, []).append(hosts_by_account[account])

    def compute_mean_jaccard(*groups):
        return fmean(
            len(left & right) / len(left | right)
            for group in groups
            for left, right in combinations(group, 2)
        )

    group_sizes = [len(group) for group in host_sets_by_group.values()]
    assert max(group_sizes) <= len(hosts_by_account) / 4
    assert sum(size for size in group_sizes if size >= 5) >= 0.9 * len(hosts_by_account)
    assert compute_mean_jaccard(
        *host_sets_by_group.values()
    ) >= 2 * compute_mean_jaccard(hosts_by_account.values())


def test_expected_hosts_model_outperforms_popularity_baseline(
    spark, large_sample_dir, output
):
    hosts_by_account = get_hosts_by_account(large_sample_dir)
    host_counts = Counter(host for hosts in hosts_by_account.values() for host in hosts)
    popular_hosts = sorted(host_counts, key=lambda host: (-host_counts[host], host))
    holdout_pairs = fetch_sql_rows(
        f"{LOGON_PAIRS_SQL} AND ts > '2025-03-31'", large_sample_dir
    )
    new_pairs = {
        (account, host)
        for account, host in holdout_pairs
        if account in hosts_by_account
        and host in host_counts
        and host not in hosts_by_account[account]
    }
    baseline_hits = sum(
        host
        in [
            candidate
            for candidate in popular_hosts
            if candidate not in hosts_by_account[account]
        ][:10]
        for account, host in new_pairs
    )

    model_hits = len(
        new_pairs
        & set(
            collect_rows(
                expected_hosts_model(spark, large_sample_dir, output=output),
                *ACCOUNT_HOST,
            )
        )
    )
    assert model_hits >= 1.3 * baseline_hits > 0
    assert collect_rows(
        VersionedTable(spark, f"{output}/quality").read(), "test_pairs", "found"
    ) == [(len(new_pairs), model_hits)]


def test_recommends_unused_hosts_per_account_by_descending_score(spark, odd_dir):
    hosts_by_account = get_hosts_by_account(odd_dir)
    all_hosts = set().union(*hosts_by_account.values())
    recommendations = (
        expected_hosts_model(spark, odd_dir).orderBy("host_rank").collect()
    )
    for account, used_hosts in hosts_by_account.items():
        account_rows = [
            row for row in recommendations if row.target_user_name == account
        ]
        assert [row.host_rank for row in account_rows] == list(
            range(1, min(10, len(all_hosts - used_hosts)) + 1)
        )
        assert len(
            {row.device_host for row in account_rows} & (all_hosts - used_hosts)
        ) == len(account_rows)
        assert all(
            higher.score >= lower.score for higher, lower in pairwise(account_rows)
        )


def test_outliers_in_anomaly_volume_and_rule_mix_rank_first(spark, site):
    rules = [
        "Logons;host;New host;;listlike;duser,dhost;duser;duser,dhost;;;",
        "Remote;address;New address;;listlike;duser,saddr;duser;duser,saddr;;;",
    ]
    sources = {
        "Logons": {"P": make_product_config("d", windows_logons={})},
        "Remote": {"P": make_product_config("d", vpn_access={})},
    }
    normal_logons = [
        logon(f"03-{day} 09:00", f"user{n}", f"h{day}")
        for day in ("01", 10, 11, 12)
        for n in range(10)
    ]
    multi_host_logons = [
        logon("03-11 09:00", account, f"r{n}")
        for account in ("QUORVALE\\Roamer", None, "-")
        for n in range(8)
    ]
    site.configure(rules, realtime=sources).add(
        "windows_logons", [*normal_logons, *multi_host_logons, *multi_host_logons]
    )
    site.add(
        "vpn_access",
        [
            make_vpn_event("03-01 09:00", "user0", "198.51.100.1"),
            make_vpn_event("03-12 09:00", "user1", None),
        ],
    )

    ranked_rows = (
        account_day_outliers(spark, site.path).orderBy("outlier_rank").collect()
    )
    assert [row.outlier_rank for row in ranked_rows] == list(range(1, 32))
    top_outliers = {
        (row.account, row.event_day.day, row.anomalies) for row in ranked_rows[:2]
    }
    assert top_outliers == {("roamer", 11, 8), ("user1", 12, 2)}
    assert ranked_rows[1].score > 10 * ranked_rows[2].score
