"""Registry of jobs that can be run by name on a directory of tables, as ``job(spark, data_dir)``."""

from firstsight.baselines import daily_summaries, edits, month_tables, refresh, sketches
from firstsight.detection import (
    backfill,
    canonical,
    cases,
    catalog_runs,
    continuous,
    exemptions,
    guards,
    rarity,
    runs,
    schedule,
)
from firstsight.graphs import correspondence, logons, memberships
from firstsight.intake import accounting, archive, lateness, profiles
from firstsight.models import outliers, peers, triage
from firstsight.plans import reports
from firstsight.sources import configs, rules
from firstsight.streaming import (
    ingest,
    novelty,
    rulebook,
    summaries,
    threshold,
    tunnels,
)
from firstsight.triage import directory, mail, overview, sequences
from firstsight.tuning import backtests, changes, design, sizing

JOBS = {
    job.__name__: job
    for job in (
        daily_summaries.baseline_daily_partials,
        daily_summaries.baseline_history_spells,
        edits.baseline_add_field,
        edits.baseline_purge_malicious,
        month_tables.baseline_build,
        month_tables.baseline_build_incremental,
        refresh.baseline_refresh_retention,
        refresh.baseline_roll_forward,
        sketches.approx_novelty_screen,
        sketches.approx_actor_fanout,
        backfill.novelty_backfill,
        backfill.missed_novelty_audit,
        canonical.logon_new_hosts_canonical,
        canonical.vpn_new_networks,
        canonical.mail_new_outside_domains,
        canonical.dormant_account_return,
        cases.anomaly_case_upsert,
        catalog_runs.external_store_catalogs,
        continuous.detect_around_the_clock,
        exemptions.rule_exemptions,
        exemptions.exemption_expiry_preview,
        guards.cold_start_guard,
        guards.repeat_alert_suppression,
        rarity.rare_pair_alerts,
        rarity.fanout_above_history,
        rarity.silent_hosts,
        runs.detect_first_run,
        runs.detect_resume_from_marks,
        runs.detect_with_month_table,
        runs.detect_without_repeats,
        runs.mail_new_recipients,
        runs.threshold_rules,
        runs.anomaly_sink_routing,
        runs.anomaly_tables_named_columns,
        schedule.detect_scheduled_runs,
        schedule.detect_restart_after_failure,
        schedule.marks_advance,
        correspondence.new_pair_distance,
        logons.anomaly_clusters,
        logons.lateral_movement_reach,
        logons.new_host_importance,
        memberships.nested_group_new_access,
        accounting.recent_groups_union,
        accounting.source_row_funnel,
        accounting.source_volume_check,
        archive.event_archive_load,
        lateness.late_row_quarantine,
        lateness.approx_lag_quantiles,
        profiles.rule_field_quality,
        profiles.approx_heavy_actors,
        outliers.account_day_outliers,
        peers.peer_group_model,
        peers.expected_hosts_model,
        triage.alert_triage_model,
        reports.rules_validate,
        reports.class_field_pool,
        configs.source_config_load,
        rules.rules_load,
        ingest.stream_ingest_routing,
        novelty.stream_new_recipients,
        novelty.stream_rolling_novelty,
        rulebook.stream_all_rules,
        rulebook.stream_window_alerts,
        rulebook.stream_threshold_rules,
        summaries.stream_five_minute_occurrence,
        summaries.stream_baseline_upsert,
        threshold.stream_sliding_threshold,
        tunnels.stream_vpn_logon_match,
        directory.grant_before_new_host,
        directory.unit_peer_novelty,
        mail.anomaly_actor_context,
        mail.anomaly_digest_by_actor,
        mail.novelty_reasons,
        overview.anomaly_feed_newest_first,
        overview.anomalies_by_actor,
        overview.cross_class_actor_alerts,
        overview.anomaly_incidents,
        sequences.new_address_then_new_host,
        sequences.denials_before_new_address,
        backtests.rule_backtest_volume,
        backtests.novelty_recurrence,
        backtests.threshold_calibration,
        backtests.rule_review_outcomes,
        changes.rule_change_impact,
        design.candidate_key_novelty,
        design.rule_overlap,
        sizing.baseline_size_report,
        sizing.approx_rule_cardinality,
        sizing.baseline_horizon_sweep,
        sizing.stale_baseline_impact,
    )
}
