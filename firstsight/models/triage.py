"""Train a classifier on analyst labels to predict which new-pair mail alerts are malicious."""

import logging
from datetime import timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    hour,
    isnotnull,
    length,
    lit,
    posexplode,
    unix_date,
    weekday,
    when,
    xxhash64,
)

from firstsight.clock import DEFAULT_CLOCK, TICK, RunClock
from firstsight.folders import Folder, child_path
from firstsight.functions.frames import create_local_df
from firstsight.functions.names import normalize_text, mail_domain
from firstsight.functions.times import event_day, timestamp_ntz_lit
from firstsight.operators.daily import get_new_key_days
from firstsight.operators.joins import null_safe_join, prefilter_by_keys
from firstsight.scratch import materialize, make_scratch_path
from firstsight.settings import DEFAULT_DOMAINS, Domains
from firstsight.sinks.tables import write_and_reload
from firstsight.sources.feeds import MAIL, MAIL_PAIR
from firstsight.sources.reviews import read_mail_labels

log = logging.getLogger(__name__)

FAMILIARITY_DAYS = 14
MIN_TRAINING_TASKS = 8
ROWS_PER_TRAINING_TASK = 100_000
DEFAULT_SCORE = 0.5


def _build_record_features(domains: Domains = DEFAULT_DOMAINS) -> dict[str, Column]:
    """Return the feature expressions that depend only on the record itself."""
    return {
        "hour": hour("ts"),
        "weekend": weekday(event_day()) >= 5,
        "bytes": col("total_bytes"),
        "sent": col("event_id") == "SEND",
        "from_inside": mail_domain(col("sender_address")) == domains.mail,
        "to_inside": mail_domain(col("recipient_address")) == domains.mail,
        "sender_length": length("sender_address"),
    }


def _build_facet_columns() -> dict[str, Column]:
    """Return the hashed record attributes (facets) used to compute familiarity features."""
    sender = col("sender_address")
    recipient = col("recipient_address")
    client = col("client_hostname")
    return {
        "sender_days": xxhash64(normalize_text(sender)),
        "recipient_days": xxhash64(normalize_text(recipient)),
        "sender_domain_days": xxhash64(mail_domain(sender)),
        "recipient_domain_days": xxhash64(mail_domain(recipient)),
        "client_days": xxhash64(normalize_text(client)),
        "sender_client_days": xxhash64(normalize_text(sender), normalize_text(client)),
    }


def detect_mail_alerts(mail: DataFrame) -> DataFrame:
    """Return the deduplicated records whose mail pair is absent from that day's baseline."""
    records = mail.select(
        "record_id",
        "ts",
        event_day(),
        *MAIL_PAIR,
        "client_hostname",
        "event_id",
        "total_bytes",
    )
    join_keys = [*MAIL_PAIR, "event_day"]
    new_pairs = materialize(
        get_new_key_days(mail, MAIL_PAIR).select(join_keys), "new-pairs"
    )
    return null_safe_join(
        prefilter_by_keys(records, new_pairs, join_keys).distinct(),
        new_pairs,
        join_keys,
        "left_semi",
    )


def build_alert_features(
    alerts: DataFrame, mail: DataFrame, domains: Domains = DEFAULT_DOMAINS
) -> DataFrame:
    """Return ``record_id``, ``ts`` and the numeric features for materialized ``alerts``.

    A facet's familiarity is the number of days on which it occurred in the two weeks before the alert's day, so
    mail that came after the alert cannot leak into its features.
    """
    facets = _build_facet_columns()
    exploded_facets = posexplode(array(*facets.values())).alias("facet", "value")
    join_keys = ["facet", "value", "event_day"]
    facet_window = Window.partitionBy("facet", "value").orderBy(unix_date("event_day"))
    history = mail.select(exploded_facets, event_day()).distinct()
    history = history.withColumn(
        "days", count("*").over(facet_window.rangeBetween(-FAMILIARITY_DAYS, -1))
    )

    record_features = {
        name: coalesce(value.cast("double"), lit(-1.0))
        for name, value in _build_record_features(domains).items()
    }
    alert_facets = alerts.withColumns(record_features).select(
        "record_id", "ts", "event_day", *record_features, exploded_facets
    )
    familiarity_aggs = [
        F.max(when(col("facet") == i, col("days"))).alias(name)
        for i, name in enumerate(facets)
    ]
    return (
        null_safe_join(alert_facets, history, join_keys)
        .groupBy("record_id", "ts", *record_features)
        .agg(*familiarity_aggs)
    )


def train_classifier(examples: DataFrame) -> PipelineModel | None:
    """Fit a random forest to features with a ``malicious`` label. Return ``None`` unless both classes are present."""
    total_count, malicious_count = examples.select(
        count("*"), count_if("malicious")
    ).first()
    if malicious_count in (0, total_count):
        return None
    # The forest samples rows by position, so deterministic partitioning and ordering make training reproducible.
    train_df = examples.repartition(
        max(MIN_TRAINING_TASKS, total_count // ROWS_PER_TRAINING_TASK), "record_id"
    )
    train_df = train_df.sortWithinPartitions("record_id").withColumn(
        "label", col("malicious").cast("double")
    )
    assembler = VectorAssembler(
        inputCols=[*_build_record_features(), *_build_facet_columns()],
        outputCol="features",
    )
    classifier = RandomForestClassifier(
        numTrees=50, maxDepth=6, minInstancesPerNode=5, seed=17
    )
    return Pipeline(stages=[assembler, classifier]).fit(train_df)


def score(features: DataFrame, model: PipelineModel) -> DataFrame:
    return model.transform(features).select(
        "record_id", "ts", vector_to_array("probability")[1].alias("score")
    )


def evaluate_scores(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row with the labelled count, malicious count and ROC AUC of the scored alerts."""
    labelled_df = scores.join(labels, "record_id").withColumn(
        "label", col("malicious").cast("double")
    )
    total_count, malicious_count = labelled_df.select(
        count("*"), count_if("malicious")
    ).first()
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(labelled_df)
        if 0 < malicious_count < total_count
        else None
    )
    log.info(
        "held-out alerts: %d labelled, %d malicious, area under ROC %s",
        total_count,
        malicious_count,
        auc,
    )
    return create_local_df(
        scores.sparkSession,
        [(total_count, malicious_count, auc)],
        "labelled bigint, malicious bigint, auc double",
    )


def alert_triage_model(
    spark: SparkSession,
    data_dir: str,
    clock: RunClock = DEFAULT_CLOCK,
    output: str | None = None,
    held_out: timedelta = timedelta(weeks=2),
    domains: Domains = DEFAULT_DOMAINS,
) -> DataFrame:
    """Train on the alerts and labels up to ``held_out`` before today, then score each later alert from 0 to 1.

    The model, the scores and their evaluation metrics against all labels are saved under ``output``.
    """
    mail = MAIL.read(spark, data_dir)
    output = output or make_scratch_path(spark, "alert-triage")
    cutoff = clock.midnight - held_out
    is_held_out = col("ts") >= timestamp_ntz_lit(cutoff)
    labels = read_mail_labels(spark, data_dir, until=cutoff - TICK)
    alerts = (
        detect_mail_alerts(mail)
        .join(labels, "record_id", "left")
        .where(is_held_out | isnotnull("malicious"))
    )
    features = materialize(
        build_alert_features(materialize(alerts, "alerts"), mail, domains),
        "alert-features",
    )

    model = train_classifier(features.where(~is_held_out).join(labels, "record_id"))
    if model is None:
        log.warning(
            "no benign and malicious alerts to learn from before %s; all alerts score alike",
            cutoff,
        )
        scores = features.where(is_held_out).select(
            "record_id", "ts", lit(DEFAULT_SCORE).alias("score")
        )
    else:
        model_path = Folder(spark, child_path(output, "model")).next_version().path
        model.save(model_path)
        scores = score(features.where(is_held_out), PipelineModel.load(model_path))

    scores = write_and_reload(scores, child_path(output, "scores"))
    write_and_reload(
        evaluate_scores(scores, read_mail_labels(spark, data_dir)),
        child_path(output, "quality"),
    )
    return scores
