"""Analysis of new sender-recipient pairs in the email graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull

from firstsight.clock import DEFAULT_CLOCK, RunClock
from firstsight.operators.distances import compute_bounded_distances
from firstsight.operators.novelty import summarize_key_presence
from firstsight.scratch import materialize
from firstsight.sources.feeds import MAIL, MAIL_PAIR


def new_pair_distance(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Return the shortest-path distance from sender to recipient in the baseline graph for each new pair today.

    The distance is null if the recipient is unreachable or more than four hops away.
    """
    sender, recipient = (col(name) for name in MAIL_PAIR)
    mail = MAIL.read(spark, data_dir).where(
        (sender != "") & (recipient != "") & (sender != recipient)
    )
    edge_columns = [sender.alias("source"), recipient.alias("target")]
    pairs = materialize(
        summarize_key_presence(mail, edge_columns, clock.baseline, clock.today),
        "mail-pairs",
    )
    distances = compute_bounded_distances(
        pairs.where(isnull("last_seen")), pairs.where(isnotnull("last_seen"))
    )
    return distances.toDF(*MAIL_PAIR, "distance")
