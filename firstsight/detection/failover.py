"""Fail over to a standby event store when the primary store cannot be read."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Generic, TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from firstsight.clock import DEFAULT_CLOCK, RunClock
from firstsight.detection.job import Findings, find_anomalies
from firstsight.detection.standard_rules import NEW_ADDRESS
from firstsight.plans.rulebook import NoValidRulesError, RuleBook
from firstsight.sinks.anomalies import expand_rule_fields
from firstsight.sources.feeds import VPN_ATTEMPTS
from firstsight.sources.schemas import SchemaMismatchError
from firstsight.sources.stores import EventStore

log = logging.getLogger(__name__)

Result = TypeVar("Result")


class NoStoreAvailableError(RuntimeError):
    def __init__(self, reasons: Mapping[str, str]):
        details = "; ".join(f"{name}: {reason}" for name, reason in reasons.items())
        super().__init__(
            f"no event store can be read ({details or 'none is configured'})"
        )
        self.reasons = reasons


@dataclass(frozen=True)
class FailoverResult(Generic[Result]):
    """A result, the single store that produced it, and the failure reason for each store tried before it."""

    result: Result
    store: str
    passed_over: Mapping[str, str]


def run_with_failover(
    stores: Mapping[str, EventStore], operation: Callable[[EventStore], Result]
) -> FailoverResult[Result]:
    """Try ``operation`` on each store in order and return the first successful result.

    ``operation`` must complete all reads before returning. This ensures that file corruption a health check would miss
    also triggers failover, and that a result never mixes data from different stores.
    """
    failure_reasons = {}
    for name, store in stores.items():
        try:
            return FailoverResult(operation(store), name, failure_reasons)
        except (
            PySparkException,
            Py4JJavaError,
            SchemaMismatchError,
            NoValidRulesError,
        ) as error:
            failure_reasons[name] = _get_error_message(error)
            log.warning("event store %s passed over: %s", name, failure_reasons[name])
    raise NoStoreAvailableError(failure_reasons)


def find_new_addresses_with_failover(
    stores: Mapping[str, EventStore], clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Return new VPN address anomalies from the first readable store, with the store name in ``served_by``."""

    def run_detection(store: EventStore) -> Findings:
        return find_anomalies(
            RuleBook.of_one_rule(store, NEW_ADDRESS, VPN_ATTEMPTS), clock
        ).computed()

    failover_result = run_with_failover(stores, run_detection)
    anomalies_df = expand_rule_fields(failover_result.result.anomalies, NEW_ADDRESS)
    return anomalies_df.select(
        *NEW_ADDRESS.key_fields, "ts", lit(failover_result.store).alias("served_by")
    )


def _get_error_message(error: Exception) -> str:
    if not isinstance(error, Py4JJavaError):
        return str(error).splitlines()[0]
    cause = error.java_exception
    while cause.getCause() is not None:
        cause = cause.getCause()
    return cause.toString().splitlines()[0]
