"""Threshold rules that turn telemetry readings into alerts.

Each rule compares one reading field with a limit, strictly, on the 32-bit value;
null and NaN never fire. Rules are independent, so one reading gives zero, one or
several alerts, in rule order. The alert keeps the reading's ``sensor_id`` and
``timestamp`` unchanged and carries a message ending in the value that fired.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.floats import with_float_text


@dataclass(frozen=True)
class ThresholdRule:
    alert_type: str
    column: str
    op: str          # ">" or "<"
    limit: float
    message: str     # text before the value

    def coarse(self) -> Column:
        """The bare comparison, which the scan can push down (NaN compares high, so it
        keeps a superset of the rows the rule fires on)."""
        c = F.col(self.column)
        return (c > F.lit(self.limit)) if self.op == ">" else (c < F.lit(self.limit))

    def fires(self) -> Column:
        c = F.col(self.column)
        hit = (c > F.lit(self.limit)) if self.op == ">" else (c < F.lit(self.limit))
        return hit & ~F.isnan(c)


# The two rules of the alerting job: alert type, field, comparison, limit, message prefix.
HIGH_TEMPERATURE = ThresholdRule("HIGH_TEMPERATURE", "temperature", ">", 35.0, "Temperatura superior a 35°C: ")
LOW_HUMIDITY = ThresholdRule("LOW_HUMIDITY", "humidity", "<", 20.0, "Humedad inferior al 20%: ")
DEFAULT_RULES = (HIGH_TEMPERATURE, LOW_HUMIDITY)


def alertable(df: DataFrame | None = None) -> Column:
    """Readings that can raise an alert at all: sensor id and reading time present."""
    return F.col("sensor_id").isNotNull() & F.col("timestamp").isNotNull()


def any_rule_fires(rules: Sequence[ThresholdRule] = DEFAULT_RULES) -> Column:
    cond = F.lit(False)
    for r in rules:
        cond = cond | F.coalesce(r.fires(), F.lit(False))
    return cond


def flag_rules(readings: DataFrame, rules: Sequence[ThresholdRule] = DEFAULT_RULES) -> DataFrame:
    """Add one boolean ``fires_<i>`` column per rule (false for non-alertable readings)."""
    ok = alertable(readings)
    out = readings
    for i, r in enumerate(rules):
        out = out.withColumn(f"fires_{i}", ok & F.coalesce(r.fires(), F.lit(False)))
    return out


def raise_alerts(readings: DataFrame, rules: Sequence[ThresholdRule] = DEFAULT_RULES,
                 keep: Sequence[str] = ("partition", "offset"), with_details: bool = True) -> DataFrame:
    """One row per reading and fired rule: ``keep`` columns, ``rule_index``,
    ``sensor_id``, ``alert_type``, ``timestamp`` and (optionally) ``details``.

    Readings that fire nothing are filtered out before the fan-out, so the filter
    reaches the scan; the fan-out is a generator in the same stage (no shuffle).
    """
    coarse = F.lit(False)
    for r in rules:
        coarse = coarse | r.coarse()
    d = readings.where(alertable(readings) & coarse).where(any_rule_fires(rules))
    d = flag_rules(d, rules)
    if with_details:
        for i, r in enumerate(rules):
            d = with_float_text(d, r.column, f"__txt_{i}", only_when=F.col(f"fires_{i}"))
    structs = []
    for i, r in enumerate(rules):
        fields = [F.lit(i).alias("rule_index"), F.lit(r.alert_type).alias("alert_type")]
        if with_details:
            fields.append(F.concat(F.lit(r.message), F.col(f"__txt_{i}")).alias("details"))
        structs.append(F.when(F.col(f"fires_{i}"), F.struct(*fields)))
    d = d.select(*keep, "sensor_id", "timestamp", F.inline(F.array_compact(F.array(*structs))))
    cols = [*keep, "rule_index", "sensor_id", "alert_type", "timestamp"] + (["details"] if with_details else [])
    return d.select(*cols)
