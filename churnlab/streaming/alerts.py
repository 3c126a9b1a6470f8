"""Competitor-offer alerts from a stream of customer contacts.

A customer is alerted once, the first time more than two competitor offers inside the
look-back year have been seen. Per customer the state keeps the offer count and the three
earliest offers by (interaction_date, interaction_id), which is all that is needed to know
the time of the third offer even when late rows arrive out of order; the state stays this
size however many offers arrive. The alert sink receives each customer once, and a batch
replayed after a restart rewrites its own alert partition, so no alert is duplicated. The
output table holds the final count and third-offer time per alerted customer.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from churnlab.operators import windows as W
from churnlab.streaming.sinks import UpsertSink

OUTPUT_SCHEMA = ("customer_id long, offers long, alert_time timestamp_ntz, "
                 "first_alert boolean")
STATE_SCHEMA = ("offers long, t1 timestamp_ntz, i1 long, t2 timestamp_ntz, i2 long, "
                "t3 timestamp_ntz, i3 long, alerted boolean")


def _third_offer(key, batches: Iterator[pd.DataFrame], state: GroupState):
    if state.exists:
        offers, t1, i1, t2, i2, t3, i3, alerted = state.get
        earliest = [(t, i) for t, i in ((t1, i1), (t2, i2), (t3, i3)) if t is not None]
    else:
        offers, earliest, alerted = 0, [], False
    for pdf in batches:
        offers += len(pdf)
        rows = list(zip(pdf["interaction_date"], pdf["interaction_id"]))
        earliest = sorted(earliest + [(pd.Timestamp(t).to_pydatetime(), int(i))
                                      for t, i in rows],
                          key=lambda r: (r[0], r[1]))[:3]
    padded = earliest + [(None, None)] * (3 - len(earliest))
    first = offers > 2 and not alerted
    alerted = alerted or offers > 2
    state.update((int(offers), padded[0][0], padded[0][1], padded[1][0], padded[1][1],
                  padded[2][0], padded[2][1], bool(alerted)))
    if offers > 2:
        yield pd.DataFrame({"customer_id": [int(key[0])], "offers": [int(offers)],
                            "alert_time": [padded[2][0]], "first_alert": [bool(first)]})


def offer_alert_stream(contacts: DataFrame, as_of=None) -> DataFrame:
    # The state function travels to the Python workers by value, so they need not have
    # this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    offers = W.lookback(contacts, "interaction_date", W.INTERACTION_MONTHS, as_of,
                        is_date=False).where(F.col("interaction_type") == "Competitor Offer")
    return offers.select("customer_id", "interaction_date", "interaction_id").groupBy(
        "customer_id").applyInPandasWithState(_third_offer, OUTPUT_SCHEMA, STATE_SCHEMA,
                                              "update", GroupStateTimeout.NoTimeout)


class AlertSink:
    """Upserts the running result and writes first alerts to one partition per batch."""

    def __init__(self, output: str, alerts: str):
        self.table = UpsertSink(output, ["customer_id"])
        self.alerts = alerts

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        self.table(batch.select("customer_id", "offers", "alert_time"), batch_id)
        (batch.where("first_alert").select("customer_id", "offers", "alert_time")
         .write.mode("overwrite").parquet(f"{self.alerts}/batch={batch_id:020d}"))
        batch.unpersist()


def run_competitor_alerts(spark: SparkSession, source: DataFrame, output: str, alerts: str,
                          checkpoint: str, as_of=None, once: bool = True):
    sink = AlertSink(output, alerts)
    writer = (offer_alert_stream(source, as_of).writeStream.outputMode("update")
              .foreachBatch(sink).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if once else writer
    query = writer.start()
    if once:
        query.awaitTermination()
    return query, sink
