"""A persisted table of alerts that later micro-batches may update or retract."""

from pyspark.sql import DataFrame

from medlattice.sources.keyed_table import KeyedTable
from medlattice.sources.store import Store
from medlattice.streaming.sinks import batch_no


def update_alerts(store: Store, key: str, alerts_df: DataFrame) -> None:
    """Upsert alerts. Rows where ``stands`` is true are active, and the rest are retracted."""
    _alerts_table(store, key).upsert(alerts_df.withColumn("batch_no", batch_no(store)))


def read_active_alerts(store: Store, key: str) -> DataFrame:
    return _alerts_table(store, key).read().filter("stands").drop("stands", "batch_no")


def _alerts_table(store: Store, key: str) -> KeyedTable:
    return KeyedTable(store, "alerts", key, version=("batch_no",))
