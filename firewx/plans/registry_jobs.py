"""The station registry as tables that exports are merged into.

An export may hold every version of every station or only what is new: versions that it
does not mention stay.  Merging the same export again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firewx.operators import registry
from firewx.plans import tables
from firewx.session import new_work_dir
from firewx.sources.merged_table import MergedTable


def station_registry_current(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """The current version of every station, after the exports in ``base`` are merged into the table in ``folder``.

    The table has one row per ``station_id``.  Without a ``folder`` a new table is made.
    """
    table = MergedTable(folder or new_work_dir(spark, "stations"), registry.current)
    table.merge_in(tables.stations(spark, base))
    return registry.current(tables.stations(spark, base)) if (now := table.read(spark)) is None else now


def station_registry_history(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Every version of every station with its validity interval, after merging the exports in ``base``.

    The table in ``folder`` has one row per ``station_id`` and start of validity.  Ends and current flags follow
    from the next version, so they are worked out when the table is read, and a version that
    arrives late moves them by itself.
    """
    table = MergedTable(folder or new_work_dir(spark, "station-versions"), registry.versions)
    table.merge_in(tables.stations(spark, base))
    return registry.history(tables.stations(spark, base) if (now := table.read(spark)) is None else now)
