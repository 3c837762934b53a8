"""Full, incremental and file delivery load pipelines.

Each runs four audited steps under one batch id and stops at the first failure.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from tillhouse.layout import GOLD_AMOUNT_COLUMNS, RAW_TABLES, SOURCES
from tillhouse.plans.dimensions import load_dimensions, merge_dimensions
from tillhouse.plans.extract import extract_incremental, extract_exports
from tillhouse.plans.facts import ORDERS_WITHOUT_ID, append_facts, load_facts
from tillhouse.plans.gold import aggregate_to_gold, refresh_gold
from tillhouse.plans.intake import extract_new_deliveries
from tillhouse.plans.run import LoadRun
from tillhouse.session import run_concurrently
from tillhouse.sources.feeds import Feeds
from tillhouse.sources.landing import Rename
from tillhouse.sources.upkeep import tidy
from tillhouse.sources.warehouse import Warehouse


def run_full_load(
    warehouse: Warehouse,
    source_folder: str,
    *,
    coerce: bool = False,
    require_all: bool = False,
    standard_names: bool = False,
    time_format: str | None = None,
) -> LoadRun:
    """Rebuild all thirteen tables from the five CSV exports in ``source_folder``.

    A missing file leaves its raw table unchanged, or fails the load with ``require_all``. With
    ``coerce``, unparseable numbers become null instead of failing the load. ``standard_names``
    normalizes whitespace and case in customer names. ``time_format`` is for non-ISO order dates.
    """
    run = LoadRun(warehouse)
    extract_exports(run, source_folder, coerce, require_all)
    load_dimensions(run, standard_names=standard_names)
    load_facts(run, time_format=time_format)
    aggregate_to_gold(run)
    return run


def run_incremental_load(
    warehouse: Warehouse, feeds: Feeds, until: datetime | None = None
) -> LoadRun:
    """Load rows that arrived in ``feeds`` since the last run. The first run loads all history."""
    run = LoadRun(warehouse)
    extract_incremental(run, feeds, until)
    return _run_downstream_steps(run)


def run_delivery_load(
    warehouse: Warehouse, landing_folder: str, renames: Sequence[Rename] = ()
) -> LoadRun:
    """Validate and load newly delivered CSV files. With ``renames``, also retry rejected files."""
    run = LoadRun(warehouse)
    extract_new_deliveries(run, landing_folder, renames)
    return _run_downstream_steps(run)


def _run_downstream_steps(run: LoadRun) -> LoadRun:
    """Run the dimension, fact and gold steps, followed by table maintenance.

    Each step resumes from its own watermark, so it also completes work left by a failed run.
    """
    merge_dimensions(run)
    append_facts(run)
    refresh_gold(run)

    warehouse = run.warehouse
    tables = [
        *(warehouse.raw[name] for name in RAW_TABLES),
        *(warehouse.curated[source.curated] for source in SOURCES),
        *(warehouse.gold[name] for name in GOLD_AMOUNT_COLUMNS),
        warehouse.quarantine[ORDERS_WITHOUT_ID],
    ]
    run_concurrently(warehouse.spark, (partial(tidy, table) for table in tables))
    return run
