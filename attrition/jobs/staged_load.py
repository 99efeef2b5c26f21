"""Load nine staging tables from the warehouse, auditing and exporting each one."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import date, timedelta
from functools import partial
from typing import TypeVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array_position, col, lit

from attrition.columns import LOG_DATE_COL
from attrition.functions.dates import Period
from attrition.operators import rollups
from attrition.operators.audit import audit_table, audit_tables
from attrition.operators.cohort import (
    INACTIVITY_DAYS,
    CohortRules,
    build_sample,
    restrict_to_players,
)
from attrition.operators.dataset import build_dataset
from attrition.operators.profiles import build_profiles
from attrition.operators.records import union_with_source_name
from attrition.runtime import materialize, run_concurrently
from attrition.sources.delimited import read_export, write_delimited
from attrition.sources.filesystem import exists, write_marker_file
from attrition.sources.staging import StagingTable
from attrition.sources.tables import Warehouse

logger = logging.getLogger(__name__)

Result = TypeVar("Result")

# Listed in load order. The sample comes first because all other tables are filtered to its players.
STAGING_SCHEMAS = {
    "sample": "user_id STRING, is_churned INT, login_last_dt DATE, level INT, donate_total DOUBLE",
    "profiles": """
        user_id STRING, age INT, gender STRING, reg_country_name STRING, days_between_reg_fl INT,
        days_between_fl_df INT, has_return_date INT, has_phone_number INT""",
    "payments": "log_dt DATE, user_id STRING, pay_amt DOUBLE, trans_amt BIGINT",
    "reports": "log_dt DATE, user_id STRING, reports_amt BIGINT",
    "abusers": "log_dt DATE, user_id STRING, sess_with_abusers_amt BIGINT",
    "logins": "log_dt DATE, user_id STRING, disconnect_amt BIGINT, session_amt BIGINT",
    "pings": "log_dt DATE, user_id STRING, avg_min_ping DOUBLE",
    "sessions": "log_dt DATE, user_id STRING, kd DOUBLE, win_rate DOUBLE, leavings_rate DOUBLE, session_player DOUBLE",
    "shop": "log_dt DATE, user_id STRING, silver_spent DOUBLE, gold_spent BIGINT",
}
TABLES = tuple(STAGING_SCHEMAS)

_EVENT_ROLLUPS = {
    "reports": rollups.REPORT_ROLLUP,
    "logins": rollups.LOGIN_ROLLUP,
    "pings": rollups.PING_ROLLUP,
    "sessions": rollups.SESSION_ROLLUP,
    "shop": rollups.PURCHASE_ROLLUP,
}


@dataclass(frozen=True)
class LoadSettings:
    """The cohort rules, the date range of activity to load, and the reference date for computing ages."""

    cohort: CohortRules = CohortRules()
    data_window: Period = Period(date(2019, 1, 1), date(2019, 10, 1))
    as_of: date = date(2019, 12, 1)

    @classmethod
    def latest(
        cls, today: date, churn_days: int = 30, data_days: int = 365
    ) -> "LoadSettings":
        """Return settings for the latest windows that can be labelled, ending `INACTIVITY_DAYS` before today."""
        end = today - timedelta(days=INACTIVITY_DAYS)
        churn_window, data_window = (
            Period(end - timedelta(days=days), end) for days in (churn_days, data_days)
        )
        return cls(CohortRules(churn_window), data_window, today)


def extract_sample(
    warehouse: Warehouse, settings: LoadSettings = LoadSettings()
) -> DataFrame:
    """Extract the labelled player sample from the warehouse."""
    return build_sample(
        warehouse.accounts,
        warehouse.level_snapshots,
        warehouse.payment_log,
        settings.cohort,
    )


def extract_source(
    name: str,
    warehouse: Warehouse,
    sample: DataFrame,
    settings: LoadSettings = LoadSettings(),
) -> DataFrame:
    """Extract the `profiles`, `payments` or `abusers` table for the sampled players."""
    if name == "profiles":
        project = settings.cohort.project
        return build_profiles(
            sample,
            warehouse.accounts,
            warehouse.personal_data,
            settings.as_of,
            project=project,
        )
    if name == "payments":
        daily_df = rollups.aggregate_daily_payments(
            warehouse.payment_log, settings.cohort.billing_projects
        )
    else:
        daily_df = rollups.aggregate_daily_abuser_sessions(warehouse.game_events)
    return restrict_to_players(
        daily_df.filter(settings.data_window.contains(LOG_DATE_COL)), sample
    )


def extract_activity(
    warehouse: Warehouse, sample: DataFrame, settings: LoadSettings = LoadSettings()
) -> DataFrame:
    """Compute the five event rollups by `event_type` in one scan, filtering by date and player first."""
    events_df = warehouse.game_events.filter(settings.data_window.contains("event_ts"))
    facts_df = restrict_to_players(
        rollups.extract_event_facts(events_df, _EVENT_ROLLUPS.values()), sample
    )
    return rollups.aggregate_daily_activity_by_type(facts_df, _EVENT_ROLLUPS.values())


def extract_sources(
    warehouse: Warehouse, sample: DataFrame, settings: LoadSettings = LoadSettings()
) -> dict[str, DataFrame]:
    """Extract the sampled players' profiles and daily logs in the format `build_dataset` expects."""
    standalone_tables = [name for name in TABLES[1:] if name not in _EVENT_ROLLUPS]
    sources = {
        name: extract_source(name, warehouse, sample, settings)
        for name in standalone_tables
    }
    return sources | {
        "activity": extract_activity(warehouse, sample, settings).drop("event_type")
    }


def build_warehouse_dataset(
    warehouse: Warehouse, settings: LoadSettings = LoadSettings()
) -> DataFrame:
    """Build the wide dataset directly from the warehouse, without writing the nine staging tables."""
    sample = materialize(extract_sample(warehouse, settings))
    return build_dataset(sample, extract_sources(warehouse, sample, settings))


@dataclass(frozen=True)
class StagedLoad:
    """Writes staging tables to `<folder>/tables` and their text exports to `<folder>/exports`.

    Each step overwrites its table and export, so reruns, retries and restarts are idempotent.
    The five event rollups are computed together once per run, when the first of them is needed.
    """

    warehouse: Warehouse
    folder: str
    settings: LoadSettings = LoadSettings()
    export: bool = True
    partition_by_day: bool = False
    attempts: int = 100
    pause_seconds: float = 5.0
    _shared: dict[str, DataFrame] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def run(self, start_with: str = TABLES[0]) -> dict[str, Row]:
        """Load the tables from `start_with` onwards and return their audits. Earlier tables are left untouched."""
        if start_with not in TABLES:
            raise ValueError(
                f"Unknown table {start_with!r}; start with one of {', '.join(TABLES)}"
            )
        start_index = TABLES.index(start_with)
        missing_tables = [
            name for name in self.unfinished() if name in TABLES[:start_index]
        ]
        if missing_tables:
            raise FileNotFoundError(
                f"Cannot start with {start_with}; not yet loaded: {', '.join(missing_tables)}"
            )
        self._shared.clear()
        return {name: self._step(name) for name in TABLES[start_index:]}

    def unfinished(self) -> list[str]:
        """Return the tables whose load never ran or was interrupted. Restart from the first one."""
        return [name for name in TABLES if not exists(self._spark, self._marker(name))]

    def table(self, name: str) -> StagingTable:
        schema = STAGING_SCHEMAS[name]
        partition_by = (
            (LOG_DATE_COL,)
            if self.partition_by_day and schema.startswith(LOG_DATE_COL)
            else ()
        )
        return StagingTable(
            self._spark, f"{self.folder}/tables/{name}", schema, partition_by
        )

    def export_path(self, name: str) -> str:
        return f"{self.folder}/exports/{name}"

    def exported(self, name: str) -> DataFrame:
        return read_export(self._spark, self.export_path(name), STAGING_SCHEMAS[name])

    def fill(self, name: str) -> DataFrame:
        """Create or overwrite one table and read it back. Downstream tables read the stored sample."""
        if name == "sample":
            self._shared.clear()
            df = extract_sample(self.warehouse, self.settings)
        elif name in _EVENT_ROLLUPS:
            df = self._activity().filter(
                col("event_type") == _EVENT_ROLLUPS[name].event_type
            )
        else:
            df = extract_source(
                name, self.warehouse, self.table("sample").read(), self.settings
            )
        table = self.table(name)
        table.create()
        table.replace(df)
        return table.read()

    def report(self) -> DataFrame:
        """Report each stored table's step, row count, player count and, if exported, export row count."""
        step = array_position(lit(list(TABLES)), col("table_name")).cast("int")
        audits_df = audit_tables({name: self.table(name).read() for name in TABLES})
        audits_df = audits_df.select(
            "table_name", step.alias("step"), "row_count", "user_count"
        )
        if not self.export:
            return audits_df
        export_counts = {
            name: self.exported(name).selectExpr("count(*) AS exported_rows")
            for name in TABLES
        }
        return audits_df.join(
            union_with_source_name(export_counts, "table_name"), "table_name"
        )

    @property
    def _spark(self) -> SparkSession:
        return self.warehouse.accounts.sparkSession

    def _activity(self) -> DataFrame:
        if "activity" not in self._shared:
            activity_df = extract_activity(
                self.warehouse, self.table("sample").read(), self.settings
            )
            self._shared["activity"] = materialize(activity_df)
        return self._shared["activity"]

    def _marker(self, name: str) -> str:
        """Return the success marker path. It is inside the table's folder, so an overwrite removes it immediately."""
        return f"{self.table(name).path}/_LOADED"

    def _step(self, name: str) -> Row:
        loaded_df = self._retried(f"Loading {name}", lambda: self.fill(name))
        actions = [
            partial(self._retried, f"Auditing {name}", audit_table(loaded_df).first)
        ]
        if self.export:
            actions.append(
                partial(self._retried, f"Exporting {name}", lambda: self._export(name))
            )
        audit, *_ = run_concurrently(*actions)
        logger.info(
            "Loaded %s: %d rows of %d players", name, audit.row_count, audit.user_count
        )
        write_marker_file(self._spark, self._marker(name))
        return audit

    def _export(self, name: str) -> None:
        write_delimited(self.table(name).read(), self.export_path(name))

    def _retried(self, description: str, action: Callable[[], Result]) -> Result:
        """Run `action` with retries. Invalid queries and paths are not transient, so they fail immediately."""
        for attempt in range(1, self.attempts):
            try:
                return action()
            except (AnalysisException, FileExistsError):
                raise
            except Exception:
                logger.exception(
                    "%s failed in attempt %d of %d", description, attempt, self.attempts
                )
                time.sleep(self.pause_seconds)
        return action()
