"""The warehouse tables: users, courses, roles, enrolment history and grade history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.schemas import (
    COURSES,
    ENROLMENT_HISTORY,
    GRADE_HISTORY,
    LATEST_ROW_TABLES,
    LOADED_TABLES,
    ROLE_NAMES,
    ROLES,
    USERS,
    Table,
)
from rollbook.sources.filesystem import exists
from rollbook.sources.parquet import get_table_file_name, create_local_df
from rollbook.sources.scratch import new_scratch_path
from rollbook.sources.store import TableStore


def seed_roles(spark: SparkSession) -> DataFrame:
    """Build the seed data for the three static roles."""
    rows = [
        (role_id, "", name, "", role_id, name) for role_id, name in ROLE_NAMES.items()
    ]
    return create_local_df(spark, rows, ROLES.ddl)


class Warehouse(TableStore):
    """A table store for the warehouse tables.

    A location with no committed version is read as an export: a directory that contains
    ``wh_users.parquet``, ``wh_courses.parquet`` and so on.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        if not self.version:
            self.folders = {
                table.name: [f"{self.location}/{get_table_file_name(table)}"]
                for table in LOADED_TABLES
            }

    @classmethod
    def for_update(
        cls, spark: SparkSession, data_dir: str, location: str | None
    ) -> Warehouse:
        """Open a warehouse for writing.

        A new location starts as a shallow clone of the warehouse in ``data_dir``, whose files it keeps
        reading in place. Without a location, changes go to a new path in the shared scratch directory,
        which makes the job a dry run.
        """
        warehouse = cls(spark, location or new_scratch_path(spark, "warehouse"))
        if not warehouse.version and not exists(
            spark, f"{warehouse.location}/{get_table_file_name(USERS)}"
        ):
            base = cls(spark, data_dir)
            warehouse.folders = {
                name: list(map(base.path_of, folders))
                for name, folders in base.folders.items()
            }
            warehouse.progress = base.progress
        return warehouse

    @classmethod
    def afresh(cls, spark: SparkSession, location: str | None) -> Warehouse:
        """Create a warehouse that contains only the roles. Committing it replaces the location's existing tables."""
        warehouse = cls(spark, location or new_scratch_path(spark, "warehouse"))
        warehouse.folders = {table.name: [] for table in LOADED_TABLES}
        warehouse.progress = {}
        warehouse.replace(ROLES, seed_roles(spark))
        return warehouse

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite a table and invalidate the latest-row table derived from it, if any."""
        super().replace(table, df)
        if table in LATEST_ROW_TABLES:
            self.folders.pop(LATEST_ROW_TABLES[table].name, None)

    def keep_latest_rows(self, history_table: Table, latest_df: DataFrame) -> None:
        """Materialize a history table's latest rows and record how many of its directories they cover."""
        self.replace(LATEST_ROW_TABLES[history_table], latest_df)
        self.progress[f"{history_table.name}.condensed_folders"] = len(
            self.folders[history_table.name]
        )

    def uncondensed_folders(self, history_table: Table) -> list[str]:
        """List the directories appended to a history table since its latest rows were materialized."""
        condensed_count = (
            self.progress[f"{history_table.name}.condensed_folders"]
            if self.has(LATEST_ROW_TABLES[history_table])
            else 0
        )
        return self.folders[history_table.name][condensed_count:]

    def recent(self, history_table: Table) -> DataFrame:
        """Read the materialized latest rows plus later appends, which include the latest rows per user and course."""
        latest_folders = self.folders.get(LATEST_ROW_TABLES[history_table].name, [])
        return self._read(
            history_table, [*latest_folders, *self.uncondensed_folders(history_table)]
        )

    @property
    def users(self) -> DataFrame:
        """All users ever loaded."""
        return self.read(USERS)

    @property
    def courses(self) -> DataFrame:
        """All courses ever loaded."""
        return self.read(COURSES)

    @property
    def roles(self) -> DataFrame:
        """The roles table, or its seed data if absent. Exports omit the table because roles are static."""
        return self.read(ROLES) if self.has(ROLES) else seed_roles(self.spark)

    @property
    def enrolment_history(self) -> DataFrame:
        """Each user's roles in each course, appended on every load."""
        return self.read(ENROLMENT_HISTORY)

    @property
    def grade_history(self) -> DataFrame:
        """Each user's total grade in each course, appended on every load."""
        return self.read(GRADE_HISTORY)

    @property
    def recent_enrolments(self) -> DataFrame:
        """A subset of the enrolment history that is sufficient to compute the current state."""
        return self.recent(ENROLMENT_HISTORY)

    @property
    def recent_grades(self) -> DataFrame:
        """A subset of the grade history that is sufficient to compute the current state."""
        return self.recent(GRADE_HISTORY)
