"""Source and warehouse table definitions: columns, keys, constraints and defaults."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

MANAGER_ROLE_ID = 1
TEACHER_ROLE_ID = 3
STUDENT_ROLE_ID = 5
ROLE_NAMES = {
    MANAGER_ROLE_ID: "manager",
    TEACHER_ROLE_ID: "teacher",
    STUDENT_ROLE_ID: "student",
}

# The context level at which the instance id is a course id.
COURSE_CONTEXT_LEVEL = 50

# Key columns shared by both history tables, whose rows each describe one user in one course.
USER_COURSE_KEY = ("user_id", "course_id")


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema and constraints, enforced by ``operators.constraints`` rather than by Parquet.

    Attributes:
        name: The table name used in paths and databases.
        columns: The Spark SQL type of each column, in order.
        key: The primary key columns.
        required: The non-nullable columns.
        max_chars: Maximum lengths of string columns, in code points.
        max_bytes: Maximum lengths of string columns, in UTF-8 bytes.
        defaults: Default values for columns that a feed omits. Other columns default to null.
        stamp: The column that is set to the load timestamp.
        looked_up_by: Lookup columns that get a Bloom filter because files are not sorted by them.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    max_chars: Mapping[str, int] = field(default_factory=dict)
    max_bytes: Mapping[str, int] = field(default_factory=dict)
    defaults: Mapping[str, object] = field(default_factory=dict)
    stamp: str | None = None
    looked_up_by: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )


# Source tables. The platform exports a full snapshot every day, identified by ``snapshot_at``.

SRC_USERS = Table(
    "src_users",
    {
        "id": "bigint",
        "firstname": "string",
        "lastname": "string",
        "email": "string",
        "city": "string",
        "deleted": "int",
        "lastaccess": "bigint",
        "snapshot_at": "timestamp",
    },
)
SRC_COURSES = Table(
    "src_courses",
    {
        "id": "bigint",
        "fullname": "string",
        "shortname": "string",
        "category": "bigint",
        "visible": "int",
        "startdate": "bigint",
        "enddate": "bigint",
        "summary": "string",
        "snapshot_at": "timestamp",
    },
)
SRC_CONTEXTS = Table(
    "src_contexts",
    {
        "id": "bigint",
        "instanceid": "bigint",
        "contextlevel": "int",
        "snapshot_at": "timestamp",
    },
)
SRC_ROLE_ASSIGNMENTS = Table(
    "src_role_assignments",
    {
        "userid": "bigint",
        "contextid": "bigint",
        "roleid": "bigint",
        "snapshot_at": "timestamp",
    },
)
SRC_LAST_ACCESS = Table(
    "src_last_access",
    {
        "userid": "bigint",
        "courseid": "bigint",
        "timeaccess": "bigint",
        "snapshot_at": "timestamp",
    },
)
SRC_GRADE_ITEMS = Table(
    "src_grade_items",
    {
        "id": "bigint",
        "courseid": "bigint",
        "itemtype": "string",
        "snapshot_at": "timestamp",
    },
)
SRC_GRADES = Table(
    "src_grades",
    {
        "itemid": "bigint",
        "userid": "bigint",
        "finalgrade": "decimal(10,5)",
        "snapshot_at": "timestamp",
    },
)
SOURCE_TABLES = (
    SRC_USERS,
    SRC_COURSES,
    SRC_CONTEXTS,
    SRC_ROLE_ASSIGNMENTS,
    SRC_LAST_ACCESS,
    SRC_GRADE_ITEMS,
    SRC_GRADES,
)

# Warehouse tables: three current-state dimensions and two append-only history tables.

USERS = Table(
    "users",
    {
        "id": "bigint",
        "firstname": "string",
        "lastname": "string",
        "email": "string",
        "city": "string",
    },
    key=("id",),
    required=("id", "firstname", "lastname", "email", "city"),
    max_chars={"firstname": 255, "lastname": 255, "email": 255, "city": 255},
)
COURSES = Table(
    "courses",
    {
        "id": "bigint",
        "fullname": "string",
        "shortname": "string",
        "category": "int",
        "visible": "tinyint",
        "startdate": "timestamp_ntz",
        "enddate": "timestamp_ntz",
        "summary": "string",
        "timecreated": "timestamp",
    },
    key=("id",),
    required=("id", "fullname", "shortname", "timecreated"),
    max_chars={"fullname": 255, "shortname": 100},
    max_bytes={"summary": 65535},
    defaults={"visible": 1},
    stamp="timecreated",
)
ROLES = Table(
    "roles",
    {
        "id": "int",
        "name": "string",
        "shortname": "string",
        "description": "string",
        "sortorder": "bigint",
        "archetype": "string",
    },
    key=("id",),
    required=("id", "name", "shortname", "description", "sortorder", "archetype"),
    max_chars={"name": 255, "shortname": 100, "archetype": 30},
    defaults={"name": "", "shortname": "", "sortorder": 0, "archetype": ""},
)
ENROLMENT_HISTORY = Table(
    "enrolment_history",
    {
        "id": "bigint",
        "user_id": "bigint",
        "course_id": "bigint",
        "role_id": "int",
        "last_access": "timestamp_ntz",
        "updated_at": "timestamp",
    },
    key=("id",),
    required=("id", "user_id", "course_id", "role_id", "updated_at"),
    stamp="updated_at",
    looked_up_by=("user_id",),
)
GRADE_HISTORY = Table(
    "grade_history",
    {
        "id": "bigint",
        "user_id": "bigint",
        "course_id": "bigint",
        "grade": "decimal(5,2)",
        "updated_at": "timestamp",
    },
    key=("id",),
    required=("id", "user_id", "course_id", "grade", "updated_at"),
    stamp="updated_at",
    looked_up_by=("user_id",),
)
LOADED_TABLES = (USERS, COURSES, ENROLMENT_HISTORY, GRADE_HISTORY)
WAREHOUSE_TABLES = (USERS, COURSES, ROLES, ENROLMENT_HISTORY, GRADE_HISTORY)

# Optional tables that materialize each history table's latest rows per user and course, so that
# current-state queries do not have to scan the full history.
LATEST_ROW_TABLES = {
    ENROLMENT_HISTORY: replace(ENROLMENT_HISTORY, name="latest_enrolments"),
    GRADE_HISTORY: replace(GRADE_HISTORY, name="latest_grades"),
}

REPORT_REQUESTS = Table(
    "report_requests",
    {
        "request_id": "bigint",
        "requested_at": "timestamp",
        "action_name": "string",
        "search_type": "string",
        "term": "string",
    },
    key=("request_id",),
    required=("request_id", "requested_at"),
)
