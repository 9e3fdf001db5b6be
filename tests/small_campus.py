"""A synthetic warehouse and two source snapshots, small enough to compute every expected result by hand.

* User 1 is always enrolled in course 10. Two rows tie in the last load, and the latest access is exactly 14 days old.
* User 2 unenrols and re-enrols, and has a last access one second short of 14 days old.
* User 3 becomes a teacher one second after the roster's as-of timestamp; user 4 has both roles at once.
* Users 8 and 9, courses 77 and 99 and role 4 are referenced but do not exist. Course 30 has no students.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from tests.support import march

FIRST = march(1)
SECOND = march(2)
NINTH = march(9, 3 * 3600)
LAST = march(16)
OLDER, NEWER = march(17), march(18)
EARLY_VISIT = datetime(2025, 3, 1)
VISIT = datetime(2025, 3, 2)
LATER_VISIT = datetime(2025, 3, 2, 0, 0, 1)

USERS = [
    (1, "João", "Silva", "a@example.org", "Recife"),
    (2, "JOAO", "SILVA", " A@example.org ", "Natal"),
    (3, "joão", "silva ", "", "natal"),
    (4, "Ana", "Lima", "", ""),
    (5, "Ana", "Lima", "", ""),
]
ENROLMENTS = [
    (1, 1, 10, 5, EARLY_VISIT, FIRST),
    (2, 1, 10, 5, VISIT, SECOND),
    (3, 1, 10, 5, None, NINTH),
    (4, 1, 10, 5, EARLY_VISIT, LAST),
    (5, 1, 10, 5, None, LAST),
    (6, 2, 10, 5, None, FIRST),
    (7, 2, 10, 5, LATER_VISIT, LAST),
    (8, 3, 10, 5, None, FIRST),
    (9, 3, 10, 3, None, march(9, 3 * 3600 + 1)),
    (10, 4, 10, 5, None, SECOND),
    (11, 4, 10, 3, None, SECOND),
    (12, 9, 20, 5, None, SECOND),
    (13, 5, 99, 4, None, FIRST),
    (14, 1, 20, 5, None, LAST),
    (15, 5, 10, 5, None, LAST),
    (16, 3, 20, 3, None, LAST),
]
GRADES = [
    (1, 1, 10, 50, FIRST),
    (2, 1, 10, 90, SECOND),
    (3, 1, 10, 100, SECOND),
    (4, 2, 10, 80, SECOND),
    (5, 2, 10, 20, FIRST),
    (6, 4, 10, 10, FIRST),
    (7, 5, 10, 10, LAST),
    (8, 4, 20, -1, SECOND),
    (9, 8, 77, Decimal("100.01"), FIRST),
    (10, 8, 77, Decimal("100.01"), SECOND),
    (11, 9, 20, 60, SECOND),
]


def _add_snapshot_timestamps(
    older_rows: list[tuple], newer_rows: list[tuple]
) -> list[tuple]:
    return [(*row, OLDER) for row in older_rows] + [(*row, NEWER) for row in newer_rows]


TABLES = {
    "users": USERS,
    "courses": [
        (10, "Cálculo", "C", 1, 1, None, datetime(1970, 1, 1), None, FIRST),
        (20, "Física", "F", 1, 0, None, None, None, FIRST),
        (30, "Ética", "E", None, 1, None, None, None, FIRST),
    ],
    "enrolment_history": ENROLMENTS,
    "grade_history": GRADES,
    "src_users": _add_snapshot_timestamps(
        [(*USERS[0], 0, 0), (*USERS[0], 0, 0), (*USERS[1], 0, 0), (*USERS[4], 0, 0)],
        [
            (1, "Joao", "Silva", "a@example.org", None, 0, 0),
            (*USERS[1], 1, 0),
            (*USERS[2], None, 0),
            (*USERS[3], 0, 0),
            (6, "Rui", "Costa", "", "", 0, 0),
        ],
    ),
    "src_courses": _add_snapshot_timestamps(
        [(10, "Cálculo", "C", 1, 1, 0, 0, None), (20, "Física", "F", 1, 0, 0, 0, None)],
        [(10, "cálculo", "C", 1, 1, 0, 0, ""), (20, "Física", "F", 1, 0, 0, 0, None)],
    ),
    "src_contexts": _add_snapshot_timestamps(
        [(100, 10, 50)], [(100, 10, 50), (101, 10, 70), (200, 20, 70), (201, 20, None)]
    ),
    "src_role_assignments": _add_snapshot_timestamps(
        [(1, 100, 5), (5, 100, 5), (None, 100, 5)],
        [(1, 100, 5), (1, 101, 5), (1, 200, 5), (1, 201, 5), (4, 100, 3), (7, 100, 5)],
    ),
    "src_last_access": _add_snapshot_timestamps([], [(1, 10, 100), (1, 10, 200)]),
    "src_grade_items": _add_snapshot_timestamps(
        [], [(1, 10, "course"), (2, 10, "Course")]
    ),
    "src_grades": _add_snapshot_timestamps(
        [],
        [
            *[
                (1, 1, Decimal("99.995")),
                (1, 1, 5),
                (1, 2, 1200),
                (1, 4, None),
                (1, 6, Decimal("0.005")),
            ],
            *[(2, 4, 10), (3, 1, 1)],
        ],
    ),
    "report_requests": [
        (1, LAST, "autocomplete", "user", "ZÉ"),
        (2, LAST, "grades_by_user", None, "ze"),
        (3, LAST, "autocomplete", "course", "ana"),
        (4, LAST, "grades_by_user", None, "a_a"),
        (5, LAST, "grades", None, "nobody"),
        (6, LAST, "all_courses", None, "nothing"),
    ],
}
