"""Two small daily exports whose expected results are computed by hand. All users are fictional.

* João (1) has a duplicate enrolment in course 10, and a grade in course 20 without being enrolled in it.
* Maria (2) changes city, and her role changes from student to teacher. She also has a role in an
  activity whose instance ID collides with course 20.
* Ana (3) is deleted and Eva (5) has a null city, so neither is ever loaded.
* Rui (4) is both teacher and student on day 1, and is deleted on day 2.
* Course 20 changes only the case of its short name.
"""

from __future__ import annotations

from decimal import Decimal

from tests.support import march

JANUARY_1 = 1704067200
JANUARY_2 = 1704153600
JANUARY_3 = 1704240000


def make_export(day: int) -> dict[str, list[tuple]]:
    """Return the source rows for day 1 or any later day, keyed by table name."""
    is_first_day = day == 1
    tables = {
        "src_users": [
            (1, "João", "Silva", "u1@example.org", "Recife", 0, 999),
            (
                2,
                "Maria",
                "Souza",
                "u2@example.org",
                "Natal" if is_first_day else "Belém",
                0,
                999,
            ),
            (3, "Ana", "Lima", "u3@example.org", "Recife", 1, 999),
            (4, "Rui", "Costa", "u4@example.org", "", 0 if is_first_day else 1, 999),
            (5, "Eva", "Reis", "u5@example.org", None, 0, 999),
        ],
        "src_courses": [
            (10, "Cálculo I", "CALC1", 1, 1, JANUARY_1, 0, "intro"),
            (
                20,
                "Física 100%",
                "FIS" if is_first_day else "fis",
                1,
                0,
                None,
                None,
                None,
            ),
        ],
        "src_contexts": [(100, 10, 50), (200, 20, 50), (300, 20, 70), (400, 99, 50)],
        "src_role_assignments": [
            *[(1, 100, 5), (1, 100, 5), (1, 200, 1), (1, 400, 5)],
            *[
                (2, 100, 5 if is_first_day else 3),
                (2, 300, 5),
                (3, 100, 5),
                (5, 100, 5),
            ],
            *([(4, 100, 5), (4, 100, 3)] if is_first_day else []),
        ],
        "src_last_access": (
            [(1, 10, JANUARY_2)]
            if is_first_day
            else [(1, 10, JANUARY_1), (2, 20, JANUARY_3)]
        ),
        "src_grade_items": [(1, 10, "course"), (2, 10, "mod"), (3, 20, "course")],
        "src_grades": [
            (1, 1, Decimal("85.555" if is_first_day else "90")),
            (2, 1, Decimal(50)),
            (3, 1, Decimal(70)),
            (1, 2, None),
            (3, 2, Decimal("999.995")),
            (1, 3, Decimal(75)),
            (1, 4, Decimal(60)),
        ],
    }
    return {name: [(*row, march(day)) for row in rows] for name, rows in tables.items()}
