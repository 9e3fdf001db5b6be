"""Generate small random tables with edge cases: ties, duplicates, nulls and boundary values.

All names and addresses are synthetic, and much of the text is deliberately dirty.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from random import Random

from tests.support import march

USER_IDS = [0, -7, *range(1, 12), 2**40]
COURSE_IDS = [*range(100, 107), 2**41]
SNAPSHOTS = [march(15, 3600), march(16, 0.25), march(17, 86399), march(18)]
# Covers UTC day boundaries, gaps of exactly and just over one hour, and the hour skipped by DST in New York.
TIMESTAMPS = [
    march(1),
    march(1, 1),
    march(1, 86399.999999),
    march(2),
    march(5, 100),
    march(5, 3700),
    march(5, 7300.000001),
    march(9, 9000),
    march(9, 10800),
    march(9, 10801),
    march(14),
]

FIRST_NAMES = [
    "Zoélia",
    "ZOELIA",
    " Zoélia",
    "Ana",
    "İda",
    "Οδος",
    "ΟΔΟΣ",
    "Łucja",
    "Zoe\u0301lia",
    "",
    "🌱" * 255,
]
LAST_NAMES = ["Valdorão", "VALDORAO", "Valdorão ", "d'Ávila", "a\nb", ""]
EMAILS = [
    "a@mail.test",
    " A@MAIL.TEST",
    "b@mail.test",
    "c@mail.test",
    "d@mail.test",
    "",
    " ",
]
CITIES = ["Belém", "BELEM", "Natal", ""]
COURSE_NAMES = [
    "Integração à Vida Acadêmica",
    "INTEGRACAO 100%",
    'Ética "A\\B"',
    "integra\nao_2",
    "Óptica 📚",
    "",
]
TERMS = [
    None,
    "",
    "%",
    "_",
    "\\",
    "100\\",
    "100\\%",
    "\\_2",
    "A\\\\B",
    "z%ão",
    "a_b",
    "🌱_",
]
TERMS += ["οδοσ", "ida", "lucja", "("]
ACTIONS = [
    "autocomplete",
    "grades_by_user",
    "users_by_course",
    "all_students_by_course",
    "all_grades_by_course",
]

SOURCE_GRADES = [
    "85.555",
    "85.554",
    "-2.505",
    "100",
    "0",
    "70",
    "999.99499",
    "999.995",
    "-999.995",
    "99999.99999",
]
STORED_GRADES = [
    "100",
    "100.01",
    "90",
    "89.99",
    "80",
    "80",
    "70.01",
    "9.99",
    "0",
    "-0.01",
    "999.99",
]
ACCESS_TIMES = [
    0,
    1,
    -5,
    2**31 - 1,
    2**31,
    *(1741000000 + offset for offset in (0, 1800, 3600, 5401, 90000)),
]
COURSE_EPOCHS = [
    0,
    None,
    -10800,
    1741487400,
    1541300400,
    2**31,
    -30610224000,
    253402300799,
]
LOCAL_DATETIMES = [
    None,
    datetime(1970, 1, 1),
    datetime(2025, 2, 28),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 11, 2, 1),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for all input tables, keyed by table name."""
    rng = Random(seed)
    tables = _generate_warehouse_rows(rng)
    for snapshot in SNAPSHOTS:
        for table_name, rows in _generate_source_rows(rng).items():
            if snapshot != SNAPSHOTS[1] or table_name not in (
                "src_role_assignments",
                "src_last_access",
            ):
                rows_with_duplicates = rows + rng.sample(rows, len(rows) // 5)
                tables.setdefault(table_name, []).extend(
                    (*row, snapshot) for row in rows_with_duplicates
                )
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _generate_source_rows(rng: Random) -> dict[str, list[tuple]]:
    def choose(common_values: list, *rare_values: object) -> object:
        return rng.choice(
            [None, *rare_values] if rng.random() < 0.05 else common_values
        )

    def sample_all_but_two(ids: list[int]) -> list[int]:
        return rng.sample(ids, len(ids) - 2)

    context_and_item_ids = list(range(1, 17))
    return {
        "src_users": [
            (
                user_id,
                choose(FIRST_NAMES, "x" * 256),
                choose(LAST_NAMES),
                choose(EMAILS),
                choose(CITIES),
                choose([0, 0, 0, 1]),
                9,
            )
            for user_id in sample_all_but_two(USER_IDS)
        ],
        "src_courses": [
            (
                course_id,
                choose(COURSE_NAMES, "é" * 256),
                choose(["c", "C "], "s" * 101),
                choose([1, 2**31 - 1], 2**31),
                choose([0, 1, 127], 128),
                choose(COURSE_EPOCHS, -30610224001),
                choose(COURSE_EPOCHS, 253402300800),
                choose(["", "é" * 32767 + "x"], "é" * 32768),
            )
            for course_id in sample_all_but_two(COURSE_IDS)
        ],
        "src_contexts": [
            (
                context_id,
                choose([COURSE_IDS[context_id % 8]], 999),
                choose([50, 50, 70]),
            )
            for context_id in sample_all_but_two(context_and_item_ids)
        ],
        "src_role_assignments": [
            (
                choose(USER_IDS, 99),
                choose(context_and_item_ids),
                choose([5, 5, 3], 1, 2**33),
            )
            for _ in range(60)
        ],
        "src_last_access": [
            (choose(USER_IDS), choose(COURSE_IDS), choose(ACCESS_TIMES))
            for _ in range(80)
        ],
        "src_grade_items": [
            (
                item_id,
                choose([COURSE_IDS[item_id % 8]], 999),
                choose(["course", "course", "mod"], "Course"),
            )
            for item_id in sample_all_but_two(context_and_item_ids)
        ],
        "src_grades": [
            (
                choose(context_and_item_ids),
                choose(USER_IDS, 99),
                choose(list(map(Decimal, SOURCE_GRADES))),
            )
            for _ in range(70)
        ],
    }


def _generate_warehouse_rows(rng: Random) -> dict[str, list[tuple]]:
    choose = rng.choice

    def sample_ids(count: int) -> list[int]:
        return rng.sample(range(2**32 - 1000, 2**32 + 1000), count)

    return {
        "users": [
            (
                user_id,
                choose(FIRST_NAMES),
                choose(LAST_NAMES),
                choose(EMAILS),
                choose(CITIES),
            )
            for user_id in USER_IDS[3:]
        ],
        "courses": [
            (
                course_id,
                name,
                "c",
                choose([None, 1]),
                choose([None, 1, 1]),
                choose(LOCAL_DATETIMES),
                choose(LOCAL_DATETIMES),
                None,
                march(1),
            )
            for course_id, name in zip(COURSE_IDS[2:], COURSE_NAMES, strict=True)
        ],
        "enrolment_history": [
            (
                row_id,
                choose(USER_IDS[1:-2]),
                choose(COURSE_IDS[1:-1]),
                choose([5, 5, 5, 3, 10]),
                choose(LOCAL_DATETIMES),
                choose(TIMESTAMPS),
            )
            for row_id in sample_ids(250)
        ],
        "grade_history": [
            (
                row_id,
                choose(USER_IDS),
                choose(COURSE_IDS),
                Decimal(choose(STORED_GRADES)),
                choose(TIMESTAMPS),
            )
            for row_id in sample_ids(600)
        ],
        "report_requests": [
            (
                row_id,
                march(14),
                choose([*ACTIONS * 4, "all_courses", "All_Courses", None]),
                entity_type,
                choose(TERMS),
            )
            for row_id, entity_type in enumerate(
                ["user", "course"] * 50 + ["User", None] * 10
            )
        ],
    }
