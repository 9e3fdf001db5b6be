"""Course and user aggregates over deduplicated history tables.

A *current student* of a course is a user whose latest enrolment rows for it include a student row.
A *current grade* is the most recently stored grade for a user and course.
"""
