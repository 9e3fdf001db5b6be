"""Rollbook: a Spark warehouse for the users, courses, enrolments and grades of a learning platform."""

__version__ = "0.1.0"
