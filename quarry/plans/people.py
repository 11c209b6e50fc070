"""People jobs over ``people`` and ``user_accounts``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import people
from quarry.sources import read_json, read_table


def read_people_export(spark: SparkSession, path: str) -> DataFrame:
    """People from a JSON Lines export, with inferred types (columns come out by name: age, id, name)."""
    return read_json(spark, path)


def people_age_between_sql(spark: SparkSession, data_dir: str, lo: int = 13, hi: int = 20) -> DataFrame:
    """Names and ages of people aged ``lo`` to ``hi``, queried in SQL."""
    return people.people_age_between(read_table(spark, data_dir, "people"), lo, hi)


def people_export_age_between_sql(spark: SparkSession, path: str, lo: int = 13,
                                  hi: int = 20) -> DataFrame:
    """:func:`people_age_between_sql` over a JSON Lines export of people."""
    return people.people_age_between(read_people_export(spark, path), lo, hi)


def people_accounts_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """People joined to their accounts on the shared id."""
    return people.people_accounts(read_table(spark, data_dir, "people"),
                                  read_table(spark, data_dir, "user_accounts"))


def people_export_accounts_join(spark: SparkSession, people_path: str, accounts: DataFrame) -> DataFrame:
    """People from a JSON Lines export joined to an accounts table (from any source) on id."""
    return people.people_accounts(read_people_export(spark, people_path), accounts)


PEOPLE_AGE_BETWEEN_SQL = "SELECT name, age FROM people WHERE age BETWEEN 13 AND 20"

PEOPLE_ACCOUNTS_JOIN_SQL = """
SELECT p.id, p.name, p.age, a.user_name, a.city
FROM people p JOIN user_accounts a ON p.id = a.id
"""
