"""People and their accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Named people between two ages, both ends included; :lo and :hi are bound parameters.
AGE_BETWEEN_SPARK_SQL = "SELECT name, age FROM {people} WHERE age BETWEEN :lo AND :hi"


def people_age_between(people: DataFrame, lo: int, hi: int) -> DataFrame:
    """(name, age) of every row with lo <= age <= hi, queried in SQL; null ages never match."""
    return people.sparkSession.sql(AGE_BETWEEN_SPARK_SQL, args={"lo": int(lo), "hi": int(hi)}, people=people)


def people_accounts(people: DataFrame, accounts: DataFrame) -> DataFrame:
    """Inner join on id: one row per (person row, account) pair; id appears once."""
    return (people.select("id", "name", "age")
            .join(accounts.select("id", "user_name", "city"), "id", "inner")
            .select("id", "name", "age", "user_name", "city"))
