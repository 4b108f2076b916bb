"""One spelling for every person and project that the tables write in several ways."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sprintlens.functions.frames import bounded_broadcast

# All characters with the Unicode property White_Space.
WHITE_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def plain_name(name: str) -> str:
    """`name` without accents, upper case and surplus white space; equal for all of its spellings."""
    letters = (c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c)[0] != "M")
    return WHITE_SPACE.sub(" ", "".join(letters).lower()).strip(" ")


@F.pandas_udf(StringType())
def _plain(names: pd.Series) -> pd.Series:
    return names.map(plain_name)


def spellings(subtasks: DataFrame, stories: DataFrame, owner_hours: DataFrame) -> DataFrame:
    """(kind, spelling, kept, uses) for every way to write a person ('owner') or a project.

    uses counts the subtasks of a person or the stories of a project. Of the spellings of one name,
    the most used is kept, on a tie the first in binary order. Missing names are no spelling. Only
    distinct spellings reach Python.
    """
    owned = subtasks.groupBy(F.col("owner").alias("spelling")).agg(F.count_distinct("subtask_id").alias("uses"))
    planned = owner_hours.select(F.col("owner").alias("spelling"), F.lit(0).cast("long").alias("uses"))
    owners = owned.union(planned).groupBy("spelling").agg(F.sum("uses").alias("uses"))
    projects = stories.groupBy(F.col("project").alias("spelling")).agg(F.count("*").alias("uses"))
    used = owners.select(F.lit("owner").alias("kind"), "*").union(projects.select(F.lit("project").alias("kind"), "*"))
    named = used.where("spelling is not null").withColumn("name", _plain("spelling"))
    best = named.groupBy("kind", "name").agg(F.min(F.struct(-F.col("uses"), "spelling")).alias("best"))
    return named.join(best, ["kind", "name"]).select("kind", "spelling", F.col("best.spelling").alias("kept"), "uses")


def respell(table: DataFrame, column: str, names: DataFrame, kind: str) -> DataFrame:
    """`table` with the kept spelling in `column`; missing names stay missing."""
    changed = names.where((F.col("kind") == kind) & (F.col("spelling") != F.col("kept")))
    changed = bounded_broadcast(changed.select(F.col("spelling").alias(column), F.col("kept").alias("_kept")))
    return table.join(changed, column, "left").withColumn(column, F.coalesce("_kept", column)).select(*table.columns)


def respell_hours(owner_hours: DataFrame, names: DataFrame) -> DataFrame:
    """One row for each person, with the hours per day of their most used spelling in the table."""
    known = names.where("kind = 'owner'").select(F.col("spelling").alias("owner"), "kept", "uses")
    first = F.min(F.struct(-F.col("uses"), "owner", "hours_per_day")).alias("first")
    return owner_hours.join(known, "owner", "left").groupBy(F.col("kept").alias("owner")).agg(first).select(
        "owner", "first.hours_per_day")
