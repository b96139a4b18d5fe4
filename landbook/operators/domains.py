"""Code lists and measurement units.

A code-list table (``t_id``, ``ilicode``, ``dispname``) maps a code to its
display name.  Depending on how a table stores its codes, a value matches the
code list by id (``t_id``) or by code text (``ilicode``); an unknown code
decodes to null.  Code lists are small and bounded by the model, not by the
data.

Column metadata (``t_ili2db_column_prop``: tablename, columnname, setting)
gives the measurement unit of a column.  A report appends it to the label
of the column's field as `` [unit]``; a column without a unit keeps its bare
label.  When several settings exist the smallest is taken, so the label does
not depend on row order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


#: A longer list is joined instead of looked up in place.
LONGEST_LIST = 500


def decode_domains(df: DataFrame, lists: Mapping[str, DataFrame], match: str = "t_id",
                   keep_codes: Mapping[str, str] | None = None) -> DataFrame:
    """``df`` with each column of ``lists`` replaced by the display name of its code.

    ``match`` is the code-list column the stored value is compared with
    (``t_id`` or ``ilicode``).  ``keep_codes`` maps a column to a new one that
    keeps the code text (``ilicode``), for tests such as "is this a legal
    entity".  A code listed twice takes its smallest display name, so rows
    never repeat.

    All lists are read in one job, and codes are looked up in the expression
    itself: no shuffle, and no task gets all rows of a common code.
    """
    keep = dict(keep_codes or {})
    named = {column: domain.where(F.col(match).isNotNull()).groupBy(F.col(match).alias("code")).agg(
        F.min("dispname").alias("name"), F.min("ilicode").alias("ilicode")) for column, domain in lists.items()}
    found: dict[str, list[Row]] = {column: [] for column in lists}
    for row in reduce(DataFrame.unionByName, [
            names.limit(LONGEST_LIST + 1).select(F.lit(column).alias("column"), F.col("code").cast("string"), "name", "ilicode")
            for column, names in named.items()]).collect():
        found[row["column"]].append(row)
    for column, rows in found.items():
        if len(rows) > LONGEST_LIST:
            names = named[column].select(F.col("code").alias("__code"), F.col("name").alias("__name"),
                                         F.col("ilicode").alias("__ili"))
            df = df.join(names, df[column] == names["__code"], "left")
            name, code = F.col("__name"), F.col("__ili")
        else:
            name, code = (_lookup(column, df.schema[column].dataType, [(r["code"], r[of]) for r in rows])
                          for of in ("name", "ilicode"))
        if column in keep:
            df = df.withColumn(keep[column], code)
        df = df.withColumn(column, name).drop("__code", "__name", "__ili")
    return df


def _lookup(column: str, kind: DataType, pairs: list[tuple[str, str | None]]) -> Column:
    """The text that belongs to the column's value, null for an unknown one."""
    if not pairs:
        return F.lit(None).cast("string")
    entries = [F.lit(value).cast(to) for pair in pairs for value, to in zip(pair, (kind, "string"))]
    return F.try_element_at(F.create_map(*entries), F.col(column))


def decode_domain(df: DataFrame, column: str, domain: DataFrame, match: str = "t_id",
                  keep_code: str | None = None) -> DataFrame:
    """``decode_domains`` for one column."""
    return decode_domains(df, {column: domain}, match, {} if keep_code is None else {column: keep_code})


def column_units(props: DataFrame) -> DataFrame:
    """(tablename, columnname, unit, suffix): each column's unit and its
    label suffix `` [unit]``, from the column metadata table."""
    return (props.where(F.col("setting").isNotNull())
            .groupBy("tablename", "columnname")
            .agg(F.min("setting").alias("unit"))
            .select("tablename", "columnname", "unit",
                    F.concat(F.lit(" ["), F.col("unit"), F.lit("]")).alias("suffix")))


def unit_labelled_measures(df: DataFrame, table: str, id_col: str,
                           measures: Sequence[tuple[str, str]],
                           units: DataFrame) -> DataFrame:
    """(id, column, label, value): the measures of each row, one row per
    measure, each labelled with its column's unit when it has one.

    ``measures`` is a list of (label, column) of ``table``; values are cast
    to text so that measures of different types share one column.  The unit
    lookup is one row per measured column, joined by column name.
    """
    stacked = df.select(F.col(id_col).alias("id"), F.explode(F.array(*[
        F.struct(F.lit(column).alias("column"), F.lit(label).alias("label"),
                 F.col(column).cast("string").alias("value"))
        for label, column in measures])).alias("m")).select("id", "m.*")
    suffixes = (column_units(units).where(F.col("tablename") == table)
                .select(F.col("columnname").alias("column"), "suffix"))
    return (stacked.join(suffixes, "column", "left")
            .select("id", "column",
                    F.concat_ws("", F.col("label"), F.col("suffix")).alias("label"), "value"))
