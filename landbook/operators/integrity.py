"""Checks of the model tables: references, and consistency before publication."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landbook.operators.cascade import KEY, ForeignKey, all_keys
from landbook.operators.selection import plot_parcel_links
from landbook.sources.cadastre import Cadastre

#: How far the shares of a group may add up beside one.
SHARE_ERROR = 0.001


def foreign_key_audit(tables: Mapping[str, DataFrame],
                      foreign_keys: Iterable[ForeignKey]) -> DataFrame:
    """(table, column, checked, dangling) per foreign-key column.

    ``checked`` counts the column's non-null values and ``dangling`` those
    naming no row of the referenced table.  References are first counted per
    distinct value, so a value that a third of the rows share (a hot parcel)
    reaches the existence join as one row; the join and the final sums are
    over distinct values only.  Every declared column appears, with zeros
    when it holds no value.
    """
    foreign_keys = list(foreign_keys)
    frames = []
    for child, column, parent in foreign_keys:
        frames.append(tables[child].where(F.col(column).isNotNull()).select(
            F.lit(child).alias("table"), F.lit(column).alias("column"),
            F.lit(parent).alias("parent_table"), F.col(column).cast("long").alias("value")))
    refs = frames[0]
    for f in frames[1:]:
        refs = refs.unionByName(f)
    per_value = refs.groupBy("table", "column", "parent_table", "value").agg(
        F.count(F.lit(1)).alias("n"))
    keys = all_keys({p: tables[p] for p in {fk[2] for fk in foreign_keys}}).select(
        F.col("table").alias("parent_table"), F.col("key").alias("value"),
        F.lit(True).alias("found"))
    checked = (per_value.join(keys, ["parent_table", "value"], "left")
               .groupBy("table", "column")
               .agg(F.sum("n").alias("checked"),
                    F.sum(F.when(F.col("found").isNull(), F.col("n")).otherwise(0)).alias("dangling")))
    spark = refs.sparkSession
    declared = spark.createDataFrame([(c, col) for c, col, _ in foreign_keys],
                                     "table string, column string")
    return (declared.join(checked, ["table", "column"], "left")
            .select("table", "column",
                    F.coalesce(F.col("checked"), F.lit(0)).cast("long").alias("checked"),
                    F.coalesce(F.col("dangling"), F.lit(0)).cast("long").alias("dangling")))


def quality_check(c: Cadastre) -> DataFrame:
    """(rule, id): every plot, parcel, record and group that breaks a rule.

    A row that breaks several rules appears under each.  Links count only if
    their plot and parcel exist, holders and members only if they do.
    """
    def ids(table: str, name: str = "id") -> DataFrame:
        return c[table].select(F.col(KEY).alias(name))

    plots, parcels, parties = ids("lc_terreno"), ids("lc_predio"), ids("lc_interesado", "party_id")
    groups = ids("lc_agrupacioninteresados", "group_id")
    links = (plot_parcel_links(c).join(ids("lc_terreno", "plot_id"), "plot_id", "left_semi")
             .join(ids("lc_predio", "parcel_id"), "parcel_id", "left_semi"))
    found = {
        "plot_without_parcel": plots.join(links.select(F.col("plot_id").alias("id")), "id", "left_anti"),
        "parcel_without_plot": parcels.join(links.select(F.col("parcel_id").alias("id")), "id", "left_anti"),
        "parcel_without_right": parcels.join(c["lc_derecho"].select(F.col("unidad").alias("id")), "id", "left_anti"),
    }
    for rule, table in (("right_without_holder", "lc_derecho"), ("restriction_without_holder", "lc_restriccion")):
        named = c[table].select(F.col(KEY).alias("id"), F.explode(F.array(
            F.struct(F.lit("party").alias("kind"), F.col("interesado_lc_interesado").alias("holder")),
            F.struct(F.lit("group").alias("kind"), F.col("interesado_lc_agrupacioninteresados").alias("holder")),
        )).alias("h")).select("id", "h.*").where("holder is not null")
        holders = parties.select(F.lit("party").alias("kind"), F.col("party_id").alias("holder")).unionByName(
            groups.select(F.lit("group").alias("kind"), F.col("group_id").alias("holder")))
        found[rule] = ids(table).join(named.join(holders, ["kind", "holder"], "left_semi"), "id", "left_anti")

    numbers = c["lc_predio"].select(F.col(KEY).alias("id"),
                                    F.regexp_replace("numero_predial", r"^\s+|\s+$", "").alias("number"))
    found["bad_parcel_number"] = numbers.where("number is null or not number rlike '^[0-9]{30}$'").select("id")
    repeated = numbers.where("number is not null").groupBy("number").agg(F.count("*").alias("n")).where("n > 1")
    found["repeated_parcel_number"] = numbers.join(repeated, "number", "left_semi").select("id")

    members = c["col_miembros"].select(F.col("agrupacion").alias("group_id"),
                                       F.col("interesado_lc_interesado").alias("party_id"),
                                       F.expr("try_divide(numerador, denominador)").cast("double").alias("share"))
    found["group_without_members"] = groups.join(members.join(parties, "party_id", "left_semi"), "group_id", "left_anti")
    sums = members.groupBy("group_id").agg(F.sum("share").alias("whole"), F.count_if(F.isnull("share")).alias("missing"))
    found["bad_shares"] = sums.where(
        (F.col("missing") > 0) | ~F.col("whole").between(1 - SHARE_ERROR, 1 + SHARE_ERROR)).join(
        groups, "group_id", "left_semi").select("group_id")
    out = None
    for rule, rows in found.items():
        rows = rows.toDF("id").select(F.lit(rule).alias("rule"), "id")
        out = rows if out is None else out.unionByName(rows)
    return out
