"""Summaries of a whole cadastre: by holder and by territory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landbook.operators.selection import plot_parcel_links
from landbook.sources.cadastre import Cadastre


def party_holdings(c: Cadastre) -> DataFrame:
    """One row per party: distinct parcels held directly, through groups and
    either way, their appraisal in full, and how many carry a restriction.

    Only existing parcels count; parties that hold nothing have zeros.
    """
    rights = c["lc_derecho"].where("unidad is not null")
    direct = rights.select(F.col("interesado_lc_interesado").alias("party_id"), F.col("unidad").alias("parcel_id"),
                           F.lit(True).alias("direct"))
    members = c["col_miembros"].select(F.col("agrupacion").alias("group_id"),
                                       F.col("interesado_lc_interesado").alias("party_id")).dropna().distinct()
    held = rights.select(F.col("interesado_lc_agrupacioninteresados").alias("group_id"),
                         F.col("unidad").alias("parcel_id")).dropna().distinct()
    grouped = held.join(members, "group_id").select("party_id", "parcel_id", F.lit(False).alias("direct"))
    pairs = direct.where("party_id is not null").unionByName(grouped).groupBy("party_id", "parcel_id").agg(
        F.max("direct").alias("direct"), F.max(~F.col("direct")).alias("grouped"))
    restricted = c["lc_restriccion"].select(F.col("unidad").alias("parcel_id")).dropna().distinct()
    parcels = c["lc_predio"].select(F.col("t_id").alias("parcel_id"), "avaluo_catastral").join(
        restricted.withColumn("restricted", F.lit(True)), "parcel_id", "left")
    sums = pairs.join(parcels, "parcel_id").groupBy("party_id").agg(
        F.count_if("direct").alias("direct_parcels"), F.count_if("grouped").alias("group_parcels"),
        F.count("*").alias("parcels"), F.sum("avaluo_catastral").alias("appraisal"),
        F.count("restricted").alias("restricted_parcels"))
    number = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return c["lc_interesado"].select(F.col("t_id").alias("party_id")).join(sums, "party_id", "left").select(
        "party_id", number("direct_parcels"), number("group_parcels"), number("parcels"),
        F.coalesce("appraisal", F.lit(0)).cast("decimal(26,1)").alias("appraisal"), number("restricted_parcels"))


def territorial_summary(c: Cadastre) -> DataFrame:
    """Parcels, plots, area and appraisal per municipality, per department and in total.

    Names differ neither by case nor by surrounding white space.  A plot that
    lies in two municipalities counts in both, and once in the rows above.
    """
    name = lambda column: F.lower(F.regexp_replace(column, r"^\s+|\s+$", "")).alias(column)
    parcels = c["lc_predio"].select("t_id", name("departamento"), name("municipio"), "avaluo_catastral")
    plots = c["lc_terreno"].select(F.col("t_id").alias("plot_id"), "area_terreno")
    links = plot_parcel_links(c).select("plot_id", "parcel_id").distinct()
    placed = links.join(parcels, links["parcel_id"] == parcels["t_id"]).select(
        "plot_id", "departamento", "municipio").distinct().join(plots, "plot_id")
    names = ["departamento", "municipio"]
    out = None
    for level, kept in (("municipality", 2), ("department", 1), ("total", 0)):
        keys = names[:kept]
        counted = parcels.select(*keys, F.lit(1).alias("parcels"), F.col("avaluo_catastral").alias("appraisal"))
        covered = placed.dropDuplicates(["plot_id", *keys]).select(
            *keys, F.lit(1).alias("plots"), F.col("area_terreno").alias("area"))
        total = lambda column, kind: F.coalesce(F.sum(column), F.lit(0)).cast(kind).alias(column)
        rows = counted.unionByName(covered, allowMissingColumns=True).groupBy(*keys).agg(
            total("parcels", "long"), total("plots", "long"), total("area", "decimal(26,1)"),
            total("appraisal", "decimal(26,1)"))
        shown = [F.col(n) if n in keys else F.lit(None).cast("string").alias(n) for n in names]
        rows = rows.select(F.lit(level).alias("level"), *shown, "parcels", "plots", "area", "appraisal")
        out = rows if out is None else out.unionByName(rows)
    return out
