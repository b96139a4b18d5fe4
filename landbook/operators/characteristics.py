"""Land characteristics of plots in the older model.

Six tables list characteristics of a plot, each row a code value (``avalue``)
keyed to its plot: agricultural land, semi-natural forest, water bodies,
exploitation types, hazards and easements.  They are stacked with a tag and
grouped once by plot, each list collected by its tag, so six lists cost one
shuffle instead of six.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landbook.operators import nesting
from landbook.sources.cadastre import Cadastre

# Characteristic table -> its plot key column, in the order a report lists them.
CHARACTERISTICS = {
    "col_territorioagricola_terreno_territorio_agricola": "terreno_territorio_agricola",
    "col_bosqueareasemi_terreno_bosque_area_seminaturale": "terreno_bosque_area_seminaturale",
    "col_cuerpoagua_terreno_evidencia_cuerpo_agua": "terreno_evidencia_cuerpo_agua",
    "col_explotaciontipo_terreno_explotacion": "terreno_explotacion",
    "col_afectacion_terreno_afectacion": "terreno_afectacion",
    "col_servidumbretipo_terreno_servidumbre": "terreno_servidumbre",
}

NODE_TYPE = "struct<id:bigint,attributes:struct<avalue:string>>"


def present(c: Cadastre) -> list[str]:
    return [t for t in CHARACTERISTICS if c.has(t)]


def characteristic_rows(c: Cadastre, plots: DataFrame | None = None) -> DataFrame:
    """(list, plot_id, id, avalue) of every characteristic naming a plot."""
    frames = []
    for table in present(c):
        key = CHARACTERISTICS[table]
        frames.append(c[table].where(F.col(key).isNotNull()).select(
            F.lit(table).alias("list"), F.col(key).cast("long").alias("plot_id"),
            F.col("t_id").cast("long").alias("id"), F.col("avalue").cast("string").alias("avalue")))
    if not frames:
        raise KeyError("no land-characteristic table is loaded")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    if plots is not None:
        out = out.join(plots.select("plot_id"), "plot_id", "left_semi")
    return out


def land_characteristics(c: Cadastre, plots: DataFrame | None = None) -> DataFrame:
    """(plot_id, six lists of {id, attributes: {avalue}}), one row per plot
    that has any; a table that is absent gives empty lists."""
    rows = characteristic_rows(c, plots)
    node = nesting.node("id", [("avalue", F.col("avalue"))])
    aggs = []
    for table in CHARACTERISTICS:
        if c.has(table):
            picked = F.collect_list(F.when(F.col("list") == table, node))
            aggs.append(F.array_sort(picked).alias(table))
        else:
            aggs.append(nesting.empty_list(NODE_TYPE).alias(table))
    return rows.groupBy("plot_id").agg(*aggs)
