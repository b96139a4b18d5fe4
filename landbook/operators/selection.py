"""From lookups to the plots and parcels a report covers.

A lookup is a row ``(request_id, plot_id, fmi, parcel_number,
previous_parcel_number)``.  A null criterion matches nothing and text is
compared exactly.  Many lookups are answered in one job: every criterion is an
equi-join between the lookup table and the parcel or link table, so a batch
of a million lookups costs a few shuffles, not a million queries.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from landbook.functions.text import registry_folio
from landbook.session import kept
from landbook.sources.cadastre import Cadastre

LOOKUP_SCHEMA = StructType([
    StructField("request_id", LongType()),
    StructField("plot_id", LongType()),
    StructField("fmi", StringType()),
    StructField("parcel_number", StringType()),
    StructField("previous_parcel_number", StringType()),
])

# Text criteria of a lookup and the parcel value each one is compared with.
TEXT_CRITERIA = {
    "fmi": "folio",
    "parcel_number": "numero_predial",
    "previous_parcel_number": "numero_predial_anterior",
}


def lookups_frame(spark: SparkSession, rows) -> DataFrame:
    """A lookup table from Python rows (for one-off or interactive use)."""
    return spark.createDataFrame(rows, LOOKUP_SCHEMA)


def links(c: Cadastre) -> DataFrame:
    """The parcel link table with readable column names."""
    return c["col_uebaunit"].select(
        F.col("t_id").alias("link_id"), F.col("baunit").alias("parcel_id"),
        F.col("ue_lc_terreno").alias("plot_id"),
        F.col("ue_lc_construccion").alias("building_id"),
        F.col("ue_lc_unidadconstruccion").alias("unit_id"))


def plot_parcel_links(c: Cadastre) -> DataFrame:
    """Links naming a parcel and a plot and neither a building nor a unit.

    These are the pairs used to nest parcels under plots.  Repeated links stay
    as separate rows; the plot need not exist.
    """
    return (links(c)
            .where(F.col("parcel_id").isNotNull() & F.col("plot_id").isNotNull()
                   & F.col("building_id").isNull() & F.col("unit_id").isNull())
            .select("link_id", "plot_id", "parcel_id"))


def building_links(c: Cadastre) -> DataFrame:
    """Links naming a parcel and a building: (link_id, parcel_id, building_id)."""
    return (links(c)
            .where(F.col("parcel_id").isNotNull() & F.col("building_id").isNotNull())
            .select("link_id", "parcel_id", "building_id"))


def parcel_keys(c: Cadastre) -> DataFrame:
    """Per parcel its three text keys: folio, number and former number.

    The folio is composed from office code and registration number, or read
    from a stored ``fmi`` column where the parcel table has one.
    """
    p = c["lc_predio"]
    folio = F.col("fmi") if "fmi" in p.columns else registry_folio()
    return p.select(
        F.col("t_id").alias("parcel_id"),
        folio.alias("folio"),
        "numero_predial", "numero_predial_anterior")


def _criteria(lookups: DataFrame) -> DataFrame:
    """Lookups unpivoted to (request_id, criterion, value), nulls dropped."""
    stacked = lookups.select(
        "request_id",
        F.explode(F.array(*[
            F.struct(F.lit(name).alias("criterion"), F.col(name).alias("value"))
            for name in TEXT_CRITERIA])).alias("c"))
    return (stacked.select("request_id", "c.criterion", "c.value")
            .where(F.col("value").isNotNull()))


def _parcel_values(c: Cadastre, criteria: list[str] | None = None) -> DataFrame:
    """Parcels unpivoted to (parcel_id, criterion, value), nulls dropped."""
    keys = parcel_keys(c)
    names = criteria or list(TEXT_CRITERIA)
    stacked = keys.select(
        "parcel_id",
        F.explode(F.array(*[
            F.struct(F.lit(name).alias("criterion"), F.col(TEXT_CRITERIA[name]).alias("value"))
            for name in names])).alias("c"))
    return (stacked.select("parcel_id", "c.criterion", "c.value")
            .where(F.col("value").isNotNull()))


def parcels_by_text(c: Cadastre, lookups: DataFrame,
                    criteria: list[str] | None = None) -> DataFrame:
    """(request_id, parcel_id) pairs whose parcel matches a text criterion.

    The criteria of all lookups and the keys of all parcels are unpivoted and
    joined once on (criterion, value), instead of one join per criterion.
    """
    names = criteria or list(TEXT_CRITERIA)
    wanted = _criteria(lookups).where(F.col("criterion").isin(names))
    return (wanted.join(_parcel_values(c, names), ["criterion", "value"])
            .select("request_id", "parcel_id").distinct())


def parcels_by_plot(c: Cadastre, lookups: DataFrame) -> DataFrame:
    """(request_id, parcel_id): parcels of any link naming the lookup's plot."""
    wanted = lookups.where(F.col("plot_id").isNotNull()).select("request_id", "plot_id")
    found = links(c).where(F.col("parcel_id").isNotNull() & F.col("plot_id").isNotNull())
    return (wanted.join(found.select("plot_id", "parcel_id"), "plot_id")
            .select("request_id", "parcel_id").distinct())


def plots_of_parcels(c: Cadastre, pairs: DataFrame) -> DataFrame:
    """(request_id, plot_id): plots named by links of the given parcels."""
    found = (links(c).where(F.col("parcel_id").isNotNull() & F.col("plot_id").isNotNull())
             .select("parcel_id", "plot_id"))
    return pairs.join(found, "parcel_id").select("request_id", "plot_id").distinct()


def _kinds(parcels: DataFrame, plots: DataFrame) -> DataFrame:
    return (parcels.select("request_id", F.lit("parcel").alias("kind"),
                           F.col("parcel_id").alias("id"))
            .unionByName(plots.select("request_id", F.lit("plot").alias("kind"),
                                      F.col("plot_id").alias("id")))
            .distinct())


def select_by_plot_id(c: Cadastre, lookups: DataFrame) -> DataFrame:
    """(request_id, kind, id): the lookup's plot and the parcels linked to it."""
    parcels = parcels_by_plot(c, lookups)
    plots = lookups.where(F.col("plot_id").isNotNull()).select("request_id", "plot_id")
    return _kinds(parcels, plots)


def _select_by_text(c: Cadastre, lookups: DataFrame, criterion: str) -> DataFrame:
    parcels = parcels_by_text(c, lookups, [criterion])
    return _kinds(parcels, plots_of_parcels(c, parcels))


def select_by_fmi(c: Cadastre, lookups: DataFrame) -> DataFrame:
    """(request_id, kind, id): parcels with the lookup's folio and their plots."""
    return _select_by_text(c, lookups, "fmi")


def select_by_parcel_number(c: Cadastre, lookups: DataFrame) -> DataFrame:
    """(request_id, kind, id): parcels with the lookup's number and their plots."""
    return _select_by_text(c, lookups, "parcel_number")


def select_by_previous_number(c: Cadastre, lookups: DataFrame) -> DataFrame:
    """(request_id, kind, id): parcels with the former number and their plots."""
    return _select_by_text(c, lookups, "previous_parcel_number")


def selected_parcels(c: Cadastre, lookups: DataFrame) -> DataFrame:
    """(request_id, parcel_id) matched by any of the four criteria.

    Selection does not spread: a parcel found by number does not bring in the
    other parcels of its plot.
    """
    return (parcels_by_plot(c, lookups)
            .unionByName(parcels_by_text(c, lookups))
            .distinct())


def selected_plots(c: Cadastre, lookups: DataFrame) -> DataFrame:
    """(request_id, plot_id): the lookup's plot id, plus plots linked to a
    parcel matched by a text criterion.  The plot id need not exist."""
    direct = lookups.where(F.col("plot_id").isNotNull()).select("request_id", "plot_id")
    by_text = plots_of_parcels(c, parcels_by_text(c, lookups))
    return direct.unionByName(by_text).distinct()


@dataclass(frozen=True)
class Selection:
    """What a table of lookups selects: (request_id, parcel_id) and (request_id, plot_id)."""

    parcels: DataFrame
    plots: DataFrame

    @property
    def parcel_ids(self) -> DataFrame:
        return self.parcels.select("parcel_id").distinct()

    @property
    def plot_ids(self) -> DataFrame:
        return self.plots.select("plot_id").distinct()


def stored_selection(c: Cadastre, lookups: DataFrame) -> Selection:
    """The selected parcels and plots, found once and stored for all parts of a report."""
    missing = F.lit(None).cast("long")
    pairs = kept(
        selected_parcels(c, lookups).withColumn("plot_id", missing)
        .unionByName(selected_plots(c, lookups).withColumn("parcel_id", missing)), "selection")
    return Selection(pairs.where("parcel_id is not null").select("request_id", "parcel_id"),
                     pairs.where("plot_id is not null").select("request_id", "plot_id"))


def buildings_of_parcels(c: Cadastre, parcels: DataFrame | None = None) -> DataFrame:
    """Distinct building ids linked to the given parcels (default: all parcels).

    ``parcels`` has a ``parcel_id`` column.  Building ids missing from the
    building table are still listed.
    """
    links = building_links(c)
    if parcels is not None:
        links = links.join(parcels.select("parcel_id"), "parcel_id", "left_semi")
    return links.select("building_id").distinct()


def units_of_buildings(c: Cadastre, buildings: DataFrame | None = None) -> DataFrame:
    """(unit_id, building_id) of units whose own building key is in the set.

    ``buildings`` has a ``building_id`` column (default: all buildings).  The
    unit links of the link table are not used.
    """
    units = c["lc_unidadconstruccion"].select(
        F.col("t_id").alias("unit_id"), F.col("lc_construccion").alias("building_id")).where("building_id is not null")
    if buildings is not None:
        units = units.join(buildings.select("building_id"), "building_id", "left_semi")
    return units.select("unit_id", "building_id")
