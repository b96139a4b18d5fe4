"""Plots, parcels, buildings, units and addresses as flat relations and nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landbook.functions.text import address_line, registry_folio
from landbook.operators import nesting
from landbook.operators.selection import building_links, plot_parcel_links
from landbook.sources.cadastre import Cadastre

# Owner column of an address at each level of the tree.
ADDRESS_OWNER = {
    "plot": "lc_terreno_ext_direccion_id",
    "building": "lc_construccion_ext_direccion_id",
    "unit": "lc_unidadconstruccion_ext_direccion_id",
}


def structured_addresses(c: Cadastre) -> DataFrame:
    """Every address with its level, owner, type, postal code and line.

    The level is the first owner column that is set, in the order plot,
    building, unit; an address with no owner has null level and owner.
    """
    a = c["extdireccion"]
    level = F.coalesce(*[F.when(F.col(col).isNotNull(), F.lit(lvl))
                         for lvl, col in ADDRESS_OWNER.items()])
    owner = F.coalesce(*[F.col(col) for col in ADDRESS_OWNER.values()])
    return a.select(F.col("t_id").alias("address_id"), level.alias("level"),
                    owner.alias("owner_id"), "tipo_direccion", "codigo_postal",
                    address_line().alias("line"))


def address_line_table(c: Cadastre) -> DataFrame:
    """(address_id, line) for every address."""
    return c["extdireccion"].select(F.col("t_id").alias("address_id"),
                                    address_line().alias("line"))


def address_node(c: Cadastre):
    """Typed address node: type, postal code and one-line address."""
    return nesting.node("t_id", [
        ("Tipo dirección", F.col("tipo_direccion")),
        ("Código postal", F.col("codigo_postal")),
        ("Dirección", address_line()),
    ])


def addresses_by_owner(c: Cadastre, level: str, owners: DataFrame | None = None) -> DataFrame:
    """(owner_id, extdireccion): id-ordered address nodes of each owner.

    An address attaches to every owner whose key it carries.  ``owners``
    (column ``owner_id``) restricts the owners before the shuffle.
    """
    col = ADDRESS_OWNER[level]
    a = c["extdireccion"].where(F.col(col).isNotNull())
    if owners is not None:
        a = a.join(owners.select(F.col("owner_id").alias(col)), col, "left_semi")
    nodes = a.select(F.col(col).alias("owner_id"), address_node(c).alias("n"))
    return nesting.nest(nodes, "owner_id", "n", "extdireccion")


def units_per_building(c: Cadastre) -> DataFrame:
    """Flat unit rows under their building key, fields as stored."""
    return (c["lc_unidadconstruccion"].where(F.col("lc_construccion").isNotNull())
            .select(F.col("lc_construccion").alias("building_id"), F.col("t_id").alias("unit_id"),
                    "total_pisos", "total_habitaciones", "total_banios", "total_locales",
                    "area_construida", "uso"))


def buildings_per_parcel(c: Cadastre) -> DataFrame:
    """One row per parcel-building link of an existing building.

    A shared building repeats under each parcel (and under repeated links);
    ``units`` counts the units naming the building.  The unit count is a
    partial-aggregated count, so a building with very many units costs one
    small row per map task in the shuffle.
    """
    unit_counts = (c["lc_unidadconstruccion"].where(F.col("lc_construccion").isNotNull())
                   .groupBy(F.col("lc_construccion").alias("building_id"))
                   .agg(F.count(F.lit(1)).alias("units")))
    b = c["lc_construccion"].select(F.col("t_id").alias("building_id"), "area_construccion")
    return (building_links(c).join(b, "building_id")
            .join(unit_counts, "building_id", "left")
            .select("link_id", "parcel_id", "building_id", "area_construccion",
                    F.coalesce(F.col("units"), F.lit(0).cast("long")).alias("units")))


def parcels_per_plot(c: Cadastre) -> DataFrame:
    """Plot-only links whose plot and parcel both exist, with parcel identity."""
    plots = c["lc_terreno"].select(F.col("t_id").alias("plot_id"))
    parcels = c["lc_predio"].select(F.col("t_id").alias("parcel_id"), "numero_predial",
                                    registry_folio().alias("fmi"), "nombre")
    return (plot_parcel_links(c).join(plots, "plot_id", "left_semi")
            .join(parcels, "parcel_id")
            .select("link_id", "plot_id", "parcel_id", "numero_predial", "fmi", "nombre"))


def registry_folios(c: Cadastre) -> DataFrame:
    """(parcel_id, fmi) for every parcel."""
    return c["lc_predio"].select(F.col("t_id").alias("parcel_id"), registry_folio().alias("fmi"))


# -- older-model postal addresses ----------------------------------------------

# Fields of an older-model postal address, as (label, column), in report order.
POSTAL_FIELDS = [
    ("País", "pais"),
    ("Departamento", "departamento"),
    ("Ciudad", "ciudad"),
    ("Código postal", "codigo_postal"),
    ("Apartado correo", "apartado_correo"),
    ("Nombre calle", "nombre_calle"),
]

# Owner column of an older-model address at each level of the tree.
POSTAL_OWNER = {
    "plot": "terreno_ext_direccion_id",
    "building": "construccion_ext_direccion_id",
    "unit": "unidadconstruccion_ext_direccion_id",
}


def postal_addresses(c: Cadastre) -> DataFrame:
    """(level, owner_id, address_id, six fields) for every owner an address names.

    An address that names owners at two levels is listed under both, as each
    level's report shows it.
    """
    a = c["extdireccion"]
    frames = [a.where(F.col(col).isNotNull()).select(
        F.lit(level).alias("level"), F.col(col).alias("owner_id"),
        F.col("t_id").alias("address_id"), *[F.col(c_) for _, c_ in POSTAL_FIELDS])
        for level, col in POSTAL_OWNER.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def postal_address_lists(c: Cadastre, level: str, owners: DataFrame | None = None) -> DataFrame:
    """(owner_id, extdireccion): id-ordered six-field address nodes per owner."""
    col = POSTAL_OWNER[level]
    a = c["extdireccion"].where(F.col(col).isNotNull())
    if owners is not None:
        a = a.join(owners.select(F.col("owner_id").alias(col)), col, "left_semi")
    nodes = a.select(F.col(col).alias("owner_id"), nesting.node(
        "t_id", [(label, F.col(c_)) for label, c_ in POSTAL_FIELDS]).alias("n"))
    return nesting.nest(nodes, "owner_id", "n", "extdireccion")
