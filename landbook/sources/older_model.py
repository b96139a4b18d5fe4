"""The older edition of the cadastral model (2.2.1) on the shared tree.

The older edition holds the same plot -> parcel -> building -> unit tree under
other names: ``terreno``, ``predio``, ``uebaunit`` (with ``baunit_predio``,
``ue_terreno``, ``ue_construccion``, ``ue_unidadconstruccion``),
``construccion`` and ``unidadconstruccion`` (building key ``construccion``).
Parcels store their registry folio in ``fmi`` instead of composing it.

``shared_view`` adds, beside the older tables, projections under the newer
names that the selection and nesting operators read.  They are column
renames over the same scans, so Catalyst folds them away; nothing is copied.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from landbook.sources import files
from landbook.sources.cadastre import Cadastre, column_units_map
from landbook.sources.schemas import CODE_LISTS, COLUMN_PROPS, COLUMN_PROPS_SCHEMA

# Older tables that make up the tree, and the newer name each one stands in for.
TREE_TABLES = {
    "terreno": "lc_terreno",
    "predio": "lc_predio",
    "uebaunit": "col_uebaunit",
    "construccion": "lc_construccion",
    "unidadconstruccion": "lc_unidadconstruccion",
}

# Link columns of ``uebaunit`` and the newer names of the same keys.
LINK_COLUMNS = {
    "baunit_predio": "baunit",
    "ue_terreno": "ue_lc_terreno",
    "ue_construccion": "ue_lc_construccion",
    "ue_unidadconstruccion": "ue_lc_unidadconstruccion",
}

# Owner columns of an older address at each level of the tree.
ADDRESS_OWNER = {
    "plot": "terreno_ext_direccion_id",
    "building": "construccion_ext_direccion_id",
    "unit": "unidadconstruccion_ext_direccion_id",
}


def is_older(c: Cadastre) -> bool:
    """True when the cadastre holds the older edition's tree tables."""
    return all(c.has(name) for name in TREE_TABLES)


def shared_view(c: Cadastre) -> Cadastre:
    """The cadastre with the older tree also exposed under the newer names."""
    links = c["uebaunit"].select(
        "t_id", *[F.col(old).alias(new) for old, new in LINK_COLUMNS.items()])
    units = c["unidadconstruccion"]
    units = units.select("*", F.col("construccion").alias("lc_construccion"))
    return c.with_tables(
        lc_terreno=c["terreno"],
        lc_predio=c["predio"],
        col_uebaunit=links,
        lc_construccion=c["construccion"],
        lc_unidadconstruccion=units,
    )


# Every table the older-edition reports read, tree tables first.
OLDER_TABLES = [
    *TREE_TABLES, "extdireccion", "puntolevantamiento",
    "col_interesado", "col_interesadodocumentotipo", "interesado_contacto",
    "la_agrupacion_interesados", "miembros", "fraccion",
    "col_derecho", "col_restriccion", "col_responsabilidad", "col_hipoteca",
    "col_fuenteadministrativa", "rrrfuente", "col_fuenteespacial", "uefuente", "extarchivo",
    "avaluounidadconstruccion", "unidad_construccion", "calificacion_convencional",
    "calificacion_no_convencional", "avaluoconstruccion", "avaluos_v2_2_1avaluos_construccion",
    "predio_ficha", "nucleofamiliar", "investigacionmercado",
    "zona_homogenea_geoeconomica", "zona_homogenea_fisica",
    "col_territorioagricola_terreno_territorio_agricola",
    "col_bosqueareasemi_terreno_bosque_area_seminaturale",
    "col_cuerpoagua_terreno_evidencia_cuerpo_agua",
    "col_explotaciontipo_terreno_explotacion", "col_afectacion_terreno_afectacion",
    "col_servidumbretipo_terreno_servidumbre",
    "lindero", "masccl", "menos", "puntoccl", "puntolindero",
]


def read(spark: SparkSession, folder: str, fmt: str = "parquet") -> Cadastre:
    """An older-edition cadastre from ``<folder>/<table>.<fmt>`` files.

    Tables are read with their stored schemas; tables that are absent are
    simply not loaded, so a database without the optional modules works with
    the modules switched off.  The five tree tables must be present.  Column
    units come from the column metadata table when it is there.
    """
    base = folder.rstrip("/")
    tables = {}
    for name in [*OLDER_TABLES, *CODE_LISTS["extdireccion"].values()]:
        path = f"{base}/{name}.{fmt}"
        if files.exists(spark, path):
            tables[name] = spark.read.format(fmt).load(path)
    missing = [name for name in TREE_TABLES if name not in tables]
    if missing:
        raise FileNotFoundError(f"older-edition tables missing in {folder}: {missing}")
    units = {}
    props = f"{base}/{COLUMN_PROPS}.{fmt}"
    if files.exists(spark, props):
        units = column_units_map(spark.read.schema(COLUMN_PROPS_SCHEMA).format(fmt).load(props))
    return Cadastre(spark, tables, units)
