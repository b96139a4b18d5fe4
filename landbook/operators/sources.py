"""Documents behind records and survey objects, one node per file.

Administrative sources (deeds, resolutions, ...) back rights, restrictions
and, in the older model, responsibilities and mortgages.  Spatial sources
(survey plans, imagery, ...) back plots, buildings and building units.  Both
reach their owner through a link table, and their files through ``extarchivo``:
a source with several files gives one node per file, a source without files
one node with a null file.

The two editions of the model name these tables and columns differently; the
maps below say where each piece lives.  Code-list fields show the stored
value (the export stores code text).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landbook.operators import nesting
from landbook.sources.cadastre import Cadastre

# Newer edition: administrative sources of rights and restrictions.
ADMINISTRATIVE = {
    "source": "lc_fuenteadministrativa",
    "link": "col_rrrfuente",
    "link_source": "fuente_administrativa",
    "link_owner": {"right": "rrr_lc_derecho", "restriction": "rrr_lc_restriccion"},
    "file_owner": "lc_fuenteadministrtiva_ext_archivo_id",
    "attributes": [("Tipo de fuente administrativa", "tipo"), ("Ente emisor", "ente_emisor"),
                   ("Estado disponibilidad", "estado_disponibilidad")],
}

# Older edition: the same for the four kinds of record.
OLDER_ADMINISTRATIVE = {
    "source": "col_fuenteadministrativa",
    "link": "rrrfuente",
    "link_source": "rfuente",
    "link_owner": {"right": "rrr_col_derecho", "restriction": "rrr_col_restriccion",
                   "responsibility": "rrr_col_responsabilidad", "mortgage": "rrr_col_hipoteca"},
    "file_owner": "col_fuenteadminstrtiva_ext_archivo_id",
    "attributes": [("Tipo de fuente administrativa", "tipo"), ("Nombre", "nombre"),
                   ("Estado disponibilidad", "estado_disponibilidad")],
}

# Newer edition: spatial sources of plots, buildings and units.
SPATIAL = {
    "source": "lc_fuenteespacial",
    "link": "col_uefuente",
    "link_source": "fuente_espacial",
    "link_owner": {"plot": "ue_lc_terreno", "building": "ue_lc_construccion",
                   "unit": "ue_lc_unidadconstruccion"},
    "file_owner": "lc_fuenteespacial_ext_archivo_id",
    "attributes": [("Tipo de fuente espacial", "tipo"),
                   ("Estado disponibilidad", "estado_disponibilidad"),
                   ("Tipo principal", "tipo_principal"),
                   ("Fecha documento", "fecha_documento_fuente")],
}

# Older edition: the same, with delivery and recording dates.
OLDER_SPATIAL = {
    "source": "col_fuenteespacial",
    "link": "uefuente",
    "link_source": "pfuente",
    "link_owner": {"plot": "ue_terreno", "building": "ue_construccion",
                   "unit": "ue_unidadconstruccion"},
    "file_owner": "col_fuenteespacial_ext_archivo_id",
    "attributes": [("Tipo de fuente espacial", "tipo"),
                   ("Estado disponibilidad", "estado_disponibilidad"),
                   ("Tipo principal", "tipo_principal"),
                   ("Fecha de entrega", "fecha_entrega"),
                   ("Fecha de grabación", "fecha_grabacion")],
}

FILE_LABEL = "Archivo fuente"


def has_sources(c: Cadastre, names: Mapping) -> bool:
    return all(c.has(t) for t in (names["source"], names["link"], "extarchivo"))


def _files(c: Cadastre, names: Mapping) -> DataFrame:
    return (c["extarchivo"].where(F.col(names["file_owner"]).isNotNull())
            .select(F.col(names["file_owner"]).alias("source_id"), "datos"))


def source_rows(c: Cadastre, names: Mapping, owner: str,
                owners: DataFrame | None = None) -> DataFrame:
    """(owner_id, source_id, <attributes>, datos): one row per link and file.

    ``owner`` is a key of ``names["link_owner"]`` (a kind of record or a
    level of the tree); ``owners`` (column ``owner_id``) restricts the owners
    before the joins.  Links whose source key is null or names no source are
    skipped; a source without a file keeps one row.
    """
    col = names["link_owner"][owner]
    link = c[names["link"]].where(F.col(col).isNotNull() & F.col(names["link_source"]).isNotNull())
    link = link.select(F.col(col).alias("owner_id"), F.col(names["link_source"]).alias("source_id"))
    if owners is not None:
        link = link.join(owners.select("owner_id"), "owner_id", "left_semi")
    src = c[names["source"]].select(F.col("t_id").alias("source_id"),
                                    *[F.col(column) for _, column in names["attributes"]])
    rows = link.join(src, "source_id").join(_files(c, names), "source_id", "left")
    return rows.select("owner_id", "source_id", *[column for _, column in names["attributes"]],
                       "datos")


def source_node(names: Mapping):
    """Typed source node: the source's fields and the file it points to."""
    attrs = [(label, F.col(column)) for label, column in names["attributes"]]
    return nesting.node("source_id", attrs + [(FILE_LABEL, F.col("datos"))])


def source_lists(c: Cadastre, names: Mapping, owner: str, list_name: str,
                 owners: DataFrame | None = None) -> DataFrame:
    """(owner_id, <list_name>): id-ordered source nodes of each owner."""
    rows = source_rows(c, names, owner, owners)
    nodes = rows.select("owner_id", source_node(names).alias("n"))
    return nesting.nest(nodes, "owner_id", "n", list_name)


def administrative_sources(c: Cadastre, names: Mapping = ADMINISTRATIVE) -> DataFrame:
    """(kind, record_id, source_id, fields..., datos) for every kind of record."""
    frames = [source_rows(c, names, kind).select(F.lit(kind).alias("kind"),
                                                 F.col("owner_id").alias("record_id"), "*")
              .drop("owner_id") for kind in names["link_owner"]]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def spatial_sources(c: Cadastre, names: Mapping = SPATIAL) -> DataFrame:
    """(level, owner_id, source_id, fields..., datos) for plots, buildings, units."""
    frames = [source_rows(c, names, level).select(F.lit(level).alias("level"), "*")
              for level in names["link_owner"]]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
