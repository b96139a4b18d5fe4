"""Valuation records of the older model: unit and building appraisals, ratings.

A building unit reaches its valuation record through ``avaluounidadconstruccion``
(unit -> valuation) and a building its floor count through
``avaluoconstruccion`` (building -> building valuation).  A unit with several
valuation links appears once per link, as the reports show it; a unit with
none keeps null valuation fields.

A valuation is rated either conventionally (structure, finishes, bathroom and
kitchen scores) or unconventionally (an annex score).  The rating shown for a
unit is the conventional one when there is one, else the unconventional one,
else an empty list, so its JSON is an object in some rows and ``[]`` in others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landbook.functions import json as J
from landbook.operators import nesting
from landbook.sources.cadastre import Cadastre

# Valuation fields of a unit, as stored in ``unidad_construccion``.
UNIT_VALUATION_FIELDS = [
    "uso", "destino_econo", "tipologia", "puntuacion", "valor_m2_construccion",
    "anio_construction", "estado_conservacion", "num_habitaciones", "num_banios",
    "num_cocinas", "num_oficinas", "num_estudios", "num_bodegas", "num_locales",
    "num_salas", "num_comedores", "material", "estilo", "acceso", "nivel_de_acceso",
    "ubicacion_en_copropiedad", "disposicion", "funcionalidad", "construccion_tipo",
]

# Labels and columns of a conventional rating, in report order.
CONVENTIONAL_RATING = [
    ("Tipo calificar", "tipo_calificar"),
    ("Armazón", "armazon"),
    ("Puntos armazón", "puntos_armazon"),
    ("Muros", "muros"),
    ("Puntos muro", "puntos_muro"),
    ("Cubierta", "cubierta"),
    ("Puntos cubierta", "puntos_cubierta"),
    ("Conservación estructura", "conservacion_estructura"),
    ("Puntos estructura conservación", "puntos_estructura_conservacion"),
    ("Subtotal estructura", "sub_total_estructura"),
    ("Fachada", "fachada"),
    ("Puntos fachada", "puntos_fachada"),
    ("Cubrimientos muros", "cubrimiento_muros"),
    ("Puntos cubrimiento muros", "puntos_cubrimiento_muros"),
    ("Piso", "piso"),
    ("Puntos piso", "puntos_piso"),
    ("Conservación acabados", "conservacion_acabados"),
    ("Puntos conservación acabados", "puntos_conservacion_acabados"),
    ("Subtotal acabados", "sub_total_acabados"),
    ("Tamaño baño", "tamanio_banio"),
    ("Puntos tamaño baño", "puntos_tamanio_banio"),
    ("Enchape baño", "enchape_banio"),
    ("Puntos enchape baño", "puntos_enchape_banio"),
    ("Mobiliario baño", "mobiliario_banio"),
    ("Puntos mobiliario baño", "puntos_mobiliario_banio"),
    ("Conservación baño", "conservacion_banio"),
    ("Puntos conservación baño", "puntos_conservacion_banio"),
    ("Subtotal baño", "sub_total_banio"),
    ("Tamaño cocina", "tamanio_cocina"),
    ("Puntos tamaño cocina", "puntos_tamanio_cocina"),
    ("Enchape cocina", "enchape_cocina"),
    ("Puntos enchape cocina", "puntos_enchape_cocina"),
    ("Mobiliario cocina", "mobiliario_cocina"),
    ("Puntos mobiliario cocina", "puntos_mobiliario_cocina"),
    ("Conservación cocina", "conservacion_cocina"),
    ("Puntos conservacion cocina", "puntos_conservacion_cocina"),
    ("Subtotal cocina", "sub_total_cocina"),
    ("Total residencial y comercial", "total_residencial_y_comercial"),
    ("Cerchas", "cerchas"),
    ("Puntos cerchas", "puntos_cerchas"),
    ("Total industrial", "total_industrial"),
]

# Labels and columns of an unconventional (annex) rating.
UNCONVENTIONAL_RATING = [
    ("Tipo de anexo", "tipo_anexo"),
    ("Descripción anexo", "descripcion_anexo"),
    ("Puntaje anexo", "puntaje_anexo"),
]


def unit_valuation(c: Cadastre, units: DataFrame | None = None) -> DataFrame:
    """Units with their valuation fields and ``valuation_id``, repeats kept.

    ``units`` defaults to ``unidadconstruccion``; any frame with the unit key
    ``t_id`` works.  Two left joins: unit -> valuation link -> valuation.
    """
    u = c["unidadconstruccion"] if units is None else units
    link = c["avaluounidadconstruccion"].where(F.col("ucons").isNotNull()).select(
        F.col("ucons").alias("__unit"), F.col("aucons").alias("valuation_id"))
    val = c["unidad_construccion"].select(F.col("t_id").alias("valuation_id"),
                                          *UNIT_VALUATION_FIELDS)
    joined = u.join(link, u["t_id"] == link["__unit"], "left").drop("__unit")
    # Valuation fields win over same-named unit columns only where the unit
    # has none of its own; the older unit table stores none of them.
    own = set(u.columns)
    val = val.select("valuation_id", *[f for f in UNIT_VALUATION_FIELDS if f not in own])
    return nesting.left_join_spread(joined, val, "valuation_id", "t_id")


def building_valuation(c: Cadastre, buildings: DataFrame | None = None) -> DataFrame:
    """Buildings with the floor count of their valuation, repeats kept."""
    b = c["construccion"] if buildings is None else buildings
    link = c["avaluoconstruccion"].where(F.col("cons").isNotNull()).select(
        F.col("cons").alias("__building"), F.col("acons").alias("building_valuation_id"))
    val = c["avaluos_v2_2_1avaluos_construccion"].select(
        F.col("t_id").alias("building_valuation_id"),
        F.col("numero_pisos").alias("valuation_floors"))
    return (b.join(link, b["t_id"] == link["__building"], "left").drop("__building")
            .transform(nesting.left_join_spread, val, "building_valuation_id", "t_id"))


def _rating_text(columns) -> Column:
    return J.node_text(F.col("rating_id"), J.obj([(label, F.col(col)) for label, col in columns]))


def unit_rating(c: Cadastre, valuations: DataFrame | None = None) -> DataFrame:
    """(valuation_id, rating_kind, rating_id, rating) per valuation record, of some valuations (ids) or all.

    ``rating`` is the JSON node of the conventional rating when the valuation
    has one, else of the unconventional rating, else ``[]``.  Ratings are
    keyed by valuation; several ratings of one valuation give several rows.
    """
    conv = nesting.among(c["calificacion_convencional"], "unidadconstruccion", valuations).where(F.col("unidadconstruccion").isNotNull()).select(
        F.col("unidadconstruccion").alias("valuation_id"), F.col("t_id").alias("rating_id"),
        *[col for _, col in CONVENTIONAL_RATING])
    conv = conv.select("valuation_id", F.col("rating_id").alias("conv_id"),
                       _rating_text(CONVENTIONAL_RATING).alias("conv"))
    other = nesting.among(c["calificacion_no_convencional"], "unidadconstruccion", valuations).where(F.col("unidadconstruccion").isNotNull()).select(
        F.col("unidadconstruccion").alias("valuation_id"), F.col("t_id").alias("rating_id"),
        *[col for _, col in UNCONVENTIONAL_RATING])
    other = other.select("valuation_id", F.col("rating_id").alias("other_id"),
                         _rating_text(UNCONVENTIONAL_RATING).alias("other"))
    v = nesting.among(c["unidad_construccion"], "t_id", valuations).select(F.col("t_id").alias("valuation_id"))
    # Ratings are small in their files but long as text, so they must not be sent whole to every executor.
    rated = v.join(conv.hint("merge"), "valuation_id", "left").join(other.hint("merge"), "valuation_id", "left")
    return rated.select(
        "valuation_id",
        F.when(F.col("conv").isNotNull(), F.lit("conventional"))
         .when(F.col("other").isNotNull(), F.lit("unconventional")).alias("rating_kind"),
        F.coalesce(F.col("conv_id"), F.col("other_id")).alias("rating_id"),
        F.coalesce(F.col("conv"), F.col("other"), F.lit("[]")).alias("rating")).hint("merge")


def rated_units(c: Cadastre, units: DataFrame | None = None, selected: bool = False) -> DataFrame:
    """Units with valuation fields and the ``rating`` JSON (``[]`` if none).

    For ``selected`` units, not the whole table, only their ratings are built.
    """
    valued = unit_valuation(c, units)
    ratings = unit_rating(c, valued.select("valuation_id") if selected else None).select("valuation_id", "rating")
    return (nesting.left_join_spread(valued, ratings, "valuation_id", "t_id")
            .withColumn("rating", F.coalesce(F.col("rating"), F.lit("[]"))))
