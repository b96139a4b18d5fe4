"""Record cards of the older model: the field survey of a parcel.

A parcel's record card (``predio_ficha``, keyed to the parcel by ``crpredio``)
holds its location, legal status, land-use and visit fields.  A card lists the
household living on the parcel (``nucleofamiliar``) and market observations
for it (``investigacionmercado``), both keyed to the card by ``fichapredio``.
A parcel with several cards appears once per card; one without keeps nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landbook.operators import nesting
from landbook.sources.cadastre import Cadastre

# Card fields shown on a parcel, as (label, column), in report order.
CARD_FIELDS = [
    ("Localidad/Comuna", "localidad_comuna"),
    ("Barrio", "barrio"),
    ("Manzana/Vereda", "manzana_vereda"),
    ("Terreno", "terreno"),
    ("Condición propiedad", "condicion_propiedad"),
    ("Edificio", "edificio"),
    ("Piso", "piso"),
    ("Unidad", "unidad"),
    ("Estado NUPRE", "estado_nupre"),
    ("Destinación económica", "destinacion_economica"),
    ("Tipo de predio", "predio_tipo"),
    ("Tipo predio público", "tipo_predio_publico"),
    ("Formalidad", "formalidad"),
    ("Estrato", "estrato"),
    ("Clase suelo POT", "clase_suelo_pot"),
    ("Categoría suelo POT", "categoria_suelo_pot"),
    ("Derecho FMI", "derecho_fmi"),
    ("Inscrito RUPTA", "inscrito_rupta"),
    ("Fecha medida RUPTA", "fecha_medida_rupta"),
    ("Anotación FMI RUPTA", "anotacion_fmi_rupta"),
    ("Inscrito protección colectiva", "inscrito_proteccion_colectiva"),
    ("Fecha protección colectiva", "fecha_proteccion_colectiva"),
    ("Anotación FMI protección colectiva", "anotacion_fmi_proteccion_colectiva"),
    ("Inscrito proteccion Ley 1448", "inscrito_proteccion_ley1448"),
    ("Fecha protección ley 1448", "fecha_proteccion_ley1448"),
    ("Anotación FDM Ley 1448", "anotacion_fmi_ley1448"),
    ("Inscripción URT", "inscripcion_urt"),
    ("Fecha de inscripción URT", "fecha_inscripcion_urt"),
    ("Anotación FMI URT", "anotacion_fmi_urt"),
    ("Vigencia fiscal", "vigencia_fiscal"),
    ("Observaciones", "observaciones"),
    ("Fecha visita predial", "fecha_visita_predial"),
    ("Nombre quien atendio", "nombre_quien_atendio"),
    ("Número de documento de quien atendio", "numero_documento_quien_atendio"),
    ("Categoría quien atendio", "categoria_quien_atendio"),
    ("Tipo de documento de quien atendio", "tipo_documento_quien_atendio"),
    ("Nombre encuestador", "nombre_encuestador"),
    ("Número de documento encuestador", "numero_documento_encuestador"),
    ("Tipo de documento encuestador", "tipo_documento_encuestador"),
]

# Household member fields, as (label, column), in report order.
HOUSEHOLD_FIELDS = [
    ("Documento de identidad", "documento_identidad"),
    ("Tipo de documento", "tipo_documento"),
    ("Organo emisor", "organo_emisor"),
    ("Fecha de emisión", "fecha_emision"),
    ("Primer nombre", "primer_nombre"),
    ("Segundo nombre", "segundo_nombre"),
    ("Primer apellido", "primer_apellido"),
    ("Segundo apellido", "segundo_apellido"),
    ("Fecha de nacimiento", "fecha_nacimiento"),
    ("Lugar de nacimiento", "lugar_nacimiento"),
    ("Nacionalidad", "nacionalidad"),
    ("Discapacidad", "discapacidad"),
    ("Género", "genero"),
    ("Habita predio", "habita_predio"),
    ("Parentesco", "parentesco"),
    ("Etnia", "etnia"),
    ("Dirección", "direccion"),
    ("Celular", "celular"),
]

# Market observation fields, as (label, column), in report order.
MARKET_FIELDS = [
    ("Disponible en el mercado", "disponible_mercado"),
    ("Tipo de oferta", "tipo_oferta"),
    ("Valor", "valor"),
    ("Nombre oferente", "nombre_oferente"),
    ("Teléfono contacto oferente", "telefono_contacto_oferente"),
    ("Observaciones", "observaciones"),
]

CARD_COLUMNS = [col for _, col in CARD_FIELDS]


def parcel_record_card(c: Cadastre, parcels: DataFrame | None = None) -> DataFrame:
    """Parcels with their record card's fields and ``card_id``.

    ``parcels`` defaults to ``predio`` (key ``t_id``).  A left join, so a
    parcel without a card keeps null card fields and one with several cards
    repeats.  Card columns that clash with parcel columns are not added.
    """
    p = c["predio"] if parcels is None else parcels
    own = set(p.columns)
    cards = c["predio_ficha"].where(F.col("crpredio").isNotNull()).select(
        F.col("crpredio").alias("__parcel"), F.col("t_id").alias("card_id"),
        *[col for col in CARD_COLUMNS if col not in own])
    return p.join(cards, p["t_id"] == cards["__parcel"], "left").drop("__parcel")


def _card_rows(c: Cadastre, table: str, cards: DataFrame | None) -> DataFrame:
    rows = c[table].where(F.col("fichapredio").isNotNull())
    if cards is not None:
        rows = rows.join(cards.select(F.col("card_id").alias("fichapredio")), "fichapredio",
                         "left_semi")
    return rows


def household_members(c: Cadastre, cards: DataFrame | None = None) -> DataFrame:
    """(card_id, member_id, 18 fields) of members of the given cards."""
    rows = _card_rows(c, "nucleofamiliar", cards)
    return rows.select(F.col("fichapredio").alias("card_id"), F.col("t_id").alias("member_id"),
                       *[col for _, col in HOUSEHOLD_FIELDS])


def market_offers(c: Cadastre, cards: DataFrame | None = None) -> DataFrame:
    """(card_id, offer_id, 6 fields) of market observations of the cards."""
    rows = _card_rows(c, "investigacionmercado", cards)
    return rows.select(F.col("fichapredio").alias("card_id"), F.col("t_id").alias("offer_id"),
                       *[col for _, col in MARKET_FIELDS])


def household_lists(c: Cadastre, cards: DataFrame | None = None) -> DataFrame:
    """(card_id, nucleofamiliar): id-ordered member nodes per card."""
    m = household_members(c, cards)
    nodes = m.select("card_id", nesting.node(
        "member_id", [(label, F.col(col)) for label, col in HOUSEHOLD_FIELDS]).alias("n"))
    return nesting.nest(nodes, "card_id", "n", "nucleofamiliar")


def market_lists(c: Cadastre, cards: DataFrame | None = None) -> DataFrame:
    """(card_id, investigacionmercado): id-ordered offer nodes per card."""
    m = market_offers(c, cards)
    nodes = m.select("card_id", nesting.node(
        "offer_id", [(label, F.col(col)) for label, col in MARKET_FIELDS]).alias("n"))
    return nesting.nest(nodes, "card_id", "n", "investigacionmercado")
