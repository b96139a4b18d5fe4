"""Per-plot reports of the older edition of the cadastral model (2.2.1).

The same five reports as the newer edition - basic, physical, legal, economic
and record card - over the older tables (see ``landbook.sources.older_model``),
each returning ``(request_id, id, document)`` for the whole cadastre or for a
table of lookups.  Two optional modules extend them:

* ``record_card``: the parcel's record card (``predio_ficha``), its household
  members and market observations;
* ``valuation``: unit valuations with their rating, building floor counts
  and, in the economic report, the plot's shares of homogeneous zones.

With a module off its tables are not read.  The basic and physical reports
keep the module's keys with null values; the economic and record-card
reports leave the keys out, and the economic report also drops the zone
lists and the rating.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landbook.functions import json as J
from landbook.functions.text import point_text
from landbook.operators import boundaries, characteristics, older_tenure, overlay, sources
from landbook.operators import nesting
from landbook.operators.record_cards import (
    CARD_FIELDS,
    household_lists,
    market_lists,
    parcel_record_card,
)
from landbook.operators.selection import Selection, building_links, stored_selection
from landbook.operators.spatial import survey_points_in_buildings
from landbook.operators.structures import postal_address_lists
from landbook.operators.valuation import (
    building_valuation,
    rated_units,
    unit_valuation,
)
from landbook.plans.tree import TreeSpec, document, plot_roots, plot_tree
from landbook.sources.cadastre import Cadastre
from landbook.sources.older_model import shared_view

col = F.col


def _raw(name: str) -> J.Raw:
    """A text child list as a raw JSON value."""
    return J.Raw(col(name))


def _field(on: bool, column: str) -> Column:
    """The column when its module is on, else a null value under the same key."""
    return col(column) if on else F.lit(None).cast("string")


def _identity(place: bool = True, zone: bool = True) -> list:
    fields = [("Nombre", col("nombre"))]
    if place:
        fields += [("Departamento", col("departamento")), ("Municipio", col("municipio"))]
    if zone:
        fields += [("Zona", col("zona"))]
    return fields + [
        ("NUPRE", col("nupre")),
        ("FMI", col("fmi")),
        ("Número predial", col("numero_predial")),
        ("Número predial anterior", col("numero_predial_anterior")),
    ]


def _card_rows(on: bool):
    """Parcel rows joined to their record card when the module is on."""
    if not on:
        return {}
    return {"parcel": lambda c, parcels, selected: parcel_record_card(c, parcels)}


# -- basic ----------------------------------------------------------------------

def basic_spec(record_card: bool = True, valuation: bool = True) -> TreeSpec:
    rows = dict(_card_rows(record_card))
    if valuation:
        rows["unit"] = lambda c, units, selected: unit_valuation(c, units)
    return TreeSpec(
        plot=lambda c: [
            (c.label("Área de terreno", "terreno", "area_calculada"), col("area_calculada")),
            ("extdireccion", col("extdireccion")),
            ("predio", col("lc_predio")),
        ],
        parcel=lambda c: _identity() + [
            ("Tipo", col("tipo")),
            ("Destinación económica", _field(record_card, "destinacion_economica")),
            ("construccion", col("lc_construccion")),
        ],
        building=lambda c: [
            ("Área construcción", col("area_construccion")),
            ("extdireccion", col("extdireccion")),
            ("unidadconstruccion", col("lc_unidadconstruccion")),
        ],
        unit=lambda c: [
            ("Número de pisos", col("numero_pisos")),
            (c.label("Área construida", "unidadconstruccion", "area_construida"),
             col("area_construida")),
            ("Número de habitaciones", _field(valuation, "num_habitaciones")),
            ("Número de baños", _field(valuation, "num_banios")),
            ("Número de locales", _field(valuation, "num_locales")),
            ("Uso", _field(valuation, "uso")),
            ("Puntuación", _field(valuation, "puntuacion")),
            ("extdireccion", col("extdireccion")),
        ],
        addresses=True,
        address_lists=postal_address_lists,
        rows=rows,
    )


def basic_report(c: Cadastre, lookups: DataFrame | None = None, record_card: bool = True,
                 valuation: bool = True) -> DataFrame:
    """Plot with postal addresses, parcels, buildings and units with theirs,
    valuation fields of units and the economic use from the record card."""
    spec = basic_spec(record_card, valuation)
    return document(plot_tree(shared_view(c), spec, lookups), spec)


# -- economic -------------------------------------------------------------------

# Valuation fields of a unit in the economic report, as (label, column, unit
# column or None), after its appraisal, built area and floor count.
ECONOMIC_UNIT_FIELDS = [
    ("Uso", "uso", None),
    ("Destino económico", "destino_econo", None),
    ("Tipología", "tipologia", None),
    ("Puntuación", "puntuacion", None),
    ("Valor m2 construcción", "valor_m2_construccion", "valor_m2_construccion"),
    ("Año construcción", "anio_construction", None),
    ("Estado conservación", "estado_conservacion", None),
    ("Número de habitaciones", "num_habitaciones", None),
    ("Número de baños", "num_banios", None),
    ("Número de cocinas", "num_cocinas", None),
    ("Número de oficinas", "num_oficinas", None),
    ("Número de estudios", "num_estudios", None),
    ("Número de bodegas", "num_bodegas", None),
    ("Numero de locales", "num_locales", None),
    ("Número de salas", "num_salas", None),
    ("Número de comedores", "num_comedores", None),
    ("Material", "material", None),
    ("Estilo", "estilo", None),
    ("Acceso", "acceso", None),
    ("nivel de acceso", "nivel_de_acceso", None),
    ("Ubicación en copropiedad", "ubicacion_en_copropiedad", None),
    ("Disposición", "disposicion", None),
    ("Funcionalidad", "funcionalidad", None),
    ("Tipo de construcción", "construccion_tipo", None),
]

GEOECONOMIC_ZONES = "zona_homogenea_geoeconomica"
PHYSICAL_ZONES = "zona_homogenea_fisica"


def _zone_lists(c: Cadastre, table: str, with_value: bool, owners: DataFrame | None) -> DataFrame:
    """(owner_id, list) of zone nodes per plot, by zone id."""
    plots = nesting.among(c["lc_terreno"], "t_id", owners).select("t_id", F.col("poligono_creado").alias("geometria"))
    zones = c[table]
    if with_value:
        shares = overlay.geoeconomic_zone_overlay(plots, zones)
        attrs = [("Porcentaje", col("percent")), ("Valor", col("value")),
                 ("Identificador", col("code"))]
    else:
        shares = overlay.physical_zone_overlay(plots, zones)
        attrs = [("Porcentaje", col("percent")), ("Identificador", col("code"))]
    nodes = shares.select(col("plot_id").alias("owner_id"), nesting.node("zone_id", attrs).alias("n"))
    return nesting.nest(nodes, "owner_id", "n", "zones")


def economic_spec(c: Cadastre, record_card: bool = True, valuation: bool = True) -> TreeSpec:
    rows = dict(_card_rows(record_card))
    plot_lists = {}
    if valuation:
        rows["unit"] = rated_units
        if c.has(GEOECONOMIC_ZONES):
            plot_lists[GEOECONOMIC_ZONES] = lambda c, owners: _zone_lists(c, GEOECONOMIC_ZONES, True, owners)
        if c.has(PHYSICAL_ZONES):
            plot_lists[PHYSICAL_ZONES] = lambda c, owners: _zone_lists(c, PHYSICAL_ZONES, False, owners)

    def zone_attr(name):
        return J.Raw(J.render(col(name)) if name in plot_lists else F.lit("[]"))

    def plot(c):
        attrs = [
            (c.label("Avalúo terreno", "terreno", "avaluo_terreno"), col("avaluo_terreno")),
            (c.label("Área de terreno", "terreno", "area_calculada"), col("area_calculada")),
        ]
        if valuation:
            attrs += [(GEOECONOMIC_ZONES, zone_attr(GEOECONOMIC_ZONES)),
                      (PHYSICAL_ZONES, zone_attr(PHYSICAL_ZONES))]
        return attrs + [("predio", _raw("lc_predio"))]

    def parcel(c):
        attrs = _identity() + [
            (c.label("Avalúo predio", "predio", "avaluo_predio"), col("avaluo_predio")),
            ("Tipo", col("tipo")),
        ]
        if record_card:
            attrs.append(("Destinación económica", col("destinacion_economica")))
        return attrs + [("construccion", _raw("lc_construccion"))]

    def unit(c):
        attrs = [
            (c.label("Avalúo", "unidadconstruccion", "avaluo_unidad_construccion"),
             col("avaluo_unidad_construccion")),
            (c.label("Área construida", "unidadconstruccion", "area_construida"),
             col("area_construida")),
            ("Número de pisos", col("numero_pisos")),
        ]
        if valuation:
            for label, column, unit_col in ECONOMIC_UNIT_FIELDS:
                if unit_col is not None:
                    label = c.label(label, "unidad_construccion", unit_col)
                attrs.append((label, col(column)))
            attrs.append(("Calificación", J.Raw(col("rating"))))
        return attrs

    return TreeSpec(
        plot=plot,
        parcel=parcel,
        building=lambda c: [
            (c.label("Avalúo", "construccion", "avaluo_construccion"), col("avaluo_construccion")),
            ("Área construcción", col("area_construccion")),
            ("unidadconstruccion", _raw("lc_unidadconstruccion")),
        ],
        unit=unit,
        rows=rows,
        plot_lists=plot_lists,
        text=True,
    )


def economic_report(c: Cadastre, lookups: DataFrame | None = None, record_card: bool = True,
                    valuation: bool = True) -> DataFrame:
    """Stored appraisals at four levels; with valuation, 24 fields and a
    rating per unit and the plot's shares of homogeneous zones."""
    v = shared_view(c)
    spec = economic_spec(v, record_card, valuation)
    return document(plot_tree(v, spec, lookups), spec)


# -- record card ------------------------------------------------------------------

def _card_parcels(c: Cadastre, parcels: DataFrame, selected: bool) -> DataFrame:
    """Parcels with their record card and the card's two lists."""
    p = parcel_record_card(c, parcels)
    cards = p.select("card_id") if selected else None
    for build, name in ((household_lists, "nucleofamiliar"), (market_lists, "investigacionmercado")):
        lists = build(c, cards)
        p = nesting.left_join_spread(p, lists, "card_id", "t_id").withColumn(
            name, F.coalesce(col(name), F.array().cast(lists.schema[name].dataType)))
    return p


def record_card_spec(record_card: bool = True) -> TreeSpec:
    def parcel(c):
        attrs = _identity() + [("Tipo", col("tipo"))]
        if record_card:
            attrs += [(label, col(column)) for label, column in CARD_FIELDS]
            attrs += [("nucleofamiliar", col("nucleofamiliar")),
                      ("investigacionmercado", col("investigacionmercado"))]
        return attrs

    return TreeSpec(
        plot=lambda c: [
            (c.label("Área de terreno", "terreno", "area_calculada"), col("area_calculada")),
            ("predio", col("lc_predio")),
        ],
        parcel=parcel,
        rows={"parcel": _card_parcels} if record_card else {},
    )


def record_card_report(c: Cadastre, lookups: DataFrame | None = None,
                       record_card: bool = True) -> DataFrame:
    """Parcel identity; with the record card, 39 card fields, household
    members and market observations."""
    spec = record_card_spec(record_card)
    return document(plot_tree(shared_view(c), spec, lookups), spec)


# -- physical ---------------------------------------------------------------------

SOURCE_NODE = ("struct<id:bigint,attributes:struct<`Tipo de fuente espacial`:string,"
               "`Estado disponibilidad`:string,`Tipo principal`:string,"
               "`Fecha de entrega`:date,`Fecha de grabación`:date,`Archivo fuente`:string>>")


def _source_lists(level: str):
    def build(c, owners):
        return sources.source_lists(c, sources.OLDER_SPATIAL, level, "col_fuenteespacial", owners)
    return build


def _building_points(c: Cadastre, selection: Selection | None) -> DataFrame:
    """(request_id, owner_id, puntolevantamiento): points on the request's
    selected buildings, carried to plots; without a selection, on all buildings."""
    pts = ("puntolevantamiento", "localizacion_original")
    if selection is None:
        found = survey_points_in_buildings(c, None, pts, "poligono_creado")
        found = found.withColumn("request_id", col("plot_id"))
    else:
        chosen = (selection.parcels
                  .join(building_links(c).select("parcel_id", "building_id"), "parcel_id")
                  .select("request_id", "building_id").distinct())
        found = survey_points_in_buildings(c, chosen, pts, "poligono_creado")
    nodes = found.select("request_id", col("plot_id").alias("owner_id"), nesting.node(
        "point_id", [("coordenadas", point_text("point"))]).alias("n"))
    return nesting.nest(nodes, ["request_id", "owner_id"], "n", "puntolevantamiento")


def _plots_with_characteristics(c: Cadastre, plots: DataFrame, selected: bool) -> DataFrame:
    """Plot rows with the six land-characteristic lists, from one grouping."""
    ids = plots.select(col("t_id").alias("plot_id")) if selected else None
    lists = characteristics.land_characteristics(c, ids).withColumnRenamed("plot_id", "__plot")
    joined = plots.join(lists, plots["t_id"] == lists["__plot"], "left").drop("__plot")
    for table in characteristics.CHARACTERISTICS:
        joined = joined.withColumn(table, F.coalesce(
            col(table), nesting.empty_list(characteristics.NODE_TYPE)))
    return joined


def physical_spec(c: Cadastre, valuation: bool = True, require_building: bool = False) -> TreeSpec:
    has_sources = sources.has_sources(c, sources.OLDER_SPATIAL)
    has_lines = boundaries.has_boundaries(c, boundaries.OLDER)
    has_characteristics = bool(characteristics.present(c))
    plot_lists, building_lists, unit_lists = {}, {}, {}
    if has_sources:
        plot_lists["col_fuenteespacial"] = _source_lists("plot")
        building_lists["col_fuenteespacial"] = _source_lists("building")
        unit_lists["col_fuenteespacial"] = _source_lists("unit")
    if has_lines:
        for side, tag in (("outer", "externos"), ("inner", "internos")):
            plot_lists[f"lindero {tag}"] = (
                lambda c, plots, s=side: boundaries.boundary_lists(c, s, boundaries.OLDER, plots))
            plot_lists[f"puntolindero {tag}"] = (
                lambda c, plots, s=side: boundaries.boundary_point_lists(
                    c, s, boundaries.OLDER, coordinates_label="coordenadas", plots=plots))
    rows = {}
    if has_characteristics:
        rows["plot"] = _plots_with_characteristics
    if valuation:
        rows["unit"] = lambda c, units, selected: unit_valuation(c, units)
        rows["building"] = lambda c, buildings, selected: building_valuation(c, buildings)

    def listed(lists, name: str, node_type: str) -> Column:
        return col(name) if name in lists else nesting.empty_list(node_type)

    def boundary_node(c):
        label = c.label("Longitud", "lindero", "longitud")
        return f"struct<id:bigint,attributes:struct<`{label}`:decimal(16,1)>>"

    point_node = "struct<id:bigint,attributes:struct<Nombre:string,coordenadas:string>>"

    def side(tag, c):
        return F.struct(listed(plot_lists, f"lindero {tag}", boundary_node(c)).alias("lindero"),
                        listed(plot_lists, f"puntolindero {tag}", point_node).alias("puntolindero"))

    def plot(c):
        attrs = [
            (c.label("Área registral", "terreno", "area_registral"), col("area_registral")),
            (c.label("Área calculada", "terreno", "area_calculada"), col("area_calculada")),
            ("predio", col("lc_predio")),
        ]
        for table in characteristics.CHARACTERISTICS:
            value = col(table) if has_characteristics \
                else nesting.empty_list(characteristics.NODE_TYPE)
            attrs.append((table, value))
        return attrs + [
            ("Linderos externos", side("externos", c)),
            ("Linderos internos", side("internos", c)),
            ("puntolevantamiento", col("puntolevantamiento")),
            ("col_fuenteespacial", listed(plot_lists, "col_fuenteespacial", SOURCE_NODE)),
        ]

    return TreeSpec(
        plot=plot,
        parcel=lambda c: _identity(place=False, zone=False) + [
            ("construccion", col("lc_construccion")),
        ],
        building=lambda c: [
            ("Área construcción", col("area_construccion")),
            ("Ńúmero de pisos", _field(valuation, "valuation_floors")),
            ("col_fuenteespacial", listed(building_lists, "col_fuenteespacial", SOURCE_NODE)),
            ("unidadconstruccion", col("lc_unidadconstruccion")),
        ],
        unit=lambda c: [
            ("Número de pisos", col("numero_pisos")),
            ("Uso", _field(valuation, "uso")),
            ("Puntuación", _field(valuation, "puntuacion")),
            ("Tipología", _field(valuation, "tipologia")),
            ("Destino económico", _field(valuation, "destino_econo")),
            ("Tipo de construcción", _field(valuation, "construccion_tipo")),
            (c.label("Área privada construida", "unidadconstruccion", "area_privada_construida"),
             col("area_privada_construida")),
            (c.label("Área construida", "unidadconstruccion", "area_construida"),
             col("area_construida")),
            ("col_fuenteespacial", listed(unit_lists, "col_fuenteespacial", SOURCE_NODE)),
        ],
        require_building=require_building,
        plot_lists=plot_lists,
        building_lists=building_lists,
        unit_lists=unit_lists,
        rows=rows,
        request_lists={"puntolevantamiento": _building_points},
    )


def physical_report(c: Cadastre, lookups: DataFrame | None = None, valuation: bool = True,
                    require_building: bool = False) -> DataFrame:
    """Areas, building tree with spatial sources, land characteristics,
    boundaries with their points and survey points on selected buildings."""
    v = shared_view(c)
    spec = physical_spec(v, valuation, require_building)
    return document(plot_tree(v, spec, lookups), spec)


# -- legal ------------------------------------------------------------------------

def legal_parcel_nodes(c: Cadastre, parcels: DataFrame | None = None) -> DataFrame:
    """(parcel_id, n_id, n): parcel JSON nodes with their four record lists."""
    lists = older_tenure.record_lists(c, parcels)
    p = c["lc_predio"]
    if parcels is not None:
        p = p.join(parcels.select(col("parcel_id").alias("t_id")), "t_id", "left_semi")
    p = p.join(lists.withColumnRenamed("parcel_id", "t_id"), "t_id", "left")
    kinds = [table for table, _, _ in older_tenure.KINDS.values()]
    attrs = J.obj(_identity(place=False, zone=False) + [
        (table, J.Raw(F.coalesce(col(table), F.lit("[]")))) for table in kinds])
    return p.select(col("t_id").alias("parcel_id"), col("t_id").alias("n_id"),
                    J.node_text(col("t_id"), attrs).alias("n"))


def legal_report(c: Cadastre, lookups: DataFrame | None = None) -> DataFrame:
    """Per parcel its rights, restrictions, responsibilities and mortgages,
    each with its sources and one holder: its group, else its party."""
    v = shared_view(c)
    selection = None if lookups is None else stored_selection(v, lookups)
    roots = plot_roots(v, lambda parcels: legal_parcel_nodes(v, parcels), selection, text=True)
    attrs = J.obj([
        (v.label("Área de terreno", "terreno", "area_calculada"), col("area_calculada")),
        ("predio", J.Raw(col("lc_predio"))),
    ])
    return roots.select("request_id", col("t_id").alias("id"),
                        J.node_text(col("t_id"), attrs).alias("document"))
