"""Older-edition reports and their building blocks on a small hand-built cadastre.

The rows are made up for the test.  They include the awkward cases: a
building shared by two parcels, a unit with two valuations and one with
none, a valuation with both rating kinds, records whose holder is missing,
a group share with a zero denominator, a source with two files, an address
naming two levels and survey points on a footprint's edge.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from landbook import Cadastre
from landbook.operators import characteristics, domains, older_tenure, record_cards, spatial
from landbook.operators import valuation
from landbook.operators.structures import postal_addresses
from landbook.plans import older
from landbook.sources.older_model import shared_view


def square(x0, y0, x1, y1):
    x0, y0, x1, y1 = float(x0), float(y0), float(x1), float(y1)
    return [[[{"x": x0, "y": y0}, {"x": x1, "y": y0}, {"x": x1, "y": y1},
              {"x": x0, "y": y1}, {"x": x0, "y": y0}]]]


POLY = "array<array<array<struct<x:double,y:double>>>>"
POINT = "struct<x:double,y:double,z:double>"


@pytest.fixture(scope="module")
def old(spark):
    def df(rows, schema):
        return spark.createDataFrame(rows, schema)

    t = {}
    t["terreno"] = df([(1, 100.0, 90.0, 1000.0, square(0, 0, 10, 10)),
                       (2, 50.0, None, None, None)],
                      f"t_id long, area_registral double, area_calculada double, "
                      f"avaluo_terreno double, poligono_creado {POLY}")
    t["predio"] = df([(10, "A", "D", "M", "01", "N10", "001-10", "P10", "Q10", 500.0, "Privado"),
                      (11, "B", "D", "M", "01", "N11", "001-11", "P11", None, None, "Publico"),
                      (12, "C", None, None, None, None, None, None, None, None, None)],
                     "t_id long, nombre string, departamento string, municipio string, "
                     "zona string, nupre string, fmi string, numero_predial string, "
                     "numero_predial_anterior string, avaluo_predio double, tipo string")
    t["uebaunit"] = df([(100, 10, 1, None, None), (101, 11, 1, None, None),
                        (102, 10, None, 20, None), (103, 11, None, 20, None),
                        (104, 10, None, 21, None)],
                       "t_id long, baunit_predio long, ue_terreno long, ue_construccion long, "
                       "ue_unidadconstruccion long")
    t["construccion"] = df([(20, 50.0, 300.0, square(2, 2, 4, 4)), (21, 30.0, 100.0, None)],
                           f"t_id long, area_construccion double, avaluo_construccion double, "
                           f"poligono_creado {POLY}")
    t["unidadconstruccion"] = df([(30, 20, 2, 40.0, 35.0, 200.0), (31, 20, 1, 10.0, None, 50.0),
                                  (32, 21, 1, 5.0, None, None)],
                                 "t_id long, construccion long, numero_pisos int, "
                                 "area_construida double, area_privada_construida double, "
                                 "avaluo_unidad_construccion double")
    t["avaluounidadconstruccion"] = df([(40, 30, 50), (41, 30, 51), (42, 31, 52)],
                                       "t_id long, ucons long, aucons long")
    fields = ", ".join(f"{f} string" for f in valuation.UNIT_VALUATION_FIELDS
                       if f not in ("uso", "puntuacion", "num_habitaciones"))
    nulls = (None,) * (len(valuation.UNIT_VALUATION_FIELDS) - 3)
    val = df([(50, "Residencial", 10, 3) + nulls, (51, "Comercial", 5, None) + nulls,
              (52, "Anexo", None, None) + nulls],
             f"t_id long, uso string, puntuacion int, num_habitaciones int, {fields}")
    t["unidad_construccion"] = val.select("t_id", *valuation.UNIT_VALUATION_FIELDS)
    conv_cols = ", ".join(f"{c} string" for _, c in valuation.CONVENTIONAL_RATING[1:])
    t["calificacion_convencional"] = df(
        [(60, 50, "Residencial") + (None,) * (len(valuation.CONVENTIONAL_RATING) - 1)],
        f"t_id long, unidadconstruccion long, tipo_calificar string, {conv_cols}")
    t["calificacion_no_convencional"] = df(
        [(61, 50, "Kiosco", "d", 7), (62, 52, "Ramada", None, 3)],
        "t_id long, unidadconstruccion long, tipo_anexo string, descripcion_anexo string, "
        "puntaje_anexo int")
    t["avaluoconstruccion"] = df([(45, 20, 46)], "t_id long, cons long, acons long")
    t["avaluos_v2_2_1avaluos_construccion"] = df([(46, 3)], "t_id long, numero_pisos int")
    t["extdireccion"] = df([(70, 1, None, None, "Colombia", None, None, "110", None, "Calle 1"),
                            (71, None, None, 30, "Colombia", None, None, None, None, "Apto 1"),
                            (72, 1, 20, None, "Colombia", None, None, None, None, "Calle 2")],
                           "t_id long, terreno_ext_direccion_id long, "
                           "construccion_ext_direccion_id long, "
                           "unidadconstruccion_ext_direccion_id long, pais string, "
                           "departamento string, ciudad string, codigo_postal string, "
                           "apartado_correo string, nombre_calle string")
    card_cols = ", ".join(f"{c} string" for c in record_cards.CARD_COLUMNS
                          if c != "destinacion_economica")
    t["predio_ficha"] = df(
        [(80, 10, "Habitacional") + (None,) * (len(record_cards.CARD_COLUMNS) - 1)],
        f"t_id long, crpredio long, destinacion_economica string, {card_cols}")
    hh_cols = ", ".join(f"{c} string" for _, c in record_cards.HOUSEHOLD_FIELDS[1:])
    t["nucleofamiliar"] = df([(90, 80, "1") + (None,) * (len(record_cards.HOUSEHOLD_FIELDS) - 1)],
                             f"t_id long, fichapredio long, documento_identidad string, {hh_cols}")
    t["investigacionmercado"] = df([(91, 80, True, "Venta", 1000.0, None, None, None)],
                                   "t_id long, fichapredio long, disponible_mercado boolean, "
                                   "tipo_oferta string, valor double, nombre_oferente string, "
                                   "telefono_contacto_oferente string, observaciones string")
    t["col_interesado"] = df([(200, "Persona_Natural", "111", "CC", "Ana", None, "Femenino"),
                              (201, "Persona_No_Natural", "900", "NIT", "Empresa", "Sociedad", None),
                              (202, "Persona_Natural", "222", "XX", "Luis", None, "Masculino")],
                             "t_id long, tipo string, documento_identidad string, "
                             "tipo_documento string, nombre string, "
                             "tipo_interesado_juridico string, genero string")
    t["col_interesadodocumentotipo"] = df([(1, "CC", "Cédula"), (2, "NIT", "NIT")],
                                          "t_id long, ilicode string, dispname string")
    t["interesado_contacto"] = df([(210, 200, "300", None, None, "a@x", "Catastro")],
                                  "t_id long, interesado long, telefono1 string, "
                                  "telefono2 string, domicilio_notificacion string, "
                                  "correo_electronico string, origen_datos string")
    t["la_agrupacion_interesados"] = df([(220, "Civil", "G1")],
                                        "t_id long, ai_tipo string, nombre string")
    t["miembros"] = df([(230, 220, 200), (231, 220, 202)],
                       "t_id long, agrupacion long, interesados_col_interesado long")
    t["fraccion"] = df([(240, 230, 1, 2), (241, 231, 1, 0)],
                       "t_id long, miembros_participacion long, numerador int, denominador int")
    rec = ("t_id long, tipo string, {code} string, descripcion string, "
           "interesado_col_interesado long, interesado_la_agrupacion_interesados long, "
           "unidad_predio long")
    t["col_derecho"] = df([(300, "Dominio", "C1", "d", 200, None, 10),
                           (301, "Posesion", None, None, 999, None, 10),
                           (302, "Dominio", None, None, 201, 220, 11)],
                          rec.format(code="codigo_registral_derecho"))
    t["col_restriccion"] = df([(310, "Servidumbre", None, None, 201, None, 10)],
                              rec.format(code="codigo_registral_restriccion"))
    t["col_responsabilidad"] = df([(320, "Obligacion", None, None, 202, 999, 11)],
                                  rec.format(code="codigo_registral_responsabilidad"))
    t["col_hipoteca"] = df([(330, "Hipoteca", "H1", None, None, None, 10)],
                           rec.format(code="codigo_registral_hipoteca"))
    t["col_fuenteadministrativa"] = df([(400, "Escritura", "E1", "Disponible")],
                                       "t_id long, tipo string, nombre string, "
                                       "estado_disponibilidad string")
    t["rrrfuente"] = df([(410, 400, 300, None, None, None)],
                        "t_id long, rfuente long, rrr_col_derecho long, rrr_col_restriccion long, "
                        "rrr_col_responsabilidad long, rrr_col_hipoteca long")
    t["extarchivo"] = df([(420, "a.pdf", 400, None), (421, "b.pdf", 400, None)],
                         "t_id long, datos string, col_fuenteadminstrtiva_ext_archivo_id long, "
                         "col_fuenteespacial_ext_archivo_id long")
    t["puntolevantamiento"] = df([(500, {"x": 3.0, "y": 3.0, "z": None}),
                                  (501, {"x": 2.0, "y": 3.0, "z": 1.5}),
                                  (502, {"x": 9.0, "y": 9.0, "z": None})],
                                 f"t_id long, localizacion_original {POINT}")
    t["col_territorioagricola_terreno_territorio_agricola"] = df(
        [(600, "Cultivo", 1), (599, "Pasto", 1)], "t_id long, avalue string, "
                                                  "terreno_territorio_agricola long")
    t["col_servidumbretipo_terreno_servidumbre"] = df(
        [(610, "Transito", 2)], "t_id long, avalue string, terreno_servidumbre long")
    units = {("terreno", "area_calculada"): "m2"}
    return Cadastre(spark, t, units)


def _doc(df, plot_id):
    rows = [r.document for r in df.where(F.col("id") == plot_id).collect()]
    assert len(rows) == 1
    return json.loads(rows[0])


def _by_id(nodes):
    return {n["id"]: n["attributes"] for n in nodes}


def test_basic_report_tree_valuations_cards_and_addresses(old):
    doc = _doc(older.basic_report(old), 1)
    attrs = doc["attributes"]
    assert attrs["Área de terreno [m2]"] == 90.0
    assert [a["id"] for a in attrs["extdireccion"]] == [70, 72]
    parcels = _by_id(attrs["predio"])
    assert sorted(parcels) == [10, 11]
    assert parcels[10]["Destinación económica"] == "Habitacional"
    assert parcels[11]["Destinación económica"] is None
    # The shared building appears under both parcels.
    assert [b["id"] for b in parcels[10]["construccion"]] == [20, 21]
    assert [b["id"] for b in parcels[11]["construccion"]] == [20]
    b20 = _by_id(parcels[10]["construccion"])[20]
    assert [a["id"] for a in b20["extdireccion"]] == [72]
    units = b20["unidadconstruccion"]
    # Unit 30 has two valuations and appears twice; unit 31 has one.
    assert [u["id"] for u in units] == [30, 30, 31]
    assert sorted(u["attributes"]["Uso"] for u in units[:2]) == ["Comercial", "Residencial"]
    assert [a["id"] for a in units[0]["attributes"]["extdireccion"]] == [71]
    u32 = parcels[10]["construccion"][1]["attributes"]["unidadconstruccion"][0]
    assert u32["id"] == 32 and u32["attributes"]["Uso"] is None


def test_basic_report_by_folio_selects_only_that_parcel(old, spark):
    from landbook.operators.selection import lookups_frame

    lk = lookups_frame(spark, [(7, None, "001-11", None, None), (8, None, "nope", None, None)])
    rows = older.basic_report(old, lk).collect()
    assert [(r.request_id, r.id) for r in rows] == [(7, 1)]
    parcels = json.loads(rows[0].document)["attributes"]["predio"]
    assert [p["id"] for p in parcels] == [11]


def test_modules_off_keep_keys_with_nulls_or_leave_them_out(old):
    basic = _doc(older.basic_report(old, record_card=False, valuation=False), 1)
    parcel = basic["attributes"]["predio"][0]["attributes"]
    assert "Destinación económica" in parcel and parcel["Destinación económica"] is None
    unit = parcel["construccion"][0]["attributes"]["unidadconstruccion"][0]["attributes"]
    assert unit["Uso"] is None and unit["Puntuación"] is None
    econ = _doc(older.economic_report(old, record_card=False, valuation=False), 1)
    assert "zona_homogenea_geoeconomica" not in econ["attributes"]
    eparcel = econ["attributes"]["predio"][0]["attributes"]
    assert "Destinación económica" not in eparcel
    eunit = eparcel["construccion"][0]["attributes"]["unidadconstruccion"][0]["attributes"]
    assert "Calificación" not in eunit and "Uso" not in eunit
    card = _doc(older.record_card_report(old, record_card=False), 1)
    assert "nucleofamiliar" not in card["attributes"]["predio"][0]["attributes"]


def test_economic_rating_is_an_object_or_an_empty_list(old):
    econ = _doc(older.economic_report(old), 1)
    parcels = _by_id(econ["attributes"]["predio"])
    units = parcels[10]["construccion"][0]["attributes"]["unidadconstruccion"]
    ratings = {(u["id"], u["attributes"]["Uso"]): u["attributes"]["Calificación"] for u in units}
    # Valuation 50 has both kinds: the conventional one wins.
    assert ratings[(30, "Residencial")]["id"] == 60
    assert ratings[(30, "Residencial")]["attributes"]["Tipo calificar"] == "Residencial"
    assert ratings[(30, "Comercial")] == []
    assert ratings[(31, "Anexo")] == {"id": 62, "attributes": {
        "Tipo de anexo": "Ramada", "Descripción anexo": None, "Puntaje anexo": 3}}
    assert econ["attributes"]["zona_homogenea_geoeconomica"] == []


def test_unit_rating_rows(old):
    rows = {r.valuation_id: (r.rating_kind, r.rating_id) for r in valuation.unit_rating(old).collect()}
    assert rows == {50: ("conventional", 60), 51: (None, None), 52: ("unconventional", 62)}


def test_record_card_report_lists(old):
    doc = _doc(older.record_card_report(old), 1)
    parcels = _by_id(doc["attributes"]["predio"])
    assert [m["id"] for m in parcels[10]["nucleofamiliar"]] == [90]
    assert parcels[10]["investigacionmercado"][0]["attributes"]["Valor"] == 1000.0
    assert parcels[11]["nucleofamiliar"] == [] and parcels[11]["Localidad/Comuna"] is None
    assert len([k for k in parcels[10] if k in dict(record_cards.CARD_FIELDS)]) == 39


def test_legal_report_holders_sources_and_shares(old):
    doc = _doc(older.legal_report(old), 1)
    parcels = _by_id(doc["attributes"]["predio"])
    rights = _by_id(parcels[10]["col_derecho"])
    r300 = rights[300]
    assert r300["Tipo de derecho"] == "Dominio" and r300["Código registral"] == "C1"
    assert [s["attributes"]["Archivo fuente"] for s in r300["col_fuenteadministrativa"]] == \
        ["a.pdf", "b.pdf"]
    party = r300["col_interesado"][0]
    assert party["attributes"]["Cédula"] == "111"
    assert party["attributes"]["Género"] == "Femenino"
    assert party["attributes"]["interesado_contacto"][0]["attributes"]["Correo_Electrónico"] == "a@x"
    # A missing party leaves an empty party list.
    assert rights[301]["col_interesado"] == [] and "la_agrupacion_interesados" not in rights[301]
    restriction = _by_id(parcels[10]["col_restriccion"])[310]
    entity = restriction["col_interesado"][0]["attributes"]
    assert entity["Tipo interesado jurídico"] == "Sociedad" and "Género" not in entity
    assert _by_id(parcels[10]["col_hipoteca"])[330]["col_interesado"] == []
    # Parcel 11: the group wins over the party; a missing group falls back to the party.
    group = _by_id(parcels[11]["col_derecho"])[302]["la_agrupacion_interesados"][0]
    members = _by_id(group["attributes"]["col_interesado"])
    assert members[200]["fraccion"] == 50.0
    assert members[202]["fraccion"] is None
    assert members[202]["Documento de identidad"] == "222"
    resp = _by_id(parcels[11]["col_responsabilidad"])[320]
    assert resp["col_interesado"][0]["id"] == 202


def test_holder_choice_and_parcel_tenure(old):
    choice = {(r.kind, r.record_id): (r.holder, r.holder_id)
              for r in older_tenure.holder_choice(old).collect()}
    assert choice[("right", 302)] == ("group", 220)
    assert choice[("right", 301)] == ("party", None)
    assert choice[("responsibility", 320)] == ("party", 202)
    mortgages = older_tenure.parcel_tenure(old, "mortgage").collect()
    assert [(r.parcel_id, r.record_id, r.code) for r in mortgages] == [(10, 330, "H1")]
    assert all(r.sources is not None for r in mortgages)


def test_physical_report_sources_characteristics_and_building_points(old):
    doc = _doc(older.physical_report(old), 1)
    attrs = doc["attributes"]
    assert [n["attributes"]["avalue"] for n in
            attrs["col_territorioagricola_terreno_territorio_agricola"]] == ["Pasto", "Cultivo"]
    assert attrs["col_servidumbretipo_terreno_servidumbre"] == []
    assert attrs["Linderos externos"] == {"lindero": [], "puntolindero": []}
    # Building 20 belongs to parcels 10 and 11, both on plot 1: each point twice.
    pts = attrs["puntolevantamiento"]
    assert [p["id"] for p in pts] == [500, 500, 501, 501]
    assert pts[2]["attributes"]["coordenadas"] == "2 3 1.5"
    b20 = _by_id(_by_id(attrs["predio"])[10]["construccion"])[20]
    assert b20["Ńúmero de pisos"] == 3
    other = _doc(older.physical_report(old), 2)["attributes"]
    assert [n["attributes"]["avalue"] for n in
            other["col_servidumbretipo_terreno_servidumbre"]] == ["Transito"]


def test_survey_points_in_buildings_matches_brute_force(old):
    c = shared_view(old)
    got = sorted((r.building_id, r.plot_id, r.point_id) for r in spatial.survey_points_in_buildings(
        c, None, ("puntolevantamiento", "localizacion_original"), "poligono_creado").collect())
    # Brute force: footprint 20 is the square [2, 4] x [2, 4]; it reaches plot 1 twice.
    inside = [pid for pid, x, y in [(500, 3, 3), (501, 2, 3), (502, 9, 9)]
              if 2 <= x <= 4 and 2 <= y <= 4]
    assert got == sorted((20, 1, p) for p in inside for _ in range(2))


def test_postal_addresses_list_every_level_named(old):
    rows = sorted((r.level, r.owner_id, r.address_id) for r in postal_addresses(old).collect())
    assert rows == [("building", 20, 72), ("plot", 1, 70), ("plot", 1, 72), ("unit", 30, 71)]


def test_land_characteristics_one_row_per_plot(old):
    rows = {r.plot_id: r for r in characteristics.land_characteristics(old).collect()}
    assert sorted(rows) == [1, 2]
    assert [n.id for n in rows[1]["col_territorioagricola_terreno_territorio_agricola"]] == [599, 600]
    assert rows[1]["col_cuerpoagua_terreno_evidencia_cuerpo_agua"] == []


def test_decode_domain_by_id_and_by_code(spark):
    domain = spark.createDataFrame([(1, "A.B", "A - B"), (2, "C", "Ce"), (2, "C", "Ca")],
                                   "t_id long, ilicode string, dispname string")
    df = spark.createDataFrame([(10, 1), (11, 2), (12, 3), (13, None)], "id long, code long")
    got = {r.id: (r.code, r.ili) for r in
           domains.decode_domain(df, "code", domain, keep_code="ili").collect()}
    assert got == {10: ("A - B", "A.B"), 11: ("Ca", "C"), 12: (None, None), 13: (None, None)}
    text = spark.createDataFrame([(1, "C"), (2, "Z")], "id long, code string")
    got = {r.id: r.code for r in domains.decode_domain(text, "code", domain, match="ilicode").collect()}
    assert got == {1: "Ca", 2: None}


def test_unit_labelled_measures(spark):
    props = spark.createDataFrame(
        [("t", "area", "m2"), ("t", "area", "ha"), ("t", "value", None), ("u", "value", "COP")],
        "tablename string, columnname string, setting string")
    units = {(r.tablename, r.columnname): r.suffix for r in domains.column_units(props).collect()}
    assert units == {("t", "area"): " [ha]", ("u", "value"): " [COP]"}
    df = spark.createDataFrame([(1, 2.5, 7)], "id long, area double, value int")
    got = sorted(tuple(r) for r in domains.unit_labelled_measures(
        df, "t", "id", [("Área", "area"), ("Valor", "value")], props).collect())
    assert got == [(1, "area", "Área [ha]", "2.5"), (1, "value", "Valor", "7")]


@pytest.mark.parametrize("report", ["basic_report", "economic_report", "legal_report",
                                    "record_card_report"])
def test_older_report_plans_stay_in_the_jvm_without_pair_products(old, spark, report):
    from landbook.operators.selection import lookups_frame

    lk = lookups_frame(spark, [(1, 1, "001-10", None, None)])
    for lookups in (None, lk):
        df = getattr(older, report)(old, lookups)
        plan = df._jdf.queryExecution().executedPlan().toString()
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                    "ArrowEvalPython"):
            assert bad not in plan, (report, bad)


def test_left_join_spread_equals_a_left_join_and_spreads_null_keys(spark):
    from landbook.operators.nesting import left_join_spread

    left = spark.range(1, 2001).select(F.col("id").alias("row_id"),
                                       F.when(F.col("id") % 10 == 0, F.col("id") + 5000)
                                       .alias("key"))
    right = spark.range(5000, 7001).select(F.col("id").alias("key"),
                                           (F.col("id") * 2).alias("value"))
    got = {r.row_id: (r.key, r.value) for r in
           left_join_spread(left, right, "key", "row_id").collect()}
    want = {r.row_id: (r.key, r.value) for r in left.join(right, "key", "left").collect()}
    assert got == want and len(got) == 2000
    # The null keys are hashed on distinct negative values, not on null.
    probe = left.where(F.col("key").isNull()).select(
        F.coalesce(F.col("key"), -F.col("row_id") - 1).alias("k")).repartition(8, "k")
    sizes = probe.rdd.glom().map(len).collect()
    assert max(sizes) < sum(sizes) / 2


def test_reading_an_older_folder_needs_the_tree_tables(spark, tmp_path):
    from landbook.sources import older_model

    spark.createDataFrame([(1, 10.0)], "t_id long, area_calculada double").write.parquet(
        str(tmp_path / "terreno.parquet"))
    with pytest.raises(FileNotFoundError):
        older_model.read(spark, str(tmp_path))


def test_older_lookups_in_one_batch_equal_single_lookups(old, spark):
    from landbook.operators.selection import lookups_frame

    rows = [(1, 1, None, None, None), (2, None, "001-11", None, None),
            (3, None, None, "P10", None), (4, None, None, None, "Q10"), (5, 99, None, None, None)]
    for report in (older.basic_report, older.legal_report, older.economic_report):
        batch = {(r.request_id, r.id): r.document
                 for r in report(old, lookups_frame(spark, rows)).collect()}
        single = {}
        for row in rows:
            single.update({(r.request_id, r.id): r.document
                           for r in report(old, lookups_frame(spark, [row])).collect()})
        assert batch == single
        assert {k[0] for k in batch} == {1, 2, 3, 4}
