"""Documents behind records and survey objects, on hand-made rows.

The rows are made up for the test: a deed with two files, a deed without
files, a link to a document that does not exist, a link with no document,
and survey plans of a plot, a building and a unit.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from landbook import Cadastre
from landbook.operators import sources


@pytest.fixture(scope="module")
def documented(spark, cadastre):
    plot = cadastre["lc_terreno"].agg(F.min("t_id")).first()[0]
    right = cadastre["lc_derecho"].where(F.col("unidad").isNotNull()).agg(F.min("t_id")).first()[0]
    df = spark.createDataFrame
    admin = df([(1, "Escritura", "Notaria 1", "Disponible"), (2, "Sentencia", None, None)],
               "t_id long, tipo string, ente_emisor string, estado_disponibilidad string")
    admin_links = df([(10, 1, right, None), (11, 2, right, None), (12, 99, right, None),
                      (13, None, right, None)],
                     "t_id long, fuente_administrativa long, rrr_lc_derecho long, "
                     "rrr_lc_restriccion long")
    plans = df([(3, "Plano", "Disponible", "Documento", None)],
               "t_id long, tipo string, estado_disponibilidad string, tipo_principal string, "
               "fecha_documento_fuente date")
    plan_links = df([(20, 3, plot, None, None), (21, 3, None, 555, None), (22, 3, None, None, 777)],
                    "t_id long, fuente_espacial long, ue_lc_terreno long, ue_lc_construccion long, "
                    "ue_lc_unidadconstruccion long")
    files = df([(30, "a.pdf", 1, None), (31, "b.pdf", 1, None), (32, "p.dwg", None, 3)],
               "t_id long, datos string, lc_fuenteadministrtiva_ext_archivo_id long, "
               "lc_fuenteespacial_ext_archivo_id long")
    c = cadastre.with_tables(lc_fuenteadministrativa=admin, col_rrrfuente=admin_links,
                             lc_fuenteespacial=plans, col_uefuente=plan_links, extarchivo=files)
    return c, plot, right


def test_administrative_sources_one_row_per_file(documented):
    c, _, right = documented
    rows = sorted((r.record_id, r.source_id, r.tipo, r.datos) for r in
                  sources.administrative_sources(c).collect())
    # Two files of deed 1 and deed 2 without files; links to a missing deed
    # and without a deed are skipped.
    assert rows == [(right, 1, "Escritura", "a.pdf"), (right, 1, "Escritura", "b.pdf"),
                    (right, 2, "Sentencia", None)]


def test_spatial_sources_at_every_level(documented):
    c, plot, _ = documented
    rows = sorted((r.level, r.owner_id, r.datos) for r in sources.spatial_sources(c).collect())
    assert rows == [("building", 555, "p.dwg"), ("plot", plot, "p.dwg"), ("unit", 777, "p.dwg")]
