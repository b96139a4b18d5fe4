"""Reports for lookups: the documents of a few plots, without building nodes for the others."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from landbook import jobs
from landbook.functions.text import registry_folio
from landbook.operators.selection import lookups_frame


@pytest.fixture(scope="module")
def some_plots(cadastre):
    """Plots with parcels that have records held by a group, and one plot without links."""
    links = cadastre["col_uebaunit"]
    held = (cadastre["lc_derecho"].where("interesado_lc_agrupacioninteresados is not null")
            .select(F.col("unidad").alias("baunit")))
    linked = links.where("ue_lc_terreno is not null").join(held, "baunit", "left_semi").select("ue_lc_terreno")
    found = cadastre["lc_terreno"].join(linked.toDF("t_id"), "t_id", "left_semi").orderBy("t_id").limit(6)
    bare = cadastre["lc_terreno"].join(links.select(F.col("ue_lc_terreno").alias("t_id")), "t_id", "left_anti")
    return [r["t_id"] for r in found.select("t_id").union(bare.select("t_id").limit(1)).collect()]


@pytest.mark.parametrize("name", list(jobs.REPORTS))
def test_lookups_give_the_documents_of_the_whole_cadastre(cadastre, spark, some_plots, name):
    report = jobs.REPORTS[name]
    whole = {r["id"]: r["document"] for r in report(cadastre).where(F.col("id").isin(some_plots)).collect()}
    wanted = lookups_frame(spark, [(n, plot, None, None, None) for n, plot in enumerate(some_plots)])
    found = {r["id"]: r["document"] for r in report(cadastre, wanted).collect()}
    assert len(whole) == len(some_plots)
    assert found == whole


def test_one_lookup_by_each_criterion(cadastre, spark, sf_small):
    parcel = (cadastre["lc_predio"].where("numero_predial is not null and numero_predial_anterior is not null")
              .withColumn("fmi", registry_folio()).where("fmi is not null")
              .join(cadastre["col_uebaunit"].where("ue_lc_terreno is not null and ue_lc_construccion is null and "
                                                   "ue_lc_unidadconstruccion is null")
                    .select(F.col("baunit").alias("t_id"), "ue_lc_terreno"), "t_id")
              .join(cadastre["lc_terreno"].select(F.col("t_id").alias("ue_lc_terreno")), "ue_lc_terreno")
              .orderBy("t_id").first())
    criteria = {"plot_id": parcel["ue_lc_terreno"], "fmi": parcel["fmi"], "parcel_number": parcel["numero_predial"],
                "previous_parcel_number": parcel["numero_predial_anterior"]}
    for name, value in criteria.items():
        (request, text), = jobs.look_up(spark, sf_small, "record_card", **{name: value}).collect()
        plots = {plot["id"]: [p["id"] for p in plot["attributes"]["lc_predio"]] for plot in json.loads(text)["lc_terreno"]}
        assert request == 1
        assert parcel["t_id"] in plots[parcel["ue_lc_terreno"]], name


def test_a_lookup_that_finds_nothing(spark, sf_small):
    assert [tuple(r) for r in jobs.look_up(spark, sf_small, "legal", fmi="no such folio").collect()] == [
        (1, '{"lc_terreno":[]}')]


def test_criteria_are_checked(spark, sf_small):
    with pytest.raises(ValueError, match="either"):
        jobs.look_up(spark, sf_small, "basic")
    with pytest.raises(ValueError, match="unknown criteria: folio"):
        jobs.look_up(spark, sf_small, "basic", folio="1")
