"""Cadastres that store code ids: reports show display names; folders and catalogs read alike."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from landbook import Cadastre
from landbook.operators import domains, tenure
from landbook.sources.schemas import CODE_LISTS, TABLES


def shown(code):
    """Made-up display name of a code."""
    return F.concat(F.lit("«"), F.regexp_replace(code, "_", " "), F.lit("»"))


def code_list(frames, first_id):
    """A list of all codes of some columns, with ids in order of the code."""
    codes = sorted({row[0] for frame in frames for row in frame.distinct().collect() if row[0] is not None})
    return {code: first_id + i for i, code in enumerate(codes)}


@pytest.fixture(scope="module")
def coded_folder(spark, cadastre, tmp_path_factory):
    """The export's tables as a database stores them: ids in coded columns, and the code lists."""
    folder = str(tmp_path_factory.mktemp("coded"))
    columns = {}
    for table, coded in CODE_LISTS.items():
        for column, name in coded.items():
            if table in TABLES:
                columns.setdefault(name, []).append((table, column))
    ids = {name: code_list([cadastre[t].select(c) for t, c in places], 1000 * (i + 1))
           for i, (name, places) in enumerate(columns.items())}
    for name, codes in ids.items():
        rows = spark.createDataFrame([(i, code) for code, i in codes.items()] or [(0, "none")], "t_id long, ilicode string")
        rows.withColumn("dispname", shown(F.col("ilicode"))).write.parquet(f"{folder}/{name}.parquet")
    for table in TABLES:
        df = cadastre[table]
        for column, name in CODE_LISTS.get(table, {}).items():
            pairs = [F.lit(x) for pair in ids[name].items() for x in pair]
            df = df.withColumn(column, F.try_element_at(F.create_map(*pairs), F.col(column)).cast("long")
                               if pairs else F.lit(None).cast("long"))
        df.write.parquet(f"{folder}/{table}.parquet")
    return folder


def with_shown_codes(cadastre):
    """The export with display names in place of codes; parties keep their code for the rule on legal entities."""
    frames = {}
    for table, coded in CODE_LISTS.items():
        if table in TABLES:
            df = cadastre[table]
            if table == "lc_interesado":
                df = df.withColumn("tipo_ilicode", F.col("tipo"))
            frames[table] = df.withColumns({column: shown(F.col(column)) for column in coded})
    return cadastre.with_tables(**frames)


def documents(report):
    return {(r["request_id"], r["id"]): json.loads(r["document"]) for r in report.collect()}


def test_decoding_neither_shuffles_nor_joins(spark, coded_folder):
    plan = Cadastre.read(spark, coded_folder)["lc_unidadconstruccion"]._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan


def test_long_lists_decode_like_short_ones(spark, monkeypatch):
    domain = spark.createDataFrame([(i, f"c{i}", f"name {i}") for i in range(9)], "t_id long, ilicode string, dispname string")
    df = spark.createDataFrame([(i, i) for i in range(12)] + [(99, None)], "id long, code long")
    decode = lambda: sorted(map(tuple, domains.decode_domain(df, "code", domain, keep_code="ili").select("id", "code", "ili").collect()))
    short = decode()
    monkeypatch.setattr(domains, "LONGEST_LIST", 3)
    assert decode() == short == sorted((i, f"name {i}" if i < 9 else None, f"c{i}" if i < 9 else None) for i in [*range(12), 99])


def test_ids_without_their_code_list_are_refused(spark, coded_folder):
    with pytest.raises(KeyError, match="lc_prediotipo"):
        Cadastre.read(spark, coded_folder, tables=["lc_predio"])["lc_predio"]


def test_contacts_come_from_the_contact_table(spark):
    parties = spark.createDataFrame([(1, "555", None), (2, None, None)], "t_id long, telefono1 string, correo_electronico string")
    # Made-up contact details.
    contacts = spark.createDataFrame(
        [(12, 1, "1", "2", "Calle 1", "a@example.org"), (11, 1, None, None, None, None), (13, None, "9", None, None, None)],
        "t_id long, lc_interesado long, telefono1 string, telefono2 string, domicilio_notificacion string, correo_electronico string")
    lists = lambda **tables: {r[0]: json.loads(r[1]) for r in tenure.contact_lists(Cadastre(spark, tables)).collect()}
    attributes = lambda *values: dict(zip([label for label, _ in tenure.CONTACT_FIELDS], values))
    assert lists(lc_interesado=parties, lc_interesadocontacto=contacts) == {
        1: [{"id": 11, "attributes": attributes(None, None, None, None)},
            {"id": 12, "attributes": attributes("1", "2", "Calle 1", "a@example.org")}], 2: []}
    assert lists(lc_interesado=parties) == {1: [{"id": 1, "attributes": attributes("555", None, None, None)}], 2: []}
