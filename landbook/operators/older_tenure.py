"""Tenure in the older model: four kinds of record and one holder each.

Rights, restrictions, responsibilities and mortgages have the same shape -
a type, a registry code, a description, a parcel (``unidad_predio``) and a
holding party (``interesado_col_interesado``) or group
(``interesado_la_agrupacion_interesados``) - so they are stacked into one
relation with a ``kind`` column and processed once.

A record shows one holder: its group when the group exists, otherwise its
party list (the party, or nothing).  Party contacts live in their own table
(``interesado_contacto``), a member's share in ``fraccion`` keyed by the
membership, and the document type is decoded by its code (``ilicode``) to the
label of the document number.  Party, group and contact nodes are built once
per party or group and joined to the records by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landbook.functions import json as J
from landbook.functions.text import share_percent
from landbook.operators import holders, nesting, sources
from landbook.sources.cadastre import Cadastre

# Kind of record -> (table, type label, registry-code column), in report order.
KINDS = {
    "right": ("col_derecho", "Tipo de derecho", "codigo_registral_derecho"),
    "restriction": ("col_restriccion", "Tipo de restricción", "codigo_registral_restriccion"),
    "responsibility": ("col_responsabilidad", "Tipo de responsabilidad",
                       "codigo_registral_responsabilidad"),
    "mortgage": ("col_hipoteca", "Tipo de hipoteca", "codigo_registral_hipoteca"),
}

# Party type whose node shows a legal-entity type instead of a gender.
LEGAL_ENTITY = "Persona_No_Natural"
DEFAULT_DOC_LABEL = "Documento de identidad"
ENTITY_LABEL = "Tipo interesado jurídico"
GENDER_LABEL = "Género"
GROUP_LIST = "la_agrupacion_interesados"
PARTY_LIST = "col_interesado"

# Contact fields of a party, as (label, column), in report order.
CONTACT_FIELDS = [
    ("Teléfono 1", "telefono1"),
    ("Teléfono 2", "telefono2"),
    ("Domicilio notificación", "domicilio_notificacion"),
    ("Correo_Electrónico", "correo_electronico"),
    ("Origen_de_datos", "origen_datos"),
]


def present_kinds(c: Cadastre) -> list[str]:
    return [k for k, (table, _, _) in KINDS.items() if c.has(table)]


def records(c: Cadastre, kinds=None) -> DataFrame:
    """(kind, record_id, parcel_id, party_id, group_id, tipo, code, descripcion)."""
    frames = []
    for kind in present_kinds(c):
        if kinds is not None and kind not in kinds:
            continue
        table, _, code = KINDS[kind]
        frames.append(c[table].select(
            F.lit(kind).alias("kind"), F.col("t_id").alias("record_id"),
            F.col("unidad_predio").alias("parcel_id"),
            F.col("interesado_col_interesado").alias("party_id"),
            F.col("interesado_la_agrupacion_interesados").alias("group_id"),
            "tipo", F.col(code).alias("code"), "descripcion"))
    if not frames:
        raise KeyError("no tenure table is loaded")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def parcel_tenure(c: Cadastre, kind: str, parcels: DataFrame | None = None) -> DataFrame:
    """Records of one kind per parcel with their sources and holder.

    ``sources`` lists one node per document and file; it is empty without any,
    and left out if the document tables are not loaded.
    """
    r = records(c, [kind]).where(F.col("parcel_id").isNotNull())
    if parcels is not None:
        r = r.join(parcels.select("parcel_id"), "parcel_id", "left_semi")
    choice = holder_choice(c).where(F.col("kind") == kind).drop("kind")
    held = r.join(choice, "record_id", "left").select(
        "parcel_id", "record_id", "tipo", "code", "descripcion", "holder", "holder_id")
    names = sources.OLDER_ADMINISTRATIVE
    if not sources.has_sources(c, names):
        return held
    lists = sources.source_lists(c, names, kind, "sources", r.select(F.col("record_id").alias("owner_id")))
    return nesting.attach(held, lists, "record_id", "sources", "owner_id")


def holder_choice(c: Cadastre) -> DataFrame:
    """(kind, record_id, holder, holder_id): the group if it exists, else the
    party if it exists, else no holder (``party`` with a null id)."""
    r = records(c).select("kind", "record_id", "party_id", "group_id")
    groups = c["la_agrupacion_interesados"].select(F.col("t_id").alias("group_id"),
                                                  F.lit(True).alias("has_group"))
    parties = c["col_interesado"].select(F.col("t_id").alias("party_id"),
                                         F.lit(True).alias("has_party"))
    r = nesting.left_join_spread(r, groups, "group_id", "record_id")
    r = nesting.left_join_spread(r, parties, "party_id", "record_id")
    has_group = F.coalesce(F.col("has_group"), F.lit(False))
    has_party = F.coalesce(F.col("has_party"), F.lit(False))
    return r.select(
        "kind", "record_id",
        F.when(has_group, F.lit("group")).otherwise(F.lit("party")).alias("holder"),
        F.when(has_group, F.col("group_id"))
         .when(has_party, F.col("party_id")).otherwise(F.lit(None).cast("long")).alias("holder_id"))


def document_labels(c: Cadastre) -> DataFrame:
    """(ilicode, dispname) of document types, one display name per code."""
    if not c.has("col_interesadodocumentotipo"):
        return c.spark.createDataFrame([], "ilicode string, dispname string")
    return (c["col_interesadodocumentotipo"].where(F.col("ilicode").isNotNull())
            .groupBy("ilicode").agg(F.min("dispname").alias("dispname")))


def party_profile(c: Cadastre) -> DataFrame:
    """(party_id, tipo, name, doc_label, doc_value, kind_label, kind_value).

    The document type's display name labels the document number
    (``Documento de identidad`` when the type has none, so that no key is
    null); legal entities show their entity type, everyone
    else a gender.
    """
    p = c["col_interesado"]
    labels = document_labels(c)
    p = p.join(labels, p["tipo_documento"] == labels["ilicode"], "left")
    entity = F.coalesce(F.col("tipo") == F.lit(LEGAL_ENTITY), F.lit(False))
    return p.select(
        F.col("t_id").alias("party_id"), "tipo", F.col("nombre").alias("name"),
        F.coalesce(F.col("dispname"), F.lit(DEFAULT_DOC_LABEL))
        .alias("doc_label"),
        F.col("documento_identidad").alias("doc_value"),
        F.when(entity, F.lit(ENTITY_LABEL)).otherwise(F.lit(GENDER_LABEL)).alias("kind_label"),
        F.when(entity, F.col("tipo_interesado_juridico")).otherwise(F.col("genero"))
        .alias("kind_value"))


def party_contacts(c: Cadastre) -> DataFrame:
    """(party_id, contact_id, five contact fields) from the contact table."""
    return (c["interesado_contacto"].where(F.col("interesado").isNotNull())
            .select(F.col("interesado").alias("party_id"), F.col("t_id").alias("contact_id"),
                    *[col for _, col in CONTACT_FIELDS]))


def contact_lists(c: Cadastre) -> DataFrame:
    """(party_id, contacts): JSON array text of each party's contact nodes."""
    rows = party_contacts(c)
    nodes = rows.select("party_id", nesting.node(
        "contact_id", [(label, F.col(col)) for label, col in CONTACT_FIELDS]).alias("n"))
    lists = nesting.nest(nodes, "party_id", "n", "contacts")
    return lists.select("party_id", J.render("contacts").alias("contacts"))


def member_shares(c: Cadastre) -> DataFrame:
    """(membership_id, group_id, party_id, share): membership and fraction
    joined on the membership key, share in percent to two places."""
    m = c["miembros"].select(F.col("t_id").alias("membership_id"),
                             F.col("agrupacion").alias("group_id"),
                             F.col("interesados_col_interesado").alias("party_id"))
    f = c["fraccion"].where(F.col("miembros_participacion").isNotNull()).select(
        F.col("miembros_participacion").alias("membership_id"), "numerador", "denominador")
    return (m.join(f, "membership_id", "left")
            .select("membership_id", "group_id", "party_id",
                    share_percent("numerador", "denominador").alias("share")))


def held_groups(c: Cadastre) -> DataFrame:
    return records(c).where(F.col("group_id").isNotNull()).select("group_id").distinct()


def party_nodes(c: Cadastre) -> DataFrame:
    """(party_id, json) of every party as a record's direct holder."""
    p = (party_profile(c).join(contact_lists(c), "party_id", "left")
         .withColumn("contacts", F.coalesce(F.col("contacts"), F.lit("[]"))))
    attrs = J.obj([
        ("Tipo", F.col("tipo")),
        (F.col("doc_label"), F.col("doc_value")),
        ("Nombre", F.col("name")),
        (F.col("kind_label"), F.col("kind_value")),
        ("interesado_contacto", J.Raw(F.col("contacts"))),
    ])
    return p.select("party_id", J.node_text(F.col("party_id"), attrs).alias("json"))


def group_nodes(c: Cadastre) -> DataFrame:
    """(group_id, json) of every held group with its member nodes.

    Members are the distinct parties of the group's memberships that exist;
    each shows the smallest share recorded for it in that group.
    """
    shares = (member_shares(c).where(F.col("party_id").isNotNull())
              .groupBy("group_id", "party_id").agg(F.min("share").alias("share")))
    pairs = (c["miembros"].select(F.col("agrupacion").alias("group_id"),
                                  F.col("interesados_col_interesado").alias("party_id"))
             .where(F.col("party_id").isNotNull()).distinct()
             .join(held_groups(c), "group_id", "left_semi"))
    prof = (party_profile(c).join(contact_lists(c), "party_id", "left")
            .withColumn("contacts", F.coalesce(F.col("contacts"), F.lit("[]"))))
    m = pairs.join(prof, "party_id").join(shares, ["group_id", "party_id"], "left")
    attrs = J.obj([
        (F.col("doc_label"), F.col("doc_value")),
        ("Nombre", F.col("name")),
        (F.col("kind_label"), F.col("kind_value")),
        ("interesado_contacto", J.Raw(F.col("contacts"))),
        ("fraccion", F.col("share")),
    ])
    m = m.select("group_id", F.col("party_id").alias("n_id"),
                 J.node_text(F.col("party_id"), attrs).alias("n"))
    lists = nesting.nest(m, "group_id", "n", PARTY_LIST, text=True)
    g = (c["la_agrupacion_interesados"].select(F.col("t_id").alias("group_id"), "ai_tipo", "nombre")
         .join(held_groups(c), "group_id", "left_semi"))
    g = nesting.attach(g, lists, "group_id", PARTY_LIST, text=True)
    gattrs = J.obj([
        ("Tipo de agrupación de interesados", F.col("ai_tipo")),
        ("Nombre", F.col("nombre")),
        (PARTY_LIST, J.Raw(F.col(PARTY_LIST))),
    ])
    return g.select("group_id", J.node_text(F.col("group_id"), gattrs).alias("json"))


def source_texts(c: Cadastre, owners: DataFrame | None = None) -> DataFrame | None:
    """(kind, record_id, sources) JSON text of each record's sources, or
    None when the source tables are not loaded."""
    names = sources.OLDER_ADMINISTRATIVE
    if not sources.has_sources(c, names):
        return None
    frames = []
    for kind in present_kinds(c):
        kind_owners = None
        if owners is not None:
            kind_owners = owners.where(F.col("kind") == kind).select(
                F.col("record_id").alias("owner_id"))
        lists = sources.source_lists(c, names, kind, "s", kind_owners)
        frames.append(lists.select(F.lit(kind).alias("kind"), F.col("owner_id").alias("record_id"),
                                   J.render("s").alias("sources")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def record_nodes(c: Cadastre, parcels: DataFrame | None = None) -> DataFrame:
    """(parcel_id, kind, record_id, json) of the records of the parcels."""
    if parcels is not None:
        c = holders.tenure_of(c, parcels, holders.OLDER)
    r = records(c).where(F.col("parcel_id").isNotNull())
    # A group node exists exactly when the group exists, so the holder rule
    # (group if it exists, else party) is read off the joined nodes.
    groups = group_nodes(c).withColumnRenamed("json", "group_json")
    parties = party_nodes(c).withColumnRenamed("json", "party_json")
    r = nesting.left_join_spread(r, groups, "group_id", "record_id")
    r = nesting.left_join_spread(r, parties, "party_id", "record_id")
    texts = source_texts(c, r.select("kind", "record_id"))
    if texts is not None:
        r = (r.join(texts, ["kind", "record_id"], "left")
             .withColumn("sources", F.coalesce(F.col("sources"), F.lit("[]"))))
    else:
        r = r.withColumn("sources", F.lit("[]"))
    type_label = F.lit(None).cast("string")
    code_label = F.lit("Código registral")
    for kind, (_, label, _) in KINDS.items():
        type_label = F.when(F.col("kind") == kind, F.lit(label)).otherwise(type_label)
    is_group = F.col("group_json").isNotNull()
    holder_key = F.when(is_group, F.lit(GROUP_LIST)).otherwise(F.lit(PARTY_LIST))
    holder_json = F.when(is_group, F.concat(F.lit("["), F.col("group_json"), F.lit("]"))) \
        .otherwise(F.coalesce(F.concat(F.lit("["), F.col("party_json"), F.lit("]")), F.lit("[]")))
    attrs = J.obj([
        (type_label, F.col("tipo")),
        (code_label, F.col("code")),
        ("Descripción", F.col("descripcion")),
        ("col_fuenteadministrativa", J.Raw(F.col("sources"))),
        (holder_key, J.Raw(holder_json)),
    ])
    return r.select("parcel_id", "kind", "record_id",
                    J.node_text(F.col("record_id"), attrs).alias("json"))


def record_lists(c: Cadastre, parcels: DataFrame | None = None) -> DataFrame:
    """(parcel_id, col_derecho, col_restriccion, col_responsabilidad,
    col_hipoteca): the four JSON lists of each parcel, from one grouping."""
    recs = record_nodes(c, parcels)
    aggs = []
    for kind, (table, _, _) in KINDS.items():
        picked = F.collect_list(F.when(F.col("kind") == kind, F.struct(
            F.col("record_id").alias("id"), F.col("json").alias("json"))))
        aggs.append(J.array_text(picked).alias(table))
    return recs.groupBy("parcel_id").agg(*aggs)
