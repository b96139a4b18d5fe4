"""Rights and restrictions, their holders, groups, members and shares.

Rights and restrictions have the same shape, so they are stacked into one
``records`` relation with a ``kind`` column and processed once.  Holder
details (profile, contacts, group members) are computed once per party or
group and joined to the records by key; they do not depend on the record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landbook.functions import json as J
from landbook.functions.text import share_percent
from landbook.operators import nesting
from landbook.sources.cadastre import Cadastre

# Record tables and the kind each one contributes.
RECORD_TABLES = {"right": "lc_derecho", "restriction": "lc_restriccion"}

# Party type whose node shows an entity type instead of a gender.
LEGAL_ENTITY = "Persona_Juridica"
# Label of the document number when the party has no document type.
DEFAULT_DOC_LABEL = "Documento de identidad"
ENTITY_LABEL = "Tipo interesado jurídico"
GENDER_LABEL = "Género"


def records(c: Cadastre, kinds=None) -> DataFrame:
    """(kind, record_id, parcel_id, party_id, group_id, tipo, descripcion)."""
    frames = []
    for kind, table in RECORD_TABLES.items():
        if kinds is not None and kind not in kinds:
            continue
        frames.append(c[table].select(
            F.lit(kind).alias("kind"), F.col("t_id").alias("record_id"),
            F.col("unidad").alias("parcel_id"),
            F.col("interesado_lc_interesado").alias("party_id"),
            F.col("interesado_lc_agrupacioninteresados").alias("group_id"),
            "tipo", "descripcion"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def tenure_of_parcels(c: Cadastre, parcels: DataFrame | None = None) -> DataFrame:
    """Records of the given parcels (``parcel_id`` column; default: every
    record that names a parcel) with their direct party and group."""
    r = records(c).where(F.col("parcel_id").isNotNull())
    if parcels is not None:
        r = r.join(parcels.select("parcel_id"), "parcel_id", "left_semi")
    return r.select("kind", "record_id", "parcel_id", "party_id", "group_id")


def held_groups(c: Cadastre) -> DataFrame:
    """Distinct group ids named by any right or restriction."""
    return (records(c).where(F.col("group_id").isNotNull())
            .select("group_id").distinct())


def expand_group_members(c: Cadastre) -> DataFrame:
    """Distinct (group_id, party_id) of held groups, one level deep.

    A held group without membership rows keeps one row with a null party.
    """
    members = c["col_miembros"].select(F.col("agrupacion").alias("group_id"),
                                       F.col("interesado_lc_interesado").alias("party_id"))
    return (held_groups(c).join(members, "group_id", "left")
            .select("group_id", "party_id").distinct())


def member_shares(c: Cadastre) -> DataFrame:
    """Each membership's share of its group in percent (not normalised)."""
    return c["col_miembros"].select(
        F.col("t_id").alias("membership_id"), F.col("agrupacion").alias("group_id"),
        F.col("interesado_lc_interesado").alias("party_id"), share_percent().alias("share"))


def share_percent_table(c: Cadastre) -> DataFrame:
    """(membership_id, share) for every membership."""
    return c["col_miembros"].select(F.col("t_id").alias("membership_id"),
                                    share_percent().alias("share"))


def party_profile(c: Cadastre) -> DataFrame:
    """Document label and value, and the kind label and value of each party."""
    p = c["lc_interesado"]
    # Decoded parties keep the code beside its display name.
    entity = F.col("tipo_ilicode" if "tipo_ilicode" in p.columns else "tipo") == F.lit(LEGAL_ENTITY)
    entity = F.coalesce(entity, F.lit(False))
    return p.select(
        F.col("t_id").alias("party_id"), F.col("nombre").alias("name"),
        F.coalesce(F.col("tipo_documento"), F.lit(DEFAULT_DOC_LABEL)).alias("doc_label"),
        F.col("documento_identidad").alias("doc_value"),
        F.when(entity, F.lit(ENTITY_LABEL)).otherwise(F.lit(GENDER_LABEL)).alias("kind_label"),
        F.when(entity, F.col("tipo")).otherwise(F.col("sexo")).alias("kind_value"))


def party_contacts(c: Cadastre) -> DataFrame:
    """Phone and e-mail of parties that have at least one of them."""
    p = c["lc_interesado"]
    return (p.where(F.col("telefono1").isNotNull() | F.col("correo_electronico").isNotNull())
            .select(F.col("t_id").alias("party_id"), "telefono1", "correo_electronico"))


def tenure_parties(c: Cadastre) -> DataFrame:
    """Each record's existing direct party with profile and contacts."""
    r = records(c).where(F.col("party_id").isNotNull()).select("kind", "record_id", "party_id")
    contacts = party_contacts(c)
    return (r.join(party_profile(c), "party_id")
            .join(contacts, "party_id", "left")
            .select("kind", "record_id", "party_id", "name", "doc_label", "doc_value",
                    "kind_label", "kind_value", "telefono1", "correo_electronico"))


def _member_share(c: Cadastre) -> DataFrame:
    """(group_id, party_id, share): smallest non-null share per membership pair."""
    return (member_shares(c).where(F.col("party_id").isNotNull())
            .groupBy("group_id", "party_id").agg(F.min("share").alias("share")))


def group_members(c: Cadastre) -> DataFrame:
    """Members of held groups that exist as parties, with profile, contacts
    and share.  Contacts appear once per member."""
    p = c["lc_interesado"].select(F.col("t_id").alias("party_id"), "sexo",
                                  "telefono1", "correo_electronico")
    prof = party_profile(c).select("party_id", "name", "doc_label", "doc_value")
    pairs = expand_group_members(c).where(F.col("party_id").isNotNull())
    return (pairs.join(prof, "party_id").join(p, "party_id")
            .join(_member_share(c), ["group_id", "party_id"], "left")
            .select("group_id", "party_id", "name", "doc_label", "doc_value",
                    F.col("sexo").alias("gender"), "telefono1", "correo_electronico", "share"))


def tenure_groups(c: Cadastre) -> DataFrame:
    """Each record's existing holding group with its distinct member count."""
    g = c["lc_agrupacioninteresados"].select(F.col("t_id").alias("group_id"),
                                            F.col("tipo").alias("group_type"),
                                            F.col("nombre").alias("group_name"))
    counts = (c["col_miembros"].where(F.col("interesado_lc_interesado").isNotNull())
              .groupBy(F.col("agrupacion").alias("group_id"))
              .agg(F.countDistinct("interesado_lc_interesado").cast("int").alias("members")))
    r = records(c).where(F.col("group_id").isNotNull()).select("kind", "record_id", "group_id")
    return (r.join(g, "group_id").join(counts, "group_id", "left")
            .select("kind", "record_id", "group_id", "group_type", "group_name",
                    F.coalesce(F.col("members"), F.lit(0)).alias("members")))


def _existing(c: Cadastre, table: str, alias: str) -> DataFrame:
    return c[table].select(F.col("t_id").alias(alias), F.lit(True).alias(alias + "_exists"))


def tenure_holder_choice(c: Cadastre) -> DataFrame:
    """Older-model holder rule: the group if it exists, else the party."""
    r = records(c).select("kind", "record_id", "party_id", "group_id")
    r = nesting.left_join_spread(r, _existing(c, "lc_agrupacioninteresados", "group_id"),
                                 "group_id", "record_id")
    r = nesting.left_join_spread(r, _existing(c, "lc_interesado", "party_id"), "party_id",
                                 "record_id")
    has_group = F.coalesce(F.col("group_id_exists"), F.lit(False))
    has_party = F.coalesce(F.col("party_id_exists"), F.lit(False))
    return r.select(
        "kind", "record_id",
        F.when(has_group, F.lit("group")).otherwise(F.lit("party")).alias("holder"),
        F.when(has_group, F.col("group_id"))
         .when(has_party, F.col("party_id")).otherwise(F.lit(None).cast("long")).alias("holder_id"))


def parcel_records(c: Cadastre, kind: str) -> DataFrame:
    """Records of one kind per parcel with 0/1 counts of existing holders."""
    r = records(c, [kind]).where(F.col("parcel_id").isNotNull())
    r = nesting.left_join_spread(r, _existing(c, "lc_agrupacioninteresados", "group_id"),
                                 "group_id", "record_id")
    r = nesting.left_join_spread(r, _existing(c, "lc_interesado", "party_id"), "party_id",
                                 "record_id")
    return r.select("parcel_id", "record_id", "tipo", "descripcion",
                    F.when(F.col("party_id_exists"), 1).otherwise(0).alias("parties"),
                    F.when(F.col("group_id_exists"), 1).otherwise(0).alias("groups"))


# -- JSON text nodes of the legal report ------------------------------------------

CONTACT_FIELDS = [("Teléfono 1", "telefono1"), ("Teléfono 2", "telefono2"),
                  ("Domicilio notificación", "domicilio_notificacion"),
                  ("Correo electrónico", "correo_electronico")]


def contact_lists(c: Cadastre) -> DataFrame:
    """(party_id, contacts): JSON list of every party's contact nodes.

    Contacts come from the contact table; where there is none, from the party
    itself, which then has at most one.
    """
    attrs = lambda held: J.obj([(label, F.col(name) if name in held else F.lit(None).cast("string"))
                                for label, name in CONTACT_FIELDS])
    p = c["lc_interesado"]
    if c.has("lc_interesadocontacto"):
        rows = c["lc_interesadocontacto"].where("lc_interesado is not null")
        nodes = rows.select(F.col("lc_interesado").alias("party_id"), F.col("t_id").alias("n_id"),
                            J.node_text(F.col("t_id"), attrs(rows.columns)).alias("n"))
        lists = nesting.nest(nodes, "party_id", "n", "contacts", text=True)
        return nesting.attach(p.select(F.col("t_id").alias("party_id")), lists, "party_id", "contacts", text=True)
    has = p["telefono1"].isNotNull() | p["correo_electronico"].isNotNull()
    node = J.node_text(F.col("t_id"), attrs(p.columns))
    return p.select(F.col("t_id").alias("party_id"),
                    F.when(has, F.concat(F.lit("["), node, F.lit("]"))).otherwise(F.lit("[]"))
                    .alias("contacts"))


def party_nodes(c: Cadastre) -> DataFrame:
    """(party_id, json) of every party as a record's direct holder."""
    prof = party_profile(c)
    p = (c["lc_interesado"].select(F.col("t_id").alias("party_id"), "tipo")
         .join(prof, "party_id").join(contact_lists(c), "party_id"))
    attrs = J.obj([
        ("Tipo", F.col("tipo")),
        (F.col("doc_label"), F.col("doc_value")),
        ("Nombre", F.col("name")),
        (F.col("kind_label"), F.col("kind_value")),
        ("lc_interesadocontacto", J.Raw(F.col("contacts"))),
    ])
    return p.select("party_id", J.node_text(F.col("party_id"), attrs).alias("json"))


def group_nodes(c: Cadastre) -> DataFrame:
    """(group_id, json) of every held group with its member nodes."""
    members = group_members(c)
    p = c["lc_interesado"].select(F.col("t_id").alias("party_id"), "tipo")
    m = members.join(p, "party_id").join(contact_lists(c), "party_id")
    attrs = J.obj([
        ("Tipo", F.col("tipo")),
        (F.col("doc_label"), F.col("doc_value")),
        ("Nombre", F.col("name")),
        ("Género", F.col("gender")),
        ("lc_interesadocontacto", J.Raw(F.col("contacts"))),
        ("fraccion", F.col("share")),
    ])
    m = m.select("group_id", F.col("party_id").alias("n_id"),
                 J.node_text(F.col("party_id"), attrs).alias("n"))
    lists = nesting.nest(m, "group_id", "n", "lc_interesado", text=True)
    g = (c["lc_agrupacioninteresados"].select(F.col("t_id").alias("group_id"), "tipo", "nombre")
         .join(held_groups(c), "group_id", "left_semi"))
    g = nesting.attach(g, lists, "group_id", "lc_interesado", text=True)
    gattrs = J.obj([
        ("Tipo de agrupación de interesados", F.col("tipo")),
        ("Nombre", F.col("nombre")),
        ("lc_interesado", J.Raw(F.col("lc_interesado"))),
    ])
    return g.select("group_id", J.node_text(F.col("group_id"), gattrs).alias("json"))
