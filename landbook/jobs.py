"""Ready-to-run jobs: each takes a session and the folder holding the export.

Every job reads the model tables of ``folder`` with their declared schemas
and returns a DataFrame.  Reports and building blocks are lazy; spatial joins
first look up the sizes of their shapes, and loads and exports write at once.  Jobs that need parameters (lookups, seeds, output folders) take
them as keyword arguments on top of ``(spark, folder)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landbook.operators import integrity, selection, spatial, structures, summaries, tenure
from landbook.plans import exports, legal, older, reports
from landbook.session import work_folder
from landbook.sources import files, load, older_model
from landbook.sources.cadastre import Cadastre
from landbook.sources.schemas import FOREIGN_KEYS, TABLES


def _cadastre(spark: SparkSession, folder: str) -> Cadastre:
    return Cadastre.read(spark, folder)


# -- reports over the whole cadastre -----------------------------------------

def basic_report(spark: SparkSession, folder: str, out: str | None = None, batches: int = 2) -> DataFrame:
    """Write the basic report document of every plot; (request_id, id, document) as written.

    A stopped run goes on where it stopped when it is given the same ``out``.
    """
    path = _export(spark, folder, {"basic": reports.basic_report}, out, batches)
    return _exported(spark, path, "basic").select(F.col("id").alias("request_id"), "id", "document")


def economic_report(spark: SparkSession, folder: str) -> DataFrame:
    """Economic report document for every plot."""
    return reports.economic_report(_cadastre(spark, folder))


def record_card_report(spark: SparkSession, folder: str) -> DataFrame:
    """Record-card report document for every plot."""
    return reports.record_card_report(_cadastre(spark, folder))


def physical_report(spark: SparkSession, folder: str) -> DataFrame:
    """Physical report document for every plot."""
    return reports.physical_report(_cadastre(spark, folder))


def legal_report(spark: SparkSession, folder: str) -> DataFrame:
    """Legal report document for every plot."""
    return legal.legal_report(_cadastre(spark, folder))


# -- reports for lookups ---------------------------------------------------------

REPORTS = {
    "basic": reports.basic_report,
    "economic": reports.economic_report,
    "legal": legal.legal_report,
    "physical": reports.physical_report,
    "record_card": reports.record_card_report,
}


def _lookups(spark: SparkSession, lookups: DataFrame | None, criteria: dict) -> DataFrame:
    if (lookups is None) == (not criteria):
        raise ValueError("give either a table of lookups or the criteria of one")
    if lookups is not None:
        return lookups
    unknown = criteria.keys() - set(selection.LOOKUP_SCHEMA.names[1:])
    if unknown:
        raise ValueError(f"unknown criteria: {', '.join(sorted(unknown))}")
    return selection.lookups_frame(spark, [(1, *[criteria.get(name) for name in selection.LOOKUP_SCHEMA.names[1:]])])


def look_up(spark: SparkSession, folder: str, report: str, lookups: DataFrame | None = None, **criteria) -> DataFrame:
    """(request_id, json): what a report says about the plots that each lookup finds.

    ``report`` is a key of ``REPORTS``.  Either ``lookups`` has a row per
    request, or the criteria of a single one are given: ``plot_id``, ``fmi``,
    ``parcel_number`` or ``previous_parcel_number``.  The text is
    ``{"lc_terreno": [...]}``, with an empty list if nothing is found.
    """
    wanted = _lookups(spark, lookups, criteria)
    return exports.report_envelope(REPORTS[report](_cadastre(spark, folder), wanted), wanted)


OLDER_REPORTS = {
    "basic": older.basic_report,
    "economic": older.economic_report,
    "legal": lambda c, lookups, record_card, valuation: older.legal_report(c, lookups),
    "physical": lambda c, lookups, record_card, valuation: older.physical_report(
        c, lookups, valuation and c.has("avaluoconstruccion")),
    "record_card": lambda c, lookups, record_card, valuation: older.record_card_report(c, lookups, record_card),
}


def older_look_up(spark: SparkSession, folder: str, report: str, lookups: DataFrame | None = None,
                  **criteria) -> DataFrame:
    """The same for an older-edition folder: a JSON array of plots, null if nothing is found."""
    wanted = _lookups(spark, lookups, criteria)
    c, card, valued = _older(spark, folder)
    return exports.report_array(OLDER_REPORTS[report](c, wanted, card, valued), wanted)


# -- older-edition reports over the whole cadastre -----------------------------
# ``folder`` holds the older tables; a module whose tables are absent is off.

def _older(spark: SparkSession, folder: str):
    c = older_model.read(spark, folder)
    card = c.has("predio_ficha")
    valued = c.has("unidad_construccion") and c.has("avaluounidadconstruccion")
    return c, card, valued


def older_basic_report(spark: SparkSession, folder: str) -> DataFrame:
    """Older-edition basic report document for every plot."""
    c, card, valued = _older(spark, folder)
    return older.basic_report(c, record_card=card, valuation=valued)


def older_economic_report(spark: SparkSession, folder: str) -> DataFrame:
    """Older-edition economic report document for every plot."""
    c, card, valued = _older(spark, folder)
    return older.economic_report(c, record_card=card, valuation=valued)


def older_record_card_report(spark: SparkSession, folder: str) -> DataFrame:
    """Older-edition record-card report document for every plot."""
    c, card, _ = _older(spark, folder)
    return older.record_card_report(c, record_card=card)


def older_physical_report(spark: SparkSession, folder: str) -> DataFrame:
    """Older-edition physical report document for every plot."""
    c, _, valued = _older(spark, folder)
    return older.physical_report(c, valuation=valued and c.has("avaluoconstruccion"))


def older_legal_report(spark: SparkSession, folder: str) -> DataFrame:
    """Older-edition legal report document for every plot."""
    c, _, _ = _older(spark, folder)
    return older.legal_report(c)


# -- flat building blocks -----------------------------------------------------

def address_line(spark: SparkSession, folder: str) -> DataFrame:
    return structures.address_line_table(_cadastre(spark, folder))


def structured_addresses(spark: SparkSession, folder: str) -> DataFrame:
    return structures.structured_addresses(_cadastre(spark, folder))


def registry_folio(spark: SparkSession, folder: str) -> DataFrame:
    return structures.registry_folios(_cadastre(spark, folder))


def plot_parcel_links(spark: SparkSession, folder: str) -> DataFrame:
    return selection.plot_parcel_links(_cadastre(spark, folder))


def parcels_per_plot(spark: SparkSession, folder: str) -> DataFrame:
    return structures.parcels_per_plot(_cadastre(spark, folder))


def buildings_of_parcels(spark: SparkSession, folder: str) -> DataFrame:
    return selection.buildings_of_parcels(_cadastre(spark, folder))


def units_of_buildings(spark: SparkSession, folder: str) -> DataFrame:
    return selection.units_of_buildings(_cadastre(spark, folder))


def buildings_per_parcel(spark: SparkSession, folder: str) -> DataFrame:
    return structures.buildings_per_parcel(_cadastre(spark, folder))


def units_per_building(spark: SparkSession, folder: str) -> DataFrame:
    return structures.units_per_building(_cadastre(spark, folder))


# -- spatial ----------------------------------------------------------------------

def survey_points_in_plot(spark: SparkSession, folder: str) -> DataFrame:
    return spatial.survey_points_in_plot(_cadastre(spark, folder))


def survey_points_per_plot(spark: SparkSession, folder: str) -> DataFrame:
    return spatial.survey_points_per_plot(_cadastre(spark, folder))


def point_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    return spatial.point_coordinates(_cadastre(spark, folder))


def plot_geometry_area(spark: SparkSession, folder: str) -> DataFrame:
    return spatial.plot_geometry_area(_cadastre(spark, folder))


# -- tenure ---------------------------------------------------------------------

def tenure_of_parcels(spark: SparkSession, folder: str) -> DataFrame:
    return tenure.tenure_of_parcels(_cadastre(spark, folder))


def expand_group_members(spark: SparkSession, folder: str) -> DataFrame:
    return tenure.expand_group_members(_cadastre(spark, folder))


def member_shares(spark: SparkSession, folder: str) -> DataFrame:
    return tenure.member_shares(_cadastre(spark, folder))


def share_percent(spark: SparkSession, folder: str) -> DataFrame:
    return tenure.share_percent_table(_cadastre(spark, folder))


def party_profile(spark: SparkSession, folder: str) -> DataFrame:
    return tenure.party_profile(_cadastre(spark, folder))


def party_contacts(spark: SparkSession, folder: str) -> DataFrame:
    return tenure.party_contacts(_cadastre(spark, folder))


def tenure_parties(spark: SparkSession, folder: str) -> DataFrame:
    return tenure.tenure_parties(_cadastre(spark, folder))


def group_members(spark: SparkSession, folder: str) -> DataFrame:
    return tenure.group_members(_cadastre(spark, folder))


def tenure_groups(spark: SparkSession, folder: str) -> DataFrame:
    return tenure.tenure_groups(_cadastre(spark, folder))


def tenure_holder_choice(spark: SparkSession, folder: str) -> DataFrame:
    return tenure.tenure_holder_choice(_cadastre(spark, folder))


def parcel_rights(spark: SparkSession, folder: str) -> DataFrame:
    return tenure.parcel_records(_cadastre(spark, folder), "right")


def parcel_restrictions(spark: SparkSession, folder: str) -> DataFrame:
    return tenure.parcel_records(_cadastre(spark, folder), "restriction")


def node_json(spark: SparkSession, folder: str) -> DataFrame:
    """Party nodes rendered as JSON text."""
    return tenure.party_nodes(_cadastre(spark, folder))


# -- integrity, loading and export ---------------------------------------------------

def foreign_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Non-null and dangling reference counts per foreign-key column."""
    c = _cadastre(spark, folder)
    return integrity.foreign_key_audit({n: c[n] for n in c.names}, FOREIGN_KEYS)


def load_cadastre(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load the export into typed tables and a quarantine; per-table counts."""
    return load.load_cadastre(spark, folder, out or work_folder(spark, "load"))


# Reports of the whole-cadastre export, by output folder name.
EXPORT_REPORTS = {
    "basic": reports.basic_report,
    "economic": reports.economic_report,
    "legal": legal.legal_report,
    "record_card": reports.record_card_report,
}


def _export(spark: SparkSession, folder: str, wanted: dict, out: str | None, batches: int) -> str:
    """Write the wanted reports; the folder below ``out`` that belongs to this state of the export."""
    tables = [f"{folder.rstrip('/')}/{name}.parquet" for name in TABLES]
    path = f"{(out or work_folder(spark, 'export')).rstrip('/')}/input={files.identity(spark, tables)}"
    exports.export_cadastre(_cadastre(spark, folder), wanted, path, batches)
    return path


def _exported(spark: SparkSession, path: str, name: str) -> DataFrame:
    """(id, document) of a written report."""
    return exports.read_documents(spark, f"{path}/{name}").select(
        F.get_json_object("value", "$.id").cast("long").alias("id"), F.col("value").alias("document"))


def cadastre_document_export(spark: SparkSession, folder: str, out: str | None = None,
                             batches: int = 4) -> DataFrame:
    """Write the basic, economic, legal and record-card documents of every plot,
    one folder per report, and return (report, id, document) as written.

    A stopped run goes on where it stopped when it is given the same ``out``.
    """
    path = _export(spark, folder, EXPORT_REPORTS, out, batches)
    frames = [_exported(spark, path, name).select(F.lit(name).alias("report"), "id", "document")
              for name in EXPORT_REPORTS]
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result


# -- what the cadastre says ------------------------------------------------------------

def cadastre_quality_check(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that break a rule of consistency, to be mended before publication."""
    return integrity.quality_check(_cadastre(spark, folder))


def party_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """Parcels and appraisal that each party holds, directly and through groups."""
    return summaries.party_holdings(_cadastre(spark, folder))


def territorial_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Parcels, plots, area and appraisal per municipality, department and in total."""
    return summaries.territorial_summary(_cadastre(spark, folder))
