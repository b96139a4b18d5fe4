"""The plot -> parcel -> building -> unit tree shared by the typed reports.

Each level is built once for the whole cadastre (or for the parcels some
lookups select) and nested under the level above:

    units      grouped by their own building key
    buildings  attached to parcels through parcel-building links
    parcels    attached to plots through plot-only links
    plots      roots, one per request and plot

Everything below a parcel is independent of the request, so a batch of
lookups shares it; only the parcel -> plot step carries ``request_id``.
Without lookups every plot is its own request.

The parcels and plots that lookups select are stored first.  Every level and
every child list is then reduced to the rows of its owners before any node is
built: a builder gets the ids of its owners, or ``None`` for all of them.

A spec may give the rows of a level (for example units joined to their
valuations, parcels joined to their record cards) and may build its nodes as
JSON text instead of typed structs, for reports whose nodes have a value that
is an object in some rows and a list in others.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landbook.functions import json as J
from landbook.operators import nesting
from landbook.operators.selection import (
    Selection,
    building_links,
    plot_parcel_links,
    stored_selection,
)
from landbook.operators.structures import addresses_by_owner
from landbook.sources.cadastre import Cadastre

Attrs = Callable[[Cadastre], list[tuple[str, Column]]]
# (c, owner ids or None) -> (owner_id, <list>)
Lists = Mapping[str, Callable[[Cadastre, DataFrame | None], DataFrame]]


@dataclass
class TreeSpec:
    """Attributes of each level; ``None`` leaves a level out.

    Attribute lists may name the child lists attached to the level:
    ``extdireccion`` (with ``addresses``), ``lc_unidadconstruccion``,
    ``lc_construccion``, ``lc_predio`` and any key of ``plot_lists``,
    ``building_lists`` or ``unit_lists``.
    """

    plot: Attrs
    parcel: Attrs
    building: Attrs | None = None
    unit: Attrs | None = None
    addresses: bool = False
    require_building: bool = False
    plot_lists: Lists = field(default_factory=dict)
    building_lists: Lists = field(default_factory=dict)
    unit_lists: Lists = field(default_factory=dict)
    parcel_lists: Lists = field(default_factory=dict)
    # (c, rows, selected) -> the rows of a level ("plot", "parcel", "building",
    # "unit") with more columns, e.g. joined to their valuation.  ``selected``
    # tells that ``rows`` are not the whole table.
    rows: Mapping[str, Callable[[Cadastre, DataFrame, bool], DataFrame]] = field(default_factory=dict)
    # (c, level, owners) -> (owner_id, extdireccion) address lists.
    address_lists: Callable[[Cadastre, str, DataFrame | None], DataFrame] | None = None
    # Nodes as JSON text; child-list attributes are then ``J.Raw`` values.
    text: bool = False
    # Plot lists that depend on the request: (c, selection or None) ->
    # (request_id, owner_id, <list>); without one request_id is the plot id.
    request_lists: Mapping[str, Callable[[Cadastre, Selection | None], DataFrame]] = field(
        default_factory=dict)

    def level_rows(self, c: Cadastre, level: str, table: str, column: str, ids: DataFrame | None) -> DataFrame:
        rows = nesting.among(c[table], column, ids)
        build = self.rows.get(level)
        return build(c, rows, ids is not None) if build is not None else rows

    def address_nodes(self, c: Cadastre, level: str, owners: DataFrame | None) -> DataFrame:
        build = self.address_lists or addresses_by_owner
        return build(c, level, owners)


def _nodes(spec: TreeSpec, df: DataFrame, parent: Column, key: str, attrs) -> DataFrame:
    """(parent_id, n[, n_id]) child nodes of one level, typed or text."""
    if spec.text:
        return df.select(parent.alias("parent_id"), F.col(key).alias("n_id"),
                         J.node_text(F.col(key), J.obj(attrs)).alias("n"))
    return df.select(parent.alias("parent_id"), nesting.node(key, attrs).alias("n"))


def _owners(df: DataFrame, col: str) -> DataFrame:
    return df.select(F.col(col).alias("owner_id"))


def _attach_lists(df: DataFrame, c: Cadastre, lists: Lists, key: str, owners: DataFrame | None) -> DataFrame:
    """Attach extra (owner_id, <list>) lists, e.g. survey points per plot.

    A builder returns the lists with the owner key first and the list second;
    the list column is renamed to the attribute name.
    """
    for name, build in lists.items():
        built = build(c, owners).toDF("owner_id", name)
        df = nesting.attach(df, built, key, name, child_keys="owner_id")
    return df


def unit_level(c: Cadastre, spec: TreeSpec, buildings: DataFrame | None) -> DataFrame:
    """(building_id, lc_unidadconstruccion) lists of unit nodes."""
    u = spec.level_rows(c, "unit", "lc_unidadconstruccion", "lc_construccion", buildings).where(
        F.col("lc_construccion").isNotNull())
    owners = _owners(nesting.among(c["lc_unidadconstruccion"], "lc_construccion", buildings), "t_id") \
        if buildings is not None else None
    if spec.addresses:
        u = nesting.attach(u, spec.address_nodes(c, "unit", owners), "t_id", "extdireccion",
                           child_keys="owner_id")
    u = _attach_lists(u, c, spec.unit_lists, "t_id", owners)
    nodes = _nodes(spec, u, F.col("lc_construccion"), "t_id", spec.unit(c))
    return nesting.nest(nodes.withColumnRenamed("parent_id", "building_id"), "building_id", "n",
                        "lc_unidadconstruccion", text=spec.text)


def building_level(c: Cadastre, spec: TreeSpec, parcels: DataFrame | None) -> DataFrame:
    """(parcel_id, lc_construccion) lists of building nodes.

    A building appears under every parcel that links to it, once per link.
    """
    bl = nesting.among(building_links(c), "parcel_id", parcels)
    selected = None if parcels is None else bl.select("building_id").distinct()
    owners = None if parcels is None else _owners(selected, "building_id")
    b = spec.level_rows(c, "building", "lc_construccion", "t_id", selected)
    if spec.unit is not None:
        b = nesting.attach(b, unit_level(c, spec, selected), "t_id", "lc_unidadconstruccion",
                           child_keys="building_id", text=spec.text)
    if spec.addresses:
        b = nesting.attach(b, spec.address_nodes(c, "building", owners), "t_id", "extdireccion",
                           child_keys="owner_id")
    b = _attach_lists(b, c, spec.building_lists, "t_id", owners)
    nodes = _nodes(spec, b, F.col("t_id"), "t_id", spec.building(c))
    per_parcel = (bl.join(nodes.withColumnRenamed("parent_id", "building_id"), "building_id")
                  .drop("building_id", "link_id"))
    return nesting.nest(per_parcel, "parcel_id", "n", "lc_construccion", text=spec.text)


def parcel_nodes(c: Cadastre, spec: TreeSpec, parcels: DataFrame | None) -> DataFrame:
    """(parcel_id, n): typed parcel nodes with their building lists."""
    p = spec.level_rows(c, "parcel", "lc_predio", "t_id", parcels)
    if spec.building is not None:
        buildings = building_level(c, spec, parcels)
        if spec.require_building:
            p = p.join(buildings.select(F.col("parcel_id").alias("t_id")), "t_id", "left_semi")
        p = nesting.attach(p, buildings, "t_id", "lc_construccion", child_keys="parcel_id",
                           text=spec.text)
    p = _attach_lists(p, c, spec.parcel_lists, "t_id", None if parcels is None else _owners(parcels, "parcel_id"))
    return (_nodes(spec, p, F.col("t_id"), "t_id", spec.parcel(c))
            .withColumnRenamed("parent_id", "parcel_id"))


def plot_roots(c: Cadastre, nodes_for: Callable[[DataFrame | None], DataFrame], selection: Selection | None = None,
               text: bool = False, plots: DataFrame | None = None) -> DataFrame:
    """Plot rows with their ``lc_predio`` list and a ``request_id``.

    ``nodes_for(parcels)`` returns ``(parcel_id, n)`` parcel nodes (with
    ``n_id`` too for text nodes) for a set of parcel ids, or for all parcels
    when given ``None``.  Without a selection: one row per plot, ``request_id`` =
    plot id, and every parcel with a plot-only link to it.  With one: one
    row per request and selected plot that exists; under it only the
    request's selected parcels that have a plot-only link to it.
    """
    plots = c["lc_terreno"] if plots is None else plots
    links = plot_parcel_links(c)
    if selection is None:
        nodes = nodes_for(None)
        per_plot = links.join(nodes, "parcel_id").drop("parcel_id", "link_id")
        lists = nesting.nest(per_plot, "plot_id", "n", "lc_predio", text=text)
        roots = plots.withColumn("request_id", F.col("t_id"))
        return nesting.attach(roots, lists, "t_id", "lc_predio", child_keys="plot_id", text=text)
    nodes = nodes_for(selection.parcel_ids)
    per_plot = (links.join(selection.parcels, "parcel_id").join(nodes, "parcel_id")
                .drop("parcel_id", "link_id"))
    lists = nesting.nest(per_plot, ["request_id", "plot_id"], "n", "lc_predio", text=text)
    roots = (selection.plots
             .join(plots, F.col("plot_id") == F.col("t_id"))
             .drop("plot_id"))
    return nesting.attach(roots, lists, ["request_id", "t_id"], "lc_predio",
                          child_keys=["request_id", "plot_id"], text=text)


def plot_tree(c: Cadastre, spec: TreeSpec, lookups: DataFrame | None = None) -> DataFrame:
    """(request_id, id, node) with one typed plot node per request and plot."""
    selection = None if lookups is None else stored_selection(c, lookups)
    plot_ids = None if selection is None else selection.plot_ids
    owners = None if selection is None else _owners(plot_ids, "plot_id")
    roots = plot_roots(c, lambda parcels: parcel_nodes(c, spec, parcels), selection,
                       text=spec.text, plots=spec.level_rows(c, "plot", "lc_terreno", "t_id", plot_ids))
    if spec.addresses:
        roots = nesting.attach(roots, spec.address_nodes(c, "plot", owners), "t_id",
                               "extdireccion", child_keys="owner_id")
    roots = _attach_lists(roots, c, spec.plot_lists, "t_id", owners)
    for name, build in spec.request_lists.items():
        built = build(c, selection).toDF("request_id", "owner_id", name)
        roots = nesting.attach(roots, built, ["request_id", "t_id"], name,
                               child_keys=["request_id", "owner_id"])
    if spec.text:
        node = J.node_text(F.col("t_id"), J.obj(spec.plot(c)))
    else:
        node = nesting.node("t_id", spec.plot(c))
    return roots.select("request_id", F.col("t_id").alias("id"), node.alias("node"))


def document(tree: DataFrame, spec: TreeSpec) -> DataFrame:
    """(request_id, id, document): the plot node as JSON text."""
    doc = F.col("node") if spec.text else J.render("node")
    return tree.select("request_id", "id", doc.alias("document"))
