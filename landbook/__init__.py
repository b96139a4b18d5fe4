"""landbook: cadastral reporting on Apache Spark.

The library turns a land-administration export (plots, parcels, links,
buildings, building units, addresses, parties, groups, memberships, rights,
restrictions and survey points) into nested per-plot reports, flat building
blocks of those reports, spatial point-in-polygon and area joins, and a
set-based cascading delete.  Both editions of the model are served: the newer
one directly, the older one (with its record-card and valuation modules)
through ``sources.older_model`` and ``plans.older``.  Every job is a composition of DataFrame
operations so that Catalyst plans it and the cluster runs it.

Layout:

* ``sources``   - declared table schemas, the ``Cadastre`` handle, loading with
  quarantine, and resumable document writers.
* ``functions`` - column expressions: registry folio, one-line address,
  coordinate text, share percentage, unit labels and JSON fragments.
* ``operators`` - selection of plots and parcels for lookups, nesting of child
  nodes, tenure (rights, restrictions, parties, groups; the older edition's
  four kinds of record), documents, valuations and ratings, record cards,
  land characteristics, code lists and units, spatial joins and the
  cascading delete.
* ``plans``     - the reports and exports composed from the operators, for
  the newer edition (``reports``, ``legal``) and the older one (``older``).
"""

from landbook.sources.cadastre import Cadastre

__all__ = ["Cadastre"]
