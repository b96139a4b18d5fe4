"""Reference SQL of the reports, used to test them.

The statements run on DuckDB over the model tables registered as views under
their own names.  Each states what a report returns independently of the
Spark plan that computes it.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """Text of ``<name>.sql`` in this folder."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def basic_report() -> str:
    """Basic report over the whole cadastre."""
    return load("basic_nodes") + load("basic_report_tail")


def legal_report() -> str:
    """Legal report over the whole cadastre."""
    return load("legal_nodes") + load("legal_report_tail")


def cadastre_document_export() -> str:
    """Basic, economic, legal and record-card documents of every plot."""
    parts = [("basic", basic_report()), ("economic", load("economic_report")),
             ("legal", legal_report()), ("record_card", load("record_card_report"))]
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS report, id, document FROM ({text})" for name, text in parts)


def statement(name: str) -> str:
    """The full reference statement of a query."""
    if name == "basic_report":
        return basic_report()
    if name == "legal_report":
        return legal_report()
    if name == "cadastre_document_export":
        return cadastre_document_export()
    return load(name)
