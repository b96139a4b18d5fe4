"""The ``Cadastre`` handle: one DataFrame per model table.

Tables are read lazily with their declared schemas, so a projection or a
filter in a report reaches the Parquet scan (column pruning and pushed
filters) and a file whose types differ from the declaration is rejected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField, StructType

from landbook.operators.domains import decode_domains
from landbook.sources import files
from landbook.sources.schemas import (
    CODE_LISTS,
    COLUMN_PROPS,
    COLUMN_PROPS_SCHEMA,
    KEPT_CODES,
    OPTIONAL_TABLES,
    TABLES,
    compatible,
)


class SchemaMismatch(ValueError):
    """A table's stored columns do not match its declared schema."""


class Cadastre:
    """Model tables by name, plus the measurement units of their columns.

    ``units`` maps (table, column) to a unit text such as ``m2``; a report
    appends `` [m2]`` to the label of that column's field.  A column without a
    unit keeps its bare label.

    A coded column that holds ids is decoded to display names when its table
    is first used; one that holds text is left as it is.  ``openers`` give
    tables that are only read when they are used.
    """

    def __init__(self, spark: SparkSession, tables: Mapping[str, DataFrame],
                 units: Mapping[tuple[str, str], str] | None = None,
                 openers: Mapping[str, Callable[[], DataFrame]] | None = None):
        self.spark = spark
        self._tables = dict(tables)
        self._openers = dict(openers or {})
        self._decoded: dict[str, DataFrame] = {}
        self.units = dict(units or {})

    # -- construction -------------------------------------------------------
    @classmethod
    def read(cls, spark: SparkSession, folder: str, tables: Iterable[str] | None = None,
             fmt: str = "parquet", check: bool = True) -> "Cadastre":
        """Read the tables stored as ``<folder>/<table>.<fmt>``.

        Tables are opened on first use.  With ``check`` the stored schema of
        a table is then compared with the declared one (a metadata-only read)
        and a mismatch raises ``SchemaMismatch``.  Optional tables, code lists
        among them, are taken when present.  The optional column metadata table is
        collected: it has one row per model column, so its size is
        bounded by the schema, not by the data.
        """
        folder = folder.rstrip("/")
        present = files.names(spark, folder)
        names = list(TABLES) + [n for n in OPTIONAL_TABLES if f"{n}.{fmt}" in present] if tables is None else list(tables)
        openers = {name: partial(read_table, spark, f"{folder}/{name}.{fmt}", name, fmt=fmt, check=check)
                   for name in names}
        units = {}
        if f"{COLUMN_PROPS}.{fmt}" in present:
            units = column_units_map(
                spark.read.schema(COLUMN_PROPS_SCHEMA).format(fmt).load(f"{folder}/{COLUMN_PROPS}.{fmt}"))
        return cls(spark, {}, units, openers)

    @classmethod
    def from_catalog(cls, spark: SparkSession, namespace: str) -> "Cadastre":
        """The model tables that a namespace of the session's catalogs holds.

        ``namespace`` is a database name, with its catalog before it if that is
        not the current one.  Tables are opened, and their columns compared with the
        declared ones, on first use.
        """
        held = {row["tableName"].lower() for row in spark.sql(f"SHOW TABLES IN {namespace}").collect()}
        openers = {name: partial(catalog_table, spark, f"{namespace}.{name}", name)
                   for name in [*TABLES, *OPTIONAL_TABLES] if name in held}
        units = column_units_map(spark.table(f"{namespace}.{COLUMN_PROPS}")) if COLUMN_PROPS in held else {}
        return cls(spark, {}, units, openers)

    # -- access ---------------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        """The table's DataFrame with readable codes; it is opened (and its
        schema checked) on first use, so a report touches only its tables."""
        if name not in self._decoded:
            if name not in self._tables:
                if name not in self._openers:
                    raise KeyError(f"table {name!r} is not loaded")
                self._tables[name] = self._openers[name]()
            self._decoded[name] = self._with_names(name, self._tables[name])
        return self._decoded[name]

    __getitem__ = table

    def _with_names(self, name: str, df: DataFrame) -> DataFrame:
        """``df`` with the ids of its coded columns replaced by display names."""
        coded = {column: code_list for column, code_list in CODE_LISTS.get(name, {}).items()
                 if column in df.columns and isinstance(df.schema[column].dataType, IntegralType)}
        missing = sorted({code_list for code_list in coded.values() if not self.has(code_list)})
        if missing:
            raise KeyError(f"{name} holds code ids, but these code lists are not loaded: {', '.join(missing)}")
        if not coded:
            return df
        keep = {column: code for column, code in KEPT_CODES.get(name, {}).items() if column in coded}
        return decode_domains(df, {column: self[code_list] for column, code_list in coded.items()}, keep_codes=keep)

    def has(self, name: str) -> bool:
        return name in self._tables or name in self._openers

    @property
    def names(self) -> list[str]:
        return list(dict.fromkeys([*self._openers, *self._tables]))

    def label(self, text: str, table: str, column: str) -> str:
        """``text`` with the column's unit appended as `` [unit]``, if any."""
        unit = self.units.get((table, column))
        return f"{text} [{unit}]" if unit is not None else text

    def with_tables(self, **frames: DataFrame) -> "Cadastre":
        """A copy with some tables replaced, e.g. by a filtered version."""
        return Cadastre(self.spark, {**self._tables, **self._decoded, **frames}, self.units, self._openers)


def declared_columns(name: str, stored: StructType, whole: bool = False) -> StructType:
    """The declared columns of a table, as they are stored; raises ``SchemaMismatch`` if they differ.

    A coded column may hold ids instead of text.  With ``whole``, a stored
    column that is not declared is a mismatch too, so that none gets lost.
    """
    fields = {f.name: f.dataType for f in stored.fields}
    problems, columns = [], []
    for field in (TABLES.get(name) or OPTIONAL_TABLES[name]).fields:
        kind = fields.get(field.name)
        if kind is None:
            problems.append(f"missing column {field.name}")
        elif field.name in CODE_LISTS.get(name, {}) and isinstance(kind, IntegralType):
            field = StructField(field.name, kind)
        elif not compatible(kind, field.dataType):
            problems.append(f"{field.name}: stored {kind.simpleString()}, declared {field.dataType.simpleString()}")
        columns.append(field)
    if whole:
        declared = {field.name for field in columns}
        problems += [f"undeclared column {column}" for column in fields if column not in declared]
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return StructType(columns)


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet",
               check: bool = True, whole: bool = False) -> DataFrame:
    """A model table with its declared columns (see ``declared_columns``)."""
    declared = TABLES.get(name) or OPTIONAL_TABLES[name]
    if check:
        declared = declared_columns(name, spark.read.format(fmt).load(path).schema, whole)
    return spark.read.schema(declared).format(fmt).load(path)


def catalog_table(spark: SparkSession, table: str, name: str) -> DataFrame:
    """A model table of the catalog with its declared columns."""
    df = spark.table(table)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in declared_columns(name, df.schema).fields])


def column_units_map(props: DataFrame) -> dict[tuple[str, str], str]:
    """(table, column) -> unit, taking the smallest setting when several exist."""
    rows = (props.where(F.col("setting").isNotNull())
            .groupBy("tablename", "columnname")
            .agg(F.min("setting").alias("setting"))
            .collect())
    return {(r["tablename"], r["columnname"]): r["setting"] for r in rows}
