"""Declared schemas of the cadastral export.

Every table carries ``t_id``, a surrogate key that is never reused across
tables.  Code-list columns hold the code text itself.  Areas and appraisals
are ``decimal(16,1)``; version starts are timestamps without zone.  Plot
polygons are parts -> rings -> vertices, first ring outer and the rest holes.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

MONEY = DecimalType(16, 1)
SHARE = DecimalType(12, 2)
VERTEX = StructType([StructField("x", DoubleType()), StructField("y", DoubleType())])
POLYGON = ArrayType(ArrayType(ArrayType(VERTEX)))
POINT = StructType([
    StructField("x", DoubleType()),
    StructField("y", DoubleType()),
    StructField("z", DoubleType()),
])


def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I = StringType(), LongType(), IntegerType()
TS = TimestampNTZType()

TABLES: dict[str, StructType] = {
    "lc_terreno": _schema(
        ("t_id", L), ("area_terreno", MONEY), ("avaluo_terreno", MONEY),
        ("geometria", POLYGON), ("comienzo_vida_util_version", TS)),
    "lc_predio": _schema(
        ("t_id", L), ("nombre", S), ("departamento", S), ("municipio", S),
        ("id_operacion", S), ("codigo_orip", S), ("matricula_inmobiliaria", S),
        ("numero_predial", S), ("numero_predial_anterior", S),
        ("avaluo_catastral", MONEY), ("tipo", S), ("condicion_predio", S),
        ("comienzo_vida_util_version", TS)),
    "col_uebaunit": _schema(
        ("t_id", L), ("baunit", L), ("ue_lc_terreno", L),
        ("ue_lc_construccion", L), ("ue_lc_unidadconstruccion", L)),
    "lc_construccion": _schema(
        ("t_id", L), ("identificador", S), ("area_construccion", MONEY),
        ("numero_pisos", I), ("avaluo_construccion", MONEY)),
    "lc_unidadconstruccion": _schema(
        ("t_id", L), ("lc_construccion", L), ("total_pisos", I),
        ("total_habitaciones", I), ("total_banios", I), ("total_locales", I),
        ("planta_ubicacion", I), ("anio_construccion", I),
        ("area_construida", MONEY), ("area_privada_construida", MONEY),
        ("avaluo_unidad_construccion", MONEY), ("tipo_construccion", S),
        ("tipo_unidad_construccion", S), ("tipo_planta", S),
        ("tipo_dominio", S), ("uso", S)),
    "extdireccion": _schema(
        ("t_id", L), ("lc_terreno_ext_direccion_id", L),
        ("lc_construccion_ext_direccion_id", L),
        ("lc_unidadconstruccion_ext_direccion_id", L),
        ("tipo_direccion", S), ("codigo_postal", S),
        ("clase_via_principal", S), ("valor_via_principal", S),
        ("letra_via_principal", S), ("sector_ciudad", S),
        ("valor_via_generadora", S), ("letra_via_generadora", S),
        ("numero_predio", S), ("sector_predio", S), ("complemento", S),
        ("nombre_predio", S)),
    "lc_interesado": _schema(
        ("t_id", L), ("nombre", S), ("documento_identidad", S), ("tipo", S),
        ("tipo_documento", S), ("sexo", S), ("telefono1", S),
        ("correo_electronico", S)),
    "lc_agrupacioninteresados": _schema(("t_id", L), ("nombre", S), ("tipo", S)),
    "col_miembros": _schema(
        ("t_id", L), ("agrupacion", L), ("interesado_lc_interesado", L),
        ("numerador", I), ("denominador", I)),
    "lc_derecho": _schema(
        ("t_id", L), ("tipo", S), ("descripcion", S),
        ("interesado_lc_interesado", L), ("interesado_lc_agrupacioninteresados", L),
        ("unidad", L), ("comienzo_vida_util_version", TS)),
    "lc_restriccion": _schema(
        ("t_id", L), ("tipo", S), ("descripcion", S),
        ("interesado_lc_interesado", L), ("interesado_lc_agrupacioninteresados", L),
        ("unidad", L), ("comienzo_vida_util_version", TS)),
    "lc_puntolevantamiento": _schema(
        ("t_id", L), ("id_punto_levantamiento", S), ("tipo_punto", S),
        ("geometria", POINT), ("comienzo_vida_util_version", TS)),
}

# Tables that not every export has.  Boundary tables fill the physical report's
# boundary lists, source tables its survey plans and the legal report's deeds,
# and the contact table the contacts of parties.
OPTIONAL_TABLES: dict[str, StructType] = {
    "lc_lindero": _schema(("t_id", L), ("longitud", MONEY)),
    "col_masccl": _schema(("t_id", L), ("ccl_mas", L), ("ue_mas_lc_terreno", L)),
    "col_menosccl": _schema(("t_id", L), ("ccl_menos", L), ("ue_menos_lc_terreno", L)),
    "col_puntoccl": _schema(("t_id", L), ("ccl", L), ("punto_lc_puntolindero", L)),
    "lc_puntolindero": _schema(("t_id", L), ("id_punto_lindero", S), ("geometria", POINT)),
    "lc_fuenteadministrativa": _schema(
        ("t_id", L), ("tipo", S), ("ente_emisor", S), ("estado_disponibilidad", S)),
    "col_rrrfuente": _schema(
        ("t_id", L), ("fuente_administrativa", L), ("rrr_lc_derecho", L), ("rrr_lc_restriccion", L)),
    "lc_fuenteespacial": _schema(
        ("t_id", L), ("tipo", S), ("estado_disponibilidad", S), ("tipo_principal", S),
        ("fecha_documento_fuente", DateType())),
    "col_uefuente": _schema(
        ("t_id", L), ("fuente_espacial", L), ("ue_lc_terreno", L), ("ue_lc_construccion", L),
        ("ue_lc_unidadconstruccion", L)),
    "extarchivo": _schema(
        ("t_id", L), ("datos", S), ("lc_fuenteadministrtiva_ext_archivo_id", L),
        ("lc_fuenteespacial_ext_archivo_id", L)),
    "lc_interesadocontacto": _schema(
        ("t_id", L), ("lc_interesado", L), ("telefono1", S), ("telefono2", S),
        ("domicilio_notificacion", S), ("correo_electronico", S)),
}

# Code list of each coded column.  An export holds the code text; a database
# holds the id of an entry in the list, and then the list has to be there too.
CODE_LISTS: dict[str, dict[str, str]] = {
    "lc_predio": {"tipo": "lc_prediotipo", "condicion_predio": "lc_condicionprediotipo"},
    "lc_unidadconstruccion": {
        "tipo_construccion": "lc_construcciontipo", "tipo_unidad_construccion": "lc_unidadconstrucciontipo",
        "tipo_planta": "lc_construccionplantatipo", "tipo_dominio": "lc_dominioconstrucciontipo",
        "uso": "lc_usouconstipo"},
    "extdireccion": {
        "tipo_direccion": "extdireccion_tipo_direccion", "clase_via_principal": "extdireccion_clase_via_principal",
        "sector_ciudad": "extdireccion_sector_ciudad", "sector_predio": "extdireccion_sector_predio"},
    "lc_interesado": {
        "tipo": "lc_interesadotipo", "tipo_documento": "lc_interesadodocumentotipo", "sexo": "lc_sexotipo"},
    "lc_agrupacioninteresados": {"tipo": "col_grupointeresadotipo"},
    "lc_derecho": {"tipo": "lc_derechotipo"},
    "lc_restriccion": {"tipo": "lc_restricciontipo"},
    "lc_puntolevantamiento": {"tipo_punto": "lc_puntotipo"},
    "lc_fuenteadministrativa": {
        "tipo": "lc_fuenteadministrativatipo", "estado_disponibilidad": "col_estadodisponibilidadtipo"},
    "lc_fuenteespacial": {
        "tipo": "col_fuenteespacialtipo", "estado_disponibilidad": "col_estadodisponibilidadtipo",
        "tipo_principal": "ci_forma_presentacion_codigo"},
}
CODE_LIST_SCHEMA = _schema(("t_id", L), ("ilicode", S), ("dispname", S))
OPTIONAL_TABLES |= {name: CODE_LIST_SCHEMA for lists in CODE_LISTS.values() for name in lists.values()}
# Coded columns whose code text is kept beside the display name, since a rule tests it.
KEPT_CODES: dict[str, dict[str, str]] = {"lc_interesado": {"tipo": "tipo_ilicode"}}

# Optional column metadata: the measurement unit of a column, e.g. ('lc_terreno',
# 'area_terreno', 'm2').  When absent, unit-labelled fields keep a bare label.
COLUMN_PROPS = "t_ili2db_column_prop"
COLUMN_PROPS_SCHEMA = _schema(("tablename", S), ("columnname", S), ("setting", S))

# Reference columns of the model: (table, column, referenced table).  They drive
# the foreign-key audit and the cascading delete.
FOREIGN_KEYS: list[tuple[str, str, str]] = [
    ("col_uebaunit", "baunit", "lc_predio"),
    ("col_uebaunit", "ue_lc_terreno", "lc_terreno"),
    ("col_uebaunit", "ue_lc_construccion", "lc_construccion"),
    ("col_uebaunit", "ue_lc_unidadconstruccion", "lc_unidadconstruccion"),
    ("lc_unidadconstruccion", "lc_construccion", "lc_construccion"),
    ("extdireccion", "lc_terreno_ext_direccion_id", "lc_terreno"),
    ("extdireccion", "lc_construccion_ext_direccion_id", "lc_construccion"),
    ("extdireccion", "lc_unidadconstruccion_ext_direccion_id", "lc_unidadconstruccion"),
    ("col_miembros", "agrupacion", "lc_agrupacioninteresados"),
    ("col_miembros", "interesado_lc_interesado", "lc_interesado"),
    ("lc_derecho", "unidad", "lc_predio"),
    ("lc_derecho", "interesado_lc_interesado", "lc_interesado"),
    ("lc_derecho", "interesado_lc_agrupacioninteresados", "lc_agrupacioninteresados"),
    ("lc_restriccion", "unidad", "lc_predio"),
    ("lc_restriccion", "interesado_lc_interesado", "lc_interesado"),
    ("lc_restriccion", "interesado_lc_agrupacioninteresados", "lc_agrupacioninteresados"),
]


def compatible(actual: DataType, declared: DataType) -> bool:
    """True when a file's type can be read as the declared type.

    Timestamps written with or without zone are both accepted for a declared
    timestamp without zone, since Parquet writers differ in the flag they set.
    """
    if isinstance(declared, StructType):
        if not isinstance(actual, StructType):
            return False
        fields = {f.name: f.dataType for f in actual.fields}
        return all(f.name in fields and compatible(fields[f.name], f.dataType)
                   for f in declared.fields)
    if isinstance(declared, ArrayType):
        return isinstance(actual, ArrayType) and compatible(actual.elementType,
                                                            declared.elementType)
    if isinstance(declared, TimestampNTZType):
        return isinstance(actual, (TimestampNTZType, TimestampType))
    return actual == declared
