"""Ratings of valuation records on small hand-built tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from landbook import Cadastre
from landbook.operators import valuation


def test_rating_texts_are_not_broadcast(spark, capsys):
    rows = spark.range(3).select(F.col("id").alias("t_id"), F.col("id").alias("unidadconstruccion"))
    rated = lambda fields: rows.select("*", *[F.lit("x").alias(column) for _, column in fields])
    c = Cadastre(spark, {"unidad_construccion": rows, "calificacion_convencional": rated(valuation.CONVENTIONAL_RATING),
                         "calificacion_no_convencional": rated(valuation.UNCONVENTIONAL_RATING)})
    rows.join(valuation.unit_rating(c), F.col("t_id") == F.col("valuation_id"), "left").explain()
    plan = capsys.readouterr().out
    assert plan.count("SortMergeJoin") == 3 and "Broadcast" not in plan
