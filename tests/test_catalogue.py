"""Every advice code that the jobs emit has one text."""

from __future__ import annotations

from pyspark.sql import functions as F

from flightops.operators.catalogue import advice_catalogue
from flightops.plans import reports


def test_every_emitted_code_has_a_text(spark, small_folder):
    texts = advice_catalogue(spark)
    assert texts.groupBy("audience", "code").count().filter("count > 1").isEmpty()
    advice = reports.operations_advice(spark, small_folder)
    emitted = advice.select(F.explode("advice").alias("code")).distinct()
    assert not emitted.isEmpty()
    assert emitted.join(texts.filter("audience = 'operations' and text <> ''"), "code", "left_anti").isEmpty()
