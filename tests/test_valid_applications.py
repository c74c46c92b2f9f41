"""Valid applications are judged by their latest version alone."""

from lendscope.sources.applications import current_applications, valid_applications, valid_rows


def test_same_rows_as_from_one_aggregate_a_column(spark, sf001):
    expected = valid_rows(current_applications(spark, sf001))
    found = valid_applications(spark, sf001).select(*expected.columns)
    assert found.count() == expected.count() > 0
    assert not found.exceptAll(expected).count()
