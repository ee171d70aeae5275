import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.metrics import Dimension, Metric, SemanticView
from tests.making import make_df, collect_sorted_rows

VIEW = SemanticView(
    (Dimension("country", ("nation",)), Dimension("kind")),
    (
        Metric("revenue", F.sum, "amount", ("total sales",)),
        Metric("typical", F.median, "amount"),
    ),
)


@pytest.fixture
def sales():
    rows = [("DE", "a", 1), ("DE", "b", 4), (None, "a", 10), ("FR", None, None)]
    return make_df("country string, kind string, amount int", *rows)


def test_query_resolves_synonyms_to_unique_columns_and_keeps_null_group(sales):
    result = VIEW.query(sales, ["typical", "Total Sales", "revenue"], by=["nation"])
    assert result.columns == ["country", "typical", "revenue"]
    assert collect_sorted_rows(result) == [
        ("DE", 2.5, 5),
        ("FR", None, None),
        (None, 10.0, 10),
    ]


@pytest.mark.parametrize(
    "filters, expected",
    [
        ({}, (15, 4.0)),
        ({"kind": "a"}, (11, 5.5)),
        ({"nation": None}, (10, 10.0)),
        ({"kind": ["a", "b"], "country": lambda country: country < "E"}, (5, 2.5)),
        ({"kind": "unheard of"}, (None, None)),
    ],
)
def test_query_without_dimensions_returns_one_row(sales, filters, expected):
    assert collect_sorted_rows(
        VIEW.query(sales, ["revenue", "typical"], filters=filters)
    ) == [expected]


@pytest.mark.parametrize(
    "request_",
    [(["profit"], [], {}), (["revenue"], ["city"], {}), (["revenue"], [], {"x": 1})],
)
def test_unknown_names_are_rejected(sales, request_):
    with pytest.raises(ValueError, match="unknown"):
        VIEW.query(sales, *request_)
