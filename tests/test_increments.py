"""Tests for adding increments to vectors."""

from evenkeel.functions.vectors import add_at
from tests.samples import table


def test_increments_are_added_exactly_and_without_python_workers(spark, capsys):
    cases = [
        ([1, 2, 3, 4, 5], [(3, -9), (0, 10)], [11, 2, 3, -5, 5]),
        ([1, 2, 3], [(2, 1), (1, 5), (1, 5), (1, -3)], [1, 9, 4]),
        ([2**31 - 1], [(0, 2**40)], [2**40 + 2**31 - 1]),
        ([1, 2], [], [1, 2]),
        ([1, 2], None, [1, 2]),
    ]
    schema = "vec array<int>, changes array<struct<pos int, amount long>>, expected array<long>"
    result_df = (
        table(spark, cases, schema)
        .repartition(2)
        .select(add_at("vec", "changes"), "expected")
    )
    assert [actual == expected for actual, expected in result_df.collect()] == [
        True
    ] * len(cases)
    result_df.explain()
    assert "Python" not in capsys.readouterr().out
