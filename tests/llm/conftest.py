import pytest
from made_up import SCHEMA, prose, rows_of


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up rows with nulls, empty and long texts, ties, and repeated rows and keys."""
    texts = [prose(k, 60) for k in range(30)]
    rows = rows_of(texts)
    rows += rows_of([None, "", "  \n\t ", "\n\n", prose(99, 60_000), "one", "ß ñ 漢字 \x00 \U0001f600", "a\r\nb c"], None, None, 100)
    rows += rows[:2] + rows_of([prose(500, 50)], first_id=3) + [(None, *r[1:]) for r in rows[4:6]]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
