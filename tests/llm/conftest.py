import pytest


@pytest.fixture()
def rows(spark):
    """Builds a table from a schema and rows."""
    return lambda schema, values: spark.createDataFrame(values, schema)


@pytest.fixture(scope="session")
def words():
    """Made-up words, the same in every run."""
    import random

    chosen = random.Random(5)
    return ["".join(chosen.choices("aeioulmnrstk", k=chosen.randint(2, 8))) for _ in range(4000)]
