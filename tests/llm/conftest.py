import random
from collections.abc import Callable, Iterable, Sequence

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from stakebook.llm.tables import read_documents
from tests.llm.corpus import CLASHING_NAMES, write_documents


@pytest.fixture
def chance() -> random.Random:
    return random.Random(7)


@pytest.fixture(scope="session")
def documents(spark, tmp_path_factory) -> Callable[[Iterable[Sequence]], DataFrame]:
    """Return a factory for ``doc_id, text, lang, source`` DataFrames.

    Each DataFrame has extra columns whose names collide with the operators' internal columns.
    """

    def create_documents_df(rows: Iterable[Sequence]) -> DataFrame:
        docs_df = read_documents(
            spark, write_documents(tmp_path_factory.mktemp("corpus"), rows)
        )
        clashing_cols = [lit(name).alias(name) for name in CLASHING_NAMES]
        return docs_df.select("*", *clashing_cols, expr("map('unordered', 1) AS tags"))

    return create_documents_df
