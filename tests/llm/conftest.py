import pytest

from tests.llm.support import edge_case_documents, table, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_conflicting_columns(table(spark, edge_case_documents()))


@pytest.fixture(scope="session")
def no_docs(spark):
    return table(spark, [])
