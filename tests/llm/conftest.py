import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_documents(small_dir):
    return pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
