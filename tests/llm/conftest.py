import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_texts(sample_root):
    """The texts of the smallest sample corpus."""
    return pq.read_table(sample_root / "sf0.001" / "documents.parquet")[
        "text"
    ].to_pylist()
