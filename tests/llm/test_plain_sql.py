import duckdb
import pytest

from fleetgauge.llm import plain_sql, queries
from tests.support import assert_same_table


@pytest.mark.parametrize(
    "query", [queries.nearest_sign_codes, queries.near_duplicate_documents]
)
def test_query_matches_reference_sql(spark, data_root, query):
    data_dir = str(data_root / "sf0.001")
    with duckdb.connect() as conn:
        for table_name in ("documents", "embeddings"):
            conn.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = conn.sql(getattr(plain_sql, query.__name__.upper())).to_arrow_table()
    assert_same_table(query(spark, data_dir).toArrow(), expected)
