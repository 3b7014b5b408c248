"""Compare the three deduplication methods with brute-force DuckDB queries on full sample corpora."""

import duckdb
import pytest

from flockhouse.crosscheck import sql_for
from flockhouse.llm import queries
from tests.support import assert_same_table

STATEMENTS = {
    "texts_without_repeated_lines": queries.winnowed_line_dedup,
    "near_duplicate_groups": queries.minhash_near_dedup,
    "bytes_outside_repeats": queries.suffix_array_dedup,
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, sample_dir, name):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(sql_for(name)).to_arrow_table()

    assert_same_table(STATEMENTS[name](spark, sample_dir).toArrow(), expected)
