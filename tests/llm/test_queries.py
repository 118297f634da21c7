"""Check query schemas on edge-case and empty tables, and results against any reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from salesprep.llm import queries, queries_sql
from tests.llm.corpus import (
    query_documents,
    read_rows,
    write_corpus,
    write_edge_case_corpus,
)
from tests.support import to_multiset, spark_dtypes

EXPECTED_SCHEMAS = {
    "shard_documents": "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, "
    "slot bigint, grown_shard int",
    "encode_and_decode": "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    "predict_languages": "doc_id bigint, held_out boolean, lang_pred string, score double",
    "mix_documents": "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    "search_embeddings": "query_id bigint, rank int, vec_id bigint, score double",
    "predict_toxicity": "doc_id bigint, held_out boolean, score double, predicted int",
    "extract_articles": "page_id bigint, url string, text string, n_chars bigint",
    "judge_documents": "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, "
    "n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean",
    "count_tokens_by_line": "doc_id bigint, n_tokens bigint",
    "link_similar_documents": "doc_id bigint, n_shingles bigint, component_id bigint",
}
REFERENCE_SQL = {
    "link_similar_documents": queries_sql.SIMILARITY_COMPONENTS,
    "judge_documents": queries_sql.BASE_STATISTICS,
    "mix_documents": queries_sql.SOURCE_SIZES,
}


@pytest.fixture(scope="module")
def folders(spark, sample, tmp_path_factory):
    edge_case_dir, empty_dir = (
        tmp_path_factory.mktemp(name) for name in ("odd", "empty")
    )
    return {
        "sample": sample,
        "odd": write_edge_case_corpus(edge_case_dir),
        "empty": write_corpus(empty_dir),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected cases concurrently, since a single small query leaves most cores idle."""

    def run_query(name, dataset):
        result_df = getattr(queries, name)(spark.newSession(), str(folders[dataset]))
        return result_df.dtypes, result_df.collect()

    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    cases = dict.fromkeys(
        (params["name"], params["tables"]) for params in selected_params
    )
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {case: pool.submit(run_query, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["odd", "empty"])
@pytest.mark.parametrize("name", EXPECTED_SCHEMAS)
def test_query_handles_edge_cases_and_empty_input(name, tables, folders, results):
    dtypes, rows = results[name, tables].result()

    assert ", ".join(map(" ".join, dtypes)).startswith(EXPECTED_SCHEMAS[name])
    if name == "search_embeddings":
        assert len(rows) == (6 if tables == "odd" else 0)
    else:
        inputs = read_rows(
            folders[tables], "pages" if name == "extract_articles" else "documents"
        )
        assert len({row[0] for row in rows}) == len(rows) == len(inputs)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(name, tables, folders, results):
    expected = query_documents(folders[tables], REFERENCE_SQL[name])
    num_columns = len(expected.columns)

    dtypes, rows = results[name, tables].result()

    assert dtypes[:num_columns] == spark_dtypes(expected)
    assert to_multiset(row[:num_columns] for row in rows) == to_multiset(
        expected.fetchall()
    )
